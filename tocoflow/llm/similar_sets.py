"""Groups of texts whose word-shingle sets are similar, found by min-max hashing.

One permutation of the shingles gives two signature values, the smallest and the
largest, so half the hash evaluations fill a signature. Texts that agree on a
band of values are candidates. Candidates are compared on their full sets in
blocks of bounded size, and each block returns only the links that hold its
groups together, so a large group costs neither all its pairs nor one huge task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoflow.llm.components import connected_components
from tocoflow.llm.shared import materialize
from tocoflow.llm.wordhash import mix, shingles, slices, text_bytes, word_hashes

SHINGLE_WORDS = 5

#: Shingles of a group that one comparison block holds at most, about.
BLOCK_SHINGLES = 400_000


#: Shingles up to which a block is compared with Python sets.
SMALL_BLOCK = 2_000


def band_keys(values: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys of every set: ``bands`` keys of ``rows`` signature values each; sets may not be empty."""
    turns = -(-bands * rows // 2)
    odd = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, turns, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    signature = np.empty((2 * turns, len(offsets) - 1), np.uint64)
    for k in range(turns):
        shuffled = values * odd[k]
        signature[k] = np.minimum.reduceat(shuffled, offsets[:-1])
        signature[turns + k] = np.maximum.reduceat(shuffled, offsets[:-1])
    keys = np.empty((bands, len(offsets) - 1), np.uint64)
    for b in range(bands):
        key = np.full(len(offsets) - 1, b + 1, np.uint64)
        for value in signature[b * rows:(b + 1) * rows]:
            key = mix(key ^ value)
        keys[b] = key
    return keys.T.view(np.int64)


def distinct_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct values of each row, ascending."""
    out = []
    for first, last in zip(offsets[:-1], offsets[1:]):
        own = np.sort(values[first:last])
        out.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return out


def text_sets(column: pa.Array, fold: bool) -> list[np.ndarray]:
    """Distinct shingle hashes of every text of a column."""
    data, offsets = text_bytes(column)
    out: list[np.ndarray] = []
    for first, last in slices(offsets):
        hashes, _, words = word_hashes(data, offsets[first:last + 1], fold)
        out += distinct_sets(*shingles(hashes, words, SHINGLE_WORDS))
    return out


def _small_links(sets: list[set[int]], percent: int) -> list[tuple[int, int]]:
    """As ``spanning_links``, for sets so few and small that plain Python is faster."""
    open_, links = list(range(len(sets))), []
    while open_:
        waiting = [open_.pop()]
        while waiting:
            i = waiting.pop()
            near = [j for j in open_ if 100 * (common := len(sets[i] & sets[j])) >= percent * (
                len(sets[i]) + len(sets[j]) - common)]
            links += [(i, j) for j in near]
            waiting += near
            open_ = [j for j in open_ if j not in near]
    return links


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect exactly the sets joined by a chain of pairs at or above the similarity."""
    if sum(map(len, sets)) < SMALL_BLOCK:
        return _small_links([set(s.tolist()) for s in sets], percent)
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(codes.max() + 1, np.int32)
    waiting, links, open_ = [], [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not open_[first]:
            continue
        open_[first] = False
        waiting.append(first)
        while waiting:
            i = waiting.pop()
            own = codes[offsets[i]:offsets[i + 1]]
            mark[own] = 1
            common = np.add.reduceat(mark[codes], offsets[:-1])
            mark[own] = 0
            near = np.flatnonzero(open_ & (100 * common >= percent * (sizes + sizes[i] - common)))
            open_[near] = False
            links += [(i, int(j)) for j in near]
            waiting += near.tolist()
    return links


def _block_links(percent: int, fold: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads rows (block, id, text) ordered by block and yields the links of each block."""

    def close(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        links = spanning_links(sets, percent) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[x[side]] for x in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []
        for batch in batches:
            blocks, own = batch.column("block").to_pylist(), batch.column("id").to_pylist()
            for block, i, values in zip(blocks, own, text_sets(batch.column("text"), fold)):
                if block != now:
                    if ids:
                        yield close(ids, sets)
                    now, ids, sets = block, [], []
                ids.append(i)
                sets.append(values)
        if ids:
            yield close(ids, sets)

    return run


def similar_components(signed: DataFrame, texts: Callable[[DataFrame], DataFrame], percent: int,
                       fold: bool = False) -> DataFrame:
    """(id, component) of the ids linked with another: component is the smallest id reachable.

    ``signed`` has (id, n_shingles, keys), one row for each distinct set. ``texts``
    takes a table with an id column and adds the text of each id. Two sets are
    linked if their intersection is at least ``percent`` hundredths of their union.

    Sets that share a band key, directly or through others, form a loose group.
    A group of more than BLOCK_SHINGLES is cut into parts, and each pair of parts
    is compared in a task of its own.
    """
    # the rows of a bucket stream past its first one; none are gathered
    hub = F.first("id").over(Window.partitionBy("key").orderBy("id"))
    loose = connected_components(signed.select("id", F.explode("keys").alias("key"))
                                 .select(F.col("id").alias("a"), hub.alias("b")).where("a != b"))
    members = loose.join(signed.select("id", "n_shingles"), "id")
    parts = members.groupBy("component").agg(
        F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    placed = (members.join(parts, "component")
              .withColumn("parts", F.when(F.col("parts") > 2, F.col("parts")).otherwise(1))
              .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .where("parts = 1 or part != other")
              .select("id", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("block")))
    placed = materialize(placed, "blocks")
    links = (texts(placed).select("block", "id", "text").repartition("block").sortWithinPartitions("block")
             .mapInArrow(_block_links(percent, fold), "a long, b long"))
    return connected_components(links)
