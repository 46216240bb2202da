"""Removing byte strings that occur earlier in a corpus, with suffix arrays over shards.

Texts are cut into fragments at anchors, the smallest hashes of their stretches, so
that any string long enough to count lies in fragments with the same anchor wherever
it occurs. Fragments of one anchor meet in one shard, and a suffix array of the
shard shows which of their strings occurred before. Equal fragments collapse first:
only the earliest goes to a shard, and the others repeat it whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoflow.llm.shared import materialize
from tocoflow.llm.suffix_array import common_prefixes, suffix_array
from tocoflow.llm.wordhash import mix, slices, text_bytes

#: Bytes of the substring whose hash can be an anchor.
ANCHOR_BYTES = 40

#: String starts in one fragment at most; only text that repeats itself comes near it.
FRAGMENT_STARTS = 1_000

#: Bytes of fragments in one suffix array, about.
SHARD_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def cut_fragments(part: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Fragments of texts: first string start, number of starts, anchor, digest and whether the anchor recurs.

    ``rows`` are the offsets of the texts in ``part``. A fragment holds neighbouring
    starts of ``length``-byte strings whose smallest anchor hash is the same. Only if
    that hash recurs within a fragment can the fragment repeat a string of its own.
    """
    stretch = length - ANCHOR_BYTES + 1
    if len(part) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * _powers(_BASE, len(part)))))
    inverse = _powers(_INVERSE, len(part))
    hashes = mix((total[ANCHOR_BYTES:] - total[:-ANCHOR_BYTES]) * inverse[:len(part) - ANCHOR_BYTES + 1])
    least = _sliding(np.minimum, hashes, stretch)
    edge = np.zeros(stretch - 1, np.uint64)
    anchors = np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, least, edge)), stretch) == hashes)
    recurs = np.concatenate(([0], np.cumsum(hashes[anchors][1:] == hashes[anchors][:-1])))
    counts = np.maximum(np.diff(rows) - length + 1, 0)
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[rows[:-1][counts > 0]] = True
    valid = np.zeros(len(least) + 1, np.int8)
    np.add.at(valid, rows[:-1][counts > 0], 1)
    np.add.at(valid, (rows[:-1] + counts)[counts > 0], -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    new[1:] |= valid[1:] != valid[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(least)))
    first, size = first[valid[first]], size[valid[first]]
    if len(size) and size.max() > FRAGMENT_STARTS:
        pieces = -(-size // FRAGMENT_STARTS)
        own = np.repeat(np.arange(len(size)), pieces)
        skip = (np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * FRAGMENT_STARTS
        first, size = first[own] + skip, np.minimum(size[own] - skip, FRAGMENT_STARTS)
    digest = mix((total[first + size + length - 1] - total[first]) * inverse[first] + size.astype(np.uint64))
    # anchors between the first and the last one of the fragment that equal the one before them
    inside = np.searchsorted(anchors, first), np.searchsorted(anchors, first + size + stretch - 1) - 1
    return first, size, least[first], digest, recurs[inside[1]] > recurs[inside[0]]


def _fragments(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for a, b in slices(offsets):
                rows = offsets[a:b + 1] - offsets[a]
                first, size, anchor, digest, loops = cut_fragments(data[offsets[a]:offsets[b]], rows, length)
                doc = np.searchsorted(rows, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a:b][doc]), pa.array((first - rows[doc]).astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(loops)],
                    ["doc_id", "start", "starts", "anchor", "digest", "loops"])

    return run


def repeated_starts(fragments: list[bytes], length: int) -> list[np.ndarray]:
    """For each fragment, in order of first occurrence: starts of ``length``-byte strings that occur before."""
    sizes = np.array([len(f) + 1 for f in fragments])
    ends = np.cumsum(sizes) - 1
    text = np.frombuffer(b"\0".join(fragments) + b"\0", np.uint8).astype(np.int64) + 1
    text[ends] = 0
    order = suffix_array(text)
    left = np.repeat(ends, sizes) - np.arange(len(text))
    # a common prefix may not run over the end of a fragment
    common = np.minimum(common_prefixes(text, order, length), left)
    new = common[order] < length
    new[1:] |= left[order[:-1]] < length
    groups = np.flatnonzero(new)
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    again = np.zeros(len(text), bool)
    again[order] = order > earliest
    return [np.flatnonzero(x[:-1]) for x in np.split(again, ends[:-1] + 1)]


def _shards(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads (anchor, doc_id, start, piece) in that order and yields runs of repeated starts."""

    def close(held: list[tuple]) -> pa.RecordBatch:
        docs, firsts, counts = [], [], []
        for (_, doc, start, _), again in zip(held, repeated_starts([x[3] for x in held], length)):
            if len(again):
                runs = np.flatnonzero(np.diff(again, prepend=-2) != 1)
                docs += [doc] * len(runs)
                firsts += (start + again[runs]).tolist()
                counts += np.diff(np.append(runs, len(again))).tolist()
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(firsts, pa.int32()),
                                           pa.array(counts, pa.int32())], ["doc_id", "start", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "piece"))):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield close(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield close(held)

    return run


def _remove(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the repeated strings out of each text: (doc_id, kept, n_bytes, n_removed, n_spans)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("kept", "n_bytes", "n_removed", "n_spans")}
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = (text.as_py() or "").encode()
                kept, at, spans = [], 0, 0
                for run_ in sorted((r["start"], r["starts"]) for r in runs.as_py() or []):
                    first, end = run_[0], run_[0] + run_[1] + length - 1
                    if first > at or not spans:
                        kept.append(data[at:first])
                        spans += 1
                    at = max(at, end)
                kept.append(data[at:])
                joined = b"".join(kept)
                for name, value in zip(out, (joined, len(data), len(data) - len(joined), spans)):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out["kept"], pa.binary()),
                 *(pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans"))], ["doc_id", *out])

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs`` (doc_id, text).

    A text is its UTF-8 bytes; null is empty. A byte is removed if it lies in a string
    of ``length`` bytes that also starts earlier: in a document with a smaller doc_id,
    or before in the same one, overlaps included. kept holds the remaining bytes, and
    may split a character. n_spans counts the removed stretches. Strings are compared
    on the texts as given, so removals do not affect each other. doc_id must be
    unique and not null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    cut = texts.mapInArrow(_fragments(length), "doc_id long, start int, starts int, anchor long, digest long, loops boolean")
    by_anchor = Window.partitionBy("anchor").orderBy("digest", "doc_id", "start")
    equal = F.lag("digest").over(by_anchor) == F.col("digest")
    other = F.coalesce(F.lag("digest").over(by_anchor), F.lead("digest").over(by_anchor)).isNotNull()
    marked = materialize(cut.withColumn("again", F.coalesce(equal, F.lit(False))).withColumn("other", other | F.col("loops"))
                         .where("other").drop("other"), "fragments")
    first = marked.where(~F.col("again"))
    alone = first.groupBy("anchor").agg(F.count("*").alias("_kinds"), F.max("loops").alias("_loops")).where(
        "_kinds > 1 or _loops").select("anchor")
    wanted = first.join(alone, "anchor", "left_semi").select(F.col("doc_id").alias("_doc_id"), "start", "starts", "anchor")
    pieces = texts.join(wanted, F.col("doc_id") == F.col("_doc_id")).select(
        "anchor", "doc_id", "start",
        F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("starts") + length - 1).alias("piece"))
    order = ["anchor", "doc_id", "start"]
    partly = pieces.repartition("anchor").sortWithinPartitions(*order).mapInArrow(
        _shards(length), "doc_id long, start int, starts int")
    runs = marked.where("again").select("doc_id", "start", "starts").union(partly)
    by_doc = runs.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_list(F.struct("start", "starts")).alias("runs"))
    return texts.join(by_doc, F.col("doc_id") == F.col("_doc_id"), "left").select("doc_id", "text", "runs").mapInArrow(
        _remove(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
