"""Near-duplicate documents by min-max hashing of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoflow.llm.shared import mark_likely, materialize, with_row_key
from tocoflow.llm.similar_sets import SHINGLE_WORDS, band_keys, distinct_sets, similar_components
from tocoflow.llm.wordhash import mix, shingles, slices, text_bytes, word_hashes

#: 20 bands of 5 values miss a pair at similarity 0.85 about once in 100,000 times.
BANDS, BAND_ROWS = 20, 5


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, two digests of the set, and its band keys (none for an empty set)."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in slices(offsets):
            hashes, _, words = word_hashes(data, offsets[first:last + 1], fold=True)
            values, places = shingles(hashes, words, SHINGLE_WORDS)
            sets = distinct_sets(values, places)
            sizes = np.array([len(s) for s in sets], np.int64)
            digests = [pa.array([int(mix(s ^ np.uint64(seed)).sum().view(np.int64)) for s in sets], pa.int64())
                       for seed in (1, 2)]
            full = sizes > 0
            keys = np.zeros((0, BANDS), np.int64)
            if full.any():
                keys = band_keys(values, np.append(places[:-1][full], places[-1]), BANDS, BAND_ROWS)
            ends = np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(sizes), *digests,
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(keys).ravel()))],
                ["doc_id", "n_shingles", "digest", "digest2", "keys"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    A document's set holds its distinct 5-word shingles, A-Z read as a-z; a shorter
    text is one shingle. Documents are linked if 100 * intersection >= percent *
    union, and component_id is the smallest doc_id reachable over links. A text
    that is null or without words has an empty set and is linked with nothing.
    One document of each group is kept: the one with the smallest doc_id.

    Documents with equal sets collapse into one before any are compared, so a mass
    of exact copies costs no more than its rows. doc_id must be unique and not null.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest long, digest2 long, keys array<long>"), "signatures")
    same = ["digest", "digest2"]
    full = signed.where("n_shingles > 0")
    distinct = materialize(full.groupBy(*same).agg(F.min("doc_id").alias("id")), "distinct-sets")
    firsts = full.join(distinct.select(F.col("id").alias("doc_id")), "doc_id").withColumnRenamed("doc_id", "id")

    def texts(ids: DataFrame) -> DataFrame:
        # only texts that may be compared are moved
        likely = mark_likely(docs.select(F.col("doc_id").alias("id"), "text"), "id", ids.select("id")).where("_likely")
        return ids.join(likely.drop("_likely"), "id")

    linked = similar_components(firsts, texts, percent, fold=True)
    groups = distinct.join(linked, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (signed.join(groups, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of each group that ``near_duplicates`` finds in ``docs``, with all its columns.

    It is the one with the smallest doc_id. A doc_id may be null, which comes last,
    or repeated: rows count as documents of their own, so equal rows are one group.
    """
    keyed, key = with_row_key(docs, "documents")
    own = keyed.select(F.col(key).alias("row"), F.col("doc_id").alias("own_id"), "text")
    groups = near_duplicates(own.select(F.col("row").alias("doc_id"), "text"), percent).select(
        F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("own_id").isNull().alias("last"), "own_id", "row"))
    # a group of one row keeps it, so only the rows that give way are listed
    shared = groups.join(groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1"), "component_id")
    ranked = materialize(shared.select("row", "component_id").join(own.select("row", "own_id"), "row"), "shared-groups")
    kept = ranked.groupBy("component_id").agg(first.alias("first")).select("first.row")
    dropped = materialize(ranked.select("row").join(kept, "row", "left_anti"), "dropped")
    marked = mark_likely(keyed, key, dropped)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    likely = marked.where("_likely").join(dropped.withColumnRenamed("row", "_row_"), F.col(key) == F.col("_row_"), "left_anti")
    return marked.where("NOT _likely").select(*columns).unionByName(likely.select(*columns))
