"""Passages that several documents share: word for word wherever they stand, and paragraphs that are nearly equal."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoflow.llm.shared import mark_likely, materialize
from tocoflow.llm.similar_sets import SHINGLE_WORDS, band_keys, similar_components
from tocoflow.llm.wordhash import mix, shingles, slices, text_bytes, word_hashes

#: Words of a passage, and fewest words of a paragraph that is compared as a whole.
PASSAGE_WORDS = 20

#: 10 bands of 4 values find 99.5 % of the pairs at similarity 0.8.
BANDS, BAND_ROWS = 10, 4

#: Bytes of text whose passages are compared in one group, about.
BUCKET_BYTES = 6 << 20


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values))


def _passages(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(bucket, passages, docs, words, lengths): the hash of the passage at every word, dealt to buckets.

    The smallest shingle of a passage names its bucket, so equal passages meet, and
    neighbours mostly stay together. A run of neighbours has one entry in docs, words
    (where it starts) and lengths.
    """
    spread = PASSAGE_WORDS - SHINGLE_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for first, last in slices(offsets):
                hashes, _, rows = word_hashes(data, offsets[first:last + 1], fold=True)
                values, at = shingles(hashes, rows, SHINGLE_WORDS)
                room = np.maximum(np.diff(rows) - PASSAGE_WORDS + 1, 0)
                if not room.any():
                    continue
                doc = np.repeat(np.arange(len(room)), room)
                word = np.arange(len(doc)) - np.repeat(np.cumsum(room) - room, room)
                place = word + at[doc]
                least, width = values.copy(), 1
                while width < spread:
                    step = min(width, spread - width)
                    least[:-step] = np.minimum(least[:-step], least[step:])
                    width += step
                least = least[place]
                passages = mix(sum(values[place + i] * np.uint64(i + 3) for i in range(0, spread, SHINGLE_WORDS)))
                starts = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]))))
                lengths = np.diff(np.append(starts, len(doc)))
                bucket = (least[starts] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                starts, lengths, bucket = starts[order], lengths[order], bucket[order]
                moved = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(doc))
                heads = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
                runs = np.diff(np.append(heads, len(bucket)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[heads]), _lists(passages[moved].view(np.int64), np.add.reduceat(lengths, heads)),
                     _lists(ids[first:last][doc[starts]], runs), _lists(word[starts].astype(np.int32), runs),
                     _lists(lengths.astype(np.int32), runs)],
                    ["bucket", "passages", "docs", "words", "lengths"])

    return run


def _repeats(bucket: pa.Table) -> pa.Table:
    """(doc_id, first_doc_id, word, end): runs of words that each document of a bucket repeats from its first holder."""
    passages, docs, words, lengths = (pc.list_flatten(bucket[c]).to_numpy() for c in ("passages", "docs", "words", "lengths"))
    doc = np.repeat(docs, lengths)
    word = np.repeat(words - np.cumsum(lengths) + lengths, lengths) + np.arange(len(doc))
    order = np.argsort(passages)
    ordered = passages[order]
    heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    holder = np.empty_like(doc)
    holder[order] = np.repeat(np.minimum.reduceat(doc[order], heads), np.diff(np.append(heads, len(doc))))
    found = np.flatnonzero(holder != doc)
    doc, holder, word = doc[found], holder[found], word[found]
    breaks = 1 + np.flatnonzero((doc[1:] != doc[:-1]) | (holder[1:] != holder[:-1]) | (word[1:] != word[:-1] + 1))
    starts = np.concatenate(([0], breaks))[:len(found)]
    ends = np.concatenate((breaks, [len(found)]))[:len(found)] - 1
    return pa.table({"doc_id": doc[starts], "first_doc_id": holder[starts], "word": word[starts].astype(np.int32),
                     "end": (word[ends] + PASSAGE_WORDS).astype(np.int32)})


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, word, end, start, length, paragraph, n_shingles, keys): each long line, its place in words and bytes."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for first, last in slices(offsets):
            docs = offsets[first:last + 1]
            lines = np.union1d(docs, np.flatnonzero(data[docs[0]:docs[-1]] == 10) + docs[0] + 1)
            hashes, _, rows = word_hashes(data, lines, fold=True)
            long = np.diff(rows) >= PASSAGE_WORDS
            if not long.any():
                continue
            values, at = shingles(hashes, rows, SHINGLE_WORDS)
            sizes = np.diff(at)
            values, sizes = values[np.repeat(long, sizes)], sizes[long]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            doc = np.searchsorted(docs, lines[:-1][long], "right") - 1
            before = rows[np.searchsorted(lines, docs[doc])]
            keys = band_keys(values, ends, BANDS, BAND_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first:last][doc]), pa.array((rows[:-1][long] - before).astype(np.int32)),
                 pa.array((rows[1:][long] - before).astype(np.int32)), pa.array((lines[:-1][long] - docs[doc]).astype(np.int32)),
                 pa.array(np.diff(lines)[long].astype(np.int32)), pa.array(np.add.reduceat(mix(values), ends[:-1]).view(np.int64)),
                 pa.array(sizes), _lists(np.ascontiguousarray(keys).ravel(), np.full(len(sizes), BANDS))],
                ["doc_id", "word", "end", "start", "length", "paragraph", "n_shingles", "keys"])


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_doc_id, word, end): words of a document that stand in an earlier one, in runs of 20 or more.

    The passages at all words are compared. One that several documents hold belongs to the smallest doc_id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.mapInArrow(_passages(1 + size // BUCKET_BYTES),
                            "bucket int, passages array<long>, docs array<long>, words array<int>, lengths array<int>")
    return dealt.groupBy("bucket").applyInArrow(_repeats, "doc_id long, first_doc_id long, word int, end int")


def similar_paragraphs(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, first_doc_id, word, end): paragraphs of 20 words or more that are nearly equal to one of an earlier document."""
    cut = materialize(docs.mapInArrow(_paragraphs, "doc_id long, word int, end int, start int, length int, paragraph long, "
                                                   "n_shingles long, keys array<long>"), "paragraphs")
    # equal paragraphs count as one, which is read where it stands first
    firsts = materialize(cut.groupBy(F.col("paragraph").alias("id")).agg(
        F.min("doc_id").alias("doc_id"), F.min_by("start", F.struct("doc_id", "start")).alias("start")), "first-paragraphs")
    signed = cut.join(firsts, ["doc_id", "start"]).select("id", "n_shingles", "keys")

    def texts(ids: DataFrame) -> DataFrame:
        wanted = ids.join(firsts, "id").join(cut.select("doc_id", "start", "length"), ["doc_id", "start"])
        likely = mark_likely(docs, "doc_id", wanted.select("doc_id")).where("_likely")
        return likely.join(wanted, "doc_id").select(
            "id", "block", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("length")).cast("string").alias("text"))

    linked = similar_components(signed, texts, percent, fold=True)
    holders = linked.join(firsts, "id").groupBy("component").agg(F.min("doc_id").alias("first_doc_id"))
    return (cut.join(linked.join(holders, "component").withColumnRenamed("id", "paragraph"), "paragraph")
            .where("doc_id != first_doc_id").select("doc_id", "first_doc_id", "word", "end"))


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, first_doc_id, n_passages, n_words): what each document repeats from an earlier one.

    Any 20 words in a row that two documents share are found, wherever they stand,
    with A-Z read as a-z. So are paragraphs (lines of at least 20 words) whose sets of
    5-word shingles have a similarity of at least ``percent`` hundredths, directly or
    through others. A passage belongs to the document with the smallest doc_id that
    holds it; n_words are the words that a later one repeats, and n_passages the
    separate stretches that they form. Repeats within one document are left alone, and
    so are texts that are null or shorter than a passage. doc_id must be unique and not null.
    """
    own = docs.select(F.col("doc_id").cast("long"), "text")
    spans = similar_paragraphs(own, percent).unionByName(shared_passages(own))
    before = F.max("end").over(Window.partitionBy("doc_id", "first_doc_id").orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("before", F.coalesce(before, F.lit(-1))).groupBy("doc_id", "first_doc_id")
            .agg(F.count_if(F.col("word") > F.col("before")).alias("n_passages"),
                 F.sum(F.greatest(F.col("end") - F.greatest("word", "before"), F.lit(0))).alias("n_words")))
