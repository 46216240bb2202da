"""Ranked lexical search: the best documents for every item of a query table.

Documents are indexed in blocks. A block holds a posting list for each term of the
queries and, for pairs of terms that stand side by side in some query, the largest
score both reach together in one document. Terms that often occur rarely peak in
the same document, so these pair bounds sum to less than the terms' own maxima, and
a query stops taking in new documents sooner. Scores are exact integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoflow.llm.shared import materialize

#: Bytes as terms see them: A-Z as a-z, all ASCII but letters and digits as a blank, the rest as it is.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Queries searched together. Their terms are held by every task, so more queries take further passes over the documents.
QUERY_BLOCK = 2_000

#: Documents of one index block; their postings are held in memory.
INDEX_DOCS = 20_000


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, as UTF-8; none for a null text."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _count_terms(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: how many terms it has, and the query terms among them with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text"):
                own = terms(text.as_py())
                counts = Counter(map(numbers.get, own))
                counts.pop(None, None)
                sizes.append(len(own))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])

    return run


class IndexBlock:
    """Posting lists of one block of documents: per term its documents and what it adds to their scores."""

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, found: np.ndarray, times: np.ndarray, weights: np.ndarray,
                 n_docs: int, n_terms: int):
        penalty = 8 * (10 + 90 * sizes * n_docs // max(n_terms, 1))
        impact = weights[found] * (1_000_000_000 * times // (1000 * times + penalty[docs]))
        order = np.argsort(found, kind="stable")
        self.docs, self.impacts = docs[order], impact[order]
        self.ends = np.searchsorted(found[order], np.arange(len(weights) + 1))
        self.size = len(sizes)
        self.pairs: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        here = slice(self.ends[term], self.ends[term + 1])
        return self.docs[here], self.impacts[here]

    def peak(self, term: int) -> int:
        return int(self.postings(term)[1].max(initial=0))

    def add_pairs(self, pairs: set[tuple[int, int]]) -> None:
        """Stores for each pair the most that its terms add to any one document, together or alone."""
        for a, b in pairs:
            both, left, right = np.intersect1d(self.postings(a)[0], self.postings(b)[0], True, return_indices=True)
            joint = (self.postings(a)[1][left] + self.postings(b)[1][right]).max(initial=0) if len(both) else 0
            self.pairs[a, b] = max(int(joint), self.peak(a), self.peak(b))

    def search(self, query: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best, and their scores; ``query`` lists its terms by falling weight.

        ``rest[i]`` bounds what the terms from place i on can add, two at a time.
        Once that is less than the k-th best score so far, those terms bring in no
        new documents: they only complete the ones met already.
        """
        rest = [0] * (len(query) + 2)
        for i in range(len(query) - 1, -1, -1):
            pair = self.pairs.get((query[i], query[i + 1])) if i + 1 < len(query) else None
            single = self.peak(query[i]) + rest[i + 1]
            rest[i] = single if pair is None else min(single, pair + rest[i + 2])
        scores, met, closed, least = np.zeros(self.size, np.int64), np.zeros(self.size, bool), False, 0
        for i, term in enumerate(query):
            docs, impacts = self.postings(term)
            if not closed and least > rest[i]:
                closed = True
            if closed:
                known = met[docs]
                docs, impacts = docs[known], impacts[known]
            else:
                met[docs] = True
            scores[docs] += impacts
            if not closed and np.count_nonzero(met) >= k:
                least = int(np.partition(scores[met], -k)[-k])
        found = np.flatnonzero(scores > 0)
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        return found, scores[found]


def _search_blocks(queries: list[list[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Reads rows of ``_count_terms`` and yields (query, doc_id, score) of each block's best documents."""
    pairs = {pair for query in queries for pair in zip(query, query[1:])}

    def best(rows: pa.Table) -> pa.RecordBatch:
        found = rows.column("terms").combine_chunks()
        lengths = found.value_lengths().to_numpy(zero_copy_only=False)
        block = IndexBlock(rows.column("n").to_numpy(), np.repeat(np.arange(len(rows)), lengths), found.flatten().to_numpy(),
                           rows.column("times").combine_chunks().flatten().to_numpy(), weights, n_docs, n_terms)
        block.add_pairs(pairs)
        hits = [block.search(query, k) for query in queries]
        numbers = np.repeat(np.arange(len(queries), dtype=np.int32), [len(docs) for docs, _ in hits])
        docs, scores = (np.concatenate([hit[side] for hit in hits]) for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(numbers), rows.column("doc_id").combine_chunks().take(pa.array(docs)),
                                           pa.array(scores)], ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append(batch)
            count += len(batch)
            if count >= INDEX_DOCS:
                yield best(pa.Table.from_batches(waiting))
                waiting, count = [], 0
        if count:
            yield best(pa.Table.from_batches(waiting))

    return run


def _search(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """The k best documents for items (item_id, terms) that fit one query block."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in items))))}
    index = materialize(docs.select("doc_id", "text").mapInArrow(
        _count_terms(numbers), "doc_id long, n long, terms array<int>, times array<long>"), "term-counts")
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # one row per query term
    holding = {r["term"]: r["count"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))],
                       np.int64)
    queries = [sorted((t for t in map(numbers.get, own) if weights[t] > 0 and t in holding), key=lambda t: (-weights[t], t))
               for _, own in items]
    hits = index.where(F.size("terms") > 0).mapInArrow(
        _search_blocks(queries, weights, n_docs, n_terms, k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item of ``items`` (item_id, text) the k best rows of ``docs`` (doc_id, text).

    A document's score sums over the item's terms, once each, the term's weight
    times a share that grows with its occurrences and falls with the document's
    length. Only scores above 0 count; ties go to the smaller doc_id, null last. An
    item_id on several rows is one item with the terms of all. Null texts have no
    terms, so such items find nothing and such documents are never found.
    """
    spark = docs.sparkSession
    blocks = max(1, -(-items.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toLocalIterator():
            own.setdefault(row["item_id"], set()).update(terms(row["text"]))
        if any(own.values()):
            part = _search(docs, list(own.items()), k)
            found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
