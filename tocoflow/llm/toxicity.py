"""Toxicity scores from class-conditional language models of word beginnings and words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocoflow.llm.shared import materialize
from tocoflow.llm.wordhash import mix, slices, text_bytes, word_hashes

#: Labelled documents that the models are fitted on, about; a larger set is thinned by hash.
FIT_DOCUMENTS = 20_000

#: Every word is read as a chain: its first 3, 4, 5, 6 and 8 bytes, then the whole word.
STARTS = (3, 4, 5, 6, 8)

DISCOUNT = 0.75

#: Log-likelihood ratio from which the counts show that a class uses an expression more often.
EVIDENCE = 15.0

#: How many times likelier an expression must be in toxic text to count; less is a matter of topic or language.
LIKELIER = 4.0

#: Columns of link counts: over all labelled documents, and over those that do not serve to calibrate.
COUNTS = ("toxic", "ordinary", "toxic_fit", "ordinary_fit")


def word_chain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word's chain, A-Z read as a-z: shape (words, links), and the rows' word offsets."""
    words, starts, rows = word_hashes(data, offsets, fold=True)
    part = data[offsets[0]:offsets[-1]].astype(np.uint64)
    part[(part >= 65) & (part < 91)] += np.uint64(32)
    chain = np.empty((len(words), len(STARTS) + 1), np.uint64)
    chain[:, -1] = words
    now = np.zeros(len(words), np.uint64)
    inside = np.ones(len(words), bool)
    for k in range(max(STARTS)):
        at = starts + k
        byte = part[np.minimum(at, len(part) - 1)]
        inside &= (at < len(part)) & (byte != 32) & ((byte < 9) | (byte > 13))
        now = np.where(inside, mix(now * np.uint64(257) + byte + np.uint64(1)), now)
        if k + 1 in STARTS:
            chain[:, STARTS.index(k + 1)] = now
    return chain, rows


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each link of a chain follows its parent, per slice and class.

    ``toxic`` and ``ordinary`` count all rows, ``toxic_fit`` and ``ordinary_fit`` those
    that do not serve to calibrate.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        toxic, fits = (np.array(batch.column(c).to_pylist(), bool) for c in ("toxic", "fits"))
        for first, last in slices(offsets):
            chain, rows = word_chain(data, offsets[first:last + 1])
            if not len(chain):
                continue
            links = chain.ravel()
            parents = np.concatenate((np.zeros((len(chain), 1), np.uint64), chain[:, :-1]), axis=1).ravel()
            keys = mix(links ^ mix(parents))
            _, at, code = np.unique(keys, return_index=True, return_inverse=True)
            repeats = np.diff(rows)

            def count(documents: np.ndarray) -> pa.Array:
                chosen = np.repeat(np.repeat(documents[first:last], repeats), chain.shape[1])
                return pa.array(np.bincount(code, chosen).astype(np.int64))

            yield pa.RecordBatch.from_arrays(
                [pa.array(parents[at].view(np.int64)), pa.array(links[at].view(np.int64)),
                 count(toxic), count(~toxic), count(toxic & fits), count(~toxic & fits)],
                ["parent", "link", *COUNTS])


def link_scores(counts: DataFrame) -> DataFrame:
    """(parent, link, score, score_fit): log-likelihood of a link in the toxic model less that in the ordinary one.

    ``score`` comes from all rows, ``score_fit`` from the ``_fit`` counts. Both models
    are Kneser-Ney models with absolute discounting. The mass taken from seen
    links is given out by the counts that both classes share. Links that are rare, or
    not much likelier in toxic text, are left to the shared counts alone, where the
    models agree, so their score is null: harmless words in a text do not
    make up for an insult.
    """
    links = counts.groupBy("parent", "link").agg(*[F.sum(c).alias(c) for c in COUNTS])
    parents = links.groupBy("parent").agg(
        *[F.sum(c).alias(f"all_{c}") for c in COUNTS],
        *[F.sum((F.col(c) > 0).cast("long")).alias(f"kinds_{c}") for c in COUNTS])

    def score(toxic: str, ordinary: str) -> Column:
        shared = (F.col(toxic) + F.col(ordinary)) / (F.col(f"all_{toxic}") + F.col(f"all_{ordinary}"))

        def likelihood(kind: str) -> Column:
            kept = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"kinds_{kind}") * shared
            return F.when(F.col(f"all_{kind}") > 0, kept / F.col(f"all_{kind}")).otherwise(shared)

        def surprise(kind: str) -> Column:
            return F.when(F.col(kind) > 0, F.col(kind) * F.log(F.col(kind) / (F.col(f"all_{kind}") * shared))).otherwise(0.0)

        ratio = F.log(likelihood(toxic) / likelihood(ordinary))
        return F.when((F.col(toxic) > 0) & (2 * (surprise(toxic) + surprise(ordinary)) >= EVIDENCE)
                      & (ratio >= math.log(LIKELIER)), ratio)

    # a link that no toxic text has is never LIKELIER times likelier there, so it need not meet its parent
    return (links.where(F.col("toxic") > 0).join(parents, "parent")
            .select("parent", "link", score("toxic", "ordinary").alias("score"),
                    score("toxic_fit", "ordinary_fit").alias("score_fit"))
            .where(F.col("score").isNotNull() | F.col("score_fit").isNotNull()))


class LinkTable:
    """Scores by (parent, link) in a sparse array; looking up many links is one NumPy gather."""

    def __init__(self, parents: np.ndarray, links: np.ndarray, scores: np.ndarray):
        keys = mix(links.astype(np.int64).view(np.uint64) ^ mix(parents.astype(np.int64).view(np.uint64)))
        bits = max(10, int(4 * max(len(keys), 1)).bit_length())
        while bits < 24 and len(np.unique(keys >> np.uint64(64 - bits))) < len(keys):
            bits += 1
        self.shift = np.uint64(64 - bits)
        self.keys, self.scores = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits)
        order = np.lexsort((keys, np.abs(scores)))
        at = (keys >> self.shift)[order]
        self.keys[at], self.scores[at] = keys[order], scores[order]

    def document_means(self, chain: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Mean score per word of each document; 0 without words."""
        total = np.zeros(len(chain))
        parent = np.zeros(len(chain), np.uint64)
        for link in chain.T:
            key = mix(link ^ mix(parent))
            at = key >> self.shift
            total += np.where(self.keys[at] == key, self.scores[at], 0.0)
            parent = link
        sums = np.concatenate(([0.0], np.cumsum(total)))[rows]
        return np.diff(sums) / np.maximum(np.diff(rows), 1)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of P(y | x) by Newton steps with a weak penalty; classes may separate fully."""
    x1 = np.stack([x, np.ones(len(x))], axis=1)
    scale = max(float(np.std(x)), 1e-9) if len(x) else 1.0
    x1[:, 0] /= scale
    w, penalty = np.zeros(2), np.diag([1e-2, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + penalty, x1.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def _mean_scores(docs: DataFrame, table: Broadcast[LinkTable], columns: list[str], types: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            means = [table.value.document_means(*word_chain(data, offsets[a:b + 1])) for a, b in slices(offsets)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(np.concatenate(
                [*means, np.zeros(0)]), pa.float64())], [*columns, "mean_score"])

    return docs.select(*columns, "text").mapInArrow(run, f"{types}, mean_score double")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a quarter, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` has (doc_id, toxic). A document's score compares its likelihood under
    a toxic and an ordinary language model, per word; a logistic curve turns that
    into a probability. The curve is fitted on a quarter of the labelled documents,
    scored by models that have not seen them; then the models are fitted on all.
    Rows without a label are not learned from. A null or empty text scores as one
    that says nothing either way. Without labels of both kinds every score is 0.5.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("_id"), (F.col("toxic") == 1).alias("toxic")).dropDuplicates(["_id"])
    draw = F.pmod(F.xxhash64("_id", F.lit("fit")), F.lit(1_000_000))
    share = min(1.0, fit_documents / max(known.count(), 1))
    # at most about fit_documents rows, whatever the input
    picked = F.broadcast(known.where(draw < int(share * 1_000_000)))
    sample = materialize(docs.join(picked, F.col("doc_id") == F.col("_id")).select("_id", "text", "toxic"), "labelled")
    fits = F.pmod(F.xxhash64("_id", F.lit("curve")), F.lit(4)) != 0
    scores = link_scores(sample.select("text", "toxic", fits.alias("fits")).mapInArrow(
        _count_links, ", ".join(f"{c} long" for c in ("parent", "link", *COUNTS)))).toPandas()

    def table_of(column: str) -> Broadcast[LinkTable]:
        known_scores = scores[scores[column].notna()]
        return spark.sparkContext.broadcast(
            LinkTable(*(known_scores[c].to_numpy() for c in ("parent", "link", column))))

    curve = _mean_scores(sample.where(~fits), table_of("score_fit"), ["toxic"], "toxic boolean").toPandas()
    table = table_of("score")
    slope, level = fit_logistic(curve["mean_score"].to_numpy(), curve["toxic"].to_numpy().astype(float)) \
        if curve["toxic"].nunique() == 2 else (0.0, 0.0)
    scored = _mean_scores(docs.select(F.col("doc_id").cast("long"), "text"), table, ["doc_id"], "doc_id long")
    score = 1 / (1 + F.exp(-(F.col("mean_score") * slope + level)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                         (score >= threshold).cast("int").alias("predicted"))
