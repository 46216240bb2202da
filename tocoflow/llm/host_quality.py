"""Quality rules for documents, judged per document and per host.

Everything is a built-in SQL function, so the texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocoflow.llm.shared import SPACES, materialize, small_side

WINDOW_WORDS = 8
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: A host is dropped when more than this share of its documents is expected to break the rules.
MAX_HOST_FAILURE = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _tail(array: Column, skip: int) -> Column:
    return F.slice(array, F.lit(skip + 1), F.size(array))


def _window_hashes(words: Column) -> Column:
    """A hash of every 8-word window, by joining neighbours three times."""
    def joined(hashes: Column, skip: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(h, _tail(h, skip), lambda a, b: F.xxhash64(a, b)))

    hashes = joined(joined(joined(words, 1), 2), 4)
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))


def _covered_words(windows: Column) -> Column:
    """Words inside windows that occur more than once; sorting puts equal windows side by side."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    starts = _let(placed, lambda p: F.sort_array(F.array_distinct(F.flatten(F.filter(
        F.zip_with(p, _tail(p, 1), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"]))),
        lambda pair: pair.isNotNull())))))
    steps = _let(starts, lambda s: F.zip_with(s, _tail(s, 1), lambda a, b: F.least(
        F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Adds to ``docs`` the counts that the rules use, and base_failed.

    n_words: words; word_chars: code points in words; n_symbols: symbol characters;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words
    in 8-word windows that occur more than once in the text. A null text counts as
    empty. base_failed: fewer than 20 words, or over 30 % of them in repeated windows.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES, -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    repeats = _let(_window_hashes(F.col("_words")), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered_words(w)))
    counted = (docs.withColumn("_words", words)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"))
               .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
               .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
               .withColumn("n_repeat_words", repeats.cast("long"))
               .drop("_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def host_verdicts(counted: DataFrame, host: str = "source", max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """(host, host_docs, host_failure, host_rejected): each host's failure rate, shrunk to the common one.

    The rates of all hosts give a beta prior by the method of moments: the more the
    hosts differ beyond chance, the weaker it is. A host with few documents is
    judged mostly by the prior, a large one by its own documents. Rows without a
    host are left out.
    """
    hosts = (counted.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host"))
             .agg(F.count("*").alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("_failed")))
    n, rate = F.col("host_docs").cast("double"), F.col("_failed") / F.col("host_docs")
    k, docs, failed, squares, spread = hosts.agg(
        F.count("*"), F.sum(n), F.sum("_failed"), F.sum(n * n), F.sum(n * rate * rate)).first()
    mean = failed / docs if docs else 0.0
    strength = 1.0
    if 0 < mean < 1 and docs - squares / docs > k - 1:
        between = (spread - docs * mean * mean) / (mean * (1 - mean))
        alike = (between - (k - 1)) / (docs - squares / docs - (k - 1))
        strength = min(max((1 - alike) / alike if alike > 0 else 1e4, 1.0), 1e4)
    return hosts.select("_host", "host_docs",
                        ((F.col("_failed") + mean * strength) / (n + strength)).alias("host_failure")
                        ).withColumn("host_rejected", F.col("host_failure") > max_failure)


def judge_documents(counted: DataFrame, host: str = "source", max_failure: float = MAX_HOST_FAILURE,
                    failures: DataFrame | None = None) -> DataFrame:
    """Adds host_failure and kept to the rows of ``with_text_counts``.

    kept is false if the document breaks the rules itself or its host is rejected.
    A document without a host is judged alone, with a null host_failure. The hosts
    are judged by ``failures``, a written table with their column and base_failed; by
    default that is ``counted``, which should then be written.
    """
    hosts = small_side(host_verdicts(counted if failures is None else failures, host, max_failure))
    return (counted.join(hosts, F.col(host) == F.col("_host"), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False)))
            .drop("_host", "host_docs", "host_rejected"))


def assess_documents(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text, source): its counts and whether it is kept."""
    return judge_documents(materialize(with_text_counts(docs.select("doc_id", "source", "text")).drop("text"), "quality")
                           ).drop("source")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    counted = with_text_counts(docs.select(own, "source", "text")).drop("text")
    # counting twice is cheaper than writing all texts once more
    failures = materialize(counted.select("source", "base_failed"), "quality")
    return judge_documents(counted, failures=failures).where("kept").select("_row.*")
