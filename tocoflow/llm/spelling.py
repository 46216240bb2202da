"""Groups of spelling variants: corpus words one edit apart, found through pivotal bigrams.

A word's bigrams are ordered from rare to common over the whole vocabulary. Two
disjoint ones of its rarest, the pivots, cut it into three parts. One edit touches
one part only, so the other two stand unchanged in the variant, and with them a
pivot among the variant's own rare bigrams. Words therefore meet on two of three
parts, and few pairs need their edit distance checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoflow.llm.shared import materialize

#: A run of letters of Latin-1; at most 90 differ once A-Z is lower-cased, so there are at most 8,100 bigrams.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rarest bigrams of a word that may be pivots and are indexed. Three are needed for one edit; more choice means fewer pairs.
PREFIX_GRAMS = 4

#: Shorter words may have no two disjoint bigrams left after an edit.
SHORTEST = 5

#: A word is read as a misspelling of a near one that is at least so many times as frequent.
FORM_RATIO = 10


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the letter runs of ``docs`` (text) with A-Z lower-cased: those long and frequent enough."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def bigram_counts(words: DataFrame) -> dict[str, int]:
    """How often each bigram occurs in the distinct words; bounded by the alphabet, so collected."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    return {r["gram"]: r["count"] for r in words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()}


def rare_grams(word: str, counts: dict[str, int]) -> tuple[list[int], tuple[int, str]]:
    """Places of the word's rarest bigrams, in order, and the commonest bigram among them.

    Every place of a bigram up to that one is included, so equal bigrams stay together.
    """
    ranked = sorted((counts[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    last = ranked[min(PREFIX_GRAMS, len(ranked)) - 1][:2]
    return sorted(i for count, gram, i in ranked if (count, gram) <= last), last


def choose_pivots(word: str, places: list[int], rarity: dict[str, float]) -> tuple[int, int]:
    """The two disjoint bigrams whose three parts, taken two at a time, fewest other words are likely to share.

    ``rarity`` is minus the logarithm of a bigram's share, halved as neighbours
    overlap. Its running sum gives the likelihood of every part, so each choice
    costs the same however long the word.
    """
    upto = [0.0]
    for i in range(len(word) - 1):
        upto.append(upto[-1] + rarity[word[i:i + 2]])
    total, best = upto[-1], (math.inf, 0, 0)
    for k, i in enumerate(places):
        for j in places[k + 1:]:
            if j >= i + 2:
                shared = math.exp(upto[i + 2] - total if i + 2 < len(upto) else 0.0) + math.exp(-upto[j - 1]) + math.exp(
                    upto[j] - total - upto[i + 1])
                best = min(best, (shared, i, j))
    return best[1:]


def pivot_keys(word: str, i: int, j: int) -> list[str]:
    """What a variant shares with the word: all after the first pivot, all before the second, or both ends."""
    return [f">{word[i + 2:]}", f"<{word[:j]}", f"{word[:i + 2]}|{word[j:]}"]


def index_keys(word: str, places: list[int]) -> list[str]:
    """All keys under which a word may be met: tails and heads with a rare bigram, and pairs of ends at two of them."""
    return [*(f">{word[x:]}" for x in range(1, places[-1] + 1)), *(f"<{word[:x]}" for x in range(places[0] + 2, len(word))),
            *(f"{word[:x + 2]}|{word[y:]}" for k, x in enumerate(places) for y in places[k + 1:] if y >= x + 2)]


def _keys(counts: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to rows (word, n) the rank of the commonest rare bigram, the pivot keys and the index keys."""
    total = sum(counts.values())
    rarity = {gram: -math.log(count / total) / 2 for gram, count in counts.items()}
    order = {gram: rank for rank, (_, gram) in enumerate(sorted((count, gram) for gram, count in counts.items()))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lasts, pivots, index = [], [], []
            for word in batch.column("word").to_pylist():
                places, last = rare_grams(word, counts)
                lasts.append(order[last[1]])
                pivots.append(pivot_keys(word, *choose_pivots(word, places, rarity)))
                index.append(index_keys(word, places))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(lasts, pa.int32()), pa.array(pivots, pa.list_(pa.string())),
                 pa.array(index, pa.list_(pa.string()))], ["word", "n", "last", "pivots", "index"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of ``words`` (word, n) that one inserted, deleted or replaced letter parts.

    Words must be distinct and have at least SHORTEST letters; a shorter one has no near words.
    """
    words = words.where(F.length("word") >= SHORTEST)
    keyed = words.mapInArrow(_keys(bigram_counts(words)),
                             "word string, n long, last int, pivots array<string>, index array<string>")
    keyed = materialize(keyed, "word-keys")
    pivots = keyed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("last").alias("a_last"),
                          F.explode(F.transform("pivots", lambda k: F.xxhash64(k))).alias("key"))
    index = keyed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("last").alias("b_last"),
                         F.explode(F.transform("index", lambda k: F.xxhash64(k))).alias("key"))
    # the word whose rare bigrams end earlier in the common order brings the pivots
    met = pivots.join(index, "key").where("a_last <= b_last AND abs(length(a) - length(b)) <= 1 AND a != b")
    pairs = met.where(F.levenshtein("a", "b", 1) == 1).select(
        F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"),
                                   F.col("b_n").alias("near_n")),
                          F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"),
                                   F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    return pairs.distinct()


def follow_forms(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the end of each chain, which has at most ``longest`` steps.

    Every turn doubles the steps taken, so few joins reach the end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(longest - 1, 0).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                            "roots")
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    form is the near word of largest n (the smallest in code-point order on ties) if it
    is at least FORM_RATIO times as frequent as the word, else null. root follows forms
    to the last one; a word without a form is its own root. An empty table gives none.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("top"))
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("top.minus") >= FORM_RATIO * F.col("n"), F.struct(
            F.col("top.near").alias("form"), (-F.col("top.minus")).alias("form_n"))).alias("f"))
    judged = materialize(judged, "forms")
    most = judged.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(judged.where("f IS NOT NULL").select("word", "f.form"), int(math.log10(most)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "f.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("f.form_n").alias("form_n"))
