"""Finding and masking secrets in texts: known patterns, and tokens that look random.

Everything is a built-in SQL function, so the texts never leave the JVM.
Positions count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocoflow.llm.shared import mark_likely, materialize, with_row_key

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

#: Tokens that the randomness tests judge: long runs of encoding characters with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"

#: Alphabets that a token may be written in: name, pattern, size. The first that fits counts.
ENCODINGS = [("hex", "^(?:[0-9a-f]+|[0-9A-F]+)$", 16), ("base32", "^[A-Z2-7]+=*$", 32), ("base36", "^(?:[0-9a-z]+|[0-9A-Z]+)$", 36),
             ("base64", "^[A-Za-z0-9+/_-]+=*$", 64)]

#: How much likelier the characters of ordinary words and numbers repeat than those of a random token.
WORD_REPEAT = 0.066

#: Share of false finds among the tokens reported as random, at most.
FALSE_SHARE = 0.01

KINDS = ["assign", "access", "hex", "random"]


def _spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Matches of a pattern from left to right as (start, kind, end, value).

    The text between the matches gives their places, as SQL returns no offsets.
    ``least`` drops matches whose ``group`` is shorter.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("all"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(F.coalesce(piece["all"], F.lit("")))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= max(least, 1), F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(start["spans"])


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z, to about four digits."""
    one = 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))
    return F.greatest(F.least(one, F.lit(1.0)), F.lit(1e-300))


def randomness(tokens: DataFrame, token: str = "value") -> DataFrame:
    """Adds encoding and p to a table of tokens: p is small if the token looks random, not like words.

    Three tests, each set against what words of the same length would give: the
    chi-squared distance of the characters from uniform over the inferred alphabet;
    the number of runs of letters and of digits; and the correlation of neighbouring
    codes. A short token gives the tests little to work on and so a larger p.
    """
    encoding, size = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, pattern, count in reversed(ENCODINGS):
        fits = F.col(token).rlike(pattern)
        encoding = F.when(fits, F.lit(name)).otherwise(encoding)
        size = F.when(fits, F.lit(float(count))).otherwise(size)
    characters = F.filter(F.split(F.regexp_replace(token, "=+$", ""), ""), lambda c: c != "")
    tested = (tokens.withColumn("encoding", encoding).withColumn("_k", size).withColumn("_c", characters)
              .withColumn("_n", F.size("_c").cast("double"))
              .withColumn("_code", F.transform("_c", lambda c: F.ascii(c).cast("double")))
              .withColumn("_digit", F.transform("_c", lambda c: c.between("0", "9").cast("int"))))
    n, k = F.col("_n"), F.col("_k")
    same = F.aggregate(F.array_distinct("_c"), F.lit(0.0), lambda total, c: total + F.pow(
        F.size(F.filter("_c", lambda x: x == c)).cast("double"), 2))
    # pairs of equal characters: the chi-squared statistic in other units
    pairs, possible = (same - n) / 2, n * (n - 1) / 2
    expected = possible * F.greatest(F.lit(WORD_REPEAT), 1.6 / k)
    uniform = (pairs - expected) / F.sqrt(expected)
    digits = F.aggregate("_digit", F.lit(0), lambda total, d: total + d).cast("double")
    changes = F.aggregate(F.zip_with("_digit", F.slice("_digit", F.lit(2), F.size("_digit")), lambda a, b: F.when(
        a != b, 1.0).otherwise(0.0)), F.lit(0.0), lambda total, x: total + x)
    mixed = 2 * digits * (n - digits) / n
    # words keep letters and digits apart: about three changes, however long the token
    runs = (3 - changes) / F.sqrt(F.greatest(mixed / 2, F.lit(1.0)))
    mean = F.aggregate("_code", F.lit(0.0), lambda total, x: total + x) / n
    spread = F.aggregate("_code", F.lit(0.0), lambda total, x: total + x * x) - n * mean * mean
    products = F.aggregate(F.zip_with("_code", F.slice("_code", F.lit(2), F.size("_code")), lambda a, b: F.coalesce(
        (a - F.col("_mean")) * (b - F.col("_mean")), F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)
    serial = (products / F.greatest(F.col("_spread"), F.lit(1.0)) - 0.5) * F.sqrt(n)
    return (tested.withColumn("_mean", mean).withColumn("_spread", spread)
            .withColumn("p", _upper_tail(-(uniform + runs + serial) / math.sqrt(3)))
            .drop("_k", "_c", "_n", "_code", "_digit", "_mean", "_spread"))


def false_discovery_limit(tested: DataFrame, share: float = FALSE_SHARE) -> float:
    """The largest p at which at most ``share`` of the tokens at or below it are expected to be false finds.

    Longer tokens get a larger part of the allowance, since the tests decide them
    better: p is divided by length / 20, at most 4. Only counts per hundredth of a
    power of ten reach the driver, at most 2,001 rows.
    """
    steps = F.least(F.greatest(F.ceil(F.log10(weighted_p()) * 100), F.lit(-2000)), F.lit(0))
    bins = sorted(tested.groupBy(steps.cast("int").alias("step")).count().collect())
    total, seen, limit = sum(b["count"] for b in bins), 0, 0.0
    for step, count in bins:
        seen += count
        if 10 ** (step / 100) * total <= share * seen:
            limit = 10 ** (step / 100)
    return limit


def weighted_p() -> Column:
    """p over the weight that the token's length gives it."""
    return F.col("p") / F.least(F.length("value") / 20, F.lit(4.0))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text); spans are (start, kind, end), by start, then kind.

    kind 0 is a value assigned to a name such as password, 1 an access key, 2 a long
    hex number; 3 is a token that the randomness tests find and none of the others
    covers. The share of false finds of kind 3 is controlled over all documents
    together. A null or empty text has no spans. doc_id must be unique.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = F.concat(_spans(text, ASSIGNMENT, 0, group=2, least=MIN_ASSIGNED), _spans(text, ACCESS_KEY, 1),
                        _spans(text, HEX, 2))
    scanned = materialize(docs.select("doc_id", patterns.alias("known"), _spans(text, CANDIDATE, 3).alias("maybe")),
                          "secrets")
    tokens = (scanned.where(F.size("maybe") > 0).select("doc_id", "known", F.explode("maybe").alias("m"))
              .where(~F.exists("known", lambda s: (s["start"] < F.col("m.end")) & (s["end"] > F.col("m.start"))))
              .select("doc_id", "m.*"))
    tested = materialize(randomness(tokens), "random-tokens")
    found = (tested.where(weighted_p() <= false_discovery_limit(tested))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("random")))
    known = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return scanned.join(found, "doc_id", "left").select(
        "doc_id", F.array_sort(F.concat(known, F.coalesce("random", none))).alias("spans"))


def span_digests(found: DataFrame) -> DataFrame:
    """Per document: counts of the pattern kinds, a digest of their spans, and all spans as text."""
    def written(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; n_chars, if present, follows the new text.

    Overlapping spans are masked once. All rows stay, with their own columns, also
    those whose doc_id is null or repeated.
    """
    keyed, key = with_row_key(docs, "documents")
    found = materialize(find_secrets(keyed.select(F.col(key).alias("doc_id"), "text")).where(F.size("spans") > 0)
                        .select(F.col("doc_id").alias("_row_key"), F.col("spans").alias("_spans")), "found-secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"], F.concat(F.substring(
            F.col("_text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], gap).alias("text"))

    masked = F.aggregate("_spans", start, step, lambda s: F.concat(s["text"], F.substring(
        F.col("_text"), s["at"] + 1, F.length("_text"))))
    own = keyed.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(key).alias("_row_key"),
                       F.col("text").alias("_text"))
    # only texts that may hold secrets are moved
    marked = mark_likely(own, "_row_key", found.select("_row_key"))
    joined = marked.where("_likely").join(found, "_row_key", "left").withColumn(
        "_masked", F.when(F.col("_spans").isNull(), F.col("_text")).otherwise(masked))
    columns = [F.col("_masked").alias("text") if c == "text" else
               F.length("_masked").cast("long").alias(c) if c == "n_chars" else F.col(f"_row.`{c}`") for c in docs.columns]
    return marked.where("NOT _likely").select("_row.*").unionByName(joined.select(*columns))
