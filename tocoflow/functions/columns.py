"""Column -> Column helpers used across operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoflow import presets

def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL; Spark otherwise treats NaN as a large value."""
    return F.nanvl(c, null_double())


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Applies nan_to_null to every floating column, keeping column order."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def trim_ws(c: Column) -> Column:
    """Trims all surrounding whitespace (tabs and newlines too, unlike trim)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(c: Column, pattern: str = presets.PARSE_PATTERN) -> Column:
    """Text -> double: trims, accepts a signed decimal with optional exponent, else NULL.

    The regex guard rejects spellings such as '1d' that a plain cast would accept.
    """
    t = trim_ws(c)
    return F.when(t.rlike(pattern), nan_to_null(t.try_cast("double")))


def looks_numeric(c: Column, pattern: str = presets.NUMBER_PATTERN) -> Column:
    """True when the untrimmed text is a number; NULL stays NULL."""
    return c.rlike(pattern)


def capitalize_first(c: Column) -> Column:
    """Upper-cases the first character and lower-cases the rest, like str.capitalize."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def clip_keep_null(c: Column, lo: Column, hi: Column) -> Column:
    """Clips into [lo, hi]; a NULL value stays NULL (greatest/least would skip it)."""
    return F.when(c.isNull(), null_double()).otherwise(F.least(F.greatest(c, lo), hi))


def null_outside(c: Column, lo: float, hi: float) -> Column:
    """Keeps a value inside the inclusive range, else NULL."""
    return F.when(c.between(F.lit(lo), F.lit(hi)), c.cast("double"))


def is_labelled(label: str = presets.LABEL) -> Column:
    """A labelled row has one of the valid label codes."""
    return F.col(label).isin(*presets.LABEL_CODES)


def stable_hash_key(seed: int, id_col: str) -> Column:
    """Reproducible pseudo-random sort key from a seed and a row id.

    First 15 hex digits of md5(seed ':' id) as a bigint; independent of partitioning.
    """
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))), 1, 15), 16, 10).cast("bigint")


def utc_date(timestamp: str) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def unpivot_features(df: DataFrame, ids: list[str], features: list[str], name: str = "feature",
                     value: str = "value") -> DataFrame:
    """Wide -> long: one row per id and feature (values cast to double)."""
    wide = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features])
    return wide.unpivot(ids, features, name, value)
