"""Handing tables over as CSV text and reading them back unchanged.

Every file carries a header, so any CSV tool can open it. Columns go by position, so
header names may differ only in case, which Spark's own writer refuses.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoflow.functions.columns import nans_to_nulls

_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

#: Column that holds the text of a record that doesn't fit the schema, else null.
BAD_RECORD = "_bad_record"


def _field(value: Column, kind: T.DataType) -> Column:
    """One value as CSV: texts always in quotes, null as nothing at all."""
    if isinstance(kind, T.StringType):
        written = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(kind, T.TimestampType):
        written = F.when(value.isNotNull(), F.to_csv(F.struct(value.alias("t")), _TIMES))
    else:
        written = value.cast("string")
    return F.coalesce(written, F.lit(""))


def write_csv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Writes df as CSV files that each start with ``header``, by default the column names; NaN becomes null.

    Texts may hold anything, line breaks included. Numbers keep every digit, and timestamps
    their microseconds in UTC.
    """
    header = header or df.columns
    if len(header) != len(df.columns):
        raise ValueError(f"{len(header)} header names for {len(df.columns)} columns")
    first = ",".join('"' + name.replace('"', '""') + '"' for name in header)

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([first])], ["value"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["value"])

    clean = nans_to_nulls(df)
    record = F.concat_ws(",", *[_field(F.col(f"`{f.name}`"), f.dataType) for f in clean.schema.fields])
    clean.select(record.alias("value")).mapInArrow(with_header, "value string").write.text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of CSV files under ``schema``, column by column, and BAD_RECORD.

    The header line of each file is skipped, whatever its names. A record with too many or
    too few fields, or with one of the wrong type, keeps its text in BAD_RECORD and stops nothing.
    """
    whole = T.StructType([*schema.fields, T.StructField(BAD_RECORD, T.StringType())])
    # an empty text and null differ only if null has a name that no text can have
    return (spark.read.schema(whole).options(
        header=True, multiLine=True, escape='"', lineSep="\n", nullValue=uuid.uuid4().hex, emptyValue="", positiveInf="Infinity",
        negativeInf="-Infinity", mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_RECORD, **_TIMES).csv(path))
