"""Small helpers that the corpus operators share."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocoflow.sources.workspace import checkpoint_dir

#: What separates words: ASCII white space only.
SPACES = r"[\x20\x09-\x0D]+"

#: Rows that a broadcast side may have at most; beyond it the join shuffles.
BROADCAST_ROWS = 50_000

#: Words of 64 bits in a filter of ids: 1 MB.
FILTER_WORDS = 1 << 17

#: Data files as Spark names them: the number of the task, and of the file among those of the task.
WRITTEN_FILE = re.compile(r"part-(\d{5,6})-[^/]*[.-]c(\d{3})[^/]*$")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes df under the shared checkpoint folder and reads it back, which cuts its lineage.

    The copy survives lost executors, and joins see its true size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of df has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """df with a number of its own for every row, and the name of that new column.

    Joins on it are right even where ids are null or rows are repeated. For a table in
    files that Spark wrote, it is the file's number and the row's place in the file,
    which every read agrees on. Any other table is written once with the numbers.
    """
    key = free_name(df, "_key")
    files = [WRITTEN_FILE.search(path) for path in df.inputFiles()]
    if files and all(files) and len({f.groups() for f in files}) == len(files):
        place = F.regexp_extract("_metadata.file_name", WRITTEN_FILE.pattern, 1).cast("long") * 1024 + F.regexp_extract(
            "_metadata.file_name", WRITTEN_FILE.pattern, 2).cast("long")
        try:
            return df.withColumn(key, place * (1 << 32) + F.col("_metadata.row_index")), key
        except AnalysisException as error:  # a table derived from files has no places of its own
            if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
    return materialize(df.withColumn(key, F.monotonically_increasing_id()), name), key


def mark_likely(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Adds ``_likely`` to df: true where ``key`` is in the first column of ``ids``, and for few others.

    The ids are hashed to the bits of FILTER_WORDS words, so what is broadcast has a fixed
    size however many ids there are. A join can then leave out the rows that aren't likely.
    """
    def word(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(FILTER_WORDS))

    def bit(c: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(c, F.lit(1)), F.lit(64)).cast("int"))

    own = ids.columns[0]
    words = ids.groupBy(word(own).alias("_word")).agg(F.bit_or(bit(own)).alias("_bits"))
    return (df.join(F.broadcast(words), word(key) == F.col("_word"), "left")
            .withColumn("_likely", F.coalesce(F.col("_bits").bitwiseAND(bit(key)) != 0, F.lit(False))).drop("_word", "_bits"))


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks df for broadcast if it has at most ``rows`` rows; else joins shuffle it.

    df should be cheap to read, since its rows are counted up to that bound.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
