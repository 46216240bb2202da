"""Tables that a stream grows by one folder per micro-batch, safe to stop and restart."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tocoflow.sources.workspace import read_json_if_written

_MANIFEST = "batch_id long, folder string, written_at timestamp"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table under ``base`` whose rows arrive by micro-batch.

    Spark repeats a batch that was cut off before its progress was saved. Every attempt
    writes a folder of its own, and readers take the newest attempt of each batch, so
    no row is lost or doubled and nothing has to be deleted.
    """

    base: str
    schema: T.StructType

    def _folders(self, spark: SparkSession) -> dict[int, str]:
        """Folder of every batch, in batch order; one entry per batch, whatever its rows."""
        written = read_json_if_written(spark, f"{self.base}/_manifest", _MANIFEST)
        rows = written.orderBy("batch_id", "written_at").collect() if written is not None else []
        return {r["batch_id"]: r["folder"] for r in rows}

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        found = spark.read.schema(self.schema).option("basePath", self.base).parquet(*[f"{self.base}/{f}" for f in folders])
        return found.select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        """Adds the rows of one batch; a repeated batch takes the place of its earlier attempt."""
        folder = f"attempt={batch_id}-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.partitionBy(*partition_by).parquet(f"{self.base}/{folder}")
        entry = rows.sparkSession.range(1).selectExpr(
            f"{batch_id}L AS batch_id", f"'{folder}' AS folder", "current_timestamp() AS written_at")
        entry.write.mode("append").json(f"{self.base}/_manifest")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, list(self._folders(spark).values()))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of all earlier batches."""
        return self._load(spark, [f for b, f in self._folders(spark).items() if b < batch_id])

    def newest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the last batch, or of the last one earlier than ``before``."""
        return self._load(spark, [f for b, f in self._folders(spark).items() if before is None or b < before][-1:])


def drain(source: DataFrame, handle: Callable[[DataFrame, int], None], progress: str) -> None:
    """Feeds all that waits in a streaming source to ``handle`` batch by batch, then stops.

    Progress is kept under ``progress``; the next call goes on from there.
    """
    source.writeStream.foreachBatch(handle).option("checkpointLocation", progress).trigger(availableNow=True) \
        .start().awaitTermination()
