"""Where jobs write their tables, models and stream progress.

Outputs live in the shared folder the cluster names in ``spark.checkpoint.dir``
(or in ``spark.tocoflow.workspace`` when set), never in a temporary folder of
one machine.

Replacing a table never deletes the earlier copy: each write goes to a new
version folder and an append-only manifest names the current one.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.tocoflow.workspace"


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share: spark.checkpoint.dir, else one in the warehouse, which is shared too."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return (spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's own checkpoint folder, set under the shared one where the session has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        # not the session's checkpoint folder: later sessions must find the saved models
        base = shared_dir(spark) + "/tocoflow"
    return "/".join([base.rstrip("/"), *parts])


def dataset_tag(data_dir: str) -> str:
    """Short stable tag naming the input folder, so outputs of different inputs stay apart.

    A path with a scheme, such as s3a://, is taken as it is; a local one from the root.
    """
    path = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def write_versioned(df: DataFrame, base: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    **options) -> str:
    """Writes df to a fresh version folder under base and records it in the manifest.

    Readers take the newest manifest entry, so a rerun replaces the table for them
    while the write itself never removes anything.
    """
    spark = df.sparkSession
    version = f"v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    path = f"{base}/{version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    entry = spark.createDataFrame([(version, path, fmt, time.time())], "version string, path string, format string, written_at double")
    entry.coalesce(1).write.mode("append").json(f"{base}/_manifest")
    return path


def read_json_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The JSON files under path, or None if there is no such path; any other failure is raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest version written under base, or None."""
    written = read_json_if_written(spark, f"{base}/_manifest", "path string, written_at double")
    rows = written.orderBy(F.desc("written_at")).limit(1).collect() if written is not None else []
    return rows[0]["path"] if rows else None


def read_current(spark: SparkSession, base: str, fmt: str = "parquet", **options) -> DataFrame:
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"nothing written under {base}")
    return spark.read.format(fmt).options(**options).load(path)
