"""Session settings and the shared folder that jobs write tables and state to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Batches to the HTML repair are also bounded in bytes, so very large pages
    # cannot make one batch large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
    # Page scans: about 6,000 pages of 10 KB per task keeps one task's parse near
    # ten seconds and its Arrow batches small.
    "spark.sql.files.maxPartitionBytes": "64m",
}

# Frees the shuffle files of a finished write at once, not when the driver next collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables, checkpoints and streaming state.

    It is the folder named by ``spark.checkpoint.dir``; when that is unset, the
    session's table warehouse (``spark.sql.warehouse.dir``), which a cluster keeps
    on shared storage as well.  Never a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/listingflow/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back.

    Reading the written table cuts the lineage, so later steps recompute nothing
    and survive the loss of executors.  The shuffle files behind it are freed, so a
    job of many steps needs disk for one of them at a time.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.format(fmt).mode("errorifexists").save(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    # With a known schema no job has to read it from the files.
    return spark.read.schema(df.schema).format(fmt).load(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a table in the shared folder.

    Unlike an RDD checkpoint of an unpersisted Dataset, the plan is computed once,
    and the result survives the loss of any executor.
    """
    return write_table(df, "checkpoint")
