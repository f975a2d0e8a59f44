"""The text tables that the corpus jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingflow.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
