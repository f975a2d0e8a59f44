"""Numbering the rows of a table in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.session import write_table


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on over all rows, each number given once.

    Rows are stored with their task and their place in it.  A count per task then tells where
    the task's numbers start, so no row passes through a common place.  The numbers depend on
    how the rows were partitioned; they last as long as the stored table.
    """
    place = F.monotonically_increasing_id()
    stored = write_table(df.withColumn("_place", place), "numbered").withColumn("_task", F.shiftright("_place", 33))
    sizes = stored.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per task, so its size is bounded by the number of tasks.
    return stored.join(F.broadcast(starts), "_task").select(*df.columns, (F.col("_start") + within).alias(name))
