"""Running aggregates along an ordered id inside very large groups.

A window partitioned by a feed file or a crawl run would put the whole group
into one task.  These helpers split each group into id buckets of bounded size:
the running value inside a bucket is a window over at most ``width`` rows, and
the carry from earlier buckets is a window over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def running_count(df: DataFrame, group: Sequence[str], order: str, flag: Column,
                  name: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true in the group with order <= own.

    ``order`` values must be unique within a group.
    """
    group = list(group)
    d = df.withColumn("_b", _bucket(order, width)).withColumn("_f", flag.cast("int"))
    per_bucket = d.groupBy(*group, "_b").agg(F.sum("_f").alias("_n"))
    carry = per_bucket.withColumn("_carry", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    local = F.sum("_f").over(Window.partitionBy(*group, "_b").orderBy(order)
                             .rowsBetween(Window.unboundedPreceding, 0))
    out = d.join(carry, [*group, "_b"]).withColumn(name, (F.col("_carry") + local).cast("int"))
    return out.drop("_b", "_f", "_carry")


def running_max_before(df: DataFrame, group: Sequence[str], order: str, value: str,
                       name: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows of the group with a smaller ``order``.

    ``order`` values must be unique within a group.  NULL when there is none.
    """
    group = list(group)
    d = df.withColumn("_b", _bucket(order, width))
    per_bucket = d.groupBy(*group, "_b").agg(F.max(value).alias("_m"))
    carry = per_bucket.withColumn("_carry", F.max("_m").over(
        Window.partitionBy(*group).orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1))).drop("_m")
    local = F.max(value).over(Window.partitionBy(*group, "_b").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    out = d.join(carry, [*group, "_b"]).withColumn(name, F.greatest(F.col("_carry"), local))
    return out.drop("_b", "_carry")
