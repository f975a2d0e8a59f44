"""How long things last, when some of them are still there (the product-limit estimate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.market import null_safe_join

# Estimates that differ by less than this count as equal.
TOLERANCE = 1e-9


def _running_sum(steps: DataFrame, group: str, value: Column, name: str, newest_first: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's durations up to each row's own.

    One window runs over a stretch of durations at a time and one over a row per stretch, so a
    group with very many different durations is never one task's.
    """
    def order(c: str) -> Column:
        return F.desc(c) if newest_first else F.asc(c)

    own = Window.partitionBy(group, "_stretch").orderBy(order("duration"))
    before = Window.partitionBy(group).orderBy(order("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    summed = steps.withColumn("_value", value)
    stretches = summed.groupBy(group, "_stretch").agg(F.sum("_value").alias("_sum")).select(
        group, "_stretch", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return (null_safe_join(summed.withColumn("_own", F.sum("_value").over(own)), stretches, [group, "_stretch"])
            .withColumn(name, F.col("_own") + F.col("_before")).drop("_value", "_own", "_before"))


def time_to_leave(lives: DataFrame, group: str, shares: dict[str, float], stretch: float = 1.0) -> DataFrame:
    """Per ``group``, the durations after which given shares of its members are gone.

    ``lives`` holds the group, a ``duration`` and ``gone``; a member that is not gone has lasted
    for its duration at least, and counts as present up to then.  ``shares`` names a column for
    each share; it is NULL where the members still present leave that open.  ``n`` and ``n_gone``
    count the members and those gone.  NULL is a group of its own.  ``stretch`` is the span of
    durations that is summed up in one place.
    """
    steps = lives.groupBy(group, "duration").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("gone").alias("n_gone")).withColumn(
        "_stretch", F.floor(F.col("duration") / F.lit(stretch)))
    steps = _running_sum(steps, group, F.col("n"), "at_risk", newest_first=True)
    # Summed as logarithms; when all that were left go at once, nothing is left from there on.
    stay = F.log(1 - F.col("n_gone") / F.col("at_risk"))
    last = F.col("n_gone") == F.col("at_risk")
    steps = _running_sum(steps, group, F.when(last, F.lit(-1e9)).otherwise(stay), "left")
    return steps.groupBy(group).agg(
        F.sum("n").alias("n"), F.sum("n_gone").alias("n_gone"),
        *[F.min(F.when(F.exp("left") <= 1 - share + TOLERANCE, F.col("duration"))).alias(name)
          for name, share in shares.items()])
