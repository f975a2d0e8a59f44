"""A price index from things that were priced repeatedly, so a changed mix does not move it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_levels(n: int, pairs: Sequence[tuple[int, int, int, float]]) -> list[float | None]:
    """Levels of periods 0 to ``n`` - 1 that fit all price changes best by least squares.

    ``pairs`` holds (earlier, later, count, sum of log price ratios).  Period 0 has level 0;
    periods that no chain of pairs connects with it have none.
    """
    weight, change = np.zeros((n, n)), np.zeros(n)
    for earlier, later, count, ratios in pairs:
        weight[earlier, later] += count
        weight[later, earlier] += count
        change[later] += ratios
        change[earlier] -= ratios
    reached, new = set(), {0}
    while new:
        reached |= new
        new = {int(j) for i in new for j in np.flatnonzero(weight[i])} - reached
    own = sorted(reached - {0})
    equations = np.diag(weight.sum(axis=1)) - weight
    levels = dict(zip(own, np.linalg.solve(equations[np.ix_(own, own)], change[own]).tolist())) | {0: 0.0}
    return [levels.get(i) for i in range(n)]


def repeat_price_index(prices: DataFrame) -> DataFrame:
    """(month, n_cars, n_pairs, price_index) from ``prices``, one row per car_id and month with a positive price.

    Every two successive months in which a car has a price form a pair.  The earliest month is
    100.  Only sums per pair of months leave the cluster to be solved for.
    """
    spark = prices.sparkSession
    before = F.lag(F.struct("month", "price")).over(Window.partitionBy("car_id").orderBy("month"))
    steps = prices.withColumn("before", before)
    ratio = F.log(F.col("price") / F.col("before")["price"])
    sums = steps.groupBy("month", F.col("before")["month"].alias("earlier")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(ratio).alias("ratios")).collect()
    months = sorted({r.month for r in sums})
    place = {month: i for i, month in enumerate(months)}
    levels = price_levels(len(months), [(place[r.earlier], place[r.month], r.n, r.ratios) for r in sums if r.earlier]) if months else []
    rows = [(month, sum(r.n for r in sums if r.month == month), sum(r.n for r in sums if r.month == month and r.earlier),
             None if level is None else float(100 * np.exp(level))) for month, level in zip(months, levels)]
    return spark.createDataFrame(rows, "month date, n_cars long, n_pairs long, price_index double")
