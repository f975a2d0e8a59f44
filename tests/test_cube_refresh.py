"""The cube kept up to date against the cube over all lines, and medians against their bound."""

import pytest
from pyspark.sql import functions as F

from listingflow.plans.feed import feed_to_listing_table
from listingflow.plans.market import dashboard_cube
from listingflow.sources.tables import feed_at
from listingflow.streaming.cube import cube_cells, cube_of_cells, merge_cells


def within(median, prices):
    return (sum(p <= median for p in prices) >= 0.49 * len(prices)) and (sum(p >= median for p in prices) >= 0.49 * len(prices))


def test_medians_of_many_merged_batches_keep_their_bound(spark):
    listings = spark.range(200_000).select(
        F.lit("Kia").alias("make"), F.lit("Giza").alias("city"), (F.pmod(F.xxhash64("id"), F.lit(40_000))).alias("price"),
        (F.col("id") % 40).alias("batch")).cache()
    cells = merge_cells([cube_cells(listings.filter(F.col("batch") == i)) for i in range(40)])
    median = cube_of_cells(cells).filter("gid = 7").first().median_price
    assert within(median, [r.price for r in listings.select("price").collect()])
