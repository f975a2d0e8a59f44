"""A dashboard cube that takes in new feed lines without reading older ones again.

Each combination of slicers keeps counts, sums and a sketch of its prices that can be merged
(KLL), so new listings are added cell by cell.  The exact columns stay exact; a median lies
within a fixed rank error, however many batches were added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listingflow.operators.market import band
from listingflow.operators.records import current_listings
from listingflow.streaming.jobs import epoch_path, run_available

DIMENSIONS = ("make", "city", "price_band")
WIDTH = 50000
# Size of the price sketches: the rank error is below 0.2 % with 99 % confidence.
SKETCH_SIZE = 2000


def cube_cells(listings: DataFrame) -> DataFrame:
    """One mergeable cell per combination of brand, city and price band."""
    price = F.col("price")
    return listings.withColumn("price_band", band("price", WIDTH)).groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n_listings"), F.count(price).alias("n_priced"), F.min(price).alias("min_price"),
        F.max(price).alias("max_price"), F.sum(price.cast("decimal(38,0)")).alias("total"),
        F.kll_sketch_agg_bigint(price, F.lit(SKETCH_SIZE)).alias("prices"))


def _merged() -> list:
    return [F.sum("n_listings").alias("n_listings"), F.sum("n_priced").alias("n_priced"), F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"), F.sum("total").cast("decimal(38,0)").alias("total"),
            F.kll_merge_agg_bigint("prices", F.lit(SKETCH_SIZE)).alias("prices")]


def merge_cells(cells: Sequence[DataFrame]) -> DataFrame:
    """The cells of several sets of different listings as those of all."""
    every = cells[0]
    for more in cells[1:]:
        every = every.unionByName(more)
    return every.groupBy(*DIMENSIONS).agg(*_merged())


def cube_of_cells(cells: DataFrame) -> DataFrame:
    """Totals for every subset of the slicers, as in ``dashboard_cube``, from merged cells alone."""
    sums = cells.cube(*DIMENSIONS).agg(F.grouping_id().cast("int").alias("gid"), *_merged())
    priced = F.col("n_priced") > 0
    return sums.select(
        *DIMENSIONS, "gid", "n_listings", "n_priced", "min_price",
        F.when(priced, F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)).cast("double")).alias("median_price"),
        "max_price", F.when(priced, F.col("total").cast("double") / F.col("n_priced")).alias("avg_price"))


def refresh_cube_stream(lines: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Add the listings of arriving feed lines to the cube cells kept in the folder ``store``.

    A Link counts once, with its first valid line.  ``store`` keeps the Links already counted
    and, after every micro-batch, a new version of the cells; a batch builds on the version
    before it, so one that is repeated, or whose lines came before, changes nothing.
    """
    def add(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = current_listings(batch, ["make", "city", "price"])
        if epoch:
            counted = spark.read.parquet(f"{store}/links").filter(F.col("epoch") < epoch)
            # The few Links of the batch look for themselves among all older ones.
            known = counted.join(new.select("link"), "link", "left_semi").select("link")
            new = new.join(known, "link", "left_anti")
        new.write.mode("overwrite").parquet(epoch_path(f"{store}/links", epoch))
        cells = [cube_cells(spark.read.parquet(epoch_path(f"{store}/links", epoch)))]
        if epoch:
            cells.append(spark.read.parquet(epoch_path(f"{store}/cells", epoch - 1)))
        merge_cells(cells).write.mode("overwrite").parquet(epoch_path(f"{store}/cells", epoch))

    return run_available(lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))


def read_cube(spark: SparkSession, store: str) -> DataFrame:
    """The cube over all listings added so far."""
    cells = spark.read.parquet(f"{store}/cells")
    last = cells.agg(F.max("epoch").alias("epoch")).first()["epoch"]
    return cube_of_cells(cells.filter(F.col("epoch") == last))
