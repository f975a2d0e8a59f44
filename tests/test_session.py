"""Tables that jobs write between their steps."""

import os

from pyspark.sql import functions as F

from listingflow.session import write_table


def shuffle_bytes(spark) -> int:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return sum(os.path.getsize(os.path.join(path, name)) for top in folders for path, _, names in os.walk(top)
               for name in names if name.startswith("shuffle"))


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_bytes(spark)
    rows = spark.range(200_000).withColumn("key", F.xxhash64("id")).repartition(4, "key")
    assert write_table(rows, "rows").count() == 200_000
    assert shuffle_bytes(spark) < before + 500_000


def test_reading_a_written_table_back_starts_no_job(spark):
    spark.sparkContext.setJobGroup("write_table", "one write")
    try:
        table = write_table(spark.range(3), "numbers")
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("write_table")) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.id for r in table.collect()) == [0, 1, 2]
