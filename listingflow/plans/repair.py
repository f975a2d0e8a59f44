"""Correction of feed records from the pages they were read from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.markup import select_items
from listingflow.functions.text import null_if_empty, py_strip
from listingflow.operators.extract import attribute_columns
from listingflow.operators.links import ok_pages
from listingflow.operators.records import dedupe_listings
from listingflow.plans.feed import RECORD, valid_lines
from listingflow.schema import ATTRIBUTE_FIELDS, ATTRIBUTE_ITEM, FIELDS, ITEM_LABEL, ITEM_VALUE
from listingflow.session import write_table
from listingflow.sources.tables import pages_at


def item_attributes(pages: DataFrame) -> DataFrame:
    """(page_id, url, ten attribute fields), each value read from the same item as its label.

    An empty value leaves its own field NULL and moves no other.  Of repeated labels the last
    one with a value counts.
    """
    pairs = F.transform(select_items(F.col("html"), ATTRIBUTE_ITEM, {"label": ITEM_LABEL, "value": ITEM_VALUE}),
                        lambda p: F.struct(py_strip(p["label"]).alias("label"), null_if_empty(py_strip(p["value"])).alias("value")))
    filled = pages.select("page_id", "url", pairs.alias("_pairs")).withColumn(
        "_pairs", F.filter("_pairs", lambda p: p["label"].isNotNull() & p["value"].isNotNull()))
    return filled.withColumns(attribute_columns(F.col("_pairs"))).drop("_pairs").dropDuplicates(["page_id"])


def repair_records(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Feed records, one per Link, with their attributes read anew from the first stored page of the Link.

    Adds ``has_page`` and ``n_changed``, the number of attributes that differ from the line's.
    A Link without a page keeps the line's attributes.  Only pages of these Links are parsed.
    """
    usable = ok_pages(pages).filter(~F.col("kind").eqNullSafe("index"))
    first = usable.groupBy(F.col("url").alias("Link")).agg(F.min("page_id").alias("page_id"))
    wanted = first.join(lines.select("Link"), "Link", "left_semi").select("page_id")
    read = item_attributes(usable.join(wanted, "page_id", "left_semi"))
    read = read.select(F.col("url").alias("Link"), F.lit(True).alias("_read"), *[F.col(f).alias(f"_{f}") for f in ATTRIBUTE_FIELDS])
    both = lines.withColumns({f: null_if_empty(f) for f in FIELDS}).join(read, "Link", "left")
    has_page = F.col("_read").isNotNull()
    changed = [(has_page & ~F.col(f).eqNullSafe(F.col(f"_{f}"))).cast("int") for f in ATTRIBUTE_FIELDS]
    fields = [F.when(has_page, F.col(f"_{f}")).otherwise(F.col(f)).alias(f) if f in ATTRIBUTE_FIELDS else F.col(f) for f in FIELDS]
    return both.select("line_id", has_page.alias("has_page"), sum(changed[1:], changed[0]).alias("n_changed"), *fields)


def repair_feed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the first feed line of every Link from its stored page, and write the result as a table."""
    lines = dedupe_listings(valid_lines(spark, data_dir).select(*RECORD))
    return write_table(repair_records(lines, pages_at(spark, data_dir)), "repaired_listings")
