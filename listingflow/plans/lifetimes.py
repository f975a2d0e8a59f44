"""Jobs over the time that listings spend on the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.text import parse_price, utc_date
from listingflow.operators.price_index import repeat_price_index
from listingflow.operators.survival import time_to_leave
from listingflow.plans.feed import current, delisted_listings, listing_lifetime, records_with_runs
from listingflow.plans.market import cars_of_links
from listingflow.session import write_table
from listingflow.sources.tables import runs_at

DAY_MICROS = 86_400_000_000


def listing_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """(link, make, came, last_seen, went): ``went`` is NULL while a listing is still on offer.

    A listing goes when the first finished run that misses it starts.
    """
    starts = runs_at(spark, data_dir).select(F.col("run_id").alias("next_finished_run"), F.col("started_at").alias("went"))
    gone = delisted_listings(spark, data_dir).join(starts, "next_finished_run").select("link", "went")
    seen = listing_lifetime(spark, data_dir).filter("first_seen is not null").select(
        "link", F.col("first_seen").alias("came"), "last_seen")
    return seen.join(current(spark, data_dir, ["make"]).select("link", "make"), "link").join(gone, "link", "left")


def time_on_market_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until a quarter and half of each brand's listings are gone.

    Listings still on offer count as present for as long as they were seen, so a brand whose
    cars sell slowly does not look fast because only the quick sales have ended.
    """
    days = (F.unix_micros(F.coalesce("went", "last_seen")) - F.unix_micros("came")) / F.lit(DAY_MICROS)
    lives = listing_lives(spark, data_dir).select("make", days.alias("duration"), F.col("went").isNotNull().alias("gone"))
    found = time_to_leave(lives, "make", {"days_quarter": 0.25, "days_half": 0.5})
    return found.select("make", F.col("n").alias("n_links"), "n_gone", "days_quarter", "days_half")


def _month(time: str | Column) -> Column:
    return F.trunc(utc_date(time), "month")


def market_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and month: listings that came, went and were on offer at its end, and their median price.

    A listing's price at the end of a month is that of its newest line written by then.
    """
    runs = runs_at(spark, data_dir)
    lines = records_with_runs(spark, data_dir).join(runs.select("run_id", "started_at"), "run_id")
    newest = lines.groupBy(F.col("Link").alias("link"), _month("started_at").alias("month")).agg(
        F.max(F.struct("line_id", parse_price("Price").alias("price"))).alias("line"))
    prices = newest.groupBy("link").agg(F.collect_list(F.struct("month", "line")).alias("prices"))
    last = runs.agg(_month(F.max("started_at")).alias("last_month"))
    lives = write_table(listing_lives(spark, data_dir).select(
        "link", "make", _month("came").alias("came"), _month("went").alias("went")), "lives")

    # One row of one date, so the size of what is broadcast is known.
    offered = lives.join(F.broadcast(last)).withColumn(
        "until", F.coalesce(F.add_months("went", -1), "last_month")).filter("came <= until")
    offered = offered.join(prices, "link").select(
        "make", "prices", F.explode(F.sequence("came", "until", F.expr("interval 1 month"))).alias("month"))
    by_then = F.filter("prices", lambda p: p["month"] <= F.col("month"))
    price = F.array_max(F.transform(by_then, lambda p: p["line"]))["price"]
    none = F.lit(0).cast("long")
    events = [
        lives.select(F.col("came").alias("month"), "make", F.lit(1).alias("new"), none.alias("gone"), none.alias("listed"),
                     F.lit(None).cast("long").alias("price")),
        lives.filter("went is not null").select(
            F.col("went").alias("month"), "make", none, F.lit(1), none, F.lit(None).cast("long")),
        offered.select("month", "make", none, none, F.lit(1), price)]
    return events[0].union(events[1]).union(events[2]).groupBy("month", "make").agg(
        F.sum("new").alias("n_new"), F.sum("gone").alias("n_gone"), F.sum("listed").alias("n_listed"),
        F.median("price").alias("median_price"))


def repeat_advert_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index from cars that are advertised in several months.

    A car's price in a month is that of its newest line written then, under whichever Link.
    """
    _, cars = cars_of_links(spark, data_dir)
    runs = runs_at(spark, data_dir).select("run_id", _month("started_at").alias("month"))
    lines = records_with_runs(spark, data_dir).join(runs, "run_id").select(
        F.col("Link").alias("link"), "month", "line_id", parse_price("Price").alias("price")).filter("price > 0")
    newest = lines.join(cars, "link").groupBy("car_id", "month").agg(F.max_by("price", "line_id").alias("price"))
    return repeat_price_index(newest)
