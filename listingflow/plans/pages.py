"""Jobs over the page store (``car_pages``): extraction, quality and crawl statistics.

Pages are parsed where they are stored (no HTML crosses a shuffle); copies that
the store wrote twice are removed afterwards, on the small extracted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.text import parse_price, py_strip, utc_date
from listingflow.operators import extract as X
from listingflow.operators import market as M
from listingflow.operators import records as R
from listingflow.operators.links import detail_input, first_copies
from listingflow.operators.sequence import running_max_before
from listingflow.schema import ATTR_LABELS, FIELDS, LABEL_MAP, TITLE
from listingflow.session import new_path, write_table
from listingflow.sources.tables import pages_at, runs_at


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_input(pages_at(spark, data_dir))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response, unchanged, read with the declared page schema."""
    return pages_at(spark, data_dir)


def validate_pages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split stored responses into usable pages and a quarantine with a reason.

    Writes all responses with their HTML to the folder ``output``, by default a new one:
    usable pages under ``valid=true``, the quarantine under ``valid=false``.  Returns
    (page_id, valid, reason) per distinct page_id.
    """
    runs = runs_at(spark, data_dir).select("run_id", "allowed_domains")
    checked = pages_at(spark, data_dir).join(runs, "run_id", "left")
    path = output or new_path(spark, "checked_pages")
    (checked.withColumn("reason", R.page_reason(F.col("allowed_domains")))
     .withColumn("valid", F.col("reason").isNull()).drop("allowed_domains")
     .write.partitionBy("valid").parquet(path))
    return spark.read.parquet(path).select(
        "page_id", F.col("valid").cast("boolean").alias("valid"), "reason").dropDuplicates(["page_id"])


def select_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """First heading text (unstripped) and every attribute label of each stored page."""
    pages = pages_at(spark, data_dir).select("page_id", "url", "html")
    sel = X.select_html(pages, first={"title": TITLE}, every={"labels": ATTR_LABELS})
    return sel.select("page_id", "url", "title", "labels").dropDuplicates(["page_id"])


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each stored detail page."""
    return X.extract_title(_detail(spark, data_dir)).dropDuplicates(["page_id"])


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price string of each stored detail page."""
    return X.extract_price(_detail(spark, data_dir)).dropDuplicates(["page_id"])


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label/value pairs of each stored detail page, with the misaligned flag."""
    return X.extract_attributes(_detail(spark, data_dir)).dropDuplicates(["page_id"])


def pivot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten attribute fields of each stored detail page."""
    attrs = extract_attributes(spark, data_dir)
    return X.pivot_attributes(attrs).select("page_id", *[f for f in FIELDS if f in
                                                         set(LABEL_MAP.values())])


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one listing record per stored detail page."""
    return X.extract_listings(_detail(spark, data_dir)).dropDuplicates(["page_id"])


def page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct detail page: run, time, record fields and label statistics."""
    return X.extract_page_facts(_detail(spark, data_dir)).dropDuplicates(["page_id"])


def misaligned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail pages whose label and value lists differ in length."""
    facts = page_facts(spark, data_dir)
    return facts.filter("misaligned").select(
        "page_id", "url", F.col("n_labels").cast("int"), F.col("n_values").cast("int"))


def unknown_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the label map, with the pages and occurrences that carry them."""
    facts = page_facts(spark, data_dir).select("page_id", F.explode("labels").alias("raw"))
    labels = facts.select("page_id", py_strip("raw").alias("label")).filter(
        ~F.col("label").isin(*LABEL_MAP.keys()))
    return labels.groupBy("label").agg(
        F.count_distinct("page_id").alias("n_pages"),
        F.count(F.lit(1)).alias("n_occurrences"))


def _quality(facts: DataFrame):
    no_price = F.col("Price") == F.lit("")
    return {
        "n_pages": F.count(F.lit(1)),
        "n_no_title": F.count_if(F.col("Title") == F.lit("")),
        "n_no_price": F.count_if(no_price),
        "n_bad_price": F.count_if(~no_price & parse_price("Price").isNull()),
        "n_misaligned": F.count_if("misaligned"),
    }


def extraction_quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: detail pages without title, without or with a bad price, misaligned."""
    facts = page_facts(spark, data_dir)
    return facts.groupBy("run_id").agg(*[v.alias(k) for k, v in _quality(facts).items()])


def selector_miss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: detail pages and the shares without title or price."""
    facts = page_facts(spark, data_dir).withColumn("day", utc_date("fetched_at"))
    out = facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("Title") == F.lit("")).alias("_t"),
        F.count_if(F.col("Price") == F.lit("")).alias("_p"))
    return out.select("day", "n_pages",
                      (F.col("_t") / F.col("n_pages")).alias("title_miss"),
                      (F.col("_p") / F.col("n_pages")).alias("price_miss"))


def distinct_listings(pages: DataFrame) -> DataFrame:
    """Typed listings from detail pages: first arrival (lowest page_id) per URL.

    Only the first copy of each URL is parsed; repeated store writes of that copy
    are removed on the extracted rows.
    """
    recs = X.extract_listings(first_copies(detail_input(pages)))
    first = R.first_per_key(recs, "Link", "page_id")
    return R.type_listings(first, keep=("page_id",))


def detail_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed listings from all stored detail pages, written as a table."""
    return write_table(distinct_listings(pages_at(spark, data_dir)), "page_listings")


def market_minimum_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored detail pages -> distinct typed listings -> volume and price per make."""
    return M.summary_by_make(distinct_listings(pages_at(spark, data_dir)))


def rebuild_run_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, one record per URL from its first fetch within the run."""
    recs = X.extract_listings(_detail(spark, data_dir), keep=("run_id", "fetched_at", "page_id"))
    first = R.first_per_key(recs, ["run_id", "Link"], ["fetched_at", "page_id"])
    return first.select("run_id", *FIELDS)


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail URLs fetched twice or more, their versions and first and last price."""
    recs = X.extract_listings(_detail(spark, data_dir), keep=("page_id", "fetched_at")
                              ).dropDuplicates(["page_id"])
    order = F.struct("fetched_at", "page_id")
    out = recs.groupBy(F.col("Link").alias("url")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct(F.struct(*FIELDS)).alias("n_versions"),
        F.min_by("Price", order).alias("first_price"),
        F.max_by("Price", F.struct("fetched_at", (-F.col("page_id")).alias("p"))).alias(
            "last_price"))
    return out.filter(F.col("n_fetches") >= 2)


def _distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page_id without the body (its length is kept)."""
    pages = pages_at(spark, data_dir)
    return pages.select("page_id", "url", "kind", "status", "fetched_at", "run_id",
                        F.coalesce(F.char_length("html"), F.lit(0)).alias("n_chars")
                        ).dropDuplicates(["page_id"])


def pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, successes and HTML characters per UTC day and page kind."""
    rows = _distinct_responses(spark, data_dir).withColumn("day", utc_date("fetched_at"))
    return rows.groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
        F.sum("n_chars").cast("bigint").alias("html_chars"))


def fetch_status_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and URLs per run, page kind and HTTP status."""
    pages = pages_at(spark, data_dir).select("page_id", "url", "kind", "status", "run_id")
    counts = pages.groupBy("run_id", "kind", "status").agg(
        F.count_distinct("page_id").alias("n_responses"),
        F.count_distinct("url").alias("n_urls"))
    runs = runs_at(spark, data_dir).select("run_id", "start_url", "finish_reason")
    return counts.join(runs, "run_id").select(
        "run_id", "start_url", "finish_reason", "kind", "status", "n_responses", "n_urls")


def late_page_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses stored after a response of the same run that was fetched later."""
    rows = _distinct_responses(spark, data_dir).select("page_id", "run_id", "url", "fetched_at")
    ahead = running_max_before(rows, ["run_id"], "page_id", "fetched_at", "ahead")
    late = ahead.filter(F.col("fetched_at") < F.col("ahead"))
    return late.select("page_id", "run_id", "url",
                       (F.unix_micros("ahead") - F.unix_micros("fetched_at")).alias("lag_us"))


def _detail_urls(pages: DataFrame) -> DataFrame:
    return (pages.filter((F.col("kind") == "detail") & (F.col("status") == 200))
            .select("run_id", "url").distinct())


def restart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each resumed run: detail URLs shared with, new to and left by the stopped run."""
    runs = runs_at(spark, data_dir)
    pairs = runs.filter(F.col("resumed_from").isNotNull()).select("run_id", "resumed_from",
                                                                  "started_at")
    old = runs.select(F.col("run_id").alias("resumed_from"), F.col("stopped_at").alias("_stop"))
    urls = _detail_urls(pages_at(spark, data_dir))
    new_side = pairs.join(urls, "run_id").select("run_id", "url", F.lit(1).alias("_new"),
                                                  F.lit(0).alias("_old"))
    old_side = (pairs.join(urls.withColumnRenamed("run_id", "resumed_from"), "resumed_from")
                .select("run_id", "url", F.lit(0).alias("_new"), F.lit(1).alias("_old")))
    per_url = new_side.unionByName(old_side).groupBy("run_id", "url").agg(
        F.max("_new").alias("n"), F.max("_old").alias("o"))
    counts = per_url.groupBy("run_id").agg(
        F.count_if((F.col("n") == 1) & (F.col("o") == 1)).alias("n_both"),
        F.count_if((F.col("n") == 1) & (F.col("o") == 0)).alias("n_only_new"),
        F.count_if((F.col("n") == 0) & (F.col("o") == 1)).alias("n_only_old"))
    gap = ((F.unix_micros("started_at") - F.unix_micros("_stop")) / F.lit(1e6)).alias("gap_s")
    out = pairs.join(old, "resumed_from", "left").join(counts, "run_id", "left")
    return out.select("run_id", "resumed_from",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_both", "n_only_new", "n_only_old")], gap)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: duration, responses stored and detail pages fetched."""
    pages = pages_at(spark, data_dir).select("page_id", "url", "kind", "status", "run_id",
                                             "fetched_at")
    ok_detail = (F.col("kind") == "detail") & (F.col("status") == 200)
    stats = pages.groupBy("run_id").agg(
        F.count_distinct("page_id").alias("n_responses"),
        F.count_distinct(F.when(ok_detail, F.col("url"))).alias("n_detail_ok"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    runs = runs_at(spark, data_dir)
    duration = ((F.unix_micros("stopped_at") - F.unix_micros("started_at")) / F.lit(1e6))
    out = runs.join(stats, "run_id", "left")
    return out.select("run_id", "start_url", "finish_reason", duration.alias("duration_s"),
                      F.coalesce("n_responses", F.lit(0)).alias("n_responses"),
                      F.coalesce("n_detail_ok", F.lit(0)).alias("n_detail_ok"),
                      "first_fetch", "last_fetch")



# DuckDB statements of the crawl statistics above, over the raw tables.
_DISTINCT_PAGES = "(SELECT DISTINCT ON (page_id) * FROM car_pages)"

RUN_SUMMARY_SQL = f"""
SELECT r.run_id, r.start_url, r.finish_reason,
  (epoch_us(r.stopped_at) - epoch_us(r.started_at)) / 1e6 AS duration_s,
  count(DISTINCT p.page_id) AS n_responses,
  count(DISTINCT CASE WHEN p.kind = 'detail' AND p.status = 200 THEN p.url END) AS n_detail_ok,
  min(p.fetched_at) AS first_fetch, max(p.fetched_at) AS last_fetch
FROM crawl_runs r LEFT JOIN car_pages p USING (run_id)
GROUP BY ALL"""

FETCH_STATUS_BY_RUN_SQL = """
SELECT p.run_id, r.start_url, r.finish_reason, p.kind, p.status,
  count(DISTINCT p.page_id) AS n_responses, count(DISTINCT p.url) AS n_urls
FROM car_pages p JOIN crawl_runs r USING (run_id)
GROUP BY ALL"""

PAGES_PER_DAY_SQL = f"""
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, kind, count(*) AS n_responses,
  count(*) FILTER (WHERE status = 200) AS n_ok, CAST(sum(coalesce(length(html), 0)) AS BIGINT)
  AS html_chars
FROM {_DISTINCT_PAGES} GROUP BY ALL"""

LATE_PAGE_ARRIVALS_SQL = f"""
SELECT page_id, run_id, url, epoch_us(ahead) - epoch_us(fetched_at) AS lag_us
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY run_id ORDER BY page_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM {_DISTINCT_PAGES})
WHERE fetched_at < ahead"""

RESTART_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT run_id, url FROM car_pages WHERE kind = 'detail' AND status = 200),
r AS (SELECT run_id, resumed_from, started_at FROM crawl_runs WHERE resumed_from IS NOT NULL)
SELECT r.run_id, r.resumed_from,
  (SELECT count(*) FROM u a WHERE a.run_id = r.run_id
     AND a.url IN (SELECT url FROM u b WHERE b.run_id = r.resumed_from)) AS n_both,
  (SELECT count(*) FROM u a WHERE a.run_id = r.run_id
     AND a.url NOT IN (SELECT url FROM u b WHERE b.run_id = r.resumed_from)) AS n_only_new,
  (SELECT count(*) FROM u b WHERE b.run_id = r.resumed_from
     AND b.url NOT IN (SELECT url FROM u a WHERE a.run_id = r.run_id)) AS n_only_old,
  (epoch_us(r.started_at) - epoch_us(o.stopped_at)) / 1e6 AS gap_s
FROM r JOIN crawl_runs o ON o.run_id = r.resumed_from"""


def listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price level per brand, from the fetch time of stored detail pages.

    The feed has no dates, so a price trend over time comes from the page store:
    per calendar month (UTC) of fetch, each URL counts once with the price of its
    last priced copy fetched that month (ties: the later page_id).  One row per
    (make, month): n_urls and the median, mean, min and max of those prices.
    """
    recs = X.extract_listings(_detail(spark, data_dir), keep=("page_id", "fetched_at"))
    priced = recs.select(
        "page_id", "fetched_at", F.col("Link").alias("url"),
        F.nullif(F.col("Make"), F.lit("")).alias("make"),
        parse_price("Price").alias("price"),
        F.trunc(utc_date("fetched_at"), "month").alias("_m"),
    ).filter(F.col("price").isNotNull())
    last = R.last_per_key(priced, ["url", "_m"], ["fetched_at", "page_id"], ["make", "price"])
    out = last.groupBy("make", F.col("_m").alias("month")).agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.median("price").alias("median_price"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    return out
