"""Jobs that follow links through the page store: the crawl walk and its diagnostics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.urls import host_allowed, url_host
from listingflow.operators import extract as X
from listingflow.operators import links as L
from listingflow.operators import records as R
from listingflow.plans.feed import segments_of
from listingflow.plans.pages import rebuild_run_feeds
from listingflow.schema import ARABIC_LABEL_MAP, FIELDS, LABEL_MAP, ORIGIN
from listingflow.session import new_path, write_table
from listingflow.sources.csv_feed import write_listings_csv
from listingflow.sources.tables import feed_at, pages_at, runs_at


def allowed_domains(runs: DataFrame) -> list[str]:
    """The union of the runs' allowed domains, lower-cased (a short configuration list)."""
    rows = runs.select(F.explode("allowed_domains").alias("d")).select(
        F.lower("d").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def start_urls(runs: DataFrame) -> DataFrame:
    """The distinct start URLs of the crawl runs, as column ``start``."""
    return runs.select(F.col("start_url").alias("start")).distinct()


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail links of every stored index page, in document order, repeats kept."""
    return L.extract_links(L.index_input(pages_at(spark, data_dir)))


def absolute_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detail link of the index pages with its target: origin + href."""
    links = extract_links(spark, data_dir)
    return L.with_target(links, ORIGIN).select("page_id", "pos", "href", "target")


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link targets whose host is inside the runs' allowed domains."""
    domains = allowed_domains(runs_at(spark, data_dir))
    return L.filter_domains(absolute_url(spark, data_dir), domains)


def offsite_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets outside the allowed domains, counted by host."""
    domains = allowed_domains(runs_at(spark, data_dir))
    allowed = host_allowed(url_host(F.col("target")), domains)
    dropped = absolute_url(spark, data_dir).filter(~F.coalesce(allowed, F.lit(False)))
    return dropped.groupBy(url_host("target").alias("host")).agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("page_id").alias("n_pages"))


def next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored index page's successor link and URL."""
    return L.next_page(L.index_input(pages_at(spark, data_dir)), ORIGIN)


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages a crawl from every start URL would visit, with the fewest hops."""
    runs = runs_at(spark, data_dir)
    return L.reachable_pages(pages_at(spark, data_dir), start_urls(runs),
                             allowed_domains(runs), ORIGIN)


def pagination_chain_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start URL, its pagination chain in order and why it ends."""
    runs = runs_at(spark, data_dir)
    return L.pagination_chains(pages_at(spark, data_dir), start_urls(runs), ORIGIN)


def _page_number(url):
    tail = F.substring_index(url, "/page/", -1)
    digits = F.regexp_extract(tail, r"^([0-9]+)", 1)
    return F.when(~url.contains("/page/"), F.lit(1).cast("bigint")).otherwise(
        F.when(digits != "", digits.try_cast("bigint")))


def pagination_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index pages whose next link is rejected, unstored, or points backwards."""
    pages = pages_at(spark, data_dir)
    index_urls = pages.filter(F.col("kind") == "index").select("url").distinct()
    cur = write_table(L.page_facts(pages, ORIGIN).drop("targets"), "page_facts")
    heads = (cur.join(index_urls, "url", "left_semi")
             .join(cur.select(F.col("url").alias("next_url"), F.lit(True).alias("_stored")),
                   "next_url", "left"))
    defect = (F.when(F.col("next_href").isNotNull() & F.col("next_url").isNull(),
                     F.lit("rejected"))
              .when(F.col("next_url").isNotNull() & F.col("_stored").isNull(), F.lit("missing"))
              .when(_page_number(F.col("next_url")) <= _page_number(F.col("url")),
                    F.lit("backward")))
    return heads.withColumn("defect", defect).filter(F.col("defect").isNotNull()).select(
        "url", "next_href", "defect")


def orphan_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored detail pages that no walk from a start URL reaches."""
    pages = pages_at(spark, data_dir)
    reached = reachable_pages(spark, data_dir).select("url")
    ok = L.detail_input(pages).select("url").distinct()
    orphans = ok.join(reached, "url", "left_anti")
    copies = (pages.filter(F.col("kind") == "detail")
              .select("url", "page_id", "fetched_at")
              .groupBy("url").agg(F.count_distinct("page_id").alias("n_copies"),
                                  F.min("fetched_at").alias("first_fetched")))
    return orphans.join(copies, "url").select("url", "n_copies", "first_fetched")


def crawl_coverage_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: linked detail pages fetched, gone (404) or never stored."""
    pages = pages_at(spark, data_dir)
    domains = allowed_domains(runs_at(spark, data_dir))
    index = L.index_input(pages).select("page_id", "url", "run_id", "html")
    links = L.extract_links(index, keep=("page_id", "url", "run_id"))
    links = L.filter_domains(L.with_target(links, ORIGIN), domains)
    n_index = index.groupBy("run_id").agg(F.count_distinct("page_id").alias("n_index_pages"))
    linked = links.select("run_id", F.col("target").alias("url")).distinct()
    ok = F.coalesce((F.col("kind") == "detail") & (F.col("status") == 200), F.lit(False))
    rows = pages.groupBy("run_id", "url").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(ok.cast("int")).alias("_ok"),
        F.min((F.col("status") == 404).cast("int")).alias("_gone"))
    j = linked.join(rows, ["run_id", "url"], "left")
    per_run = j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_linked"),
        F.count_if(F.col("_ok") == 1).alias("n_fetched_ok"),
        F.count_if(F.col("_gone") == 1).alias("n_gone"),
        F.count_if(F.col("_rows").isNull()).alias("n_not_stored"))
    out = n_index.join(per_run, "run_id", "left")
    return out.select("run_id", "n_index_pages",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                        for c in ("n_linked", "n_fetched_ok", "n_gone", "n_not_stored")])


def crawl_records(pages: DataFrame, runs: DataFrame, site: X.Site = X.SITE) -> DataFrame:
    """The records a crawl from the start URLs would emit: one per reached detail URL."""
    reached = L.reachable_pages(pages, start_urls(runs), allowed_domains(runs), site.origin,
                                next_path=site.next_page, links_path=site.links, marker=site.marker)
    detail = reached.filter(F.col("kind") == "detail").select("url")
    ok = L.ok_pages(pages).join(detail, "url", "left_semi")
    recs = X.extract_listings(L.first_copies(ok), site=site.detail, label_map=site.labels).dropDuplicates(["page_id"])
    return recs.select(*FIELDS)


def crawl_to_feed(spark: SparkSession, data_dir: str, feed: str | None = None, site: X.Site = X.SITE) -> DataFrame:
    """Walk every section from its start URL, extract each reached listing once,
    and append the records to the CSV feed folder ``feed``, by default a new one.
    ``site`` fits the job to other markup and labels.  Returns the records."""
    records = write_table(crawl_records(pages_at(spark, data_dir), runs_at(spark, data_dir), site), "crawl_records")
    write_listings_csv(records, feed or new_path(spark, "crawl_feed"))
    return records


# The site with its Arabic pages, whose headings differ in markup.
BILINGUAL_SITE = X.Site(detail=X.DetailSelectors(title="//h1/text()"), labels=LABEL_MAP | ARABIC_LABEL_MAP)


def bilingual_site_to_feed(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Crawl the site so that its Arabic pages fill the record fields as well."""
    return crawl_to_feed(spark, data_dir, feed, BILINGUAL_SITE)


# Where a record stands in its feed, and how many feeds are written at the same time.
FEED_ORDER = ("started_at", "run_id", "Link")
FEEDS_AT_ONCE = 8


def write_run_feeds(records: DataFrame, folder: str) -> None:
    """Append the records of crawl runs to the feeds that the runs name, below ``folder``.

    Runs of one feed follow one another by start time, over part files in the order of their
    names.  Earlier records stay.  There is one write per feed, however many runs it has; from a
    table that is stored in the order of its feeds, each write reads little besides its own rows.
    """
    def write(feed: str) -> None:
        own = records.filter(F.col("feed_uri") == feed)
        write_listings_csv(own.repartitionByRange(*FEED_ORDER).sortWithinPartitions(*FEED_ORDER), f"{folder}/{feed}")

    feeds = [r[0] for r in records.select("feed_uri").distinct().collect()]
    with ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
        list(pool.map(write, sorted(feeds)))


def replay_runs_to_named_feeds(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Replay every crawl run over the pages it stored and append its records to its own feed.

    Feeds are written below ``folder``, by default a new one.  Returns the records of all runs.
    """
    records = L.records_by_run(pages_at(spark, data_dir), runs_at(spark, data_dir))
    by_feed = records.repartitionByRange("feed_uri", *FEED_ORDER).sortWithinPartitions("feed_uri", *FEED_ORDER)
    records = write_table(by_feed, "run_records")
    write_run_feeds(records, folder or new_path(spark, "run_feeds"))
    return records.select("run_id", "feed_uri", *FIELDS)


def feed_pages_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run with stored pages: its feed against a re-extraction of its pages."""
    feed = segments_of(feed_at(spark, data_dir), runs_at(spark, data_dir))
    recs = feed.filter(R.feed_reason().isNull() & F.col("run_id").isNotNull())
    fed = R.first_per_key(recs.select("run_id", "line_id", *FIELDS), ["run_id", "Link"], "line_id")
    rebuilt = rebuild_run_feeds(spark, data_dir)
    a = fed.select("run_id", "Link", F.struct(*[F.coalesce(f, F.lit("")).alias(f)
                                                for f in FIELDS]).alias("_f"))
    b = rebuilt.select("run_id", "Link", F.struct(*[F.coalesce(f, F.lit("")).alias(f)
                                                    for f in FIELDS]).alias("_r"))
    j = a.join(b, ["run_id", "Link"], "full_outer")
    stats = j.groupBy("run_id").agg(
        F.count_if(F.col("_f").isNotNull()).alias("n_feed"),
        F.count_if(F.col("_r").isNotNull()).alias("n_rebuilt"),
        F.count_if(F.col("_f").isNotNull() & F.col("_r").isNotNull()
                   & (F.col("_f") == F.col("_r"))).alias("n_equal"),
        F.count_if(F.col("_f").isNotNull() & F.col("_r").isNotNull()
                   & (F.col("_f") != F.col("_r"))).alias("n_different"),
        F.count_if(F.col("_f").isNotNull() & F.col("_r").isNull()).alias("n_only_feed"),
        F.count_if(F.col("_f").isNull() & F.col("_r").isNotNull()).alias("n_only_pages"))
    runs = pages_at(spark, data_dir).select("run_id").distinct()
    out = runs.join(stats, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                                  ("n_feed", "n_rebuilt", "n_equal", "n_different",
                                   "n_only_feed", "n_only_pages")])
