"""Replay of crawl runs against one breadth-first search per run in plain Python."""

import datetime
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from listingflow.operators.extract import DetailSelectors, Site, extract_listings
from listingflow.operators.links import records_by_run
from listingflow.plans import crawl as C
from listingflow.schema import FIELDS, PAGE_SCHEMA, RUN_SCHEMA
from listingflow.sources.tables import pages_at
from test_crawl import ORIGIN, host_ok, index_links

T0 = datetime.datetime(2026, 3, 1, 10)


def plain(data_dir):
    """(run, url) -> page_id of the copy whose record the run's crawl gives."""
    con = duckdb.connect()
    stored = defaultdict(dict)
    for run, url, at, page, html in con.execute(
            f"SELECT run_id, url, fetched_at, page_id, html FROM '{data_dir}/car_pages.parquet' "
            "WHERE status = 200 AND html IS NOT NULL").fetchall():
        if url not in stored[run] or (at, page) < stored[run][url][:2]:
            stored[run][url] = (at, page, html)
    found = {}
    for run, start, domains in con.execute(
            f"SELECT run_id, start_url, allowed_domains FROM '{data_dir}/crawl_runs.parquet'").fetchall():
        pages, at, index, details = stored[run], start, set(), set()
        while at in pages and at not in index:
            index.add(at)
            hrefs, following = index_links(pages[at][2])
            details |= {ORIGIN + h for h in hrefs if host_ok(ORIGIN + h, domains)}
            at = ORIGIN + following if following and "page" in following else None
        found |= {(run, url): pages[url][1] for url in details - index if url in pages}
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_run_is_replayed_over_its_own_pages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = plain(data_dir)
    records = {r.page_id: tuple(r)[1:] for r in extract_listings(
        pages_at(spark, data_dir).filter("status = 200 and html is not null")).collect()}
    found = C.replay_runs_to_named_feeds(spark, data_dir).collect()
    assert {(r.run_id, r.Link): tuple(r)[2:] for r in found} == {k: records[p] for k, p in expected.items()}
    assert len(found) == len(expected) > 0


def small_world(spark):
    """Two runs of one feed and one of another, over pages made up for the test."""
    index = "<ul class='list'><a href='/car/{0}'>x</a></ul><a class='next' href='/p2'>next</a>"
    rows = []
    for run, cars in ((1, "ab"), (2, "b"), (3, "c")):
        for n, (url, html) in enumerate([("/start", index.format(cars[0])), ("/p2", index.format(cars[-1])),
                                         *((f"/car/{c}", f"<h1>{c} of {run}</h1>") for c in "abc")]):
            rows.append((run * 10 + n, f"https://cars.example{url}", None, 200, T0, run, html))
    runs = [(r, "s", "https://cars.example/start", ["cars.example"], "u", f"feeds/{f}/all.csv", T0 - datetime.timedelta(days=r),
             None, None, None) for r, f in ((1, "one"), (2, "one"), (3, "other"))]
    return spark.createDataFrame(rows, PAGE_SCHEMA), spark.createDataFrame(runs, RUN_SCHEMA)


def test_records_are_stored_in_the_order_of_their_feeds(spark, sf01, monkeypatch):
    # Records made up for the test: six feeds, each with rows all over the table.
    found = spark.range(600, numPartitions=4).select(
        F.col("id").alias("run_id"), F.format_string("feeds/%d/all.csv", F.col("id") % 6).alias("feed_uri"),
        F.lit(T0).alias("started_at"), *[F.col("id").cast("string").alias(f) for f in FIELDS])
    stored = []
    monkeypatch.setattr(C.L, "records_by_run", lambda pages, runs: found)
    monkeypatch.setattr(C, "write_run_feeds", lambda records, folder: stored.append(records))
    assert C.replay_runs_to_named_feeds(spark, sf01).count() == 600
    files = defaultdict(list)
    for file, feed in stored[0].select("_metadata.file_path", "feed_uri").collect():
        files[file].append(feed)
    assert all(feeds == sorted(feeds) for feeds in files.values())
    # A feed may go on in the next file, but no file lies within another's range.
    ranges = sorted((feeds[0], feeds[-1]) for feeds in files.values())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_default_site_equals_the_crawl_and_arabic_labels_fill_fields(spark, odd):
    plain_site, both = (f(spark, odd).collect() for f in (C.crawl_to_feed, C.bilingual_site_to_feed))
    assert {r.Link for r in plain_site} == {r.Link for r in both}
    filled = [sum(r[f] is not None for r in rows for f in FIELDS[2:12]) for rows in (plain_site, both)]
    assert filled[1] > filled[0]
