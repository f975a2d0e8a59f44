import pytest

from pyspark.sql import functions as F

from listingflow.plans import pages as P
from listingflow.schema import PAGE_SCHEMA
from listingflow.sources.tables import pages_at
from reference_rows import assert_same

CASES = [
    (P.run_summary, P.RUN_SUMMARY_SQL),
    (P.fetch_status_by_run, P.FETCH_STATUS_BY_RUN_SQL),
    (P.pages_per_day, P.PAGES_PER_DAY_SQL),
    (P.late_page_arrivals, P.LATE_PAGE_ARRIVALS_SQL),
    (P.restart_overlap, P.RESTART_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_scan_keeps_every_row(spark, sf01):
    import duckdb
    n = duckdb.sql(f"SELECT count(*) FROM '{sf01}/car_pages.parquet'").fetchall()[0][0]
    assert P.scan_pages(spark, sf01).count() == n


def test_scan_fails_on_schema_mismatch(spark, tmp_path):
    from listingflow.sources.tables import SchemaMismatch, scan_pages
    bad = spark.createDataFrame([(1, "u")], "page_id string, url string")
    bad.write.parquet(str(tmp_path / "p"))
    with pytest.raises(SchemaMismatch):
        scan_pages(spark, str(tmp_path / "p"))


@pytest.mark.parametrize("name", [*PAGE_SCHEMA.names, None])
def test_one_file_without_a_column_fails_the_scan(spark, sf01, tmp_path, name):
    from listingflow.sources.tables import SchemaMismatch, scan_pages
    pages, path = pages_at(spark, sf01), str(tmp_path / "pages")
    pages.coalesce(2).write.parquet(path)
    pages.limit(3).drop(*[name] if name else []).write.mode("append").parquet(path)
    if name is None:
        assert scan_pages(spark, path).count() == pages.count() + 3
        return
    with pytest.raises(SchemaMismatch, match=name):
        scan_pages(spark, path)


def test_one_file_with_another_type_fails_the_scan(spark, sf01, tmp_path):
    from listingflow.sources.tables import SchemaMismatch, scan_pages
    pages, path = pages_at(spark, sf01), str(tmp_path / "pages")
    pages.coalesce(2).write.parquet(path)
    pages.limit(3).withColumn("status", F.col("status").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="status"):
        scan_pages(spark, path)


def test_runs_over_several_files(spark, sf01, tmp_path):
    from listingflow.sources.tables import runs_at, scan_runs
    for _ in range(2):
        runs_at(spark, sf01).write.mode("append").parquet(str(tmp_path / "runs"))
    assert scan_runs(spark, str(tmp_path / "runs")).count() == 2 * runs_at(spark, sf01).count()


def test_listing_price_index_matches_python(spark, sf01):
    import datetime
    import statistics
    from listingflow.functions.text import parse_price
    from listingflow.operators.extract import extract_listings
    from listingflow.operators.links import detail_input
    from listingflow.sources.tables import pages_at
    recs = extract_listings(detail_input(pages_at(spark, sf01)), keep=("page_id", "fetched_at"))
    rows = recs.select("page_id", "fetched_at", "Link", "Make",
                       parse_price("Price").alias("p")).collect()
    last = {}
    for r in rows:
        if r.p is None:
            continue
        ts = r.fetched_at
        key = (r.Link, datetime.date(ts.year, ts.month, 1))
        if key not in last or (ts, r.page_id) > last[key][0]:
            last[key] = ((ts, r.page_id), r.Make or None, r.p)
    groups = {}
    for (_, month), (_, make, p) in last.items():
        groups.setdefault((make, month), []).append(p)
    got = {(r.make, r.month): (r.n_urls, r.median_price, r.min_price, r.max_price)
           for r in P.listing_price_index(spark, sf01).collect()}
    assert got == {k: (len(v), float(statistics.median(v)), min(v), max(v))
                   for k, v in groups.items()}
