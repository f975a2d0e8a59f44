"""Physical plans keep the properties the jobs rely on at scale."""

import re

from listingflow.plans import crawl as C
from listingflow.plans import market as M
from listingflow.plans import pages as P


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_summary_scans_only_its_columns(spark, sf01):
    text = plan(M.summary_by_make(spark, sf01))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas, text
    cols = {c.split(":")[0] for s in schemas for c in s.split(",")}
    assert cols == {"line_id", "Price", "Make", "Link"}


def test_page_jobs_repair_each_page_once(spark, sf01):
    for job in (P.extract_listings, P.market_minimum_slice, P.extraction_quality_by_run, P.listing_price_index,
                C.extract_links, C.absolute_url, C.filter_domains, C.offsite_link_hosts):
        text = plan(job(spark, sf01))
        assert text.count("ArrowEvalPython") == 1, job.__name__
        assert "BatchEvalPython" not in text, job.__name__


def test_page_scan_pushes_filters(spark, sf01):
    text = plan(P.extract_title(spark, sf01))
    assert "EqualTo(status,200)" in text and "EqualTo(kind,detail)" in text
