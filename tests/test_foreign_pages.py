"""Selectors on a table of web pages this library did not write (shared ``pages``)."""

import html
import re

import duckdb
from pyspark.sql import functions as F

from listingflow.operators.extract import select_html
from listingflow.operators.links import extract_links, filter_domains, with_target
from listingflow.sources.tables import read_table
from listingflow.schema import T


SCHEMA = T.StructType([T.StructField("page_id", T.LongType()),
                       T.StructField("url", T.StringType()),
                       T.StructField("html", T.StringType())])


def raw(sf):
    return duckdb.sql(f"SELECT page_id, html FROM '{sf}/pages.parquet'").fetchall()


def test_article_headings(spark, sf01):
    path = f"{sf01}/pages.parquet"
    pages = read_table(spark, path, SCHEMA)
    got = {r.page_id: r.h for r in select_html(
        pages, first={"h": "//article/h1/text()"}).select("page_id", "h").collect()}
    exp = {}
    for pid, body in raw(sf01):
        m = re.search(r"<article[^>]*>\s*<h1[^>]*>([^<]*)<", body)
        exp[pid] = html.unescape(m.group(1)) if m else None
    assert got == exp
    assert sum(v is not None for v in got.values()) == len(exp)


def test_nav_links_in_order(spark, sf01):
    pages = read_table(spark, f"{sf01}/pages.parquet", SCHEMA)
    links = extract_links(pages, xpath="//nav//a/@href")
    got = {}
    for r in links.collect():
        got.setdefault(r.page_id, []).append((r.pos, r.href))
    exp = {}
    for pid, body in raw(sf01):
        nav = re.search(r"<nav[^>]*>(.*?)</nav>", body, re.S)
        hrefs = re.findall(r"<a[^>]*href=\"([^\"]*)\"", nav.group(1)) if nav else []
        if hrefs:
            exp[pid] = [html.unescape(h) for h in hrefs]
    assert {k: [h for _, h in sorted(v)] for k, v in got.items()} == exp
    targets = filter_domains(with_target(links, "https://example.com"), ["example.com"])
    assert targets.filter(~F.col("target").startswith("https://example.com")).count() == 0
