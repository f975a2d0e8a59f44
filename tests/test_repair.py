"""Attributes read item by item, against a regular expression over the raw pages."""

import html
import re

import pytest

from listingflow.plans.repair import item_attributes, repair_feed_attributes
from listingflow.plans.feed import feed_to_listing_table
from listingflow.schema import ATTRIBUTE_FIELDS, FIELDS, LABEL_MAP, PAGE_SCHEMA
from listingflow.sources.tables import feed_at, pages_at

ITEM = ("<div class='DescDataItem'><span class='DescDataSubTit'>{}</span><span class='DescDataVal'>{}</span></div>")


def attributes(spark, *items):
    page = "".join(ITEM.format(*i) for i in items)
    row = item_attributes(spark.createDataFrame([(1, "u", None, 200, None, 1, page)], PAGE_SCHEMA)).first()
    return {f: row[f] for f in ATTRIBUTE_FIELDS if row[f] is not None}


def test_an_empty_value_moves_no_other(spark):
    assert attributes(spark, ("Make", "Kia"), ("Model", ""), ("Fuel", " Gas "), ("Color", "Red<br/>dark")) == {
        "Make": "Kia", "Fuel": "Gas", "Color": "Red"}


def test_the_last_repeat_with_a_value_wins(spark):
    assert attributes(spark, ("Make", "Kia"), ("Make", "Fiat"), ("Make", " "), ("make", "Opel"), ("Other", "x")) == {"Make": "Fiat"}


def plain_items(body):
    """Fields by item, for pages whose items hold no further div."""
    out = {}
    for item in re.findall(r"<div class=[\"']DescDataItem[\"']>(.*?)</div>", body, re.S):
        texts = []
        for kind in ("DescDataSubTit", "DescDataVal"):
            span = re.search(rf"<span class=[\"']{kind}[\"']>(.*?)</span>", item, re.S)
            text = next((t for t in re.split(r"<[^>]*>", span.group(1)) if t), "") if span else ""
            texts.append(html.unescape(text).strip())
        if texts[0] in LABEL_MAP and texts[1]:
            out[LABEL_MAP[texts[0]]] = texts[1]
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_record_of_the_feed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = {}
    for r in pages_at(spark, data_dir).filter("status = 200 and html is not null").collect():
        if r.kind != "index" and (r.url not in pages or r.page_id < pages[r.url][0]):
            pages[r.url] = (r.page_id, r.html)
    firsts = {r.line_id for r in feed_to_listing_table(spark, data_dir).select("line_id").collect()}
    lines = {r.Link: r for r in feed_at(spark, data_dir).collect() if r.line_id in firsts}
    found = {r.Link: r for r in repair_feed_attributes(spark, data_dir).collect()}
    assert set(found) == set(lines)
    for link, line in lines.items():
        expected = {f: line[f] or None for f in FIELDS}
        if link in pages:
            read = plain_items(pages[link][1])
            expected |= {f: read.get(f) for f in ATTRIBUTE_FIELDS}
        row = found[link]
        assert {f: row[f] for f in FIELDS} == expected, link
        assert (row.line_id, row.has_page) == (line.line_id, link in pages)
        assert row.n_changed == sum((line[f] or None) != expected[f] for f in ATTRIBUTE_FIELDS)
    assert sum(r.n_changed for r in found.values()) > 0
