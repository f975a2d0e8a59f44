"""Cases that ordinary crawls seldom hold: index pages without a kind, interleaved feeds, zero prices."""

import pytest

from listingflow.operators import extract as X
from listingflow.operators import links as L
from listingflow.plans import feed as P
from listingflow.plans.models import fit_price_model
from listingflow.schema import FIELDS, ORIGIN

INDEX = ('<div class="pagination pagination-right"><ul><li class="active"><a>1</a></li>'
         '<li><a href="/page/2">2</a></li></ul></div>')


@pytest.mark.parametrize("kind", [None, "index"])
def test_walk_follows_index_pages_without_a_kind(spark, kind):
    pages = spark.createDataFrame(
        [(1, f"{ORIGIN}/", kind, 200, INDEX), (2, f"{ORIGIN}/page/2", None, 200, "<p>last</p>")],
        "page_id long, url string, kind string, status int, html string")
    starts = spark.createDataFrame([(f"{ORIGIN}/",)], "start string")
    got = {(r.url, r.kind, r.hop) for r in L.reachable_pages(pages, starts, [ORIGIN.split("//")[1]]).collect()}
    assert got == {(f"{ORIGIN}/", "index", 0), (f"{ORIGIN}/page/2", "index", 1)}


def lines(spark, rows):
    fields = [f for f in FIELDS if f != "Link"]
    return spark.createDataFrame([(i, f, link, *[str(i)] * len(fields)) for i, f, link in rows],
                                 "line_id long, feed_file string, Link string, "
                                 + ", ".join(f"{f} string" for f in fields))


def test_interleaved_feeds(spark):
    rows = lines(spark, [(1, "a", "x"), (2, "b", "y"), (3, "b", "x"), (4, "a", "y"), (5, "a", "x")])
    state = P.upsert_latest(None, rows.filter("line_id in (1, 2, 5)"))
    for _ in range(2):
        state = P.upsert_latest(state, rows.filter("feed_file = 'b' or line_id = 4"))
    got = {r.Link: (r.line_id, r.n_lines) for r in P._newest(state, ["Link"]).collect()}
    assert got == {"x": (5, 3), "y": (4, 2)}
    assert {r.Link: r.line_id for r in P.merge_insert_only(None, rows).collect()} == {"x": 1, "y": 4}


def test_every_held_out_listing_is_scored(spark):
    rows = [(f"l{i}", i, 0 if i == 5 else 1000 + i, "m", f"model {i}", None, None, None, None, "c", 2010 + i % 9, 5 * i)
            for i in range(6000)]
    df = spark.createDataFrame(rows, "link string, line_id long, price long, make string, model string, fuel string, "
                                     "transmission string, trim_class string, body_style string, city string, "
                                     "used_since int, km long")
    model, held = fit_price_model(df)
    assert model.transform(held).filter("log_pred is not null").count() == 1200


def test_another_sites_markup_and_labels(spark):
    page = "<h2>Fast car</h2><b>900 EUR</b><i>Brand</i><u>Acme</u>"
    site = X.DetailSelectors("//h2/text()", "//b/text()", "//i/text()", "//u/text()")
    df = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    r = X.extract_listings(df, site=site, label_map={"Brand": "Make"}).first()
    assert (r.Title, r.Price, r.Make, r.Link) == ("Fast car", "900", "Acme", "u")
