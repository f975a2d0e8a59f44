"""The crawl walk against a breadth-first search written in plain Python."""

import html
import re
from collections import deque

import duckdb
import pytest
from pyspark.sql import functions as F

from listingflow.operators import links as L
from listingflow.plans import crawl as C

ORIGIN = "https://eg.carsouq.example"


def host_ok(url, domains):
    m = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", url)
    if not m:
        return False
    h = m.group(1).rpartition("@")[2].partition(":")[0].lower()
    return bool(h) and any(h == d or h.endswith("." + d) for d in domains)


def world(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT page_id, url, kind, status, html FROM '{data_dir}/car_pages.parquet'"
                       ).fetchall()
    runs = con.execute(f"SELECT start_url, allowed_domains FROM '{data_dir}/crawl_runs.parquet'"
                       ).fetchall()
    current = {}
    for pid, url, kind, status, body in rows:
        if status == 200 and body is not None and (url not in current or pid < current[url][0]):
            current[url] = (pid, kind, body)
    domains = sorted({d.lower() for _, ds in runs for d in ds})
    starts = sorted({s for s, _ in runs})
    return current, domains, starts


def index_links(body):
    hrefs = [html.unescape(h) for h in re.findall(
        r"""<div class="newCarListUnit_header"><span><a href=["']([^"']*)["']""", body)]
    m = re.search(r'<li class="active">.*?</li>\s*<li><a href="([^"]*)"', body, re.S)
    nxt = html.unescape(m.group(1)) if m else None
    return hrefs, nxt


def bfs(current, domains, starts):
    hop, kind = {}, {}
    q = deque()
    for s in starts:
        if s in current:
            hop[s], kind[s] = 0, "index"
            q.append(s)
    while q:
        u = q.popleft()
        pid, k, body = current[u]
        if k == "detail":
            continue
        hrefs, nxt = index_links(body)
        for h in hrefs:
            t = ORIGIN + h
            if host_ok(t, domains) and t in current and t not in hop:
                hop[t], kind[t] = hop[u] + 1, "detail"
        if nxt is not None and "page" in nxt:
            t = ORIGIN + nxt
            if t in current:
                if t not in hop or kind[t] == "detail":
                    if t not in hop or hop[t] > hop[u] + 1:
                        hop[t] = hop[u] + 1
                    kind[t] = "index"
                    q.append(t)
    return hop, kind


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reachable_pages_match_search(spark, request, which):
    d = request.getfixturevalue(which)
    hop, kind = bfs(*world(d))
    got = {r.url: (r.kind, r.hop) for r in C.reachable_pages(spark, d).collect()}
    assert got == {u: (kind[u], hop[u]) for u in hop}


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, u, k, 200, h) for i, (u, k, h) in enumerate(rows)],
        "page_id long, url string, kind string, status int, html string")


def _index(links, nxt):
    items = "".join(f"<div class='newCarListUnit_header'><span><a href='{h}'>x</a></span></div>"
                    for h in links)
    pag = ("<div class='pagination pagination-right'><ul><li class='active'><a href='#'>1</a>"
           + (f"<li><a href='{nxt}'>2</a>" if nxt else "") + "</ul></div>")
    return f"<html><body>{items}{pag}"


def _starts(spark, *urls):
    return spark.createDataFrame([(u,) for u in urls], "start string")


def test_long_chain_and_detail_hops(spark):
    n = 300
    rows = [(f"{ORIGIN}/en/car" + (f"/page/{k}" if k > 1 else ""), "index",
             _index([f"/en/car/m/{k}"], f"/en/car/page/{k + 1}" if k < n else None))
            for k in range(1, n + 1)]
    rows += [(f"{ORIGIN}/en/car/m/{k}", "detail", "<html></html>") for k in range(1, n + 1)]
    got = {r.url: (r.kind, r.hop) for r in L.reachable_pages(
        _pages(spark, rows), _starts(spark, f"{ORIGIN}/en/car"), ["carsouq.example"]).collect()}
    assert len(got) == 2 * n
    assert got[f"{ORIGIN}/en/car/page/{n}"] == ("index", n - 1)
    assert got[f"{ORIGIN}/en/car/m/{n}"] == ("detail", n)


def test_cycle_gap_and_rejected_links(spark):
    rows = [
        (f"{ORIGIN}/en/car", "index", _index(["/en/car/a", "https://other.test/x"], "/en/car/page/2")),
        (f"{ORIGIN}/en/car/page/2", "index", _index(["/en/car/b"], "/en/car/page/3")),
        (f"{ORIGIN}/en/car/page/3", "index", _index(["/en/car/c"], "/en/car/page/1x")),
        (f"{ORIGIN}/en/car/page/1x", "index", _index([], "/en/car/page/2")),
        (f"{ORIGIN}/en/car/a", "detail", "<html/>"),
        (f"{ORIGIN}/en/car/b", "detail", "<html/>"),
        (f"{ORIGIN}/en/car/c", "detail", "<html/>"),
        (f"{ORIGIN}/s2", "index", _index(["/en/car/z"], "/en/car/Page/9")),
        (f"{ORIGIN}/en/car/orphan", "detail", "<html/>"),
    ]
    pages = _pages(spark, rows)
    got = {r.url: (r.kind, r.hop) for r in L.reachable_pages(
        pages, _starts(spark, f"{ORIGIN}/en/car", f"{ORIGIN}/s2", f"{ORIGIN}/missing"),
        ["carsouq.example"]).collect()}
    assert got[f"{ORIGIN}/en/car/page/1x"] == ("index", 3)
    assert got[f"{ORIGIN}/en/car/c"] == ("detail", 3)
    assert f"{ORIGIN}/en/car/orphan" not in got
    assert f"{ORIGIN}/missing" not in got
    assert got[f"{ORIGIN}/s2"] == ("index", 0)
    chains = {(r.start_url, r.url): (r.position, r.end_reason) for r in L.pagination_chains(
        pages, _starts(spark, f"{ORIGIN}/en/car", f"{ORIGIN}/s2")).collect()}
    assert chains[(f"{ORIGIN}/en/car", f"{ORIGIN}/en/car/page/1x")] == (3, "loop")
    assert chains[(f"{ORIGIN}/s2", f"{ORIGIN}/s2")] == (0, "end")


def test_gap_stops_the_chain(spark):
    rows = [
        (f"{ORIGIN}/en/car", "index", _index(["/en/car/a"], "/en/car/page/2")),
        (f"{ORIGIN}/en/car/page/3", "index", _index(["/en/car/c"], None)),
        (f"{ORIGIN}/en/car/c", "detail", "<html/>"),
        (f"{ORIGIN}/en/car/a", "detail", "<html/>"),
    ]
    pages = _pages(spark, rows)
    got = {r.url for r in L.reachable_pages(pages, _starts(spark, f"{ORIGIN}/en/car"),
                                             ["carsouq.example"]).collect()}
    assert got == {f"{ORIGIN}/en/car", f"{ORIGIN}/en/car/a"}
    chains = {r.url: r.end_reason for r in L.pagination_chains(
        pages, _starts(spark, f"{ORIGIN}/en/car")).collect()}
    assert chains == {f"{ORIGIN}/en/car": "missing"}


def test_filter_domains_hosts(spark):
    df = spark.createDataFrame([(u,) for u in [
        "https://m.carsouq.example/x", "https://xcarsouq.example/y", "https://eg.carsouq.exampleen/car",
        "https://carsouq.example", "not a url", "https://user@CARSOUQ.example:8080/p"]], "target string")
    kept = {r.target for r in L.filter_domains(df, ["carsouq.example"]).collect()}
    assert kept == {"https://m.carsouq.example/x", "https://carsouq.example",
                    "https://user@CARSOUQ.example:8080/p"}


def test_next_page_marker_is_case_sensitive(spark):
    rows = [(f"{ORIGIN}/a", "index", _index([], "/en/car/page/2")),
            (f"{ORIGIN}/b", "index", _index([], "/en/car/Page/2")),
            (f"{ORIGIN}/c", "index", _index([], "/homepage")),
            (f"{ORIGIN}/d", "index", _index([], None))]
    got = {r.url: (r.next_href, r.next_url) for r in L.next_page(_pages(spark, rows), ORIGIN).collect()}
    assert got[f"{ORIGIN}/a"] == ("/en/car/page/2", ORIGIN + "/en/car/page/2")
    assert got[f"{ORIGIN}/b"] == ("/en/car/Page/2", None)
    assert got[f"{ORIGIN}/c"] == ("/homepage", ORIGIN + "/homepage")
    assert got[f"{ORIGIN}/d"] == (None, None)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_crawl_to_feed_is_one_record_per_reached_detail(spark, request, which):
    d = request.getfixturevalue(which)
    hop, kind = bfs(*world(d))
    out = C.crawl_to_feed(spark, d)
    links = [r.Link for r in out.select("Link").collect()]
    assert len(links) == len(set(links))
    assert set(links) == {u for u, k in kind.items() if k == "detail"}
    assert out.filter(F.col("Title").isNull()).count() == 0
