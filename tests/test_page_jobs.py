"""Page-store jobs against plain-Python versions over a regex reading of the pages.

The listing site's markup is regular, so a few regular expressions read the same
fields the XPath selectors select; every job is then recomputed row by row.
"""

import html
import re
from collections import defaultdict

import duckdb
import pytest

from listingflow.plans import crawl as C
from listingflow.plans import pages as P
from listingflow.schema import LABEL_MAP

ORIGIN = "https://eg.carsouq.example"


def load(data_dir, sql):
    con = duckdb.connect()
    cur = con.execute(sql.format(d=data_dir))
    cols = [c[0] for c in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def distinct_pages(d):
    return load(d, "SELECT DISTINCT ON (page_id) * FROM '{d}/car_pages.parquet'")


def runs_of(d):
    return load(d, "SELECT * FROM '{d}/crawl_runs.parquet'")


def title(h):
    m = re.search(r'<div class="usedCarTitleWrap"><h1>(.*?)</h1>', h, re.S)
    if not m:
        return ""
    for t in re.split(r"<b>.*?</b>|<!--.*?-->|<[^>]+>", m.group(1), flags=re.S):
        if t != "":
            return html.unescape(t).strip()
    return ""


def price(h):
    m = re.search(r'<div class="usedUnitPriceNumb">.*?<span class="usedUnitCarPrice">([^<]*)<',
                  h, re.S)
    if not m or m.group(1) == "":
        return ""
    return html.unescape(m.group(1)).strip().split(" ")[0].replace(",", "")


def labels_values(h):
    labels = [html.unescape(x) for x in re.findall(r'<span class="DescDataSubTit">([^<]+)</span>', h)]
    values = []
    for x in re.findall(r'<span class="DescDataVal">(.*?)</span>', h, re.S):
        values += [html.unescape(p) for p in re.split(r"<br\s*/?>", x) if p != ""]
    return labels, values


def record(h, url):
    labels, values = labels_values(h)
    rec = {"Title": title(h), "Price": price(h), "Link": url}
    for f in LABEL_MAP.values():
        rec[f] = None
    for i in range(min(len(labels), len(values))):
        lab = labels[i].strip()
        if lab in LABEL_MAP:
            rec[LABEL_MAP[lab]] = values[i].strip()
    return rec


def price_ok(p):
    return re.fullmatch(r"[0-9]+(\.[0-9]+)?", p) is not None


def detail_ok(rows):
    return [r for r in rows if r["kind"] == "detail" and r["status"] == 200 and r["html"] is not None]


def host(url):
    m = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", url)
    if not m:
        return None
    h = m.group(1).rpartition("@")[2].partition(":")[0].lower()
    return h or None


def allowed(h, domains):
    return h is not None and any(h == d or h.endswith("." + d) for d in domains)


@pytest.fixture(params=["sf01", "odd"])
def d(request):
    return request.getfixturevalue(request.param)


def test_validate_pages(spark, d):
    runs = {r["run_id"]: [x.lower() for x in r["allowed_domains"]] for r in runs_of(d)}
    exp = {}
    for r in distinct_pages(d):
        if r["status"] != 200:
            why = "failed"
        elif r["html"] is None or r["html"].strip() == "":
            why = "empty"
        elif not allowed(host(r["url"]), runs.get(r["run_id"], [])):
            why = "offsite"
        elif r["kind"] is None:
            why = "no_kind"
        else:
            why = None
        exp[r["page_id"]] = (why is None, why)
    got = {r.page_id: (r.valid, r.reason) for r in P.validate_pages(spark, d).collect()}
    assert got == exp


def test_extraction_quality_and_misaligned(spark, d):
    rows = detail_ok(distinct_pages(d))
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    mis = {}
    for r in rows:
        a = acc[r["run_id"]]
        labels, values = labels_values(r["html"])
        t, p = title(r["html"]), price(r["html"])
        a[0] += 1
        a[1] += t == ""
        a[2] += p == ""
        a[3] += p != "" and not price_ok(p)
        a[4] += len(labels) != len(values)
        if len(labels) != len(values):
            mis[r["page_id"]] = (len(labels), len(values))
    got = {r.run_id: [r.n_pages, r.n_no_title, r.n_no_price, r.n_bad_price, r.n_misaligned]
           for r in P.extraction_quality_by_run(spark, d).collect()}
    assert got == dict(acc)
    got_mis = {r.page_id: (r.n_labels, r.n_values) for r in P.misaligned_pages(spark, d).collect()}
    assert got_mis == mis


def test_unknown_label_census(spark, d):
    pages, occ = defaultdict(set), defaultdict(int)
    for r in detail_ok(distinct_pages(d)):
        for lab in labels_values(r["html"])[0]:
            lab = lab.strip()
            if lab not in LABEL_MAP:
                pages[lab].add(r["page_id"])
                occ[lab] += 1
    got = {r.label: (r.n_pages, r.n_occurrences) for r in P.unknown_label_census(spark, d).collect()}
    assert got == {k: (len(v), occ[k]) for k, v in pages.items()}


def test_rebuild_run_feeds_and_refetches(spark, d):
    rows = detail_ok(distinct_pages(d))
    first = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["page_id"])):
        first.setdefault((r["run_id"], r["url"]), r)
    got = {(r.run_id, r.Link): (r.Title, r.Price, r.Make, r.City)
           for r in P.rebuild_run_feeds(spark, d).collect()}
    exp = {}
    for k, r in first.items():
        rec = record(r["html"], r["url"])
        exp[k] = (rec["Title"], rec["Price"], rec["Make"], rec["City"])
    assert got == exp

    by_url = defaultdict(list)
    for r in rows:
        by_url[r["url"]].append(r)
    exp2 = {}
    for url, rs in by_url.items():
        if len(rs) < 2:
            continue
        recs = {tuple(sorted(record(r["html"], url).items(), key=lambda kv: kv[0])) for r in rs}
        lo = min(rs, key=lambda r: (r["fetched_at"], r["page_id"]))
        hi = max(rs, key=lambda r: (r["fetched_at"], -r["page_id"]))
        exp2[url] = (len(rs), len(recs), price(lo["html"]), price(hi["html"]))
    got2 = {r.url: (r.n_fetches, r.n_versions, r.first_price, r.last_price)
            for r in P.refetch_changes(spark, d).collect()}
    assert got2 == exp2


def index_links(h):
    hrefs = [html.unescape(x) for x in re.findall(
        r"""<div class="newCarListUnit_header"><span><a href=["']([^"']*)["']""", h)]
    m = re.search(r'<li class="active">.*?</li>\s*<li><a href="([^"]*)"', h, re.S)
    return hrefs, (html.unescape(m.group(1)) if m else None)


def test_offsite_hosts_and_coverage(spark, d):
    rows = distinct_pages(d)
    domains = sorted({x.lower() for r in runs_of(d) for x in r["allowed_domains"]})
    index = [r for r in rows if r["kind"] == "index" and r["status"] == 200 and r["html"]]
    dropped, dropped_pages = defaultdict(int), defaultdict(set)
    linked = defaultdict(set)
    for r in index:
        for h in index_links(r["html"])[0]:
            t = ORIGIN + h
            if allowed(host(t), domains):
                linked[r["run_id"]].add(t)
            else:
                dropped[host(t)] += 1
                dropped_pages[host(t)].add(r["page_id"])
    got = {r.host: (r.n_links, r.n_pages) for r in C.offsite_link_hosts(spark, d).collect()}
    assert got == {h: (n, len(dropped_pages[h])) for h, n in dropped.items()}

    by_run_url = defaultdict(list)
    for r in rows:
        by_run_url[(r["run_id"], r["url"])].append(r)
    exp = {}
    for run in {r["run_id"] for r in index}:
        n_index = len({r["page_id"] for r in index if r["run_id"] == run})
        ok = gone = missing = 0
        for url in linked[run]:
            rs = by_run_url.get((run, url), [])
            if not rs:
                missing += 1
            else:
                ok += any(x["kind"] == "detail" and x["status"] == 200 for x in rs)
                gone += all(x["status"] == 404 for x in rs)
        exp[run] = (n_index, len(linked[run]), ok, gone, missing)
    got = {r.run_id: (r.n_index_pages, r.n_linked, r.n_fetched_ok, r.n_gone, r.n_not_stored)
           for r in C.crawl_coverage_by_run(spark, d).collect()}
    assert got == exp


def test_pagination_defects(spark, d):
    rows = distinct_pages(d)
    current = {}
    for r in rows:
        if r["status"] == 200 and r["html"] is not None:
            if r["url"] not in current or r["page_id"] < current[r["url"]]["page_id"]:
                current[r["url"]] = r

    def number(u):
        if "/page/" not in u:
            return 1
        m = re.match(r"[0-9]+", u.rsplit("/page/", 1)[1])
        return int(m.group(0)) if m else None

    exp = {}
    for url in {r["url"] for r in rows if r["kind"] == "index"}:
        cur = current.get(url)
        if cur is None or cur["kind"] == "detail":
            continue
        href = index_links(cur["html"])[1]
        nxt = ORIGIN + href if href is not None and "page" in href else None
        if href is not None and nxt is None:
            exp[url] = (href, "rejected")
        elif nxt is not None and nxt not in current:
            exp[url] = (href, "missing")
        elif nxt is not None and number(nxt) is not None and number(url) is not None \
                and number(nxt) <= number(url):
            exp[url] = (href, "backward")
    got = {r.url: (r.next_href, r.defect) for r in C.pagination_defects(spark, d).collect()}
    assert got == exp


def test_orphans_are_stored_details_outside_the_walk(spark, d):
    rows = distinct_pages(d)
    reached = {r.url for r in C.reachable_pages(spark, d).collect()}
    ok_urls = {r["url"] for r in detail_ok(rows)}
    exp = {}
    for url in ok_urls - reached:
        copies = [r for r in rows if r["url"] == url and r["kind"] == "detail"]
        exp[url] = (len(copies), min(r["fetched_at"] for r in copies).replace(tzinfo=None))
    got = {r.url: (r.n_copies, r.first_fetched) for r in C.orphan_detail_pages(spark, d).collect()}
    assert got == exp


FIELD_ORDER = ("Title", "Price", "Make", "Model", "Fuel", "Transmission", "Color", "Class", "Km",
               "Used_since", "Body_style", "City", "Link")


def test_extract_listings_records(spark, d):
    exp = {r["page_id"]: tuple(record(r["html"], r["url"])[f] for f in FIELD_ORDER)
           for r in detail_ok(distinct_pages(d))}
    got = {r.page_id: tuple(r[f] for f in FIELD_ORDER)
           for r in P.extract_listings(spark, d).collect()}
    assert got == exp


def test_detail_pages_to_listings_first_copy(spark, d):
    first = {}
    for r in sorted(detail_ok(distinct_pages(d)), key=lambda r: r["page_id"]):
        first.setdefault(r["url"], r)
    got = {r.link: (r.page_id, r.price, r.make) for r in P.detail_pages_to_listings(spark, d).collect()}
    exp = {}
    for url, r in first.items():
        rec = record(r["html"], url)
        p = rec["Price"]
        exp[url] = (r["page_id"], int(p.split(".")[0]) if price_ok(p) else None, rec["Make"] or None)
    assert got == exp


def test_pagination_chain_positions(spark, d):
    rows = distinct_pages(d)
    current = {}
    for r in rows:
        if r["status"] == 200 and r["html"] is not None:
            if r["url"] not in current or r["page_id"] < current[r["url"]]["page_id"]:
                current[r["url"]] = r
    exp = {}
    for start in {r["start_url"] for r in runs_of(d)}:
        if start not in current:
            continue
        chain, url = [], start
        while True:
            chain.append(url)
            cur = current[url]
            href = index_links(cur["html"])[1] if cur["kind"] != "detail" else None
            nxt = ORIGIN + href if href is not None and "page" in href else None
            if nxt is None:
                end = "end"
            elif nxt not in current:
                end = "missing"
            elif nxt in chain:
                end = "loop"
            else:
                url = nxt
                continue
            break
        for i, u in enumerate(chain):
            exp[(start, u)] = (i, end if i == len(chain) - 1 else None)
    got = {(r.start_url, r.url): (r.position, r.end_reason)
           for r in C.pagination_chain_positions(spark, d).collect()}
    assert got == exp


def test_feed_pages_reconcile(spark, d):
    from listingflow.plans.feed import segments_of
    from listingflow.operators.records import feed_reason
    from listingflow.sources.tables import feed_at, runs_at
    from pyspark.sql import functions as F
    seg = segments_of(feed_at(spark, d), runs_at(spark, d)).filter(
        feed_reason().isNull() & F.col("run_id").isNotNull()).collect()
    fed = {}
    for r in sorted(seg, key=lambda r: r.line_id):
        fed.setdefault((r.run_id, r.Link), tuple((r[f] or "") for f in FIELD_ORDER))
    rebuilt = {}
    first = {}
    for r in sorted(detail_ok(distinct_pages(d)), key=lambda r: (r["fetched_at"], r["page_id"])):
        first.setdefault((r["run_id"], r["url"]), r)
    for k, r in first.items():
        rec = record(r["html"], r["url"])
        rebuilt[k] = tuple((rec[f] or "") for f in FIELD_ORDER)
    exp = {}
    for run in {r["run_id"] for r in distinct_pages(d)}:
        f = {k[1]: v for k, v in fed.items() if k[0] == run}
        b = {k[1]: v for k, v in rebuilt.items() if k[0] == run}
        both = set(f) & set(b)
        eq = sum(1 for k in both if f[k] == b[k])
        exp[run] = (len(f), len(b), eq, len(both) - eq, len(set(f) - set(b)), len(set(b) - set(f)))
    got = {r.run_id: (r.n_feed, r.n_rebuilt, r.n_equal, r.n_different, r.n_only_feed,
                      r.n_only_pages) for r in C.feed_pages_reconcile(spark, d).collect()}
    assert got == exp
