"""Feed-history jobs against plain-Python versions computed line by line."""

import re
from collections import defaultdict

import duckdb
import pytest

from listingflow.plans import feed as P
from listingflow.schema import FIELDS

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def load(data_dir, table):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{data_dir}/{table}.parquet'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def reason(link):
    if link == "Link":
        return "header"
    if link is None or link == "":
        return "no_link"
    if not (link.startswith("http://") or link.startswith("https://")) or any(
            c in WS for c in link):
        return "bad_link"
    return None


def segments(lines, runs):
    by_file = defaultdict(list)
    for ln in lines:
        by_file[ln["feed_file"]].append(ln)
    order = defaultdict(list)
    for r in sorted(runs, key=lambda r: (r["started_at"], r["run_id"])):
        order[r["feed_uri"]].append(r["run_id"])
    out = {}
    for f, ls in by_file.items():
        seg = 0
        for ln in sorted(ls, key=lambda x: x["line_id"]):
            if ln["Link"] == "Link":
                seg += 1
            run = order[f][seg - 1] if 0 < seg <= len(order[f]) else None
            out[ln["line_id"]] = (seg, run)
    return out


def price_of(p):
    if p is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", p):
        return None
    v = int(p.split(".")[0])
    return v if v < 2**63 else None


@pytest.fixture(params=["sf01", "odd"])
def data(request):
    d = request.getfixturevalue(request.param)
    return d, load(d, "feed_rows"), load(d, "crawl_runs")


def test_validate_feed_rows(spark, data):
    d, lines, _ = data
    got = {r.line_id: (r.valid, r.reason) for r in P.validate_feed_rows(spark, d).collect()}
    exp = {ln["line_id"]: (reason(ln["Link"]) is None, reason(ln["Link"])) for ln in lines}
    assert got == exp


def test_feed_run_segments(spark, data):
    d, lines, runs = data
    got = {r.line_id: (r.segment, r.run_id, r.is_header)
           for r in P.feed_run_segments(spark, d).collect()}
    seg = segments(lines, runs)
    exp = {ln["line_id"]: (*seg[ln["line_id"]], ln["Link"] == "Link") for ln in lines}
    assert got == exp


def valid(lines):
    return sorted((ln for ln in lines if reason(ln["Link"]) is None), key=lambda x: x["line_id"])


def test_dedupe_listings(spark, data):
    d, lines, _ = data
    first = {}
    for ln in sorted(lines, key=lambda x: x["line_id"]):
        if ln["Link"] is not None and ln["Link"] not in first:
            first[ln["Link"]] = ln
    got = {r.Link: r.line_id for r in P.dedupe_listings(spark, d).collect()}
    assert got == {k: v["line_id"] for k, v in first.items()}
    again = P.dedupe_listings(spark, d)
    assert sorted(map(tuple, again.collect())) == sorted(
        map(tuple, P.R.dedupe_listings(again.repartition(3)).select(*again.columns).collect()))


def test_price_changes(spark, data):
    d, lines, _ = data
    last, exp = {}, set()
    for ln in valid(lines):
        p = price_of(ln["Price"])
        if p is None:
            continue
        old = last.get(ln["Link"])
        if old is not None and old != p:
            exp.add((ln["Link"], ln["line_id"], old, p, round((p - old) / old, 9)))
        last[ln["Link"]] = p
    got = {(r.link, r.line_id, r.old_price, r.new_price, round(r.pct, 9))
           for r in P.price_changes(spark, d).collect()}
    assert got == exp


def test_listing_lifetime(spark, data):
    d, lines, runs = data
    seg = segments(lines, runs)
    acc = defaultdict(lambda: [set(), [], []])
    for ln in valid(lines):
        run = seg[ln["line_id"]][1]
        a = acc[ln["Link"]]
        if run is not None:
            a[0].add(run)
        a[1].append(ln["line_id"])
    got = {r.link: (r.n_runs, r.first_line_id, r.last_line_id, r.first_seen is None)
           for r in P.listing_lifetime(spark, d).collect()}
    exp = {k: (len(a[0]), min(a[1]), max(a[1]), not a[0]) for k, a in acc.items()}
    assert got == exp


def test_delisted_listings(spark, data):
    d, lines, runs = data
    seg = segments(lines, runs)
    by_id = {r["run_id"]: r for r in runs}
    seen = defaultdict(set)
    for ln in valid(lines):
        run = seg[ln["line_id"]][1]
        if run is not None:
            seen[ln["Link"]].add(run)
    exp = {}
    for link, rs in seen.items():
        last = max(rs, key=lambda r: (by_id[r]["started_at"], r))
        later = [r for r in runs if r["feed_uri"] == by_id[last]["feed_uri"]
                 and r["started_at"] > by_id[last]["started_at"]
                 and r["finish_reason"] == "finished"]
        if later:
            nxt = min(later, key=lambda r: (r["started_at"], r["run_id"]))["run_id"]
            exp[link] = (last, nxt)
    got = {r.link: (r.last_run, r.next_finished_run)
           for r in P.delisted_listings(spark, d).collect()}
    assert got == exp


def test_feed_rerun_duplicates(spark, data):
    d, lines, runs = data
    seg = segments(lines, runs)
    prev, acc = {}, defaultdict(lambda: [None, 0, 0, 0])
    for ln in valid(lines):
        key = (ln["feed_file"], ln["Link"])
        s, run = seg[ln["line_id"]]
        a = acc[(ln["feed_file"], s)]
        a[0] = run
        a[1] += 1
        rec = tuple((ln[f] or "") for f in FIELDS)
        if key not in prev:
            a[2] += 1
        elif prev[key] != rec:
            a[3] += 1
        prev[key] = rec
    got = {(r.feed_file, r.segment): (r.run_id, r.n_records, r.n_new, r.n_repeat, r.n_changed)
           for r in P.feed_rerun_duplicates(spark, d).collect()}
    exp = {k: (a[0], a[1], a[2], a[1] - a[2], a[3]) for k, a in acc.items()}
    assert got == exp


def test_latest_listing_state(spark, data):
    d, lines, _ = data
    last, n = {}, defaultdict(int)
    for ln in valid(lines):
        last[ln["Link"]] = ln["line_id"]
        n[ln["Link"]] += 1
    got = {r.link: (r.line_id, r.n_lines) for r in P.latest_listing_state(spark, d).collect()}
    assert got == {k: (v, n[k]) for k, v in last.items()}


def test_upsert_is_idempotent(spark, data):
    d, _, _ = data
    lines = P.valid_lines(spark, d).select("feed_file", *P.RECORD)
    once = P.upsert_latest(None, lines)
    twice = P.upsert_latest(once, lines)
    assert sorted(map(tuple, once.collect())) == sorted(
        map(tuple, twice.select(*once.columns).collect()))


def test_listing_table_merge(spark, data):
    d, lines, _ = data
    firsts = {}
    for ln in valid(lines):
        firsts.setdefault(ln["feed_file"], ln["line_id"])
    table = {}
    for f in sorted(firsts, key=firsts.get):
        batch = {}
        for ln in valid(lines):
            if ln["feed_file"] == f and ln["Link"] not in batch:
                batch[ln["Link"]] = ln["line_id"]
        for k, v in batch.items():
            table.setdefault(k, v)
    got = {r.Link: r.line_id for r in P.listing_table_merge(spark, d).collect()}
    assert got == table


def test_merge_twice_changes_nothing(spark, data):
    d, _, _ = data
    lines = P.valid_lines(spark, d).select("feed_file", *P.RECORD)
    once = P.merge_insert_only(None, lines)
    twice = P.merge_insert_only(once, lines)
    assert once.count() == twice.count()


def test_url_variant_groups(spark, data):
    d, lines, _ = data
    n = defaultdict(int)
    for ln in valid(lines):
        n[ln["Link"]] += 1

    def canon(u):
        c = u.split("?", 1)[0]
        return c[:-1] if c.endswith("/") else c
    groups = defaultdict(set)
    for link in n:
        groups[canon(link)].add(link)
    exp = {link: (canon(link), len(groups[canon(link)]), n[link])
           for link in n if len(groups[canon(link)]) >= 2}
    got = {r.link: (r.canon, r.n_variants, r.n_lines)
           for r in P.url_variant_groups(spark, d).collect()}
    assert got == exp


def test_strip_fields(spark, data):
    d, lines, _ = data
    got = {r.line_id: r for r in P.strip_fields(spark, d).collect()}
    for ln in lines:
        r = got[ln["line_id"]]
        for f in FIELDS:
            v = ln[f]
            want = v if f in ("Title", "Price") or v is None else v.strip()
            assert r[f] == want, (f, v, r[f])


def test_profile_listings(spark, data):
    d, lines, _ = data
    vs = valid(lines)
    got = {r.field: (r.n_rows, r.n_missing, r.n_distinct)
           for r in P.profile_listings(spark, d).collect()}
    for f in FIELDS:
        vals = [ln[f] for ln in vs]
        miss = sum(1 for v in vals if v is None or v == "")
        dist = len({v for v in vals if v not in (None, "")})
        assert got[f] == (len(vs), miss, dist)


def test_type_listings(spark, data):
    d, lines, _ = data
    got = {r.line_id: r for r in P.type_listings(spark, d).collect()}
    for ln in lines:
        r = got[ln["line_id"]]
        assert r.price == price_of(ln["Price"])
        km = (ln["Km"] or "").replace(",", "")
        m = re.match(r"[0-9]+", km)
        assert r.km == (int(m.group(0)) if m and int(m.group(0)) < 2**63 else None)
        y = ln["Used_since"]
        assert r.used_since == (int(y) if y is not None and re.fullmatch(r"[0-9]{4}", y) else None)
        assert r.make == (ln["Make"] or None)
