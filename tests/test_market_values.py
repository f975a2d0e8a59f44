"""Market summaries and histories against values worked out in plain Python."""

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest

from listingflow.operators import market as M
from listingflow.plans import feed, market

# (city, km, year, price) of made-up listings.
ROWS = [("Giza", 10, 2018, 100), ("Giza", 24999, 2018, 50000), ("Giza", 25000, 2019, None), ("Luxor", None, 2021, 49999),
        (None, 60000, None, 0)]


@pytest.fixture(scope="module")
def listings(spark):
    return spark.createDataFrame(ROWS, "city string, km long, used_since int, price long")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_shares_of_all_listings(listings):
    assert rows(M.summary_by_city(listings).select("city", "n_listings", "n_priced", "median_price", "share")) == {
        ("Giza", 3, 2, 25050.0, 0.6), ("Luxor", 1, 1, 49999.0, 0.2), (None, 1, 1, 0.0, 0.2)}
    assert rows(M.mileage_distribution(listings)) == {(0, 2, 0.5), (25000, 1, 0.25), (50000, 1, 0.25)}
    assert rows(M.age_distribution(listings)) == {(2018, 2, 0.5), (2019, 1, 0.75), (2021, 1, 1.0)}
    assert rows(M.price_distribution(listings)) == {(0, 3), (50000, 1)}
    assert rows(M.price_trend(listings).select("bucket", "median_price", "median_change")) == {
        (2018, 25050.0, None), (2019, None, None), (2021, 49999.0, None)}


def test_approximate_cube_keeps_its_bound(spark, odd):
    prices = defaultdict(list)
    for r in market.current(spark, odd, ["make", "city", "price"]).collect():
        band = None if r.price is None else r.price // 50000 * 50000
        for gid, gone in enumerate(itertools.product((0, 1), repeat=3)):
            key = tuple(None if g else v for g, v in zip(gone, (r.make, r.city, band)))
            prices[(*key, gid)].append(r.price)
    cube = market.brand_city_cube_approx(spark, odd).collect()
    assert len(cube) == len(prices)
    for r in cube:
        group = prices[r.make, r.city, r.price_band, r.gid]
        known = sorted(p for p in group if p is not None)
        assert (r.n_listings, r.n_priced) == (len(group), len(known))
        if known:
            assert bisect_right(known, r.median_price) >= 0.49 * len(known)
            assert len(known) - bisect_left(known, r.median_price) >= 0.49 * len(known)
            assert abs(r.median_price - median(known)) <= known[-1] - known[0]
        else:
            assert r.median_price is None


def test_distinct_cars(spark, odd):
    listings = market.current(spark, odd).collect()
    car = {r.line_id: r.line_id for r in listings}

    def root(x):
        while car[x] != x:
            x = car[x]
        return x

    first = {}
    for r in listings:
        traits = (r.make, r.model, r.used_since, r.km, r.city)
        for key in [r.link.split("?")[0].rstrip("/"), *([traits] if None not in traits else [])]:
            car[root(r.line_id)] = root(first.setdefault(key, r.line_id))
    groups = defaultdict(list)
    for r in listings:
        groups[root(r.line_id)].append(r)
    right = set()
    for g in groups.values():
        known = [r.price for r in g if r.price is not None]
        last = max(g, key=lambda r: r.line_id)
        right.add((min(r.link for r in g), len(g), min(known, default=None), max(known, default=None),
                   last.line_id, last.make, last.model, last.used_since, last.km, last.city))
    assert len(right) < len(listings)
    assert rows(market.distinct_cars(spark, odd)) == right


def test_listing_history(spark, odd):
    runs = {r.run_id: r.started_at for r in feed.runs_at(spark, odd).collect()}
    run_of = {r.line_id: r.run_id for r in feed.feed_run_segments(spark, odd).collect()}
    file_of = {r.line_id: r.feed_file for r in feed.feed_at(spark, odd).select("line_id", "feed_file").collect()}
    stretches = defaultdict(list)
    lines = feed.R.type_listings(feed.valid_lines(spark, odd)).collect()
    for r in sorted(lines, key=lambda r: r.line_id):
        versions = stretches[file_of[r.line_id], r.link]
        values = tuple(r[c] for c in r.asDict() if c not in ("line_id", "link"))
        if not versions or versions[-1][1] != values:
            versions.append([runs.get(run_of[r.line_id]), values, 0])
        versions[-1][2] += 1
    right = set()
    for (file, link), versions in stretches.items():
        for i, (start, values, n) in enumerate(versions):
            last = i + 1 == len(versions)
            right.add((file, link, i + 1, start, None if last else versions[i + 1][0], last, n, *values))
    assert max(r[2] for r in right) > 1
    assert rows(feed.listing_history(spark, odd)) == right


def test_approximate_quartiles_are_near_their_rank(spark, sf01):
    prices = defaultdict(list)
    for r in market.current(spark, sf01, ["make", "price"]).filter("price is not null").collect():
        prices[r.make].append(r.price)
    found = market.approx_price_quantiles_by_make(spark, sf01).collect()
    assert {r.make: r.n_priced for r in found} == {m: len(p) for m, p in prices.items()}
    for r in found:
        known = sorted(prices[r.make])
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = bisect_left(known, value) + 1, bisect_right(known, value)
            assert low <= high
            slack = 0.01 * len(known) + 1
            assert low - slack <= q * len(known) <= high + slack


def test_approximate_distinct_links_and_top_models(spark, sf01):
    lines = feed.valid_lines(spark, sf01).select("City", "Link", "Make", "Model").collect()
    links, models = defaultdict(list), Counter((r.Make, r.Model) for r in lines)
    for r in lines:
        links[r.City].append(r.Link)
    found = market.approx_distinct_links_by_city(spark, sf01).collect()
    assert {r.City: r.n_lines for r in found} == {c: len(x) for c, x in links.items()}
    for r in found:
        exact = len(set(links[r.City]))
        assert abs(r.approx_links - exact) <= (2 if exact < 40 else 0.05 * exact)
    top = {(r.Make, r.Model): r.est_lines for r in market.approx_top_models(spark, sf01).collect()}
    slack = 0.001 * len(lines)
    assert len(top) == min(20, len(models))
    assert all(models[m] <= n <= models[m] + slack for m, n in top.items())
    least = sorted(models.values(), reverse=True)[:20][-1]
    assert {m for m, n in models.items() if n > least + slack} <= set(top)
