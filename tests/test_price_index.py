"""The price index on made-up adverts with known monthly changes, and on the feed."""

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest

from listingflow.operators.price_index import repeat_price_index
from listingflow.plans import feed as P
from listingflow.plans import lifetimes as T
from listingflow.plans.market import cars_of_links
from listingflow.sources.tables import runs_at

MONTHS = [datetime.date(2026, m, 1) for m in range(1, 7)]


def test_known_changes_come_back_whatever_cars_are_on_offer(spark):
    level = [1.0, 1.1, 0.9, 1.2, 1.5]
    # Dear cars come late and cheap ones leave early, so plain means would rise far more.
    rows = [(f"car {i}", MONTHS[m], 1000 * (i + 1) * 10 ** (i // 10) * level[m])
            for i in range(30) for m in range(5) if i // 10 <= m <= i // 10 + 2 and (i + m) % 4]
    rows.append(("alone", MONTHS[5], 700.0))
    found = repeat_price_index(spark.createDataFrame(rows, "car_id string, month date, price double")).collect()
    assert [r.month for r in found] == MONTHS
    assert [r.price_index for r in found[:5]] == pytest.approx([100 * x for x in level])
    assert found[5].price_index is None and (found[5].n_cars, found[5].n_pairs) == (1, 0)


def test_no_prices(spark):
    assert repeat_price_index(spark.createDataFrame([], "car_id string, month date, price long")).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_index_of_the_feed_is_the_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cars = {r.link: r.car_id for r in cars_of_links(spark, data_dir)[1].collect()}
    starts = {r.run_id: r.started_at.date().replace(day=1) for r in runs_at(spark, data_dir).collect()}
    typed = {r.line_id: r.price for r in P.type_listings(spark, data_dir).collect()}
    prices = defaultdict(dict)
    for r in sorted(P.records_with_runs(spark, data_dir).filter("run_id is not null").collect(), key=lambda r: r.line_id):
        if typed[r.line_id]:
            prices[cars[r.Link]][starts[r.run_id]] = typed[r.line_id]
    months = sorted({m for p in prices.values() for m in p})
    pairs = [(a, b, math.log(p[b] / p[a])) for p in prices.values() for a, b in zip(sorted(p), sorted(p)[1:])]
    design = np.array([[(m == b) - (m == a) for m in months[1:]] for a, b, _ in pairs], dtype=float)
    levels = [0.0, *np.linalg.lstsq(design, np.array([x for *_, x in pairs]), rcond=None)[0]]
    found = T.repeat_advert_price_index(spark, data_dir).collect()
    assert [(r.month, r.n_cars, r.n_pairs) for r in found] == [
        (m, sum(m in p for p in prices.values()), sum(b == m for _, b, _ in pairs)) for m in months]
    for row, level, month in zip(found, levels, months):
        connected = month == months[0] or any(month in (a, b) for a, b, _ in pairs)
        assert row.price_index == (pytest.approx(100 * math.exp(level)) if connected else None)
