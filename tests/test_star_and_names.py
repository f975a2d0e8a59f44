"""The star schema joined back together, and near names against all pairs."""

import random
from collections import Counter

import pytest

from listingflow.operators.market import null_safe_join
from listingflow.operators.names import near_names
from listingflow.plans import market as P
from listingflow.plans.feed import feed_to_listing_table


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_joining_the_star_back_gives_the_listings(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    facts = P.dashboard_star_schema(spark, data_dir, str(tmp_path / "star"))
    assert facts.count() == facts.dropna(subset=["model_key", "city_key", "feature_key"]).count() > 0
    for name, (key, columns) in P.DASHBOARD_DIMENSIONS.items():
        rows = spark.read.parquet(f"{tmp_path}/star/{name}")
        n = rows.count()
        assert n == rows.select(key).distinct().count() == rows.select(*columns).distinct().count()
        facts = facts.join(rows, key)
    table = feed_to_listing_table(spark, data_dir)
    assert Counter(map(tuple, facts.select(*table.columns).collect())) == Counter(map(tuple, table.collect()))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_pairs(names):
    """Rows (group, rare, common, n_rare, n_common) of all near pairs."""
    out = set()
    for (g, a), n in names.items():
        for (h, b), m in names.items():
            if g == h and one_edit(a, b) and (n, b) > (m, a):
                out.add((g, b, a, m, n))
    return out


def test_near_names_of_made_up_brands(spark):
    random.seed(8)
    names = {(random.choice(["x", None]), "".join(random.choices("aé\U0001f600b", k=random.randrange(1, 5)))): random.randrange(1, 4)
             for _ in range(150)}
    df = spark.createDataFrame([(g, a, n) for (g, a), n in names.items()], "make string, name string, n long")
    found = near_names(df, "make").collect()
    assert {tuple(r) for r in found} == plain_pairs(names) and len(found) == len(plain_pairs(names)) > 20


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_misspelt_names_of_the_feed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    makes, models = Counter(), Counter()
    for r in feed_to_listing_table(spark, data_dir).collect():
        make, model = (" ".join(x.lower().split()) if x else None for x in (r.make, r.model))
        if make:
            makes[None, make] += 1
            if model:
                models[make, model] += 1
    expected = {("make", *p) for p in plain_pairs(makes)} | {("model", *p) for p in plain_pairs(models)}
    assert {tuple(r) for r in P.misspelt_names(spark, data_dir).collect()} == expected
