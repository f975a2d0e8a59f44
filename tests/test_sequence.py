"""Bucketed running values against plain Python, with tiny buckets and a hot group."""

import random

from pyspark.sql import functions as F

from listingflow.operators.records import first_per_key, last_per_key
from listingflow.operators.sequence import running_count, running_max_before


def rows(seed=7, n=400):
    rnd = random.Random(seed)
    ids = rnd.sample(range(10_000), n)
    # One group holds about a third of the rows.
    return [(("hot" if rnd.random() < 0.34 else f"g{rnd.randrange(20)}"), i,
             rnd.random() < 0.2, rnd.randrange(1000)) for i in ids]


def test_running_count_and_max(spark):
    data = rows()
    df = spark.createDataFrame(data, "g string, id long, flag boolean, v long")
    for width in (1, 16, 1 << 20):
        got_c = {r.id: r.c for r in running_count(df, ["g"], "id", F.col("flag"), "c",
                                                   width=width).collect()}
        got_m = {r.id: r.m for r in running_max_before(df, ["g"], "id", "v", "m",
                                                        width=width).collect()}
        for g, i, _, _ in data:
            mine = [r for r in data if r[0] == g and r[1] <= i]
            assert got_c[i] == sum(1 for r in mine if r[2])
            before = [r[3] for r in mine if r[1] < i]
            assert got_m[i] == (max(before) if before else None)


def test_first_and_last_per_key_ignore_partitioning(spark):
    data = rows(11)
    df = spark.createDataFrame(data, "g string, id long, flag boolean, v long")
    a = sorted(map(tuple, first_per_key(df, "g", "id").collect()))
    b = sorted(map(tuple, first_per_key(df.repartition(7, "v"), "g", "id").collect()))
    assert a == b
    want = {}
    for g, i, f, v in data:
        if g not in want or i < want[g][0]:
            want[g] = (i, f, v)
    assert {r[0]: tuple(r[1:]) for r in a} == want
    last = {r.g: r.id for r in last_per_key(df, "g", "id").collect()}
    assert last == {g: max(r[1] for r in data if r[0] == g) for g in want}
