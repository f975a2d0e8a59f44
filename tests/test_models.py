"""Held-out accuracy of the learned jobs, and that they are repeatable."""

import pytest
from pyspark.sql import functions as F

from listingflow.plans import models as P


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_price_model_held_out_error(spark, request, which):
    d = request.getfixturevalue(which)
    out = P.price_model(spark, d)
    err = out.select(F.median(F.abs(F.col("predicted") - F.col("price")) / F.col("price"))).first()[0]
    assert err <= 0.35
    assert out.filter(F.col("predicted") <= 0).count() == 0
    again = P.price_model(spark, d)
    a = sorted((r.link, round(r.predicted, 6)) for r in out.collect())
    b = sorted((r.link, round(r.predicted, 6)) for r in again.collect())
    assert a == b


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_make_from_title_held_out_accuracy(spark, request, which):
    d = request.getfixturevalue(which)
    out = P.make_from_title(spark, d)
    held = out.filter("held_out")
    acc = held.select(F.avg((F.col("make") == F.col("predicted_make")).cast("double"))).first()[0]
    assert acc >= 0.9
    n_titles = P.current(spark, d).filter(F.col("title").isNotNull()).count()
    assert out.count() == n_titles
    assert out.filter(F.col("predicted_make").isNull()).count() == 0
