"""Market summaries over typed current listings.

Every summary is a hash aggregation with map-side partial aggregation, so a hot
brand (one make may hold a large share of all listings) is reduced to one row per
task before the shuffle.  Windows only ever run over already-aggregated rows
(one row per year, band, brand-in-city and so on), never over raw listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.text import PY_WHITESPACE

MEASURES = ("n_listings", "n_priced", "min_price", "median_price", "max_price", "avg_price")
FEATURES = ("fuel", "transmission", "color", "trim_class", "body_style")


def measures(price: str = "price", exact: bool = True, accuracy: int = 10000) -> list[Column]:
    """The shared measures: volume, priced volume, min/median/max/mean price.

    ``exact`` uses Spark's exact ``median`` (the mean of the two middle values for
    an even count); it holds each group's distinct prices, which stay few because
    prices repeat.  ``exact=False`` switches to ``percentile_approx`` with bounded
    memory for feeds where that matters.
    """
    p = F.col(price)
    median = (F.median(p) if exact
              else F.percentile_approx(p, 0.5, accuracy).cast("double"))
    return [
        F.count(F.lit(1)).alias("n_listings"),
        F.count(p).alias("n_priced"),
        F.min(p).alias("min_price"),
        median.alias("median_price"),
        F.max(p).alias("max_price"),
        F.avg(p).alias("avg_price"),
    ]


def band(c, width: int) -> Column:
    """The largest multiple of ``width`` not above the value."""
    col = F.col(c) if isinstance(c, str) else c
    return col - F.pmod(col, F.lit(width))


def total() -> Column:
    """All listings of a summary: the sum of ``n_listings`` over its (few) rows."""
    return F.sum("n_listings").over(Window.partitionBy(F.lit(0)))


def summary_by(df: DataFrame, dims: Sequence[str], exact: bool = True) -> DataFrame:
    """The shared measures per group of ``dims`` (NULL is a group of its own)."""
    return df.groupBy(*dims).agg(*measures(exact=exact))


def summary_by_make(df: DataFrame, by_model: bool = False, top: int | None = None,
                    exact: bool = True) -> DataFrame:
    """Volume and price per brand (and model); ``top`` keeps the k largest brands."""
    dims = ["make", "model"] if by_model else ["make"]
    out = summary_by(df, dims, exact)
    if top is not None:
        out = top_rows(out, top)
    return out


def top_rows(summary: DataFrame, k: int, by: str = "n_listings", name: str = "make") -> DataFrame:
    """The k rows with the largest ``by``, ties by ``name`` in binary order, NULL last.

    ``orderBy().limit()`` plans a per-task top-k followed by one merge of k rows
    per task; the rank is numbered on those k rows only.
    """
    order = [F.col(by).desc(), F.col(name).asc_nulls_last()]
    top = summary.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in summary.columns])


def summary_by_city(df: DataFrame, exact: bool = True) -> DataFrame:
    """Volume, price and share of all listings per city."""
    out = summary_by(df, ["city"], exact)
    return out.withColumn("share", F.col("n_listings") / total())


def price_distribution(df: DataFrame, width: int = 50000) -> DataFrame:
    """Histogram of priced listings over bands [price_band, price_band + width)."""
    priced = df.filter(F.col("price").isNotNull())
    return priced.groupBy(band("price", width).alias("price_band")).agg(
        F.count(F.lit(1)).alias("n_listings"))


def summary_by_feature(df: DataFrame, features: Sequence[str] = FEATURES,
                       exact: bool = True) -> DataFrame:
    """Measures per (feature, value) for each listed feature column."""
    long = df.select("price", *features).unpivot(
        ["price"], list(features), "feature", "value")
    return summary_by(long, ["feature", "value"], exact)


def price_trend(df: DataFrame, axis: str = "used_since", width: int = 1,
                exact: bool = True) -> DataFrame:
    """Measures per bucket of ``axis`` and the median change from the previous bucket."""
    rows = df.filter(F.col(axis).isNotNull())
    bucket = F.col(axis) if width == 1 else band(axis, width)
    out = rows.groupBy(bucket.alias("bucket")).agg(*measures(exact=exact))
    prev = F.lag("median_price").over(Window.orderBy("bucket"))
    return out.withColumn("median_change", F.col("median_price") - prev)


def dashboard_cube(df: DataFrame, dims: Sequence[str] = ("make", "city", "price_band"),
                   width: int = 50000, exact: bool = True) -> DataFrame:
    """Totals for every subset of the slicers; ``gid`` marks the rolled-up ones."""
    src = df.withColumn("price_band", band("price", width)) if "price_band" in dims else df
    out = src.cube(*dims).agg(F.grouping_id().cast("int").alias("gid"), *measures(exact=exact))
    return out


def rollup_make_model(df: DataFrame, exact: bool = True) -> DataFrame:
    """Totals per (make, model), per make and overall."""
    return df.rollup("make", "model").agg(
        F.grouping_id().cast("int").alias("gid"), *measures(exact=exact))


def price_by_make_year(df: DataFrame, exact: bool = True) -> DataFrame:
    """Measures per (make, year in use), skipping listings without a year."""
    return summary_by(df.filter(F.col("used_since").isNotNull()), ["make", "used_since"], exact)


def mileage_distribution(df: DataFrame, width: int = 25000) -> DataFrame:
    """Histogram of listings with a mileage over bands of ``width`` km, with shares."""
    rows = df.filter(F.col("km").isNotNull())
    out = rows.groupBy(band("km", width).alias("km_band")).agg(
        F.count(F.lit(1)).alias("n_listings"))
    return out.withColumn("share", F.col("n_listings") / total())


def age_distribution(df: DataFrame) -> DataFrame:
    """Listings per year in use and the cumulative share from the oldest year."""
    rows = df.filter(F.col("used_since").isNotNull())
    out = rows.groupBy("used_since").agg(F.count(F.lit(1)).alias("n_listings"))
    running = F.sum("n_listings").over(
        Window.orderBy("used_since").rowsBetween(Window.unboundedPreceding, 0))
    return out.withColumn("cum_share", running / total())


def price_percentiles(df: DataFrame, by: Sequence[str] = ("make",),
                      fractions=(0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Exact linearly interpolated percentiles of price per group."""
    priced = df.filter(F.col("price").isNotNull())
    out = priced.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.percentile(F.col("price"), list(fractions)).alias("_p"))
    names = [f"p{round(q * 100)}" for q in fractions]
    return out.select(*by, "n_priced", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_price_quantiles(df: DataFrame, by: Sequence[str] = ("make",),
                           fractions=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Quantiles with rank error at most n/accuracy, in memory independent of n."""
    priced = df.filter(F.col("price").isNotNull())
    out = priced.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.percentile_approx(F.col("price"), list(fractions), accuracy).alias("_q"))
    names = [f"p{round(q * 100)}" for q in fractions]
    return out.select(*by, "n_priced", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL brand is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in keys])


def price_outliers_iqr(df: DataFrame, k: float = 1.5, min_priced: int = 4) -> DataFrame:
    """Priced listings more than k*IQR below q1 or above q3 of their brand.

    The per-brand quartiles are one row per brand; the join back to listings is
    many-to-one, which adaptive execution broadcasts when the brand table is small
    and splits by skew otherwise.
    """
    stats = (price_percentiles(df, ["make"], (0.25, 0.75))
             .filter(F.col("n_priced") >= min_priced)
             .select("make", F.col("p25").alias("q1"), F.col("p75").alias("q3")))
    priced = df.filter(F.col("price").isNotNull()).select("link", "make", "price")
    j = null_safe_join(priced, stats, ["make"])
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("price") < F.col("q1") - k * iqr, F.lit("low"))
            .when(F.col("price") > F.col("q3") + k * iqr, F.lit("high")))
    return j.withColumn("side", side).filter(F.col("side").isNotNull()).select(
        "link", "make", "price", "q1", "q3", "side")


def city_make_share(df: DataFrame) -> DataFrame:
    """Per (city, make): listings, share within the city and rank by volume."""
    counts = df.groupBy("city", "make").agg(F.count(F.lit(1)).alias("n_listings"))
    per_city = Window.partitionBy("city")
    ranked = Window.partitionBy("city").orderBy(F.col("n_listings").desc())
    return counts.select(
        "city", "make", "n_listings",
        (F.col("n_listings") / F.sum("n_listings").over(per_city)).alias("share"),
        F.rank().over(ranked).cast("int").alias("rank"))


def fuel_transmission_crosstab(df: DataFrame) -> DataFrame:
    """Listings and priced listings per (fuel, transmission)."""
    return df.groupBy("fuel", "transmission").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count("price").alias("n_priced"))


def normalized_name(c) -> Column:
    """Lower-cased, trimmed, inner white-space runs collapsed to one space."""
    ws = "[" + "".join(f"\\u{ord(ch):04x}" for ch in PY_WHITESPACE) + "]+"
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(F.regexp_replace(F.lower(col), ws, " "), F.lit(" "))


def make_name_variants(df: DataFrame) -> DataFrame:
    """Brands written more than one way: spellings per normalized name."""
    counts = (df.filter(F.col("make").isNotNull())
              .groupBy(normalized_name("make").alias("norm"), "make")
              .agg(F.count(F.lit(1)).alias("n_listings")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("norm")).cast("int")
    return (counts.withColumn("n_variants", variants)
            .filter(F.col("n_variants") >= 2)
            .select("norm", "make", "n_listings", "n_variants"))


def price_vs_peer_median(df: DataFrame, min_peers: int = 3) -> DataFrame:
    """Each priced listing against the median of its (make, model, year) peers."""
    keys = ["make", "model", "used_since"]
    rows = df.filter(F.col("price").isNotNull() & F.col("make").isNotNull()
                     & F.col("model").isNotNull() & F.col("used_since").isNotNull())
    groups = (rows.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n_peers"), F.median("price").alias("peer_median"))
              .filter(F.col("n_peers") >= min_peers))
    j = rows.select("link", *keys, "price").join(groups, keys)
    return j.select("link", *keys, "price", "n_peers", "peer_median",
                    F.try_divide(F.col("price"), F.col("peer_median")).alias("ratio"))


def near_duplicate_listings(df: DataFrame,
                            keys: Sequence[str] = ("make", "model", "used_since", "km", "city")
                            ) -> DataFrame:
    """Listings sharing all ``keys`` with at least one other Link, by group."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = df.filter(cond)
    groups = (rows.groupBy(*keys)
              .agg(F.count_distinct("link").alias("n_links"),
                   F.min("link").alias("group_key"),
                   F.min("price").alias("min_price"), F.max("price").alias("max_price"))
              .filter(F.col("n_links") >= 2))
    return rows.select("link", *keys).join(groups, keys).select(
        "link", "group_key", "n_links", "min_price", "max_price")


def profile_listings(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: rows, missing (NULL or '') and distinct other values."""
    long = df.select(*[F.col(f).cast("string").alias(f) for f in fields]).unpivot(
        [], list(fields), "field", "value")
    missing = F.col("value").isNull() | (F.col("value") == F.lit(""))
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_distinct(F.when(~missing, F.col("value"))).alias("n_distinct"))
