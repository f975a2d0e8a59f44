"""Market summaries over current listings, with DuckDB reference SQL for each.

Current listings are the first valid feed line per Link, typed.  Each ``*_SQL``
constant states the same result in DuckDB SQL over the raw ``feed_rows`` table;
the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.urls import canonical_link
from listingflow.operators import market as M
from listingflow.operators.components import connected_components
from listingflow.operators.names import near_names
from listingflow.operators.star import star_schema
from listingflow.plans.feed import current, valid_lines
from listingflow.schema import PY_WHITESPACE
from listingflow.session import new_path, write_table

# Dimension tables of the dashboard: the facts' key column and the columns that it stands for.
DASHBOARD_DIMENSIONS = {
    "models": ("model_key", ["make", "model"]),
    "cities": ("city_key", ["city"]),
    "features": ("feature_key", ["fuel", "transmission", "color", "trim_class", "body_style"]),
}

_WS = "".join(f"\\x{{{ord(c):x}}}" for c in PY_WHITESPACE)

# Current listings in DuckDB: valid lines, first line per Link, typed.
CURRENT_LISTINGS_SQL = rf"""
WITH valid AS (
  SELECT * FROM feed_rows
  WHERE Link IS NOT NULL AND Link <> 'Link' AND Link <> ''
    AND (starts_with(Link, 'http://') OR starts_with(Link, 'https://'))
    AND NOT regexp_matches(Link, '[{_WS}]')
), firsts AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY Link ORDER BY line_id) = 1
), cur AS (
  SELECT line_id, nullif(Title, '') AS title,
    CASE WHEN regexp_full_match(Price, '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(Price, '^([0-9]+)', 1) AS BIGINT) END AS price,
    nullif(Make, '') AS make, nullif(Model, '') AS model, nullif(Fuel, '') AS fuel,
    nullif(Transmission, '') AS transmission, nullif(Color, '') AS color,
    nullif(Class, '') AS trim_class,
    CASE WHEN regexp_matches(replace(Km, ',', ''), '^[0-9]+')
         THEN TRY_CAST(regexp_extract(replace(Km, ',', ''), '^([0-9]+)', 1) AS BIGINT) END AS km,
    CASE WHEN regexp_full_match(Used_since, '[0-9]{{4}}') THEN CAST(Used_since AS INTEGER) END
      AS used_since,
    nullif(Body_style, '') AS body_style, nullif(City, '') AS city, Link AS link
  FROM firsts
)
"""

_M = """count(*) AS n_listings, count(price) AS n_priced, min(price) AS min_price,
  quantile_cont(price, 0.5) AS median_price, max(price) AS max_price,
  CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price"""

FEED_TO_LISTING_TABLE_SQL = CURRENT_LISTINGS_SQL + "SELECT * FROM cur"

SUMMARY_BY_MAKE_SQL = CURRENT_LISTINGS_SQL + f"SELECT make, {_M} FROM cur GROUP BY make"

SUMMARY_BY_MAKE_MODEL_SQL = (CURRENT_LISTINGS_SQL
                             + f"SELECT make, model, {_M} FROM cur GROUP BY make, model")

TOP_MAKES_SQL = CURRENT_LISTINGS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY n_listings DESC, make ASC NULLS LAST) AS INTEGER) AS rank, *
FROM (SELECT make, {_M} FROM cur GROUP BY make)
ORDER BY n_listings DESC, make ASC NULLS LAST LIMIT 10"""

SUMMARY_BY_CITY_SQL = CURRENT_LISTINGS_SQL + f"""
SELECT city, {_M}, count(*) / (SELECT count(*) FROM cur) AS share FROM cur GROUP BY city"""

PRICE_DISTRIBUTION_SQL = CURRENT_LISTINGS_SQL + """
SELECT price - (price % 50000) AS price_band, count(*) AS n_listings
FROM cur WHERE price IS NOT NULL GROUP BY 1"""

SUMMARY_BY_FEATURE_SQL = CURRENT_LISTINGS_SQL + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, {_M} FROM cur GROUP BY {f}\n"
    for f in M.FEATURES)

PRICE_TREND_BY_YEAR_SQL = CURRENT_LISTINGS_SQL + f"""
SELECT *, median_price - lag(median_price) OVER (ORDER BY bucket) AS median_change
FROM (SELECT used_since AS bucket, {_M} FROM cur WHERE used_since IS NOT NULL GROUP BY 1)"""

PRICE_TREND_BY_KM_SQL = CURRENT_LISTINGS_SQL + f"""
SELECT *, median_price - lag(median_price) OVER (ORDER BY bucket) AS median_change
FROM (SELECT km - (km % 20000) AS bucket, {_M} FROM cur WHERE km IS NOT NULL GROUP BY 1)"""

DASHBOARD_CUBE_SQL = CURRENT_LISTINGS_SQL + f"""
SELECT make, city, price_band, CAST(grouping(make, city, price_band) AS INTEGER) AS gid, {_M}
FROM (SELECT *, price - (price % 50000) AS price_band FROM cur)
GROUP BY CUBE (make, city, price_band)"""

ROLLUP_MAKE_MODEL_SQL = CURRENT_LISTINGS_SQL + f"""
SELECT make, model, CAST(grouping(make, model) AS INTEGER) AS gid, {_M}
FROM cur GROUP BY ROLLUP (make, model)"""

PRICE_BY_MAKE_YEAR_SQL = CURRENT_LISTINGS_SQL + f"""
SELECT make, used_since, {_M} FROM cur WHERE used_since IS NOT NULL GROUP BY make, used_since"""

MILEAGE_DISTRIBUTION_SQL = CURRENT_LISTINGS_SQL + """
SELECT km - (km % 25000) AS km_band, count(*) AS n_listings,
  count(*) / (SELECT count(*) FROM cur WHERE km IS NOT NULL) AS share
FROM cur WHERE km IS NOT NULL GROUP BY 1"""

AGE_DISTRIBUTION_SQL = CURRENT_LISTINGS_SQL + """
SELECT used_since, n_listings,
  sum(n_listings) OVER (ORDER BY used_since) / sum(n_listings) OVER () AS cum_share
FROM (SELECT used_since, count(*) AS n_listings FROM cur WHERE used_since IS NOT NULL GROUP BY 1)"""

PRICE_PERCENTILES_BY_MAKE_SQL = CURRENT_LISTINGS_SQL + """
SELECT make, count(*) AS n_priced,
  quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.25) AS p25,
  quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
  quantile_cont(price, 0.9) AS p90
FROM cur WHERE price IS NOT NULL GROUP BY make"""

PRICE_OUTLIERS_IQR_SQL = CURRENT_LISTINGS_SQL + """
, q AS (
  SELECT make, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM cur WHERE price IS NOT NULL GROUP BY make HAVING count(*) >= 4
)
SELECT link, c.make, price, q1, q3,
  CASE WHEN price < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM cur c JOIN q ON c.make IS NOT DISTINCT FROM q.make
WHERE price IS NOT NULL AND (price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1))"""

CITY_MAKE_SHARE_SQL = CURRENT_LISTINGS_SQL + """
SELECT city, make, n_listings, n_listings / sum(n_listings) OVER (PARTITION BY city) AS share,
  CAST(rank() OVER (PARTITION BY city ORDER BY n_listings DESC) AS INTEGER) AS rank
FROM (SELECT city, make, count(*) AS n_listings FROM cur GROUP BY city, make)"""

FUEL_TRANSMISSION_CROSSTAB_SQL = CURRENT_LISTINGS_SQL + """
SELECT fuel, transmission, count(*) AS n_listings, count(price) AS n_priced
FROM cur GROUP BY fuel, transmission"""

MAKE_NAME_VARIANTS_SQL = CURRENT_LISTINGS_SQL + rf"""
, c AS (
  SELECT trim(regexp_replace(lower(make), '[{_WS}]+', ' ', 'g')) AS norm, make,
    count(*) AS n_listings
  FROM cur WHERE make IS NOT NULL GROUP BY 1, 2
)
SELECT norm, make, n_listings, CAST(count(*) OVER (PARTITION BY norm) AS INTEGER) AS n_variants
FROM c QUALIFY count(*) OVER (PARTITION BY norm) >= 2"""

PRICE_VS_PEER_MEDIAN_SQL = CURRENT_LISTINGS_SQL + """
, r AS (SELECT * FROM cur WHERE price IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
        AND used_since IS NOT NULL),
g AS (SELECT make, model, used_since, count(*) AS n_peers,
        quantile_cont(price, 0.5) AS peer_median
      FROM r GROUP BY ALL HAVING count(*) >= 3)
SELECT link, r.make, r.model, r.used_since, price, n_peers, peer_median,
  price / peer_median AS ratio
FROM r JOIN g USING (make, model, used_since)"""

NEAR_DUPLICATE_LISTINGS_SQL = CURRENT_LISTINGS_SQL + """
, r AS (SELECT * FROM cur WHERE make IS NOT NULL AND model IS NOT NULL AND used_since IS NOT NULL
        AND km IS NOT NULL AND city IS NOT NULL),
g AS (SELECT make, model, used_since, km, city, count(DISTINCT link) AS n_links,
        min(link) AS group_key, min(price) AS min_price, max(price) AS max_price
      FROM r GROUP BY ALL HAVING count(DISTINCT link) >= 2)
SELECT link, group_key, n_links, min_price, max_price
FROM r JOIN g USING (make, model, used_since, km, city)"""


# The typed columns each summary reads; only these are scanned and shuffled.
_COLS_SUMMARY_BY_MAKE = ("make", "price")
_COLS_SUMMARY_BY_MAKE_MODEL = ("make", "model", "price")
_COLS_TOP_MAKES = ("make", "price")
_COLS_SUMMARY_BY_CITY = ("city", "price")
_COLS_PRICE_DISTRIBUTION = ("price",)
_COLS_SUMMARY_BY_FEATURE = ("price", "fuel", "transmission", "color", "trim_class", "body_style")
_COLS_PRICE_TREND_BY_YEAR = ("used_since", "price")
_COLS_PRICE_TREND_BY_KM = ("km", "price")
_COLS_DASHBOARD_CUBE = ("make", "city", "price")
_COLS_ROLLUP_MAKE_MODEL = ("make", "model", "price")
_COLS_PRICE_BY_MAKE_YEAR = ("make", "used_since", "price")
_COLS_MILEAGE_DISTRIBUTION = ("km",)
_COLS_AGE_DISTRIBUTION = ("used_since",)
_COLS_PRICE_PERCENTILES_BY_MAKE = ("make", "price")
_COLS_PRICE_OUTLIERS_IQR = ("make", "price")
_COLS_CITY_MAKE_SHARE = ("city", "make")
_COLS_FUEL_TRANSMISSION_CROSSTAB = ("fuel", "transmission", "price")
_COLS_MAKE_NAME_VARIANTS = ("make",)
_COLS_PRICE_VS_PEER_MEDIAN = ("make", "model", "used_since", "price")
_COLS_NEAR_DUPLICATE_LISTINGS = ("make", "model", "used_since", "km", "city", "price")
_COLS_APPROX_PRICE_QUANTILES_BY_MAKE = ("make", "price")


def summary_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and price of current listings per brand."""
    return M.summary_by_make(current(spark, data_dir, _COLS_SUMMARY_BY_MAKE))


def summary_by_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and price of current listings per brand and model."""
    return M.summary_by_make(current(spark, data_dir, _COLS_SUMMARY_BY_MAKE_MODEL), by_model=True)


def top_makes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brands with the most current listings, ranked, with price measures."""
    return M.summary_by_make(current(spark, data_dir, _COLS_TOP_MAKES), top=k)


def summary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, price and share of all current listings per city."""
    return M.summary_by_city(current(spark, data_dir, _COLS_SUMMARY_BY_CITY))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of current listing prices in bands of 50,000."""
    return M.price_distribution(current(spark, data_dir, _COLS_PRICE_DISTRIBUTION), width=50000)


def summary_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and price per value of fuel, transmission, colour, class and body."""
    return M.summary_by_feature(current(spark, data_dir, _COLS_SUMMARY_BY_FEATURE))


def price_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per year in use and the median change from the previous year."""
    rows = current(spark, data_dir, _COLS_PRICE_TREND_BY_YEAR)
    return M.price_trend(rows, axis="used_since", width=1)


def price_trend_by_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per 20,000 km band and the median change from the previous band."""
    return M.price_trend(current(spark, data_dir, _COLS_PRICE_TREND_BY_KM), axis="km", width=20000)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of make, city and price band."""
    return M.dashboard_cube(current(spark, data_dir, _COLS_DASHBOARD_CUBE))


def brand_city_cube_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard cube with approximate medians (rank error at most n/10000), in bounded memory."""
    return M.dashboard_cube(current(spark, data_dir, _COLS_DASHBOARD_CUBE), exact=False)


def rollup_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (make, model), per make and overall."""
    return M.rollup_make_model(current(spark, data_dir, _COLS_ROLLUP_MAKE_MODEL))


def price_by_make_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per brand and year in use: the depreciation table."""
    return M.price_by_make_year(current(spark, data_dir, _COLS_PRICE_BY_MAKE_YEAR))


def mileage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings per 25,000 km band with shares."""
    return M.mileage_distribution(current(spark, data_dir, _COLS_MILEAGE_DISTRIBUTION), width=25000)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings per year in use with the cumulative share."""
    return M.age_distribution(current(spark, data_dir, _COLS_AGE_DISTRIBUTION))


def price_percentiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price percentiles (10, 25, 50, 75, 90) per brand."""
    return M.price_percentiles(current(spark, data_dir, _COLS_PRICE_PERCENTILES_BY_MAKE))


def price_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings priced beyond 1.5 IQR from their brand's quartiles."""
    return M.price_outliers_iqr(current(spark, data_dir, _COLS_PRICE_OUTLIERS_IQR))


def city_make_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share and rank within each city."""
    return M.city_make_share(current(spark, data_dir, _COLS_CITY_MAKE_SHARE))


def fuel_transmission_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings per fuel and transmission."""
    return M.fuel_transmission_crosstab(current(spark, data_dir, _COLS_FUEL_TRANSMISSION_CROSSTAB))


def make_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written in more than one way."""
    return M.make_name_variants(current(spark, data_dir, _COLS_MAKE_NAME_VARIANTS))


def price_vs_peer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced listings against the median price of same brand, model and year."""
    return M.price_vs_peer_median(current(spark, data_dir, _COLS_PRICE_VS_PEER_MEDIAN))


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different Links with equal brand, model, year, mileage and city."""
    return M.near_duplicate_listings(current(spark, data_dir, _COLS_NEAR_DUPLICATE_LISTINGS))


def cars_of_links(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Real cars behind the current listings, and the car of each Link; both written as tables.

    Listings show one car when their links differ only by slash or query string, or when brand,
    model, year, mileage and city are all known and equal; chains of such matches are one car.
    Every listing is tied to the first listing of its group instead of to all others.
    """
    rows = write_table(current(spark, data_dir, _COLS_NEAR_DUPLICATE_LISTINGS).withColumn(
        "canon", canonical_link(F.col("link"))), "current_listings")
    traits = ["make", "model", "used_since", "km", "city"]
    ties = []
    for keys in (["canon"], traits):
        known = rows.dropna(subset=keys)
        lowest = known.groupBy(*keys).agg(F.min("line_id").alias("first"))
        ties.append(known.join(lowest, keys).select("line_id", "first"))
    cars = connected_components(ties[0].unionByName(ties[1]), "line_id", "first").withColumnRenamed("id", "line_id")
    rows = rows.join(cars, "line_id", "left").withColumn("car", F.coalesce("component_id", "line_id"))
    out = write_table(rows.groupBy("car").agg(
        F.min("link").alias("car_id"), F.count("*").alias("n_links"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.max(F.struct("line_id", *traits)).alias("last")), "cars")
    links = write_table(rows.join(out, "car").select("link", "car_id"), "car_of_link")
    return out.select("car_id", "n_links", "min_price", "max_price", "last.*"), links


def distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real cars behind the current listings, so that a car advertised repeatedly counts once."""
    return cars_of_links(spark, data_dir)[0]


def misspelt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand names, and model names of one brand, that are one typing error apart.

    Names are compared without regard to case and outer white space.
    """
    named = current(spark, data_dir, ["make", "model"]).select(
        *[F.nullif(M.normalized_name(c), F.lit("")).alias(c) for c in ("make", "model")]).filter("make is not null")
    counts = write_table(named.groupBy("make", "model").agg(F.count(F.lit(1)).alias("n")), "name_counts")
    makes = counts.groupBy(F.col("make").alias("name")).agg(F.sum("n").alias("n")).withColumn("make", F.lit(None).cast("string"))
    models = counts.filter("model is not null").withColumnRenamed("model", "name")
    found = [near_names(names, "make").withColumn("field", F.lit(field)) for field, names in (("make", makes), ("model", models))]
    return found[0].unionByName(found[1]).select("field", "make", "rare_name", "common_name", "n_rare", "n_common")


def dashboard_star_schema(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Current listings as facts, with dimension tables for model, city and features.

    Writes all four tables below ``folder``, by default a new one, and returns the facts.
    """
    tables = star_schema(current(spark, data_dir), DASHBOARD_DIMENSIONS, folder or new_path(spark, "dashboard_star"))
    return tables["facts"].select(
        "link", "line_id", "title", "model_key", "city_key", "feature_key", "price", "km", "used_since")


def approx_price_quantiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles per brand with rank error at most n/10000, in bounded memory."""
    rows = current(spark, data_dir, _COLS_APPROX_PRICE_QUANTILES_BY_MAKE)
    return M.approx_price_quantiles(rows, accuracy=10000)


def approx_distinct_links_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct Links per city (1% standard error) over all valid lines."""
    lines = valid_lines(spark, data_dir)
    return lines.groupBy("City").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("Link", 0.01).alias("approx_links"))


def approx_top_models(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent (Make, Model) pairs over all valid lines.

    Counting is a hash aggregation with map-side combining, so each task holds
    only the pairs it has seen and the shuffle carries one row per pair per task;
    the top k are then taken per task and merged.  The counts are exact, which is
    within any error bound.
    """
    lines = valid_lines(spark, data_dir)
    counts = lines.groupBy("Make", "Model").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.col("est_lines").desc(), F.col("Make").asc_nulls_last(),
                          F.col("Model").asc_nulls_last()).limit(k)
