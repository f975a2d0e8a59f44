import pytest

from listingflow.plans import market as P
from reference_rows import assert_same

CASES = [
    (P.summary_by_make, P.SUMMARY_BY_MAKE_SQL),
    (P.summary_by_make_model, P.SUMMARY_BY_MAKE_MODEL_SQL),
    (P.top_makes, P.TOP_MAKES_SQL),
    (P.summary_by_city, P.SUMMARY_BY_CITY_SQL),
    (P.price_distribution, P.PRICE_DISTRIBUTION_SQL),
    (P.summary_by_feature, P.SUMMARY_BY_FEATURE_SQL),
    (P.price_trend_by_year, P.PRICE_TREND_BY_YEAR_SQL),
    (P.price_trend_by_km, P.PRICE_TREND_BY_KM_SQL),
    (P.dashboard_cube, P.DASHBOARD_CUBE_SQL),
    (P.rollup_make_model, P.ROLLUP_MAKE_MODEL_SQL),
    (P.price_by_make_year, P.PRICE_BY_MAKE_YEAR_SQL),
    (P.mileage_distribution, P.MILEAGE_DISTRIBUTION_SQL),
    (P.age_distribution, P.AGE_DISTRIBUTION_SQL),
    (P.price_percentiles_by_make, P.PRICE_PERCENTILES_BY_MAKE_SQL),
    (P.price_outliers_iqr, P.PRICE_OUTLIERS_IQR_SQL),
    (P.city_make_share, P.CITY_MAKE_SHARE_SQL),
    (P.fuel_transmission_crosstab, P.FUEL_TRANSMISSION_CROSSTAB_SQL),
    (P.make_name_variants, P.MAKE_NAME_VARIANTS_SQL),
    (P.price_vs_peer_median, P.PRICE_VS_PEER_MEDIAN_SQL),
    (P.near_duplicate_listings, P.NEAR_DUPLICATE_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
