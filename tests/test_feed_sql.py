import pytest

from listingflow.plans import feed as P
from reference_rows import assert_same

CASES = [
    (P.validate_feed_rows, P.VALIDATE_FEED_ROWS_SQL),
    (P.type_listings, P.TYPE_LISTINGS_SQL),
    (P.dedupe_listings, P.DEDUPE_LISTINGS_SQL),
    (P.strip_fields, P.STRIP_FIELDS_SQL),
    (P.profile_listings, P.PROFILE_LISTINGS_SQL),
    (P.feed_run_segments, P.FEED_RUN_SEGMENTS_SQL),
    (P.price_changes, P.PRICE_CHANGES_SQL),
    (P.url_variant_groups, P.URL_VARIANT_GROUPS_SQL),
    (P.latest_listing_state, P.LATEST_LISTING_STATE_SQL),
    (P.listing_table_merge, P.LISTING_TABLE_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
