"""CSV feed: append, round trip and binding by header name."""

import pytest
from pyspark.sql import functions as F

from listingflow.schema import FIELDS

# Made-up records for the test, with the awkward values a feed can carry.
ROWS = [
    ("Kia, Rio", '12"000', " lead", "trail ", "line\nbreak", "ماركة", "", None,
     "1,000 Km", "2018", "SUV", "Giza", "https://x.example/a"),
    ("B", "2", "C", "D", "E", "F", "G", "H", "I", "J", "K", "L", "https://x.example/b"),
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


def test_feed_lines_round_trip(spark, sf01):
    from listingflow.plans.feed import write_listings_csv as job
    from listingflow.plans.feed import valid_lines
    recs = valid_lines(spark, sf01).select(*FIELDS)
    back = job(spark, sf01)
    norm = [F.nullif(F.col(f), F.lit("")).alias(f) for f in FIELDS]
    a = sorted(map(tuple, recs.select(*norm).union(recs.select(*norm)).collect()), key=str)
    b = sorted(map(tuple, back.select(*FIELDS).collect()), key=str)
    assert a == b
