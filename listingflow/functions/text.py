"""String rules of the listing record as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.schema import PY_WHITESPACE

# A Java-regex character class of every Python white-space character.
WS_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in PY_WHITESPACE) + "]"

# Typing patterns of the feed fields (group 1 is the value kept).
PRICE_PATTERN = r"^([0-9]+)(\.[0-9]+)?\z"
KM_PATTERN = r"^([0-9]+)"
YEAR_PATTERN = r"^([0-9]{4})\z"


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove leading and trailing characters Python counts as white space."""
    return F.btrim(col_of(c), F.lit(PY_WHITESPACE))


def has_whitespace(c) -> Column:
    """True when the string holds any Python white-space character."""
    return col_of(c).rlike(WS_CLASS)


def is_blank(c) -> Column:
    """NULL, or nothing but white space."""
    c = col_of(c)
    return c.isNull() | (py_strip(c) == F.lit(""))


def null_if_empty(c) -> Column:
    """NULL for the empty string, else the value."""
    return F.nullif(col_of(c), F.lit(""))


def cut_price(raw) -> Column:
    """The spider's price cut: strip, keep the text before the first U+0020, drop commas.

    An absent or empty raw text gives ''. Never NULL.
    """
    s = F.substring_index(py_strip(F.coalesce(col_of(raw), F.lit(""))), " ", 1)
    return F.replace(s, F.lit(","), F.lit(""))


def _extract_long(c: Column, pattern: str) -> Column:
    m = F.regexp_extract(c, pattern, 1)
    return F.when(c.rlike(pattern), m.try_cast("bigint"))


def parse_price(c) -> Column:
    """'1250.50' -> 1250; anything not a plain decimal number -> NULL."""
    return _extract_long(col_of(c), PRICE_PATTERN)


def parse_km(c) -> Column:
    """'120,000 Km' -> 120000; no leading digits -> NULL."""
    return _extract_long(F.replace(col_of(c), F.lit(","), F.lit("")), KM_PATTERN)


def parse_year(c) -> Column:
    """A four-digit year, else NULL."""
    return _extract_long(col_of(c), YEAR_PATTERN).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
