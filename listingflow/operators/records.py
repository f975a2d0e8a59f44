"""Record-level operators: validation, typing and first-per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.text import (
    has_whitespace, is_blank, null_if_empty, parse_km, parse_price, parse_year,
)
from listingflow.functions.urls import host_allowed, url_host
from listingflow.schema import FIELDS, TYPED_NAMES


def _in_order(df: DataFrame, keys, picked) -> list[str]:
    """Output columns in the input's column order."""
    wanted = set(keys) | set(picked)
    return [c for c in df.columns if c in wanted]


def first_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row that is smallest by ``order``.

    One hash aggregation of ``min(struct(order..., columns...))``: map-side partial
    aggregation reduces every key to one row per task before the shuffle, so a hot
    key costs no more than a cold one, and ties on ``order`` are broken by the
    remaining columns, so the result never depends on row order or partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in (columns or df.columns) if c not in keys and c not in orders]
    packed = F.struct(*[F.col(c).alias(c) for c in orders + rest])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    picked = {c: F.col("_first")[c].alias(c) for c in orders + rest}
    return out.select(*[F.col(c) if c in keys else picked[c] for c in _in_order(df, keys, picked)])


def last_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row that is largest by ``order`` (see ``first_per_key``)."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in (columns or df.columns) if c not in keys and c not in orders]
    packed = F.struct(*[F.col(c).alias(c) for c in orders + rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    picked = {c: F.col("_last")[c].alias(c) for c in orders + rest}
    return out.select(*[F.col(c) if c in keys else picked[c] for c in _in_order(df, keys, picked)])


def dedupe_listings(df: DataFrame, key: str = "Link", order: str = "line_id") -> DataFrame:
    """The first record per exact key string, first meaning the smallest ``order``.

    Rows with a NULL key are dropped; '/a', '/a/' and '/a?x=1' are three keys.
    """
    return first_per_key(df.filter(F.col(key).isNotNull()), key, order)


def feed_reason(link="Link") -> Column:
    """Why a feed line is quarantined, or NULL for a valid record line."""
    c = F.col(link)
    return (F.when(c == F.lit("Link"), F.lit("header"))
            .when(c.isNull() | (c == F.lit("")), F.lit("no_link"))
            .when(~(c.startswith("http://") | c.startswith("https://")) | has_whitespace(c),
                  F.lit("bad_link")))


def validate_feed_rows(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing rule) and ``valid`` to every feed line."""
    return feed.withColumn("reason", feed_reason()).withColumn("valid", F.col("reason").isNull())


def valid_feed_lines(feed: DataFrame) -> DataFrame:
    """Feed lines that are listing records: not headers, with a well-formed Link."""
    return feed.filter(feed_reason().isNull())


def typed_columns(fields=FIELDS) -> dict[str, Column]:
    """Typed column expressions for the given feed fields."""
    cols: dict[str, Column] = {}
    for field in fields:
        name = TYPED_NAMES[field]
        if field == "Price":
            cols[name] = parse_price(field)
        elif field == "Km":
            cols[name] = parse_km(field)
        elif field == "Used_since":
            cols[name] = parse_year(field)
        else:
            cols[name] = null_if_empty(field)
    return cols


def type_listings(df: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Rename the feed fields and parse price, mileage and year.

    Empty strings become NULL; unparseable or too-large numbers become NULL.
    Columns in ``keep`` that exist are carried in front.
    """
    front = [c for c in keep if c in df.columns]
    present = [f for f in FIELDS if f in df.columns]
    return df.select(*front, *[e.alias(n) for n, e in typed_columns(present).items()])


def current_listings(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The analysis table: first valid feed line per Link, typed, with its line_id.

    ``columns`` names the typed columns a caller needs (``link`` is always kept);
    only those fields are read and carried through the shuffle that picks each
    Link's first line.
    """
    wanted = None if columns is None else set(columns) | {"link"}
    fields = [f for f in FIELDS if wanted is None or TYPED_NAMES[f] in wanted]
    lines = valid_feed_lines(feed).select("line_id", *fields)
    first = first_per_key(lines, "Link", "line_id", ["line_id", *fields])
    return type_listings(first)


def page_reason(allowed) -> Column:
    """Why a stored response is not usable for extraction, or NULL."""
    blank = is_blank(F.col("html"))
    return (F.when(F.col("status") != F.lit(200), F.lit("failed"))
            .when(blank, F.lit("empty"))
            .when(~F.coalesce(host_allowed(url_host(F.col("url")), allowed), F.lit(False)),
                  F.lit("offsite"))
            .when(F.col("kind").isNull(), F.lit("no_kind")))
