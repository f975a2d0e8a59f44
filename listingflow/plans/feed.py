"""Jobs over the CSV feed the spider appended to (table ``feed_rows``).

Each job takes the folder holding the tables and returns a DataFrame.  Jobs whose
purpose is to produce a table write it to the shared folder and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.text import parse_price
from listingflow.functions.urls import canonical_link
from listingflow.operators import records as R
from listingflow.operators.market import profile_listings as _profile
from listingflow.operators.sequence import running_count, running_max_before
from listingflow.schema import FIELDS, PY_WHITESPACE, TYPED_COLUMNS
from listingflow.session import new_path, write_table
from listingflow.sources.csv_feed import read_listings_csv as _read_csv
from listingflow.sources.csv_feed import write_listings_csv as _write_csv
from listingflow.sources.tables import feed_at, runs_at

RECORD = ["line_id", *FIELDS]


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are listing records (see ``validate_feed_rows``)."""
    return R.valid_feed_lines(feed_at(spark, data_dir))


def current(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current listings: the first valid line per Link, typed (only ``columns`` if given)."""
    return R.current_listings(feed_at(spark, data_dir), columns)


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine split of the feed: valid records and rejected lines with a reason.

    Writes the valid lines and the quarantined lines to two tables and returns
    (line_id, valid, reason) for every line.
    """
    checked = write_table(R.validate_feed_rows(feed_at(spark, data_dir)), "feed_checked")
    write_table(checked.filter("valid").drop("valid", "reason"), "feed_valid")
    write_table(checked.filter(~F.col("valid")), "feed_quarantine")
    return checked.select("line_id", "valid", "reason")


def type_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line typed: renamed fields, parsed price, mileage and year."""
    return R.type_listings(feed_at(spark, data_dir))


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line (lowest line_id) per exact Link string."""
    return R.dedupe_listings(feed_at(spark, data_dir).select(*RECORD))


def strip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with all fields but Title and Price stripped."""
    from listingflow.operators.extract import strip_fields as _strip
    return _strip(feed_at(spark, data_dir).select(*RECORD))


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and distinct values of each field of the valid lines."""
    return _profile(valid_lines(spark, data_dir), FIELDS)


def feed_to_listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table: validated, first line per Link, typed; written as a table."""
    feed = feed_at(spark, data_dir)
    checked = R.validate_feed_rows(feed)
    write_table(checked.filter(~F.col("valid")), "feed_quarantine")
    return write_table(R.current_listings(feed), "current_listings")


def write_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid records twice to one new feed folder and read it back."""
    recs = valid_lines(spark, data_dir).select(*FIELDS)
    path = new_path(spark, "feed_csv")
    _write_csv(recs, path)
    _write_csv(recs, path)
    return _read_csv(spark, path)


def feed_run_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every feed line to the run that wrote it, by the header each run writes first.

    segment = header lines in the same file up to this line; the k-th segment of a
    file belongs to the k-th run (by start time) whose feed_uri is that file.
    """
    seg = segments_of(feed_at(spark, data_dir), runs_at(spark, data_dir))
    return seg.select("line_id", "feed_file", "segment", "run_id", "is_header")


def segments_of(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Feed lines with their header-counted segment and the run that wrote it."""
    lines = feed.select("line_id", "feed_file", (F.col("Link") == F.lit("Link"))
                        .eqNullSafe(True).alias("is_header"), *FIELDS)
    seg = running_count(lines, ["feed_file"], "line_id", F.col("is_header"), "segment")
    order = Window.partitionBy("feed_uri").orderBy("started_at", "run_id")
    nth = runs.select(F.col("feed_uri").alias("feed_file"), "run_id",
                      F.row_number().over(order).cast("int").alias("segment"))
    return seg.join(nth, ["feed_file", "segment"], "left")


def records_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid feed lines with the run that wrote each."""
    seg = segments_of(feed_at(spark, data_dir), runs_at(spark, data_dir))
    return seg.filter(R.feed_reason().isNull())


def _same_record(a: str, b: str):
    cond = F.lit(True)
    for f in FIELDS:
        x = F.coalesce(F.col(f"{a}{f}"), F.lit(""))
        y = F.coalesce(F.col(f"{b}{f}"), F.lit(""))
        cond = cond & (x == y)
    return cond


def feed_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run segment: records, Links new to the feed, repeats and changed repeats.

    The previous line of the same Link in the same file is found with id-bucketed
    running maxima, so a Link repeated very often is never one task's whole group.
    """
    recs = records_with_runs(spark, data_dir).withColumn(
        "_rec", F.struct("line_id", *[F.col(f).alias(f"_p{f}") for f in FIELDS]))
    with_prev = running_max_before(recs, ["feed_file", "Link"], "line_id", "_rec", "_prev")
    with_prev = (with_prev.withColumns({f"_p{f}": F.col("_prev")[f"_p{f}"] for f in FIELDS})
                 .withColumn("_first", F.col("_prev").isNull()))
    changed = ~_same_record("", "_p")
    return (with_prev.groupBy("feed_file", "segment").agg(
        F.first("run_id", ignorenulls=True).alias("run_id"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("_first").alias("n_new"),
        F.count_if(~F.col("_first") & changed).alias("n_changed"))
        .withColumn("n_repeat", F.col("n_records") - F.col("n_new"))
        .select("feed_file", "segment", "run_id", "n_records", "n_new", "n_repeat", "n_changed"))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every listing, written as a table: the market as it stood at any time.

    A version is a stretch of successive lines of one feed and Link with equal typed values.  It
    holds from the start of the run that wrote its first line until the next version's.
    """
    values = [c for c in TYPED_COLUMNS if c != "link"]
    key = ["feed_file", "link"]
    lines = R.type_listings(records_with_runs(spark, data_dir), keep=("feed_file", "line_id", "run_id"))
    lines = running_max_before(
        lines.withColumn("_rec", F.struct("line_id", *values)), key, "line_id", "_rec", "_prev")
    same = F.col("_prev").isNotNull()
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col("_prev")[c])
    lines = running_count(lines, key, "line_id", ~same, "version")
    versions = lines.groupBy(*key, "version").agg(
        F.min(F.struct("line_id", "run_id", *values)).alias("_r"), F.count(F.lit(1)).alias("n_lines"))
    starts = runs_at(spark, data_dir).select("run_id", F.col("started_at").alias("valid_from"))
    following = Window.partitionBy(*key).orderBy("version")
    return write_table(
        versions.select(*key, "version", "n_lines", "_r.*").join(starts, "run_id", "left")
        .withColumn("valid_to", F.lead("valid_from").over(following))
        .withColumn("is_current", F.lead("version").over(following).isNull())
        .select(*key, "version", "valid_from", "valid_to", "is_current", "n_lines", *values), "listing_history")


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the record with the highest line_id, and the sum of ``n_lines``."""
    rest = [c for c in ("line_id", *(c for c in RECORD if c != "line_id")) if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_r"), F.sum("n_lines").alias("n_lines"))
    return best.select(*keys, "_r.*", "n_lines")


def upsert_latest(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of lines into the newest record and line count per feed file and Link.

    Lines of a feed file are applied in order, so those at or before a Link's line in the
    state have been applied already and are skipped: a batch applied again changes nothing.
    Feed files may overlap in time.
    """
    keys = ["feed_file", "Link"]
    lines = batch.select("feed_file", *RECORD)
    if state is not None:
        known = state.select(*keys, F.col("line_id").alias("_known"))
        lines = lines.join(known, keys, "left").filter(
            F.col("_known").isNull() | (F.col("line_id") > F.col("_known"))).drop("_known")
    rows = lines.withColumn("n_lines", F.lit(1).cast("bigint"))
    return _newest(rows if state is None else state.unionByName(rows), keys)


def latest_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid lines into a state table and give each Link's newest record."""
    state = write_table(upsert_latest(None, valid_lines(spark, data_dir)), "listing_state")
    return R.type_listings(_newest(state, ["Link"]), keep=("line_id", "n_lines"))


def merge_insert_only(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert each Link that ``table`` lacks, as the first feed file of the batch has it.

    Feed files count in the order of their first line; within a file the lowest line_id wins.
    """
    lines = batch.select("feed_file", *RECORD)
    files = lines.groupBy("feed_file").agg(F.min("line_id").alias("_file"))
    ordered = lines.join(files, "feed_file").withColumn("_order", F.struct("_file", "line_id"))
    first = R.first_per_key(ordered.select("_order", *RECORD), "Link", "_order").select(*RECORD)
    if table is None:
        return first
    return table.unionByName(first.join(table.select("Link"), "Link", "left_anti"))


def listing_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of the validated feed files into a listings table."""
    return write_table(merge_insert_only(None, valid_lines(spark, data_dir)), "listing_table").select(*RECORD)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a Link's parsed price between successive priced lines.

    The previous priced line of a Link is the running maximum of (line_id, price)
    over its earlier lines, computed in line_id buckets.
    """
    lines = valid_lines(spark, data_dir).select(
        "line_id", F.col("Link").alias("link"), parse_price("Price").alias("price"))
    priced = lines.filter(F.col("price").isNotNull()).withColumn(
        "_rec", F.struct("line_id", "price"))
    prev = running_max_before(priced, ["link"], "line_id", "_rec", "_prev")
    out = prev.withColumn("old_price", F.col("_prev")["price"]).filter(
        F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    return out.select("link", "line_id", "old_price", F.col("price").alias("new_price"),
                      F.try_divide((F.col("price") - F.col("old_price")).cast("double"),
                                   F.col("old_price")).alias("pct"))


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Link: runs that wrote it, first and last run start, first and last line."""
    recs = records_with_runs(spark, data_dir)
    runs = runs_at(spark, data_dir).select("run_id", "started_at")
    j = recs.select("Link", "line_id", "run_id").join(runs, "run_id", "left")
    return j.groupBy(F.col("Link").alias("link")).agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"))


def delisted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links absent from every later normally finished run of the same feed."""
    recs = records_with_runs(spark, data_dir).filter(F.col("run_id").isNotNull())
    runs = runs_at(spark, data_dir)
    seen = recs.select("Link", "run_id").distinct().join(
        runs.select("run_id", "started_at", "feed_uri"), "run_id")
    last = R.last_per_key(seen, "Link", ["started_at", "run_id"], ["feed_uri"])
    micros = F.unix_micros("started_at")
    later = (Window.partitionBy("feed_uri").orderBy(micros)
             .rangeBetween(1, Window.unboundedFollowing))
    finished = F.when(F.col("finish_reason") == "finished", F.struct(micros.alias("t"), "run_id"))
    nxt = runs.select("run_id", F.min(finished).over(later)["run_id"].alias("next_finished_run"))
    out = last.join(nxt, "run_id").filter(F.col("next_finished_run").isNotNull())
    return out.select(F.col("Link").alias("link"), F.col("run_id").alias("last_run"),
                      "next_finished_run")


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that differ only by a trailing slash or query string."""
    per_link = (valid_lines(spark, data_dir).groupBy(F.col("Link").alias("link"))
                .agg(F.count(F.lit(1)).alias("n_lines"))
                .withColumn("canon", canonical_link("link")))
    variants = per_link.groupBy("canon").agg(F.count(F.lit(1)).alias("n_variants")).filter(
        F.col("n_variants") >= 2)
    return per_link.join(variants, "canon").select("link", "canon", "n_variants", "n_lines")


# DuckDB statements of the jobs above over the raw ``feed_rows`` and ``crawl_runs``.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in PY_WHITESPACE) + "]"

_REASON = f"""CASE WHEN Link = 'Link' THEN 'header'
  WHEN Link IS NULL OR Link = '' THEN 'no_link'
  WHEN NOT (starts_with(Link, 'http://') OR starts_with(Link, 'https://'))
       OR regexp_matches(Link, '{_WS_CLASS}') THEN 'bad_link' END"""

VALID_LINES_SQL = f"""
WITH valid AS (SELECT * FROM feed_rows WHERE ({_REASON}) IS NULL)
"""

_PRICE = """CASE WHEN regexp_full_match(Price, '[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(Price, '^([0-9]+)', 1) AS BIGINT) END"""

_TYPED = f"""nullif(Title, '') AS title, {_PRICE} AS price,
    nullif(Make, '') AS make, nullif(Model, '') AS model, nullif(Fuel, '') AS fuel,
    nullif(Transmission, '') AS transmission, nullif(Color, '') AS color,
    nullif(Class, '') AS trim_class,
    CASE WHEN regexp_matches(replace(Km, ',', ''), '^[0-9]+')
         THEN TRY_CAST(regexp_extract(replace(Km, ',', ''), '^([0-9]+)', 1) AS BIGINT) END AS km,
    CASE WHEN regexp_full_match(Used_since, '[0-9]{{4}}') THEN CAST(Used_since AS INTEGER) END
      AS used_since,
    nullif(Body_style, '') AS body_style, nullif(City, '') AS city, Link AS link"""

VALIDATE_FEED_ROWS_SQL = f"""
SELECT line_id, ({_REASON}) IS NULL AS valid, {_REASON} AS reason FROM feed_rows"""

TYPE_LISTINGS_SQL = f"SELECT line_id, {_TYPED} FROM feed_rows"

DEDUPE_LISTINGS_SQL = """
SELECT line_id, Title, Price, Make, Model, Fuel, Transmission, Color, Class, Km, Used_since,
  Body_style, City, Link
FROM feed_rows WHERE Link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Link ORDER BY line_id) = 1"""

STRIP_FIELDS_SQL = "SELECT line_id, Title, Price, " + ", ".join(
    f"trim({f}, '{PY_WHITESPACE}') AS {f}" for f in FIELDS[2:]) + " FROM feed_rows"

PROFILE_LISTINGS_SQL = VALID_LINES_SQL + " UNION ALL ".join(
    f"""SELECT '{f}' AS field, count(*) AS n_rows,
  count(*) FILTER (WHERE {f} IS NULL OR {f} = '') AS n_missing,
  count(DISTINCT CASE WHEN {f} <> '' THEN {f} END) AS n_distinct FROM valid
""" for f in FIELDS)

FEED_RUN_SEGMENTS_SQL = """
WITH s AS (
  SELECT line_id, feed_file, Link IS NOT DISTINCT FROM 'Link' AS is_header,
    CAST(sum(CASE WHEN Link = 'Link' THEN 1 ELSE 0 END)
         OVER (PARTITION BY feed_file ORDER BY line_id) AS INTEGER) AS segment
  FROM feed_rows
), r AS (
  SELECT run_id, feed_uri,
    CAST(row_number() OVER (PARTITION BY feed_uri ORDER BY started_at, run_id) AS INTEGER) AS k
  FROM crawl_runs
)
SELECT line_id, feed_file, segment, r.run_id, is_header
FROM s LEFT JOIN r ON r.feed_uri = s.feed_file AND r.k = s.segment"""

PRICE_CHANGES_SQL = VALID_LINES_SQL + f"""
, p AS (SELECT line_id, Link AS link, {_PRICE} AS price FROM valid),
q AS (SELECT *, lag(price) OVER (PARTITION BY link ORDER BY line_id) AS old_price
      FROM p WHERE price IS NOT NULL)
SELECT link, line_id, old_price, price AS new_price,
  (price - old_price) / CAST(old_price AS DOUBLE) AS pct
FROM q WHERE old_price IS NOT NULL AND old_price <> price"""

URL_VARIANT_GROUPS_SQL = VALID_LINES_SQL + """
, l AS (SELECT Link AS link, count(*) AS n_lines,
          CASE WHEN ends_with(split_part(Link, '?', 1), '/')
               THEN left(split_part(Link, '?', 1), length(split_part(Link, '?', 1)) - 1)
               ELSE split_part(Link, '?', 1) END AS canon
        FROM valid GROUP BY Link),
g AS (SELECT canon, count(*) AS n_variants FROM l GROUP BY canon HAVING count(*) >= 2)
SELECT link, canon, n_variants, n_lines FROM l JOIN g USING (canon)"""

LATEST_LISTING_STATE_SQL = VALID_LINES_SQL + f"""
SELECT line_id, count(*) OVER (PARTITION BY Link) AS n_lines, {_TYPED}
FROM valid QUALIFY row_number() OVER (PARTITION BY Link ORDER BY line_id DESC) = 1"""

LISTING_TABLE_MERGE_SQL = VALID_LINES_SQL + """
SELECT line_id, Title, Price, Make, Model, Fuel, Transmission, Color, Class, Km, Used_since,
  Body_style, City, Link
FROM (SELECT *, min(line_id) OVER (PARTITION BY feed_file) AS file_first FROM valid)
QUALIFY row_number() OVER (PARTITION BY Link ORDER BY file_first, line_id) = 1"""
