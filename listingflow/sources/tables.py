"""Scans of the stored crawl tables with declared schemas.

The schema is declared, never inferred.  For Parquet every file is checked first, so a
missing column or a column of another type in any of them fails the scan instead of turning
into NULLs.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.schema import FEED_SCHEMA, PAGE_SCHEMA, RUN_SCHEMA


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.TimestampType) and isinstance(b, (T.TimestampType, T.TimestampNTZType)):
        return isinstance(b, T.TimestampType)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b)


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has every declared column and type."""
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"missing column {f.name!r}")
        if not _same_type(f.dataType, have[f.name]):
            raise SchemaMismatch(
                f"column {f.name!r} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")


# A value per column type that no stored row holds, as SQL.
ABSENT = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "string": r"'\u0000absent'",
    "timestamp": "TIMESTAMP '0001-01-01 00:00:00'",
    "array<string>": r"array('\u0000absent')",
}


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every Parquet file at ``path`` has each declared column and type.

    Spark reads all footers in a job and merges their types.  A column that only some files have
    is then found by its default: files without it give a value that is never stored, while the
    other files are left out by their statistics.  Texts written without statistics are read.
    """
    try:
        every = spark.read.option("mergeSchema", "true").parquet(path)
    except Py4JJavaError as e:
        reason = str(e.java_exception)
        if "CANNOT_MERGE_SCHEMAS" not in reason:
            raise
        raise SchemaMismatch(f"files differ in a column's type: {reason}") from e
    check_schema(every.schema, declared)
    if len(every.inputFiles()) < 2:
        return
    absent = {f.name: ABSENT[f.dataType.simpleString()] for f in declared.fields}
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {
        "EXISTS_DEFAULT": absent[f.name], "CURRENT_DEFAULT": absent[f.name]}) for f in declared.fields])
    missing = [(F.col(name) == F.expr(value)) for name, value in absent.items()]
    found = spark.read.schema(marked).parquet(path).filter(reduce(or_, missing)).select(
        "_metadata.file_path", F.array_compact(F.array(*[F.when(m, F.lit(n)) for m, n in zip(missing, absent)])).alias("columns")).first()
    if found:
        raise SchemaMismatch(f"missing columns {', '.join(found['columns'])} in {found['file_path']}")


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               format: str = "parquet") -> DataFrame:
    """Read ``path`` with the declared ``schema``; fail on a schema mismatch."""
    if format == "parquet":
        check_files(spark, path, schema)
        return spark.read.schema(schema).parquet(path)
    if format == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported format {format!r}")


def scan_pages(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Stored HTTP responses: page_id, url, kind, status, fetched_at, run_id, html."""
    return read_table(spark, path, PAGE_SCHEMA, format)


def scan_runs(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """One row per start of the spider."""
    return read_table(spark, path, RUN_SCHEMA, format)


def scan_feed(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Lines of the CSV feeds as read back: line_id, feed_file and the 13 fields."""
    return read_table(spark, path, FEED_SCHEMA, format)


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` in folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def pages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page store of ``data_dir``."""
    return scan_pages(spark, table_path(data_dir, "car_pages"))


def runs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl runs of ``data_dir``."""
    return scan_runs(spark, table_path(data_dir, "crawl_runs"))


def feed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines of ``data_dir``."""
    return scan_feed(spark, table_path(data_dir, "feed_rows"))
