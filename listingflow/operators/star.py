"""A star schema: facts with numeric keys into tables of distinct combinations of values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from listingflow.operators.keys import number_rows
from listingflow.operators.market import null_safe_join


def star_schema(rows: DataFrame, dimensions: Mapping[str, tuple[str, Sequence[str]]], folder: str) -> dict[str, DataFrame]:
    """Split ``rows`` into facts and dimension tables, written below the new ``folder``.

    ``dimensions`` maps each table's name to its key column and the columns that it stands for.
    A dimension has one row per distinct combination, NULL being a value like any other.
    ``facts`` keeps the remaining columns and the keys, so joining it to the dimensions gives
    the rows back.
    """
    spark, tables = rows.sparkSession, {}

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    facts = rows
    for name, (key, columns) in dimensions.items():
        tables[name] = store(number_rows(rows.select(*columns).distinct(), key), name)
        facts = null_safe_join(facts, tables[name], list(columns)).drop(*columns)
    return tables | {"facts": store(facts, "facts")}
