"""Names that are one typing error apart, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column) -> Column:
    """The name itself and every form of it with one character left out, each once."""
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), cut))


def near_names(counts: DataFrame, group: str) -> DataFrame:
    """Pairs of names within a ``group`` that one inserted, deleted or replaced character sets apart.

    ``counts`` holds the group, distinct non-empty names as ``name`` and how often each occurs
    as ``n``.  Two such names share a shortened form, so only names that share one are compared.
    Returns the group, common_name, rare_name, n_common and n_rare; of equally frequent names the
    smaller one in binary order is the common one.  NULL is a group of its own.
    """
    forms = counts.select(F.struct(group).alias("group"), "name", "n", F.explode(shortened(F.col("name"))).alias("form"))
    a, b = forms.alias("a"), forms.alias("b")
    first = (F.col("a.n") > F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.name") < F.col("b.name")))
    pairs = a.join(b, (F.col("a.form") == F.col("b.form")) & F.col("a.group").eqNullSafe(F.col("b.group")) & first)
    near = pairs.filter(F.levenshtein(F.col("a.name"), F.col("b.name")) == 1)
    return near.select(
        F.col(f"a.group.{group}").alias(group), F.col("b.name").alias("rare_name"), F.col("a.name").alias("common_name"),
        F.col("b.n").alias("n_rare"), F.col("a.n").alias("n_common")).distinct()
