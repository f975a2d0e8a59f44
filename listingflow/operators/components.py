"""Connected components of a graph of links, by repeated joins on the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.session import write_table


def lowest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in some links, and the smallest id that these links connect it with."""
    ids, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = where[:len(a)], where[len(a):]
    low = np.arange(len(ids))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return ids, ids[low]
        low = new


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link per id of a batch, which connect what all its links connect."""
    for batch in batches:
        ids, low = lowest_linked(batch.column("a").to_numpy(), batch.column("b").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(ids[ids != low]), pa.array(low[ids != low])], ["a", "b"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id) for every id in ``links``; the component is its smallest id.

    Links are first thinned out batch by batch, so a group in which all are linked starts with
    a few links per node.  Each round then hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour, which roughly halves the depth; links shrink to one per node.
    A round's links are written to the shared folder, so lost executors cost no rework,
    and the rounds grow with the logarithm of the longest chain.  Rows with a null end
    and links of a node with itself are ignored; repeated links count once.
    """
    ends = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    edges = write_table(
        ends.filter("a <> b").mapInArrow(_thin, "a long, b long").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = wide.filter("a <> b").distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        near = down.join(low, "a")
        edges = write_table(
            near.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        found = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("h")).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        roots.select("id", F.col("id").alias("component_id")))
