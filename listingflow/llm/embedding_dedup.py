"""Near-duplicate vectors, found with binary codes and confirmed exactly.

Vectors are sent to cells around sampled centres, and look for partners in every cell whose
border is near enough for one to lie behind it.  Inside a cell each vector is a code of one bit
per dimension after a random rotation.  The angles between a vector, its code and a partner
bound each other, so pairs that cannot reach the threshold are told from the codes and only the
others are computed in double precision.  No linked pair is missed, whatever the number of cells.
Crowded cells are dealt out in blocks, and equal vectors travel as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import table
from listingflow.operators.components import connected_components, lowest_linked
from listingflow.session import write_table

THRESHOLD = 0.95
CELL_ROWS = 4096
MOST_CELLS = 4096
BLOCK_ROWS = 8192
STEP_ROWS = 256


def _units(column: pa.ListArray, width: int) -> np.ndarray:
    """Unit vectors of a list column, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    size = column.value_lengths().to_numpy()
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(71).normal(size=(width, width)))[0]


def _within_reach(x: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a mask of the cells in which it has to look for partners.

    Halfway between two centres lies a plane through the origin.  A partner in another cell lies
    behind that plane, so the vector's angle to the plane is at most the angle of the threshold.
    Either vector of a pair would find the other; of two cells only one looks into the other.
    """
    near = x @ centres.T
    home = near.argmax(axis=1)
    gap = near[np.arange(len(x)), home][:, None] - near
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))[home]
    reach = np.sqrt(1 - threshold**2) if threshold > 0 else 1.0
    own, cell = home[:, None], np.arange(len(centres))
    looks = (own < cell) == ((own + cell) % 2 == 1)
    return home, (looks & (gap <= reach * apart + 1e-9)) | (own == cell)


def _home(centres: np.ndarray, threshold: float):
    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                x = _units(rows.column("v"), centres.shape[1])
                own, reached = _within_reach(x, centres, threshold)
                lists = lambda values, sizes: pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("copies"), pa.array(own.astype(np.int32)),
                     lists(np.nonzero(reached)[1].astype(np.int32), reached.sum(axis=1)),
                     lists(x.ravel(), np.full(len(x), x.shape[1])), rows.column("v").value_lengths()],
                    ["id", "copies", "home", "probes", "v", "width"])
    return home


def _links(threshold: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        members, queries = group[~group["query"]], group[group["query"]]
        if members.empty or queries.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []}).astype("int64")
        x, q = np.stack(members["v"].to_numpy()), np.stack(queries["v"].to_numpy())
        width = x.shape[1]
        turn = _rotation(width)
        turned = x @ turn
        code = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(width)
        angle = np.arccos(np.minimum(1, np.einsum("ij,ij->i", code, turned))) + np.arccos(threshold)
        # A partner is no further from the code than this; the rest is room for rounding.
        least = np.cos(np.minimum(np.pi, angle)) - (width + 4) * np.finfo(np.float32).eps
        code, probe = code.T.astype(np.float32), (q @ turn).astype(np.float32)
        (ids, home, size, copies), (other, there, other_size, other_copies) = (
            [side[c].to_numpy() for c in ("id", "home", "width", "copies")] for side in (queries, members))
        counts, other_counts = np.zeros(len(q)), np.zeros(len(x))
        ends = []
        for at in range(0, len(q), STEP_ROWS):
            i, j = np.nonzero(probe[at:at + STEP_ROWS] @ code >= least)
            i += at
            # Vectors of one cell meet from both sides.
            once = ((home[i] != there[j]) | (ids[i] < other[j])) & (size[i] == other_size[j])
            i, j = i[once], j[once]
            exact = np.concatenate([np.einsum("ij,ij->i", q[i[k:k + 65536]], x[j[k:k + 65536]])
                                    for k in range(0, max(1, len(i)), 65536)])
            i, j = i[exact >= threshold], j[exact >= threshold]
            counts += np.bincount(i, other_copies[j], len(q))
            other_counts += np.bincount(j, copies[i], len(x))
            # What is connected inside the block leaves it as one link per vector.
            ends.append(lowest_linked(ids[i], other[j]))
        linked, low = lowest_linked(*(np.concatenate(e) for e in zip(*ends)))
        n = np.zeros(len(linked), dtype=np.int64)
        for who, many in ((ids, counts), (other, other_counts)):
            np.add.at(n, np.searchsorted(linked, who[many > 0]), many[many > 0].astype(np.int64))
        return pd.DataFrame({"a": linked, "b": low, "n": n})
    return links


def similar_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector, by cosine of at least ``threshold``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable over links and ``kept`` marks it.  Vectors that are null, empty, zero or hold null,
    infinite or undefined components link with nothing, nor do vectors of different length.
    Rows without ``vec_id`` are left out and repeated rows count once.

    The centres are a sample of at most ``MOST_CELLS`` vectors; every vector is indexed.
    """
    rows = embeddings.filter("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    # Equal vectors have equal keys: two hashes of 64 bits.
    keyed = rows.withColumns({"k1": F.xxhash64("v"), "k2": F.xxhash64(F.reverse("v"), F.lit(1))})
    sound = keyed.filter(F.exists("v", lambda c: c != 0) & F.forall(
        "v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    ids = sound.select("vec_id", "k1", "k2").distinct()
    distinct = ids.groupBy("k1", "k2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    vectors = write_table(sound.withColumnRenamed("vec_id", "id").join(distinct, ["k1", "k2", "id"])
                          .dropDuplicates(["k1", "k2", "id"]), "vectors")
    plain = rows.select("vec_id").distinct()
    n, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    if not n:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    wanted = int(min(MOST_CELLS, n // CELL_ROWS + 1))
    sample = np.zeros((wanted, width))
    for i, r in enumerate(vectors.orderBy(F.xxhash64("id")).limit(wanted).select("v").collect()):
        sample[i, :len(r.v)] = np.array(r.v) / np.abs(r.v).max()
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    close = np.tril(sample @ sample.T, -1).max(axis=1) > 0.9
    centres = sample[~close]

    homed = write_table(vectors.select("id", "copies", "v").mapInArrow(
        _home(centres, threshold), "id long, copies long, home int, probes array<int>, v array<double>, width int"), "cells")
    seen = homed.select("home", F.explode("probes").alias("cell")).groupBy("cell").agg(
        F.sum((F.col("home") == F.col("cell")).cast("long")).alias("members"), F.count("*").alias("queries"))
    blocks = seen.select("cell", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("parts"),
                         F.ceil(F.col("queries") / BLOCK_ROWS).cast("int").alias("query_parts")).filter("parts > 0")
    own = F.pmod(F.xxhash64("id"), F.lit(1 << 30)).cast("int")
    upto = lambda c: F.sequence(F.lit(0), F.col(c) - 1)
    sent = ["id", "copies", "home", "v", "width", "cell", "parts", "query_parts"]
    members = homed.withColumn("cell", F.col("home")).join(F.broadcast(blocks), "cell").select(
        *sent, (own % F.col("parts")).alias("part"), F.explode(upto("query_parts")).alias("query_part"), F.lit(False).alias("query"))
    queries = homed.withColumn("cell", F.explode("probes")).join(F.broadcast(blocks), "cell").select(
        *sent, (own % F.col("query_parts")).alias("query_part"), F.explode(upto("parts")).alias("part"), F.lit(True).alias("query"))
    links = write_table(members.unionByName(queries).groupBy("cell", "part", "query_part").applyInPandas(
        _links(threshold), "a long, b long, n long"), "links")

    groups = connected_components(links)
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    classes = distinct.join(groups, "id", "left").join(counts, "id", "left").select(
        "k1", "k2", F.coalesce("component_id", "id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    found = ids.join(classes, ["k1", "k2"]).groupBy("vec_id").agg(
        F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return plain.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is at least 0.95, with the one of each group to keep."""
    return similar_vectors(table(spark, data_dir, "embeddings"))
