"""Documents whose word n-gram sets are alike, by a prefix-filtered similarity join.

Every document is a set of n-grams, ordered from rare to frequent by counts over the whole
corpus.  Two sets alike enough share a gram among their first few, so only those prefixes
are joined.  The join drops pairs by length, by the grams' positions and by a bound on what
the sets as a whole can share; the bound is then drawn closer by sketches that grow with the
sets.  What is left is verified once per pair on the full sets.
Equal sets are joined as one.  Links within a group are counted block by block, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.sequences import Rolling, Words, binary_array, flat, mix, pieces
from listingflow.llm.tables import table
from listingflow.operators.components import connected_components
from listingflow.session import write_table

# Counts are kept by hash range: a table of fixed size, whatever the corpus holds.
COUNT_BITS = 16
# Wanted documents are marked by hash range, likewise in a table of fixed size.
WANTED_BITS = 25
# Grams in a block of sets that one task compares with another block.
BLOCK_GRAMS = 1 << 19
# Text made into gram sets at a time, so that the arrays for it stay small.
SET_BYTES = 1 << 18
_CELLS = 256
_SKETCH = ["p0", "p1", "p2", "p3"]
_KEY = ["n", "own", *_SKETCH]


def gram_sets(column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct ``size``-word grams of each text, ordered by both.

    A text with fewer words is one gram, one without words has none.
    """
    words = Words(column, lower=True)
    rolling = Rolling(words.hashes())
    count = np.diff(words.first)
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), n)
    start = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    grams = rolling.of(start, np.minimum(start + size, words.first[row + 1]))
    order = np.argsort(grams)
    order = order[np.argsort(row[order], kind="stable")]
    row, grams = row[order], grams[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return row[new], grams[new]


def _count(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for piece in pieces(batches, limit=SET_BYTES):
            _, grams = gram_sets(piece.column("text"), size)
            total += np.bincount((grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])
    return count


def _describe(size: int, percent: int, frequency: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=SET_BYTES):
            rows = piece.num_rows
            row, grams = gram_sets(piece.column("text"), size)
            n = np.bincount(row, minlength=rows)
            cell = ((grams >> np.uint64(20)) % np.uint64(_CELLS)).astype(np.int64)
            odd = np.bincount(row * _CELLS + cell, minlength=rows * _CELLS) & 1
            sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, 4)
            wide, bounds = _wide_sketches(row, grams, n)
            sums = np.append(np.uint64(0), np.cumsum(mix(grams)))
            ends = np.append(0, np.cumsum(n))
            own = (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)
            order = np.lexsort((grams, frequency[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], row))
            length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            keep = np.arange(len(row)) - np.repeat(ends[:-1], n) < np.repeat(length, n)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n), pa.array(own), *(pa.array(sketch[:, i]) for i in range(4)),
                 binary_array(wide, bounds), binary_array(grams[order][keep], np.append(0, np.cumsum(length)))],
                ["doc_id", "n", "own", *_SKETCH, "wide", "prefix"])
    return describe


def _wide_sketches(row: np.ndarray, grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parities of each set by the last bits of its hashes, at least one for each gram, with row boundaries.

    Their number is a power of two, so a sketch folds to that of a smaller set.
    """
    cells = 1 << np.ceil(np.log2(np.maximum(n, _CELLS))).astype(np.int64)
    ends = np.append(0, np.cumsum(cells))
    cell = (grams >> np.uint64(20)).astype(np.int64) & (cells[row] - 1)
    odd = np.bincount(ends[row] + cell, minlength=ends[-1]) & 1
    return np.packbits(odd.astype(np.uint8)), ends // 8


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per prefix gram, with its position and the gram before it."""
    for piece in pieces(batches, "prefix"):
        data, bounds = flat(piece.column("prefix"))
        grams, bounds = np.frombuffer(data.tobytes(), dtype=np.int64), bounds // 8
        row = np.repeat(np.arange(piece.num_rows), np.diff(bounds))
        take = pa.array(row)
        at = np.arange(len(row)) - bounds[row]
        before = np.append(0, grams[:-1])[: len(grams)]
        doc = piece.column("doc_id").to_numpy()[row]
        before = np.where(at == 0, mix(doc.astype(np.uint64)).view(np.int64), before)
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams), pa.array(at.astype(np.int32)), pa.array(before),
             *(piece.column(c).take(take) for c in ("doc_id", "n", *_SKETCH))],
            ["gram", "at", "before", "doc_id", "n", *_SKETCH])


def _wanted(ids: DataFrame) -> np.ndarray:
    """One bit per range of document hashes: whether any of ``ids`` lies there."""
    cell = f"shiftrightunsigned(xxhash64(doc_id), {64 - WANTED_BITS})"
    found = ids.groupBy(F.expr(f"cast({cell} div 64 as int)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({cell} % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << WANTED_BITS - 6, dtype=np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, grams): the gram sets of the documents ``ids``, and of some others.

    Most other documents are passed over where they are stored, so their texts are not shuffled.
    """
    return docs.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(
        _sets(size, _wanted(ids)), "doc_id long, grams binary")


def _sets(size: int, wanted: np.ndarray):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        among = np.unpackbits(wanted, bitorder="little").view(bool)
        for batch in batches:
            cells = batch.column("hash").to_numpy().view(np.uint64) >> np.uint64(64 - WANTED_BITS)
            yield from found(batch.filter(pa.array(among[cells.astype(np.int64)])))

    def found(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for piece in pieces([batch], limit=SET_BYTES):
            row, grams = gram_sets(piece.column("text"), size)
            bounds = np.append(0, np.cumsum(np.bincount(row, minlength=piece.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), binary_array(grams, bounds)], ["doc_id", "grams"])
    return sets


def _may_link(percent: int):
    """Pairs whose wide sketches do not rule out that the sets are alike enough."""
    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "wide_a"):
            n = piece.column("n_a").to_numpy() + piece.column("n_b").to_numpy()
            most = n - 2 * ((n * percent + percent + 99) // (100 + percent))
            apart = np.zeros(len(n), dtype=np.int64)
            for i, (x, y) in enumerate(zip(piece.column("wide_a"), piece.column("wide_b"))):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in (x, y))
                size = min(len(x), len(y))
                x, y = (np.bitwise_xor.reduce(v.reshape(-1, size)) for v in (x, y))
                apart[i] = np.bitwise_count(x ^ y).sum()
            yield piece.select(["a", "b"]).filter(pa.array(apart <= most))
    return may_link


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "grams_a"):
            keep = []
            for x, y in zip(piece.column("grams_a"), piece.column("grams_b")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return verify


def _alike(percent: int) -> str:
    """Condition that lengths and sketches of the sets ``a`` and ``b`` allow enough shared grams."""
    apart = " + ".join(f"bit_count(a.{p} ^ b.{p})" for p in _SKETCH)
    return f"""100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)
        and {apart} <= a.n + b.n - 2 * ({_needed(percent)})"""


def _needed(percent: int) -> str:
    return f"((a.n + b.n) * {percent} + {percent + 99}) div {100 + percent}"


def _first_shared(percent: int) -> str:
    """Condition that ``a`` and ``b`` may share this gram first, and enough from there on."""
    return f"""a.gram = b.gram and a.before <> b.before
        and least(a.n - a.at, b.n - b.at) >= {_needed(percent)} and {_alike(percent)}"""


def _spelled(sets: DataFrame) -> DataFrame:
    return sets.mapInArrow(
        _spell, "gram long, at int, before long, doc_id long, n long, p0 long, p1 long, p2 long, p3 long")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def _distinct_sets(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Documents with the key of their set, one row per different set, the prefixes of these, and wide sketches."""
    counts = docs.mapInArrow(_count(size), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    frequency = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    for cell, n in counts.collect():
        frequency[cell] = n
    sets = write_table(docs.mapInArrow(
        _describe(size, percent, frequency),
        "doc_id long, n long, own long, p0 long, p1 long, p2 long, p3 long, wide binary, prefix binary"), "sets")
    ids = sets.select("doc_id", *_KEY).distinct()
    classes = write_table(ids.filter("n > 0").groupBy(*_KEY).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")
    wide = sets.select("doc_id", "n", "wide")
    chosen = sets.drop("wide").join(classes.select(F.col("first").alias("doc_id"), *_KEY), ["doc_id", *_KEY], "left_semi")
    return ids, classes, chosen, wide


def _links(docs: DataFrame, pairs: DataFrame, wide: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are alike enough, as a stored table."""
    pairs = write_table(pairs, "pairs")
    pairs = write_table(
        pairs.join(wide.toDF("a", "n_a", "wide_a"), "a").join(wide.toDF("b", "n_b", "wide_b"), "b")
        .mapInArrow(_may_link(percent), "a long, b long").distinct(), "candidates")
    ends = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    grams = write_table(_sets_of(docs, ends, size), "grams")
    return write_table(
        pairs.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")
        .mapInArrow(_verify(percent), "a long, b long"), "links")


def _across(shared: DataFrame, sketches: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): candidate pairs of sets that are not in one group yet.

    One end of such a pair lies outside the gram's largest group, so only these rows are
    joined with the rest, and a gram that stands in a single group is joined with nothing.
    """
    rows = shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    largest = rows.groupBy("gram", "component_id").count().groupBy("gram").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest"),
        F.count("*").alias("groups")).filter("groups > 1").drop("groups")
    rows = rows.join(largest, "gram").join(sketches, ["doc_id", "n"])
    return rows.filter("component_id <> largest").alias("a").join(rows.alias("b"), F.expr(f"""{_first_shared(percent)}
        and a.component_id <> b.component_id and (b.component_id = a.largest or a.doc_id < b.doc_id)""")).select(
        F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def _grouped(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with the key of their set, one row per different set, and the groups of these.

    Sets are first compared with the first set that has the same prefix gram, which joins most
    of a large group at the cost of its size.  Then the prefix join looks for links between
    the groups so found; links within a group would not change it.
    """
    ids, classes, chosen, wide = _distinct_sets(docs, size, percent)
    # Sketches are long, so they join only the rows that need them.
    sketches = chosen.select("doc_id", "n", *_SKETCH)
    grams = _spelled(chosen).drop(*_SKETCH)
    heads = grams.groupBy("gram").agg(F.min("doc_id").alias("head"), F.count("*").alias("sets")).filter("sets > 1")
    shared = write_table(grams.join(heads.drop("sets"), "gram"), "shared_grams")
    near = shared.filter("doc_id <> head").select("doc_id", "head").distinct()
    near = near.join(sketches.alias("b"), "doc_id").join(
        sketches.alias("a"), F.expr(f"head = a.doc_id and {_alike(percent)}")).select(
        F.col("head").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    groups = connected_components(_links(docs, near, wide, size, percent))
    across = _links(docs, _across(shared.drop("head"), sketches, groups, percent), wide, size, percent)
    groups = connected_components(across.unionByName(groups.toDF("a", "b"))).withColumnRenamed("id", "first")
    return ids, classes, groups


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document, as ``similar_documents`` has them."""
    ids, classes, groups = _grouped(_texts(documents), size, percent)
    classes = classes.join(groups, "first", "left").select(
        *_KEY, F.coalesce("component_id", "first").alias("component_id"))
    return ids.join(classes, _KEY, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _count_links(percent: int):
    def count(rows: pa.Table) -> pa.Table:
        """Of two blocks of sets, how many documents each set is linked with in the other block.

        The blocks may be one and the same.  Every pair is looked at once.
        """
        first = rows.column("first").to_numpy()
        data, bounds = flat(rows.column("grams"))
        _, grams = np.unique(np.frombuffer(data.tobytes(), dtype=np.uint64), return_inverse=True)
        bounds = bounds // 8
        n, copies, block = np.diff(bounds), rows.column("copies").to_numpy(), rows.column("block").to_numpy()
        lo, hi = rows.column("lo")[0].as_py(), rows.column("hi")[0].as_py()
        right = np.flatnonzero(block == hi)
        right = right[np.argsort(n[right], kind="stable")]
        left = right if lo == hi else np.flatnonzero(block == lo)
        sizes = n[right]
        ends = np.append(0, np.cumsum(sizes))
        others = grams[np.repeat(bounds[right] - ends[:-1], sizes) + np.arange(ends[-1])]
        near, held = np.zeros(len(n), dtype=np.int64), np.zeros(len(grams), dtype=np.int32)
        for i, a in enumerate(left):
            start = i + 1 if lo == hi else int(np.searchsorted(sizes, -(-percent * n[a] // 100)))
            end = int(np.searchsorted(sizes, 100 * n[a] // percent, side="right"))
            if start >= end:
                continue
            own = grams[bounds[a]: bounds[a + 1]]
            held[own] = 1
            shared = np.add.reduceat(held[others[ends[start]: ends[end]]], ends[start:end] - ends[start])
            held[own] = 0
            linked = 100 * shared >= percent * (n[a] + sizes[start:end] - shared)
            near[a] += copies[right[start:end]][linked].sum()
            near[right[start:end][linked]] += copies[a]
        return pa.table({"first": first[near > 0], "near": near[near > 0]})
    return count


def _neighbours(docs: DataFrame, classes: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """(first, near): the number of documents with another set that each set is linked with.

    Links lie within groups.  A group is cut into blocks of bounded size, and every two blocks
    meet in a task of their own, which returns counts and no pairs.
    """
    members = classes.join(groups, "first").select("first", "n", "copies", "component_id")
    blocks = members.groupBy("component_id").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("blocks"))
    members = members.join(blocks, "component_id").withColumn("block", F.expr("pmod(xxhash64(first), blocks)"))
    members = write_table(members, "members")
    grams = _sets_of(docs, members.select(F.col("first").alias("doc_id")), size).toDF("first", "grams")
    grams = grams.join(members.select("first"), "first", "left_semi").dropDuplicates(["first"])
    return members.join(grams, "first").withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component_id", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
        "block", "first", "copies", "grams").groupBy("component_id", "lo", "hi").applyInArrow(
        _count_links(percent), "first long, near long").groupBy("first").agg(F.sum("near").alias("near"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every document.

    Texts are lower-cased (A-Z) and cut at ASCII white space; two documents are linked when
    their sets of ``size``-word grams share at least ``percent`` percent of their union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included, and
    ``n_links`` the number of other documents linked directly.  Null, empty and blank texts
    have no grams and no links.  Rows without ``doc_id`` are left out, repeated rows count
    once, and of different texts under one ``doc_id`` each keeps a row.

    Counting links compares all different sets of a group; ``similar_groups`` finds the same
    groups without that.
    """
    docs = _texts(documents)
    ids, classes, groups = _grouped(docs, size, percent)
    near = _neighbours(docs, classes, groups, size, percent)
    classes = classes.join(groups, "first", "left").join(near, "first", "left").select(
        *_KEY, F.coalesce("component_id", "first").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    return ids.join(classes, _KEY, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"), size=3, percent=90)
