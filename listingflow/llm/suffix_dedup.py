"""Removal of long byte strings that already stand earlier in the corpus.

A string of ``length`` bytes is named by the smallest hash among its seeds, so equal strings have
equal names, and neighbouring strings of one name form a run.  Runs whose name occurs once are
dropped.  Of runs that are equal as a whole, by a digest of their bytes, only the first goes on.
The suffixes that start in the different runs of one name are then sorted by hashes of their first
``length`` bytes.  From each suffix that sorts next to an earlier one, binary search over prefix
hashes finds how far the two agree, and the bytes themselves confirm it.

A line that stands in very many documents has as many different runs at its edges.  The strings of
such a name are dealt out one by one, by their digests, so no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.sequences import Rolling, binary_array, byte_codes, flat, pieces, sliding_min
from listingflow.llm.substring_dedup import flat_list
from listingflow.llm.tables import table
from listingflow.session import write_table

LENGTH = 100
# Six or seven words: long enough that texts seldom share a seed by chance.
SEED = 40
RUN = 64
BLOCK_BYTES = 1 << 20
# Different runs of one name that are sorted together in one task.
CROWD = 2048


def _runs(column, length: int):
    """Runs of string starts with one name: row, name, first byte, end byte.

    The text's bytes and row bounds come first, the hashes of its seeds last.
    """
    data, bounds = flat(column)
    seeds = Rolling(byte_codes(data)).every(SEED)
    names = sliding_min(seeds, length - SEED + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(names)]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    ends = bounds[1:] - length + 1
    new[ends[(ends > bounds[:-1]) & (ends < len(names))]] = True
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(names)))
    parts = -(-size // RUN)  # long runs are cut, so a repeated sign makes no long string
    start = np.repeat(head, parts) + RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    end = np.minimum(start + RUN, np.repeat(head + size, parts))
    whole = start + length <= bounds[row[start] + 1] if len(start) else np.zeros(0, dtype=bool)
    start, end = start[whole], end[whole]
    return data, bounds, row[start], names[start], start, end + length - 1, seeds


def _times(seeds: np.ndarray, names: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How often the seed that names a run stands in it; a run that repeats itself has it twice."""
    if not len(names):
        return np.zeros(0, dtype=np.int64)
    size = end - start - SEED + 1
    first = np.cumsum(size) - size
    at = np.repeat(start - first, size) + np.arange(size.sum())
    return np.add.reduceat((seeds[at] == np.repeat(names, size)).astype(np.int64), first)


def _names(length: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            _, bounds, row, names, start, end, seeds = _runs(piece.column("text"), length)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(row)), pa.array((start - bounds[row]).astype(np.int32)),
                 pa.array(names.view(np.int64)), pa.array(_times(seeds, names, start, end).astype(np.int32))],
                ["doc_id", "at", "name", "times"])
    return name


def _strings(length: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs that start at the wanted places, as strings."""
        for piece in pieces(batches):
            data, bounds, _, names, start, end, seeds = _runs(piece.column("text"), length)
            wanted = piece.column("places")
            of = np.repeat(np.arange(piece.num_rows), np.diff(flat_list(wanted)))
            pick = np.searchsorted(start, bounds[of] + wanted.flatten().to_numpy())
            size = end[pick] - start[pick]
            ends = np.append(0, np.cumsum(size))
            take = np.repeat(start[pick] - ends[:-1], size) + np.arange(ends[-1])
            times = _times(seeds, names[pick], start[pick], end[pick])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[pick].view(np.int64)), piece.column("doc_id").take(pa.array(of)),
                 pa.array((start[pick] - bounds[of]).astype(np.int32)), pa.array(times.astype(np.int32)),
                 binary_array(data[take], ends)], ["name", "doc_id", "at", "times", "string"])
    return strings


def _singles(length: int):
    def singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs in, each of their strings out."""
        for piece in pieces(batches, "string", BLOCK_BYTES // 16):
            data, bounds = flat(piece.column("string"))
            count = np.diff(bounds) - length + 1
            of = np.repeat(np.arange(piece.num_rows), count)
            shift = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            each = np.lib.stride_tricks.sliding_window_view(data, length)[bounds[of] + shift]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(of)),
                 pa.array((piece.column("at").to_numpy()[of] + shift).astype(np.int32)),
                 binary_array(each.ravel(), np.arange(len(of) + 1) * length)], ["doc_id", "at", "string"])
    return singles


def _digest():
    """128 bits of the SHA-256 of a string: equal digests prove equal bytes."""
    return F.unhex(F.substring(F.sha2("string", 256), 1, 32)).alias("digest")


def _later(rows: DataFrame, first: DataFrame) -> DataFrame:
    """The rows that stand at later places than the first of their digest."""
    return rows.join(first.filter("copies > 1").select("digest", "first"), "digest").filter(
        F.struct("doc_id", "at") > F.col("first"))


def repeated(data: np.ndarray, bounds: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """String, first and end byte of what already stands in an earlier string of the same name.

    Strings come in the order of their places in the corpus.
    """
    prefix = Rolling(byte_codes(data))
    owner = np.repeat(np.arange(len(names)), np.diff(bounds))
    start = np.flatnonzero(np.arange(len(data)) + length <= bounds[1:][owner])
    keys = prefix.of(start, start + length) ^ names[owner[start]]
    order = np.argsort(keys, kind="stable")  # a merge sort: equal suffixes stay in corpus order
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    source = np.empty(len(start), dtype=np.int64)
    source[order] = start[order[first]]
    later = source != start
    shift = source - start
    fresh = later.copy()
    fresh[1:] &= ~later[:-1] | (shift[1:] != shift[:-1]) | (start[1:] != start[:-1] + 1)
    a, b = start[fresh], source[fresh]
    most = np.minimum(bounds[1:][owner[a]] - a, bounds[1:][owner[b]] - b)
    low, high = np.full(len(a), length), most
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = prefix.of(a, a + middle) == prefix.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    ends = np.cumsum(low)
    step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - low, low)
    wrong = data[np.repeat(a, low) + step] != data[np.repeat(b, low) + step]
    sound = np.add.reduceat(wrong, ends - low) == 0 if len(a) else np.zeros(0, dtype=bool)
    a, low = a[sound], low[sound]
    return owner[a], a - bounds[owner[a]], a - bounds[owner[a]] + low


def _compare(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings ordered by name and place in, their repeated parts out."""
        held: list[pa.RecordBatch] = []
        size = 0

        def sort(rows: pa.Table) -> pa.RecordBatch:
            place = [rows.column(c).to_numpy() for c in ("name", "doc_id", "at")]
            again = np.logical_and.reduce([c[1:] == c[:-1] for c in place])
            rows = rows.filter(pa.array(np.append(True, ~again)))  # repeated rows of the table
            data, bounds = flat(rows.column("string"))
            which, lo, hi = repeated(data, bounds, rows.column("name").to_numpy().view(np.uint64), length)
            at = rows.column("at").to_numpy()[which]
            return pa.RecordBatch.from_arrays(
                [pa.array(rows.column("doc_id").to_numpy()[which]), pa.array(at + lo), pa.array(at + hi)],
                ["doc_id", "lo", "hi"])

        for batch in batches:
            for rows in pieces([batch], "string"):
                if size > BLOCK_BYTES:
                    last = held[-1].column("name")[held[-1].num_rows - 1].as_py()
                    cut = int(np.searchsorted(rows.column("name").to_numpy(), last, side="right"))
                    if cut < rows.num_rows:
                        yield sort(pa.Table.from_batches([*held, rows.slice(0, cut)]))
                        held, size, rows = [], 0, rows.slice(cut)
                held.append(rows)
                size += int(flat(rows.column("string"))[1][-1])
        if held:
            yield sort(pa.Table.from_batches(held))
    return compare


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, lo, hi): byte ranges under ``length``-byte strings that start earlier as well.

    Earlier means in a document with a smaller ``doc_id`` or further ahead in the same one.
    """
    names = documents.mapInArrow(_names(length), "doc_id long, at int, name long, times int")
    often = write_table(names.groupBy("name").agg(F.sum("times").alias("times"))
                        .filter("times > 1").select("name"), "names")

    def strings(places: DataFrame) -> DataFrame:
        wanted = places.groupBy("doc_id").agg(F.collect_set("at").alias("places"))
        return documents.join(wanted, "doc_id").mapInArrow(
            _strings(length), "name long, doc_id long, at int, times int, string binary")

    runs = write_table(strings(names.select("doc_id", "at", "name").join(often, "name")).select(
        "name", "doc_id", "at", "times", F.octet_length("string").alias("size"), _digest()), "runs")
    place = F.min(F.struct("doc_id", "at")).alias("first")
    first = write_table(runs.groupBy("digest").agg(
        place, F.count("*").alias("copies"), F.min("name").alias("name"), F.max("times").alias("times")), "first")
    # A name needs a closer look where its runs differ, or where one repeats itself.
    shared = first.groupBy("name").agg(F.count("*").alias("runs"), F.max("times").alias("times")).filter(
        "runs > 1 or times > 1").select("name", "runs")
    differ = write_table(first.select("name", "first.*").join(shared, "name"), "differ")

    compared = strings(differ.filter(F.col("runs") <= CROWD)).drop("times").repartition(
        "name").sortWithinPartitions("name", "doc_id", "at").mapInArrow(_compare(length), "doc_id long, lo long, hi long")
    singles = strings(differ.filter(F.col("runs") > CROWD)).mapInArrow(
        _singles(length), "doc_id long, at int, string binary").select("doc_id", "at", _digest())
    earliest = singles.groupBy("digest").agg(place, F.count("*").alias("copies"))
    span = lambda rows, size: rows.select("doc_id", F.col("at").cast("long").alias("lo"),
                                          (F.col("at") + size).cast("long").alias("hi"))
    return compared.unionByName(span(_later(runs, first), F.col("size"))).unionByName(
        span(_later(singles, earliest), F.lit(length)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        data, bounds = flat(piece.column("text"))
        spans = piece.column("spans")
        row = np.repeat(np.arange(piece.num_rows), np.diff(flat_list(spans)))
        pairs = spans.flatten()
        covered = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(covered, bounds[row] + pairs.field("lo").to_numpy(), 1)
        np.add.at(covered, bounds[row] + pairs.field("hi").to_numpy(), -1)
        gone = np.cumsum(covered)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = bounds[:-1][np.diff(bounds) > 0]
        opens[inner] = gone[inner]
        sums = [np.append(0, np.cumsum(x))[bounds] for x in (gone, opens)]
        kept = np.append(0, np.cumsum(~gone))[bounds]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(np.diff(bounds)), *(pa.array(np.diff(s)) for s in sums),
             binary_array(data[~gone], kept)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start earlier in the corpus.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept): sizes in bytes, the number of separate
    stretches removed, and the bytes left.  The first occurrence stays.  A null text is empty;
    rows without ``doc_id`` are left out; repeated rows are one document.
    """
    docs = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document after repeated 100-byte strings go, as counts and a digest."""
    return remove_repeated_strings(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
