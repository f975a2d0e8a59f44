"""Removal of word passages that occur more than once in a corpus.

Documents are parsed against reference blocks in the manner of relative Lempel-Ziv:
each block indexes the passages that can match one another, every passage is factored
greedily against the other places in its block, and after each factor the parse goes on
with the first window that crosses the factor's end.  Factors of at least ``window``
words are duplicate spans.

A passage finds its block by content.  Of the 8-word sequences in a window, the one with
the smallest hash names the block, so equal windows always meet, wherever they stand, and
no passage is compared with blocks that cannot hold it.  Neighbouring windows with the same
name travel as one run of window hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.sequences import Rolling, Words, binary_array, flat, mix, pieces, sliding_min
from listingflow.llm.tables import table

WINDOW = 35
SEED = 8
RUN = 64
BLOCK_WINDOWS = 1 << 20
# Bytes of a window's hash that travel; its block's name adds 8 more to what tells windows apart.
HASH_BYTES = 6


def _runs(words: Words, window: int):
    """Runs of windows with one block name: row, first window, name, run id, hashes, bounds."""
    rolling = Rolling(words.hashes())
    hashes = rolling.every(window)
    names = sliding_min(rolling.every(SEED), window - SEED + 1)
    row = np.searchsorted(words.first, np.arange(len(hashes)), side="right") - 1
    whole = np.flatnonzero(np.arange(len(hashes)) + window <= words.first[row + 1])
    if not len(whole):
        return None
    at, name = row[whole], names[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (name[1:] != name[:-1]) | (at[1:] != at[:-1])
    head = np.flatnonzero(new)
    age = np.arange(len(whole)) - np.repeat(head, np.diff(np.append(head, len(whole))))
    head = np.flatnonzero(age % RUN == 0)
    bounds = np.append(head, len(whole))
    kept = hashes[whole]
    ids = Rolling(kept).of(head, bounds[1:]) ^ mix(np.diff(bounds).astype(np.uint64))
    return at[head], whole[head] - words.first[at[head]], name[head], ids, kept, bounds


def _shorten(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].ravel()


def _lengthen(data: np.ndarray) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), dtype=np.uint8)
    out[:, :HASH_BYTES] = data.reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def _places(window: int):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = _runs(Words(piece.column("text")), window)
            if found:
                row, start, name, ids, _, _ = found
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(row)), pa.array(start),
                     pa.array(name.view(np.int64)), pa.array(ids.view(np.int64))],
                    ["doc_id", "start", "block", "run"])
    return places


def _passages(window: int):
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = _runs(Words(piece.column("text")), window)
            if not found:
                continue
            _, _, name, ids, hashes, bounds = found
            # Copies within the piece travel once, with a mark that there are several.
            _, first, count = np.unique(ids, return_index=True, return_counts=True)
            size = np.diff(bounds)[first]
            ends = np.append(0, np.cumsum(size))
            take = np.repeat(bounds[first] - ends[:-1], size) + np.arange(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[first].view(np.int64)), pa.array(ids[first].view(np.int64)),
                 pa.array(count > 1), binary_array(_shorten(hashes[take]), ends * HASH_BYTES)],
                ["block", "run", "many", "windows"])
    return passages


def factor(windows: np.ndarray, bounds: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, ...]:
    """Parse every passage of a block greedily against the block's other places.

    ``windows`` holds the window hashes of all passages, ``bounds`` their boundaries and
    ``many`` whether a passage occurs more than once.  Returns the factors as passage,
    first window and end window.
    """
    n = len(windows)
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    other = np.full(n, -1)
    other[order[1:][same]] = order[:-1][same]
    head = np.flatnonzero(np.append(same, False) & ~np.append(False, same))
    other[order[head]] = order[head + 1]
    owner = np.repeat(np.arange(len(many)), np.diff(bounds))
    twin = many[owner]
    other[twin] = np.flatnonzero(twin)

    end = bounds[1:]
    out = []
    at, who = bounds[:-1].copy(), np.arange(len(many))
    while len(at):
        found = other[at] >= 0
        here, there, which = at[found], other[at[found]], who[found]
        length, live = np.ones(len(here), dtype=np.int64), np.arange(len(here))
        while len(live):
            a, b = here[live] + length[live], there[live] + length[live]
            inside = (a < end[which[live]]) & (b < end[owner[there[live]]])
            live, a, b = live[inside], a[inside], b[inside]
            live = live[windows[a] == windows[b]]
            length[live] += 1
        out.append((which, here - bounds[which], here - bounds[which] + length))
        at = at + 1
        at[found] += length - 1
        go = at < end[who]
        at, who = at[go], who[go]
    which, lo, hi = (np.concatenate(x) for x in zip(*out))
    return which, lo, hi


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages ordered by block in, duplicate factors of each distinct passage out."""
    held: list[pa.RecordBatch] = []
    size = 0

    def parse(batch: pa.Table) -> Iterator[pa.RecordBatch]:
        block, run, many = (batch.column(c).to_numpy() for c in ("block", "run", "many"))
        data, bounds = flat(batch.column("windows"))
        windows, bounds = _lengthen(data), bounds // HASH_BYTES
        new = np.ones(len(run), dtype=bool)
        new[1:] = (run[1:] != run[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        copies = np.diff(np.append(first, len(run)))
        several = np.logical_or.reduceat(many, first) | (copies > 1)
        length = np.diff(bounds)[first]
        ends = np.append(0, np.cumsum(length))
        take = np.repeat(bounds[first] - ends[:-1], length) + np.arange(ends[-1])
        # The block's name goes into the hash: windows meet only inside their own block.
        kept = mix(windows[take] ^ np.repeat(block[first].view(np.uint64), length))
        which, lo, hi = factor(kept, ends, several)
        if len(which):
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[first][which]), pa.array(run[first][which]), pa.array(lo), pa.array(hi)],
                ["block", "run", "lo", "hi"])

    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column("block").to_numpy()
        cut = 0
        if size > BLOCK_WINDOWS:
            last = held[-1].column("block")[held[-1].num_rows - 1].as_py()
            cut = int(np.searchsorted(names, last, side="right"))
            if cut < len(names):
                yield from parse(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, size = [], 0
            else:
                cut = 0
        held.append(batch.slice(cut))
        size += flat(held[-1].column("windows"))[1][-1] // HASH_BYTES
    if held:
        yield from parse(pa.Table.from_batches(held))


def duplicate_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, lo, hi): word ranges covered by windows that also start elsewhere.

    Ranges of one document may touch or overlap.  Rows without ``doc_id`` are left out;
    rows that repeat a ``doc_id`` count as copies of each other.
    """
    docs = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    passages = docs.mapInArrow(_passages(window), "block long, run long, many boolean, windows binary")
    factors = (passages.repartition("block").sortWithinPartitions("block", "run")
               .mapInArrow(_factors, "block long, run long, lo long, hi long"))
    places = docs.mapInArrow(_places(window), "doc_id long, start long, block long, run long")
    return places.join(factors, ["block", "run"]).select(
        "doc_id", (F.col("start") + F.col("lo")).alias("lo"),
        (F.col("start") + F.col("hi") + (window - 1)).alias("hi"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = Words(piece.column("text"))
        covered = np.zeros(len(words.start) + 1, dtype=np.int64)
        spans = piece.column("spans")
        row = np.repeat(np.arange(piece.num_rows), np.diff(flat_list(spans)))
        pairs = spans.flatten()
        np.add.at(covered, words.first[row] + pairs.field("lo").to_numpy(), 1)
        np.add.at(covered, words.first[row] + pairs.field("hi").to_numpy(), -1)
        keep = np.cumsum(covered)[:-1] == 0
        raw = words.data.tobytes()
        kept, counts = [], np.diff(words.first)
        left = np.add.reduceat(np.append(keep, False), words.first[:-1]) * (counts > 0)
        for i in range(piece.num_rows):
            own = slice(words.first[i], words.first[i + 1])
            if left[i] == counts[i]:
                kept.append(b" ".join(raw[words.bounds[i]:words.bounds[i + 1]].split()))
            else:
                mine = keep[own]
                kept.append(b" ".join([raw[a:b] for a, b in zip(
                    words.start[own][mine].tolist(), words.end[own][mine].tolist())]))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(counts), pa.array(counts - left),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def flat_list(column: pa.ListArray) -> np.ndarray:
    """Row boundaries of a list column, from 0; null rows are empty."""
    return np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy()))


def remove_duplicate_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by ``window`` words that also stand elsewhere in the corpus.

    Words are runs of anything but ASCII white space.  Returns (doc_id, n_words, n_removed,
    kept_text), the kept words joined by one space.  A null text has no words; other columns
    of ``documents`` are ignored; rows without ``doc_id`` are left out.  All copies of a
    passage go, the first one too.
    """
    spans = duplicate_spans(documents, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("lo", "hi")).alias("spans"))
    docs = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document after repeated 35-word passages go, as counts and a digest."""
    return remove_duplicate_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
