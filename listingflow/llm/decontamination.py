"""Documents that contain benchmark items, found by greedy string tiling.

A document and an item are compared when they share a run of ``seed`` words.  Tiling then
marks their longest common stretch of unmarked words again and again, so passages count
whatever order they stand in, and the share of the item under tiles decides.  An item of fewer
words than that is found where it stands as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.pretokens import letters_or_digits
from listingflow.llm.sequences import Rolling, mix, pieces
from listingflow.llm.tables import table

SEED_WORDS = 5
COVERAGE = 0.5
BLOCK_CHARS = 8 << 20
_PAIRS = "doc_id long, item_id long, n_covered long, n_words long"


def word_places(texts: list[str | None]) -> tuple[Rolling, np.ndarray, np.ndarray, np.ndarray]:
    """Rolling hash over the characters of all texts, starts and ends of words, each text's boundaries.

    Words are runs of letters and digits in lower case, so punctuation and case don't matter.
    """
    texts = [(t or "").lower() for t in texts]
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), dtype=np.uint32)
    inside = np.concatenate([[False], letters_or_digits(chars)])
    start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1) - 1
    bounds = np.append(0, np.searchsorted(start, ends))
    return Rolling(mix(chars.astype(np.uint64) + np.uint64(1))), start, end, bounds


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's boundaries."""
    rolling, start, end, bounds = word_places(texts)
    return rolling.of(start, end), bounds


def tile(item: np.ndarray, text: np.ndarray, least: int) -> int:
    """Number of words of ``item`` under greedy tiles of at least ``least`` words shared with ``text``."""
    own, other = Rolling(item), Rolling(text)
    free_own, free_other = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)

    def windows(rolling: Rolling, free: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.append(0, np.cumsum(~free))
        at = np.flatnonzero(taken[n:] == taken[:len(taken) - n]) if len(free) >= n else np.zeros(0, dtype=int)
        return at, rolling.every(n)[at]

    most = min(len(item), len(text))
    while True:
        low, high = least - 1, most
        while low < high:  # the longest length at which unmarked stretches still match
            n = (low + high + 1) // 2
            if np.isin(windows(own, free_own, n)[1], windows(other, free_other, n)[1]).any():
                low = n
            else:
                high = n - 1
        if low < least:
            return int(np.count_nonzero(~free_own))
        most = low
        at, hashes = windows(own, free_own, low)
        there, others = windows(other, free_other, low)
        match = np.isin(hashes, others)
        for i, h in zip(at[match].tolist(), hashes[match]):
            if not free_own[i:i + low].all():
                continue
            for j in there[others == h].tolist():
                if free_other[j:j + low].all():
                    free_own[i:i + low] = free_other[j:j + low] = False
                    break


class _Seeds:
    """All runs of ``length`` words of some items, to be looked up by their hashes."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, chosen: np.ndarray, length: int):
        self.length = length
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        hashes = Rolling(words).every(length)
        within = owner[:len(hashes)] == owner[length - 1:length - 1 + len(hashes)]
        at = np.flatnonzero(within & np.isin(owner[:len(hashes)], chosen))
        at = at[np.argsort(hashes[at])]
        self.hashes, self.owner = hashes[at], owner[at]
        # Most runs of a text are ruled out by a few bits of their hash.
        self._marked = np.zeros(1 << 22 if len(at) else 0, dtype=bool)
        self._marked[self._bits(self.hashes)] = True

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << 22) - 1)).astype(np.int64)

    def shared_with(self, text: Rolling, edges: np.ndarray) -> list[list[int]]:
        """Pairs of a text, by its place among ``edges``, and an item that share a run inside the text."""
        if not len(self.hashes):
            return []
        grams = text.every(self.length)
        at = np.flatnonzero(self._marked[self._bits(grams)])
        row = np.searchsorted(edges, at, side="right") - 1
        inside = at + self.length <= edges[row + 1]
        at, row = at[inside], row[inside]
        low, high = (np.searchsorted(self.hashes, grams[at], side=s) for s in ("left", "right"))
        n = high - low
        item = self.owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        return np.unique(np.stack([np.repeat(row, n), item], axis=1), axis=0).tolist()


def _search(items: list[tuple[int, str]], seed: int, coverage: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bounds = hashed_words([t for _, t in items])
        sizes = np.diff(bounds)
        index = [_Seeds(words, bounds, np.flatnonzero(np.minimum(sizes, seed) == n), n) for n in range(1, seed + 1)]
        for piece in pieces(batches):
            text, edges = hashed_words(piece.column("text").to_pylist())
            rolling, out = Rolling(text), []
            for seeds in index:
                for r, i in seeds.shared_with(rolling, edges):
                    item = words[bounds[i]:bounds[i + 1]]
                    covered = tile(item, text[edges[r]:edges[r + 1]], seeds.length)
                    if covered >= coverage * len(item):
                        out.append((piece.column("doc_id")[r].as_py(), items[i][0], covered, len(item)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "item_id", "n_covered", "n_words"])
    return search


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, seed: int = SEED_WORDS,
                      coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, n_covered, n_words): items covered by a document to ``coverage`` or more.

    The benchmark is sent to the documents in blocks of bounded size, one scan of the documents
    each, so it may be of any size.  Null texts and items without words match nothing, items of
    fewer than ``seed`` words only where they stand whole; rows without an id are left out;
    repeated rows give one result row.
    """
    items = benchmark.filter("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    docs = documents.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = [docs.mapInArrow(_search([tuple(r) for r in items.filter(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()], seed, coverage), _PAIRS)
        for b in range(blocks)]
    return reduce(DataFrame.unionByName, found).distinct()


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the items they hold."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
