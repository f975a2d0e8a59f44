"""Toxicity scores from a chain of linear classifiers over the words of a text.

The chain predicts one category after another.  Each model sees which telling words and word
beginnings a text holds and the probabilities of the categories before it.  In training these
come from models that did not see the document, neither to choose words nor to weigh them, so
later models learn from predictions as good as those they will get.  Beginnings stand for all
forms of a word, also those that no labelled text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.decontamination import word_places
from listingflow.llm.sequences import mix, pieces
from listingflow.llm.tables import table

# Labelled documents used for training, at most.
TRAINING_ROWS = 10_000
FOLDS = 3
CATEGORIES = ("low_quality", "toxic")
# A word is used if its share of a category's texts is this many standard errors off.
TELLING = 9
# Lengths of the word beginnings that count as words of their own.
BEGINNINGS = (3, 4, 5, 6, 7)
# Share of a text's words from which a word counts as frequent there.
OFTEN = 0.01
# Texts whose marks are turned into numbers at a time while a model is fitted.
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Chain:
    """Hashes of the telling words and beginnings; per category weights of these, earlier categories, 1."""

    words: np.ndarray
    weights: list[np.ndarray]

    def predict(self, held: np.ndarray) -> np.ndarray:
        """Probability of each category for rows of 0/1 word marks."""
        p = np.zeros((len(held), 0))
        for w in self.weights:
            p = np.column_stack([p, _sigmoid(np.column_stack([held, p, np.ones(len(held))]) @ w)])
        return p


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _blocks(held: np.ndarray, more: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Rows of the marks ``held``, the columns ``more`` and a column of ones, a few rows at a time."""
    for first in range(0, len(held), BLOCK_ROWS):
        at = slice(first, first + BLOCK_ROWS)
        yield at, np.column_stack([held[at], more[at], np.ones(len(held[at]))])


def _fit(held: np.ndarray, more: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression on marks and further columns, with a ridge penalty on all weights but the last."""
    penalty = np.full(held.shape[1] + more.shape[1] + 1, ridge)
    penalty[-1] = 1e-3
    w = np.zeros(len(penalty))
    for _ in range(15):
        slope, bend = penalty * w, np.diag(penalty)
        for at, x in _blocks(held, more):
            p = _sigmoid(x @ w)
            slope += x.T @ (p - y[at])
            bend += (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(bend, slope)
        w -= step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def word_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words and beginnings of each text, with the text they belong to.

    One that makes up ``OFTEN`` of a text's words or more has a second hash there, so that a
    word that runs through a text differs from one that is only mentioned.
    """
    rolling, start, end, bounds = word_places(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    hashes, rows = [rolling.of(start, end)], [row]
    for n in BEGINNINGS:
        long = end - start > n
        # A beginning differs from the whole word of the same letters.
        hashes.append(mix(rolling.of(start[long], start[long] + n) + np.uint64(1)))
        rows.append(row[long])
    word, row = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((word, row))
    word, row = word[order], row[order]
    first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (row[1:] != row[:-1]))[:len(word)])
    times, word, row = np.diff(np.append(first, len(word))), word[first], row[first]
    often = times >= OFTEN * np.diff(bounds)[row]
    return np.append(word, mix(word[often] + np.uint64(2))), np.append(row, row[often])


def _telling(held: Column, seen: list[Column], rows: int, positive: list[int]) -> Column:
    """Whether a word in ``held`` of ``rows`` texts, ``seen`` ones of a category, sets a category apart."""
    far = F.lit(False)
    for s, n in zip(seen, positive):
        share = (n + 0.5) / (rows + 1)
        far = far | (F.abs(s - held * share) >= TELLING * F.sqrt(held * (share * (1 - share))))
    return (held >= 5) & far


def telling_words(texts: DataFrame, folds: int = FOLDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the telling words of (fold, labels, text), and where each is telling.

    The second result has a row for all texts, then one for the texts outside each fold.
    """
    labels = [F.col("labels")[i] for i in range(len(CATEGORIES))]

    def sums(f: int) -> list[Column]:
        return [F.sum(F.when(F.col("fold") == f, x).otherwise(0)).alias(f"c{f}_{i}")
                for i, x in enumerate([F.lit(1), *labels])]

    every = [c for f in range(folds) for c in sums(f)]
    totals = texts.agg(*every).first()
    words = texts.mapInArrow(_distinct_words, "fold int, labels array<int>, words array<long>").select(
        "fold", "labels", F.explode("words").alias("word")).groupBy("word").agg(*every)
    sets = []
    for out in (None, *range(folds)):
        inside = [f for f in range(folds) if f != out]
        held, *seen = (reduce(add, (F.col(f"c{f}_{i}") for f in inside)) for i in range(len(labels) + 1))
        rows, *positive = (sum(totals[f"c{f}_{i}"] or 0 for f in inside) for i in range(len(labels) + 1))
        sets.append(_telling(held, seen, rows, positive))
    found = words.select("word", F.array(*sets).alias("sets")).filter(F.exists("sets", lambda t: t)).collect()
    found = sorted((int(r.word) % (1 << 64), r.sets) for r in found)
    return (np.array([w for w, _ in found], dtype=np.uint64),
            np.array([t for _, t in found], dtype=bool).reshape(len(found), folds + 1).T)


def _marks(row: np.ndarray, word: np.ndarray, rows: int, words: np.ndarray) -> np.ndarray:
    held = np.zeros((rows, len(words)))
    if len(words):
        at = np.minimum(np.searchsorted(words, word), len(words) - 1)
        hit = words[at] == word
        held[row[hit], at[hit]] = 1
    return held


def train_chain(words: np.ndarray, telling: np.ndarray, held: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> Chain:
    """Fit the chain to the 0/1 marks of some texts for ``words`` and their labels, a column a category.

    ``telling`` says which words to use, as ``telling_words`` gives it.
    """
    unseen = np.zeros((len(held), labels.shape[1] - 1))
    for f, use in enumerate(telling[1:]):
        out, x = fold == f, held[:, use]
        p = np.zeros_like(unseen)
        for i, y in enumerate(labels.T[:-1]):
            w = _fit(x[~out], p[~out, :i], y[~out])
            p[:, i] = np.concatenate([_sigmoid(block @ w) for _, block in _blocks(x, p[:, :i])])
        unseen[out] = p[out]
    x = held[:, telling[0]]
    return Chain(words[telling[0]], [_fit(x, unseen[:, :i], y) for i, y in enumerate(labels.T)])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        word, row = word_features(piece.column("text").to_pylist())
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(piece.num_rows + 1))
        words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(word[order].view(np.int64)))
        yield pa.RecordBatch.from_arrays([piece.column("fold"), piece.column("labels"), words], ["fold", "labels", "words"])


def _held(words: np.ndarray):
    """Which of ``words`` each text holds, as bits."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            word, row = word_features(piece.column("text").to_pylist())
            bits = np.packbits(_marks(row, word, piece.num_rows, words).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("fold"), piece.column("labels"),
                 pa.array([b.tobytes() for b in bits], pa.binary())], ["doc_id", "fold", "labels", "held"])
    return held


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Chain:
    """A chain for low quality, then toxicity, from at most ``most`` labelled documents.

    They are chosen by a hash of their ids.  Labels that are null or belong to no document are
    not used; without any label the chain gives every text the same low probability.
    """
    chosen = labels.filter("doc_id is not null and quality is not null and toxic is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.array(1 - F.col("quality"), F.col("toxic")).cast("array<int>").alias("labels")).distinct().orderBy(
        F.xxhash64("doc_id"), "labels").limit(most)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.join(F.broadcast(chosen), "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int"))
    words, telling = telling_words(texts)
    rows = texts.mapInArrow(_held(words), "doc_id long, fold int, labels array<int>, held binary").collect()
    if not rows:
        return Chain(np.zeros(0, dtype=np.uint64), [np.append(np.zeros(i), -10.0) for i in range(len(CATEGORIES))])
    rows.sort(key=lambda r: (r.doc_id, r.labels, bytes(r.held)))
    bits = np.array([np.frombuffer(r.held, dtype=np.uint8) for r in rows]).reshape(len(rows), -1)
    held = np.unpackbits(bits, axis=1, count=len(words)).astype(bool)
    return train_chain(words, telling, held, np.array([r.labels for r in rows], dtype=float), np.array([r.fold for r in rows]))


def _score(chain: Chain):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            word, row = word_features(piece.column("text").to_pylist())
            p = chain.predict(_marks(row, word, piece.num_rows, chain.words))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(c) for c in p.T)],
                                             ["doc_id", *CATEGORIES])
    return score


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, low_quality, toxic, is_toxic) for every document.

    Null and empty texts get the probabilities of a text without words.  Rows without ``doc_id``
    are left out, repeated rows are scored each.
    """
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_score(chain), "doc_id long, low_quality double, toxic double").withColumn(
        "is_toxic", F.col("toxic") >= 0.5)


def drop_toxic(documents: DataFrame, chain: Chain) -> DataFrame:
    """``documents`` without the rows whose text is toxic; all columns stay."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            word, row = word_features(piece.column("text").to_pylist())
            p = chain.predict(_marks(row, word, piece.num_rows, chain.words))
            yield piece.filter(pa.array(p[:, -1] < 0.5))
    return documents.mapInArrow(keep, documents.schema)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document to be of low quality and to be toxic."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, learn_toxicity(docs, table(spark, data_dir, "labels")))
