"""Word-piece counts of documents in time linear in their length.

A trie of the vocabulary carries, at every node, a failure link and the number of pieces
that greedy longest-match-first would have completed when the match fails there.  A word's
count is then summed in one walk over its letters, without backing up and without building
a piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.pretokens import Pretokens, WordCache, spread
from listingflow.llm.sequences import pieces
from listingflow.llm.tables import table
from listingflow.llm.vocabulary import read_file, spell, vocabulary_file

_WORD_END = "\n"


class PieceCounter:
    """Counts the pieces that greedy longest-match-first cuts a string into."""

    def __init__(self, pieces_: list[str]):
        next_: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces_:
            node = 0
            for letter in piece:
                if letter not in next_[node]:
                    next_[node][letter] = len(next_)
                    next_.append({})
                    whole.append(False)
                node = next_[node][letter]
            whole[node] = True
        fail, popped = [-1] * len(next_), [0] * len(next_)
        level = [0]
        while level:
            below = []
            for node in level:
                for letter, child in next_[node].items():
                    below.append(child)
                    if whole[child]:
                        fail[child], popped[child] = 0, 1
                        continue
                    at, n = fail[node], popped[node]
                    while at >= 0 and letter not in next_[at]:
                        at, n = fail[at], n + popped[at]
                    if at >= 0:
                        fail[child], popped[child] = next_[at][letter], n
            level = below
        self._next, self._fail, self._popped = next_, fail, popped

    def count(self, word: str) -> int:
        """Number of pieces, or 1 for a word that the vocabulary cannot spell."""
        next_, fail, popped = self._next, self._fail, self._popped
        node = n = 0
        for letter in word:
            while letter not in next_[node]:
                if fail[node] < 0:
                    return 1
                n += popped[node]
                node = fail[node]
            node = next_[node][letter]
        while node:
            if fail[node] < 0:
                return 1
            n += popped[node]
            node = fail[node]
        return n


@lru_cache(maxsize=1)
def word_end_counter(vocabulary: bytes) -> PieceCounter:
    """A counter over a byte-level vocabulary whose word-final pieces end in ``</w>``."""
    return PieceCounter([t.replace("</w>", _WORD_END) for t in json.loads(vocabulary)["model"]["vocab"]])


def _count(vocabulary: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_end_counter(vocabulary)

        def encode(words: list[str]) -> list[bytes]:
            words = [w.strip() for w in words]
            return [np.array([bool(w), counter.count(spell(w) + _WORD_END) if w else 0], dtype=np.int64).tobytes()
                    for w in words]

        cache = WordCache(encode)
        for piece in pieces(batches):
            tokens = Pretokens([t and t.lower() for t in piece.column("text").to_pylist()])
            both, _ = spread(cache(tokens), tokens.codes, np.int64)
            sums = np.vstack([[0, 0], np.cumsum(both.reshape(-1, 2), axis=0)])[tokens.bounds]
            n = np.diff(sums, axis=0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n[:, 0]), pa.array(n[:, 1])], ["doc_id", "n_words", "n_tokens"])
    return count


def count_word_pieces(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every document, without a shuffle.

    Texts are lower-cased and split into runs of letters, of digits and of other signs, each
    counted as one word.  Null, empty and blank texts have none.  Rows without ``doc_id`` are
    left out, repeated rows are counted each.
    """
    content = read_file(vocabulary or vocabulary_file("word_bpe_49k.json"))
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_count(content), "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_word_pieces(table(spark, data_dir, "documents"))
