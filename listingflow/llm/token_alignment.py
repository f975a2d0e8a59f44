"""Which tokens of two tokenizers cover the same text, and how often they do so in a corpus.

One tokenizer is a byte-level BPE of the tokenizers library, the other a sentencepiece model
with byte fallback.  Both start a new token at a space that follows other text, so texts are
cut there and each distinct word of a block is tokenized once.  The libraries' spans give the
cuts between tokens; where a cut lies inside a character, the tokens' decoded bytes tell where.

Counts of linked id pairs come from one aggregation over the distinct pairs of every block, and
go back to the blocks, where the documents add them up.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.pretokens import spread
from listingflow.llm.sequences import pieces
from listingflow.llm.tables import table
from listingflow.llm.vocabulary import byte_letters, read_file, vocabulary_file
from listingflow.session import write_table

BLOCK_BYTES = 8 << 20
BATCH_CHARS = 1 << 16
# Every word starts with the space before it.  Spaces at the end of a text stay with the last word.
_CUT = re.compile(r"(?<=\S)(?= )(?! +\Z)")
_SPACE_SIGN = "▁"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")

_BLOCK_SQL = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
              "n_links array<long>, groups_sha256 array<string>, words array<binary>, links array<binary>, "
              "pairs array<long>, times array<long>")
_RESULT_SQL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")


def _ends(begin: np.ndarray, end: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Byte position after each token.

    ``begin`` and ``end`` are the spans that the library gives, in bytes, ``size`` the decoded
    lengths.  A span as long as its token is taken as it is.  Any other ends inside a character,
    and its end is counted on from the last such span by decoded bytes.
    """
    total = np.cumsum(size)
    sure = np.maximum.accumulate(np.where(end - begin == size, np.arange(len(size)), -1))
    return np.where(sure >= 0, end[sure] + total - total[sure], total)


class Aligned:
    """Tokens, links and groups of some words that both tokenizers cover."""

    def __init__(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray, word_end: np.ndarray):
        cuts = np.union1d(a_end, b_end)
        groups = np.intersect1d(a_end, b_end, assume_unique=True)
        pairs = a[np.searchsorted(a_end, cuts)].astype(np.int64) << 32 | b[np.searchsorted(b_end, cuts)]
        #: Tokens, groups and links of each word.
        self.counts = [np.diff(np.searchsorted(x, word_end, side="right"), prepend=0) for x in (a_end, b_end, groups, cuts)]
        self.pairs = pairs
        self._tokens = np.concatenate([a, b])
        # Tokens in the order of their groups, those of the first tokenizer ahead in each.
        place = 2 * np.concatenate([np.searchsorted(groups, a_end), np.searchsorted(groups, b_end)])
        place[len(a):] += 1
        self._order = np.argsort(place, kind="stable")
        self._place = place[self._order]
        self._last = np.searchsorted(groups, word_end)

    def texts(self, decimal: list[str]) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3``."""
        n = len(decimal) // 4
        place = self._place
        after = np.append(place[1:], place[-1] + 1)
        sign = np.where(after == place, 0, np.where(place % 2 == 0, 1, 2))
        sign[np.searchsorted(place, 2 * self._last + 1, side="right") - 1] = 3
        codes = self._tokens[self._order].astype(np.int64) + n * sign
        return "".join(map(decimal.__getitem__, codes.tolist())).split("\n")[:-1]


class Aligner:
    """Both tokenizers, ready to align words."""

    def __init__(self, byte_level: bytes, sentence_pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_level.decode())
        self._a.encode_special_tokens = True
        letters = {ord(letter): byte for byte, letter in byte_letters().items()}
        entries = json.loads(byte_level)
        tokens = entries["model"]["vocab"] | {t["content"]: t["id"] for t in entries.get("added_tokens", [])}
        self._a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self._a_bytes[i] = token.translate(letters).encode("latin-1")
        self._b = SentencePieceProcessor(model_proto=sentence_pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE_SIGN, " ").encode()
                         for i, p in enumerate(names)]
        self._a_size, self._b_size = (np.array([len(t) for t in x]) for x in (self._a_bytes, self._b_bytes))
        #: Whether some piece goes on after a space, so that texts cannot be cut there.
        self.whole = any(re.search(f"[^{_SPACE_SIGN}]{_SPACE_SIGN}", p) for p in names)
        n = max(len(self._a_bytes), len(self._b_bytes))
        #: Every id in decimal with each sign that may follow it.
        self.decimal = [f"{i}{sign}" for sign in ",|;\n" for i in range(n)]

    def align(self, words: list[str]) -> Iterator[Aligned | None]:
        """Align the words, in runs; None is a single word that a tokenizer does not give back.

        All words start with a space, and all but a single one end otherwise.
        """
        text = "".join(words)
        data = text.encode()
        first = self._a.encode(text, add_special_tokens=False)
        second = self._b.encode(text[1:], return_type="proto").pieces
        a, b = first.ids, [p.id for p in second]
        if b"".join(map(self._a_bytes.__getitem__, a)) != data or b"".join(map(self._b_bytes.__getitem__, b)) != data:
            if len(words) == 1:
                yield None
                return
            half = len(words) // 2
            yield from self.align(words[:half])
            yield from self.align(words[half:])
            return
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        at = np.append(0, np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)))
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        span = at[np.fromiter(chain.from_iterable(first.offsets), dtype=np.int64, count=2 * len(a))]
        a_end = _ends(span[::2], span[1::2], self._a_size[a])
        # The second tokenizer adds the first space itself, and its spans, which follow one another, leave it out.
        span = np.append(0, np.fromiter((p.end for p in second), dtype=np.int64, count=len(b)) + 1)
        b_end = _ends(span[:-1], span[1:], self._b_size[b])
        yield Aligned(a, a_end, b, b_end, np.cumsum([len(w.encode()) for w in words]))


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, sentence_pieces: bytes) -> Aligner:
    return Aligner(byte_level, sentence_pieces)


def _runs(words: list[str]) -> Iterator[list[str]]:
    """Words to tokenize in one go.  One that ends in white space goes alone, lest it join the next."""
    run, size = [], 0
    for word in words:
        alone = word[-1].isspace()
        if run and (alone or size >= BATCH_CHARS):
            yield run
            run, size = [], 0
        if alone:
            yield [word]
        else:
            run.append(word)
            size += len(word)
    if run:
        yield run


def _pack(x: np.ndarray) -> list[bytes]:
    """32-bit codes as compressed bytes, like bytes side by side, and their number."""
    planes = np.ascontiguousarray(x.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [len(x).to_bytes(8, "little"), pa.compress(planes.tobytes(), codec="zstd", asbytes=True)]


def _unpack(packed: list[bytes]) -> np.ndarray:
    n = int.from_bytes(packed[0], "little")
    planes = pa.decompress(packed[1], decompressed_size=4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _align_block(aligner: Aligner, docs: list[int], sizes: list[int], codes: np.ndarray, words: list[str]) -> pa.RecordBatch:
    """One row for a block of documents: their figures, and its distinct linked pairs."""
    # Words in runs of their own order; codes are renumbered to it.
    order = sorted(range(len(words)), key=lambda i: words[i][-1].isspace())
    runs = [found for run in _runs([words[i] for i in order]) for found in aligner.align(run)]
    counts = [np.concatenate([[0] if r is None else r.counts[k] for r in runs] or [[]]).astype(np.int64) for k in range(4)]
    texts = [t for r in runs for t in ([None] if r is None else r.texts(aligner.decimal))]
    new = np.empty(len(words), dtype=np.int64)
    new[order] = np.arange(len(words))
    codes = new[codes]
    bounds = np.append(0, np.cumsum(sizes))
    lost = np.append(0, np.cumsum((counts[0] == 0)[codes]))[bounds]
    whole = (np.diff(lost) == 0) & (np.diff(bounds) > 0)
    sums = [np.append(0, np.cumsum(c[codes]))[bounds] for c in counts]
    digests = [hashlib.sha256(";".join([texts[c] for c in codes[first:last].tolist()]).encode()).hexdigest() if good else ""
               for good, first, last in zip(whole.tolist(), bounds[:-1].tolist(), bounds[1:].tolist())]
    used = codes[np.repeat(whole, sizes)]
    pairs, links = np.unique(np.concatenate([[], *[r.pairs for r in runs if r is not None]]).astype(np.int64), return_inverse=True)
    times = np.bincount(links, weights=np.repeat(np.bincount(used, minlength=len(words)), counts[3]), minlength=len(pairs))
    row = {"block": uuid.uuid4().int >> 65, "doc_id": docs, "groups_sha256": digests,
           "words": [*_pack(np.where(whole, sizes, 0)), *_pack(used)], "links": [*_pack(counts[3]), *_pack(links)],
           "pairs": pairs, "times": times.astype(np.int64)}
    row |= {name: np.where(whole, np.diff(s), 0) for name, s in zip(_COUNTS, sums)}
    names = [c.split()[0] for c in _BLOCK_SQL.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[c]]) for c in names], names)


def _blocks(byte_level: bytes, sentence_pieces: bytes, block_bytes: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentence_pieces)
        docs, sizes, codes, known, size = [], [], [], {}, 0

        def block() -> pa.RecordBatch:
            return _align_block(aligner, docs, sizes, np.concatenate([np.zeros(0, dtype=np.int64), *codes]), list(known))

        for piece in pieces(batches):
            for doc, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                words = [] if not text else [f" {text}"] if aligner.whole else _CUT.split(f" {text}")
                docs.append(doc)
                sizes.append(len(words))
                codes.append(np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64))
            size += piece.column("text").nbytes
            if size >= block_bytes:
                yield block()
                docs, sizes, codes, known, size = [], [], [], {}, 0
        if docs:
            yield block()
    return blocks


def _add_up(blocks: pa.Table, scores: pa.Table) -> pa.Table:
    """Documents of one block with the corpus-wide counts of their links."""
    row = {c: blocks.column(c)[0].values for c in blocks.column_names if c not in ("block", "pairs", "times")}
    words, links = row.pop("words").to_pylist(), row.pop("links").to_pylist()
    n, pair = _unpack(links[:2]), _unpack(links[2:])
    bounds = np.append(0, np.cumsum(n))
    at = scores.column("at").to_numpy()
    docs = np.append(0, np.cumsum(_unpack(words[:2])))
    for name in ("n_best", "count_sum"):
        value = np.zeros(len(blocks.column("pairs")[0].values), dtype=np.int64)
        value[at] = scores.column(name).to_numpy()
        of_word = np.diff(np.append(0, np.cumsum(value[pair]))[bounds])
        row[name] = pa.array(np.diff(np.append(0, np.cumsum(of_word[_unpack(words[2:])]))[docs]))
    names = [c.split()[0] for c in _RESULT_SQL.split(", ")]
    return pa.table([row[c] for c in names], names)


def align_tokenizers(documents: DataFrame, byte_level: str | None = None, sentence_pieces: str | None = None,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document.

    ``byte_level`` is a byte-level BPE file of the tokenizers library, ``sentence_pieces`` a
    sentencepiece model.  Texts are tokenized with a space in front and without special tokens.

    Returns doc_id, n_a and n_b (tokens), n_groups (shortest stretches that both cut out),
    n_links (pairs of overlapping tokens), n_best (links whose pair of ids is the most frequent
    one of its second id, ties included), count_sum (each link's pair counted over the corpus)
    and groups_sha256 (a digest of the ids by group).  A text that is null or empty, or that a
    tokenizer does not give back byte by byte, has no tokens, and '' as its digest.  Rows
    without ``doc_id`` are left out, repeated rows are counted each.
    """
    a = read_file(byte_level or vocabulary_file("byte_bpe_50k.json"))
    b = read_file(sentence_pieces or vocabulary_file("piece_bpe_32k.model"))
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = write_table(docs.mapInArrow(_blocks(a, b, block_bytes), _BLOCK_SQL), "aligned")
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("p.pairs", "p.times")
    counts = write_table(pairs.groupBy("pairs").agg(F.sum("times").alias("count")), "pair-counts")
    second = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("second")
    # At most one row per id of the second vocabulary.
    best = F.broadcast(counts.groupBy(second).agg(F.max("count").alias("most")))
    scores = counts.withColumn("second", second).join(best, "second").select(
        "pairs", (F.col("count") == F.col("most")).cast("long").alias("n_best"), F.col("count").alias("count_sum"))
    back = blocks.select(F.col("block").alias("home"), F.posexplode("pairs").alias("at", "pairs")).join(scores, "pairs").drop("pairs")
    return blocks.drop("times").groupBy("block").cogroup(back.groupBy("home")).applyInArrow(_add_up, _RESULT_SQL)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of the corpus in two vocabularies."""
    return align_tokenizers(table(spark, data_dir, "documents"))
