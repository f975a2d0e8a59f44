"""Byte-level BPE encoding that encodes each distinct word of the corpus once.

Documents are taken in blocks.  A block lists its distinct pre-tokens with a code each, and
keeps the codes in text order as positions.  The lists are dealt out by the hash of the word, in
bundles, so each distinct word is encoded in one place, and its ids go back in bundles to every
block that holds it, where the documents are put together by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.pretokens import Pretokens
from listingflow.llm.sequences import binary_array, flat, pieces
from listingflow.llm.tables import table
from listingflow.llm.vocabulary import ranks, read_file, vocabulary_file

BLOCK_BYTES = 8 << 20
# Text split at a time; the arrays for it take about 80 bytes a character.
SPLIT_BYTES = 1 << 18
# Words travel in as many bundles per block as this many bits of their hash can name.
BUNDLE_BITS = 9
# Words whose ids one task remembers at a time.
MOST_KNOWN = 300_000
_ROWS = "block long, bundle int, data binary"


def _pack(x: np.ndarray) -> bytes:
    """Numbers as compressed bytes, like bytes side by side, behind their count."""
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T)
    return len(x).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, dtype: str) -> np.ndarray:
    size, n = np.dtype(dtype).itemsize, int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=size * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, -1).T).view(dtype).ravel()


def _join(parts: list[bytes]) -> bytes:
    """Some byte strings as one, with their lengths."""
    return b"".join([len(parts).to_bytes(4, "little"), *[len(p).to_bytes(4, "little") for p in parts], *parts])


def _split(data: bytes) -> list[bytes]:
    n = int.from_bytes(data[:4], "little")
    ends = np.cumsum(np.frombuffer(data[4:4 * n + 4], dtype="<u4").astype(np.int64)) + 4 * n + 4
    return [data[a:b] for a, b in zip([4 * n + 4, *ends[:-1].tolist()], ends.tolist())]


def _row(block: int, bundle: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int64()), pa.array([bundle], pa.int32()), pa.array([data], pa.binary())], ["block", "bundle", "data"])


class _Block:
    """Distinct pre-tokens and coded documents of consecutive rows."""

    def __init__(self):
        self.codes: dict[int, int] = {}
        self.words: list[str] = []
        self.docs: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.order: list[np.ndarray] = []
        self.size = 0

    def add(self, piece: pa.RecordBatch) -> None:
        tokens = Pretokens(piece.column("text").to_pylist())
        own = np.empty(len(tokens.hashes), dtype=np.int32)
        for i, h in enumerate(tokens.hashes.tolist()):
            code = self.codes.get(h)
            if code is None:
                code = self.codes[h] = len(self.words)
                self.words.append(tokens.word(i))
            own[i] = code
        self.order.append(own[tokens.codes])
        self.docs.append(piece.column("doc_id").to_numpy())
        self.sizes.append(np.diff(tokens.bounds))
        self.size += piece.column("text").nbytes

    def bundles(self) -> np.ndarray:
        """The bundle of each word."""
        hashes = np.fromiter(self.codes, dtype=np.uint64, count=len(self.codes))
        return (hashes >> np.uint64(64 - BUNDLE_BITS)).astype("<u2")

    def name(self) -> int:
        """A name that rests on the block's content alone, so a repeated scan gives it again."""
        digest = hashlib.blake2b(digest_size=8)
        for x in (self.docs, self.sizes, self.order):
            digest.update(np.concatenate(x).tobytes())
        for word in self.words:
            digest.update(word.encode() + b"\0")
        return int.from_bytes(digest.digest(), "little", signed=True)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Blocks one by one; who takes them lets go of each before the next, so that one is in memory."""
    block = _Block()
    for piece in pieces(batches, limit=SPLIT_BYTES):
        block.add(piece)
        if block.size >= BLOCK_BYTES:
            yield block
            block = _Block()
    if block.docs:
        yield block


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each block, in the order of their codes within every bundle."""
    for block in _blocks(batches):
        name, bundle = block.name(), block.bundles()
        order = np.argsort(bundle, kind="stable")
        numbers, first = np.unique(bundle[order], return_index=True)
        for number, codes in zip(numbers.tolist(), np.split(order, first[1:])):
            words = [block.words[c].encode() for c in codes.tolist()]
            text = b"".join(words)
            sizes = np.fromiter(map(len, words), dtype="<u4", count=len(words))
            yield _row(name, number, _join([_pack(sizes), _pack(np.frombuffer(text, dtype=np.uint8))]))
        del block


def _list_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        docs, sizes, order = (np.concatenate(x) for x in (block.docs, block.sizes, block.order))
        yield _row(block.name(), -1, _join([
            _pack(docs.astype("<i8")), _pack(sizes.astype("<i8")), _pack(order.astype("<u4")), _pack(block.bundles())]))
        del block


def _encode(vocabulary: bytes, pattern: str = r"(?s).+"):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        own = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks(vocabulary), special_tokens={})
        last, known = None, {}
        for batch in pieces(batches, "data"):
            out = []
            for bundle, data in zip(batch.column("bundle").to_pylist(), batch.column("data").to_pylist()):
                if bundle != last or len(known) > MOST_KNOWN:
                    last, known = bundle, {}
                sizes, text = _split(data)
                text, ends = _unpack(text, "u1").tobytes(), np.cumsum(_unpack(sizes, "<u4").astype(np.int64)).tolist()
                found = []
                for first, end in zip([0, *ends], ends):
                    word = text[first:end]
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = own.encode_ordinary(word.decode())
                    found.append(ids)
                out.append(_join([_pack(np.fromiter(map(len, found), dtype="<u4", count=len(found))),
                                  _pack(np.fromiter(chain.from_iterable(found), dtype="<u4"))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bundle"), pa.array(out, pa.binary())], ["block", "bundle", "data"])
    return encode


def _documents(name: int, plan: bytes, bundles: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The documents of a block from its positions and the ids of its words."""
    docs, sizes, order, bundle = (_unpack(x, t) for x, t in zip(_split(plan), ("<i8", "<i8", "<u4", "<u2")))
    lengths, ids = zip(*map(_split, bundles)) if bundles else ((), ())
    size = np.concatenate([np.zeros(0, "<u4"), *[_unpack(x, "<u4") for x in lengths]]).astype(np.int64)
    items = np.concatenate([np.zeros(0, "<u4"), *[_unpack(x, "<u4") for x in ids]]).astype(np.int32)
    if len(size) != len(bundle):
        raise ValueError(f"block {name} misses words: the documents changed between two reads")
    # Words come bundle by bundle; their codes tell where each stands.
    start, n = np.empty(len(size), dtype=np.int64), np.empty(len(size), dtype=np.int64)
    by_bundle = np.argsort(bundle, kind="stable")
    start[by_bundle], n[by_bundle] = np.cumsum(size) - size, size
    ends = np.append(0, np.cumsum(sizes))
    for first in range(0, len(docs), 500):
        last = min(len(docs), first + 500)
        codes = order[ends[first]:ends[last]]
        bounds = np.append(0, np.cumsum(n[codes]))
        own = items[np.repeat(start[codes] - bounds[:-1], n[codes]) + np.arange(bounds[-1])]
        rows = bounds[ends[first:last + 1] - ends[first]].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[first:last]), pa.ListArray.from_arrays(pa.array(rows), pa.array(own))], ["doc_id", "ids"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by block and bundle: each block's positions first, then the ids of its words.

    Blocks of the same rows share a name, so their positions and bundles come several times over.
    """
    name, plan, last, bundles, times = None, b"", -1, [], 0
    for batch in pieces(batches, "data"):
        for block, bundle, data in zip(*(batch.column(c).to_pylist() for c in ("block", "bundle", "data"))):
            if block != name:
                for _ in range(times):
                    yield from _documents(name, plan, bundles)
                if bundle >= 0:
                    raise ValueError(f"block {block} has no positions: the documents changed between two reads")
                name, plan, last, bundles, times = block, data, -1, [], 1
            elif bundle < 0:
                times += 1
            elif bundle != last:
                last = bundle
                bundles.append(data)
    for _ in range(times):
        yield from _documents(name, plan, bundles)


def _encoded(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """The positions of every block, followed by the ids of its words."""
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = docs.mapInArrow(_list_words, _ROWS).repartition("bundle").sortWithinPartitions("bundle")
    return (docs.mapInArrow(_list_positions, _ROWS).unionByName(words.mapInArrow(_encode(vocabulary), _ROWS))
            .repartition("block").sortWithinPartitions("block", "bundle"))


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) with the byte-level BPE ids of every text.

    ``vocabulary`` is a file of token ranks.  Null and empty texts have no ids.  Rows without
    ``doc_id`` are left out, repeated rows give a row each.  ``documents`` is read twice and
    must be a stored table or otherwise repeat its rows in order; if it changes in between,
    the job fails.
    """
    content = read_file(vocabulary or vocabulary_file("byte_bpe_50k.tiktoken"))
    return _encoded(documents, content).mapInArrow(_assemble, "doc_id long, ids array<int>")


def _decode(vocabulary: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ranks(vocabulary)
        tokens = [b""] * (max(own.values()) + 1)
        for token, i in own.items():
            tokens[i] = token
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        size = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        start = np.cumsum(size) - size
        for batch in batches:
            lists = batch.column("ids")
            edges = lists.offsets.to_numpy()
            values = lists.values.to_numpy()
            for first in range(0, batch.num_rows, 200):
                cut = edges[first:first + 201]
                ids = values[cut[0]:cut[-1]]
                n = size[ids]
                at = np.append(0, np.cumsum(n))
                text = data[np.repeat(start[ids] - at[:-1], n) + np.arange(at[-1])]
                rows = batch.slice(first, len(cut) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("ids"), binary_array(text, at[cut - cut[0]])],
                    ["doc_id", "ids", "decoded"])
    return decode


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, from the table of the vocabulary's tokens."""
    content = read_file(vocabulary or vocabulary_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "ids").mapInArrow(_decode(content), "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded): ``encode_documents`` and ``decode_ids`` in one pass over each block."""
    content = read_file(vocabulary or vocabulary_file("byte_bpe_50k.tiktoken"))
    decode = _decode(content)
    return _encoded(documents, content).mapInArrow(
        lambda rows: decode(_assemble(rows)), "doc_id long, ids array<int>, decoded binary")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        edges = ids.offsets.to_numpy()
        data = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
        text, ends = flat(batch.column("decoded"))
        text = memoryview(text)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(edges).astype(np.int64)),
            pa.array([hashlib.sha256(data[4 * a:4 * b]).hexdigest() for a, b in zip(edges[:-1], edges[1:])], pa.string()),
            pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus, decode it again, and give digests of the ids and of the decoded bytes."""
    content = read_file(vocabulary_file("byte_bpe_50k.tiktoken"))
    decode = _decode(content)
    # One pass, so that only digests leave the task.
    return _encoded(table(spark, data_dir, "documents"), content).mapInArrow(
        lambda rows: _digest(decode(_assemble(rows))),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
