"""Removal of lines that recur across documents, told apart by hashes alone.

Each document sends one small row per distinct long line.  The rows are dealt out to ranges of
(hash, document), so a line that stands in very many documents is split over several tasks, and
each task reads its rows in order: the first document of a line keeps it, the others lose it if
there are enough of them.  Lines that may go on in a neighbouring stretch are settled by their
counts afterwards.  Documents get back a bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.sequences import pieces
from listingflow.llm.tables import table
from listingflow.session import write_table

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
_SPACE = " \t\n\v\f\r"
_ROWS = "high long, low long, doc_id long, lines array<int>"


def _keys(least_chars: int):
    """Per document, the hash of every distinct line of some length and where it stands."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, docs, lines = [], [], []
            for doc, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                places: dict[bytes, list[int]] = {}
                for i, line in enumerate((text or "").split("\n")):
                    line = line.strip(_SPACE)
                    if len(line) >= least_chars:
                        # Lower-casing the bytes changes A to Z only.
                        places.setdefault(line.encode().lower(), []).append(i)
                hashes += [hashlib.blake2b(k, digest_size=16).digest() for k in places]
                docs += [doc] * len(places)
                lines += places.values()
            halves = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()),
                 pa.array(lines, pa.list_(pa.int32()))], ["high", "low", "doc_id", "lines"])
    return keys


def _decide(least_documents: int):
    """Rows that lose their lines, and, with their hash, rows of lines that the batch may hold in part."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, doc = (batch.column(c).to_numpy() for c in ("high", "low", "doc_id"))
            new = np.ones(len(doc), dtype=bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            start, line = np.flatnonzero(new), np.cumsum(new) - 1
            other = new.copy()
            other[1:] |= doc[1:] != doc[:-1]
            n_docs = np.add.reduceat(other.astype(np.int64), start)
            cut = (line == 0) | (line == line[-1])
            lost = (n_docs[line] >= least_documents) & (doc != doc[start][line])
            kept = np.flatnonzero(cut | lost)
            rows, sure = batch.take(pa.array(kept)), ~cut[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(high[kept], mask=sure), pa.array(low[kept], mask=sure), rows.column("doc_id"),
                 rows.column("lines")], ["high", "low", "doc_id", "lines"])
    return decide


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            lost = lines.values.to_numpy()
            keep = np.ones((int(lost.max()) // 8 + 1) * 8, dtype=bool)
            keep[lost] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(maps, pa.binary())], ["doc_id", "keep"])


def repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS,
                   least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, keep) for every document that loses a line; ``keep`` is a compressed bitmap.

    Lines are compared without white space at their ends and without regard to the case of A to
    Z.  A line of at least ``least_chars`` characters that stands in at least ``least_documents``
    documents stays in the one with the largest ``doc_id`` only, there as often as it occurs.
    Null texts are empty, rows without ``doc_id`` are left out.  An id names one document:
    repeated rows of it count once and share a bitmap.
    """
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Stored, because finding the ranges reads all rows once more.
    rows = write_table(docs.mapInArrow(_keys(least_chars), _ROWS), "line-hashes")
    order = ["high", "low", F.col("doc_id").desc()]
    found = write_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _decide(least_documents), _ROWS), "repeated-lines")
    cut = found.filter("high is not null")
    whole = cut.select("high", "low", "doc_id").distinct().groupBy("high", "low").agg(
        F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last")).filter(F.col("n_docs") >= least_documents)
    lost = found.filter("high is null").select("doc_id", "lines").unionByName(
        cut.join(whole, ["high", "low"]).filter("doc_id < last").select("doc_id", "lines"))
    return lost.groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("lines")).mapInArrow(
        _bitmaps, "doc_id long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts, sizes, dropped = [], [], []
        for text, keep in zip(piece.column("text").to_pylist(), piece.column("keep").to_pylist()):
            lines = (text or "").split("\n")
            sizes.append(len(lines))
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()
                lines = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
            dropped.append(sizes[-1] - len(lines))
            texts.append("\n".join(lines))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "text"])


def keep_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): every document with the lines that its bitmap keeps.

    ``n_lines`` counts the lines before.  Documents without a bitmap keep all lines.
    """
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.join(bitmaps, "doc_id", "left").mapInArrow(
        _apply, "doc_id long, n_lines long, n_dropped long, text string")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from the corpus and give a digest of what each document keeps."""
    docs = table(spark, data_dir, "documents")
    return keep_lines(docs, repeated_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
