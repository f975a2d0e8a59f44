"""Token ids of a corpus as ORC files that training jobs read in parallel.

Documents lie in ascending ``doc_id`` order over files of disjoint id ranges.  ORC packs
the id lists with its integer run-length encoding; stripes are the units of parallel reads,
and row indexes and Bloom filters on ``doc_id`` let a reader skip what it does not want.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.llm.pretokens import Pretokens, WordCache, spread
from listingflow.llm.sequences import pieces
from listingflow.llm.tables import table
from listingflow.llm.vocabulary import read_file, spell, vocabulary_file
from listingflow.session import new_path, write_table

END_ID = 2
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20), "compression": "zstd",
}


def _encode(vocabulary: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(vocabulary).model
        cache = WordCache(lambda words: [
            np.array([t.id for t in model.tokenize(spell(w))], dtype=np.int32).tobytes() for w in words])
        end = np.array([end_id], dtype=np.int32).tobytes()
        for piece in pieces(batches):
            tokens = Pretokens(piece.column("text").to_pylist())
            values = [*cache(tokens), end]
            codes = np.insert(tokens.codes, tokens.bounds[1:], len(values) - 1)
            ids, bounds = spread(values, codes)
            rows = bounds[tokens.bounds + np.arange(len(tokens.bounds))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(rows), pa.array(ids))], ["doc_id", "ids"])
    return encode


def write_token_ids(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text and write (doc_id, ids) to the new folder ``path``.

    ``vocabulary`` is a byte-level BPE file of the tokenizers library; ``end_id`` closes each
    document.  A null or empty text is the end id alone.  Rows without ``doc_id`` are left
    out, repeated rows are written as often as they occur.
    """
    content = read_file(vocabulary or vocabulary_file("byte_bpe_50k.json")).decode()
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(content, end_id), "doc_id long, ids array<int>")
     .write.mode("errorifexists").options(**ORC_OPTIONS).orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) as written; filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        bounds = ids.offsets.to_numpy()
        data = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
        crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("file"), pa.array(np.diff(bounds).astype(np.int64)),
             pa.array(crc, pa.int64())], ["doc_id", "file", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files of ``path``.

    ``start`` counts the ids of all documents before it.  Only one row per file is summed
    in one place; positions within a file are summed file by file.
    """
    docs = write_table(read_token_ids(spark, path).select(
        "doc_id", "ids", F.col("_metadata.file_path").alias("file")).mapInArrow(
        _digest, "doc_id long, file string, n_tokens long, ids_crc32 long"), "token-index")
    files = docs.groupBy("file").agg(F.min("doc_id").alias("low"), F.sum("n_tokens").alias("size"))
    before = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return docs.withColumn("own", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("base") + F.col("own")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token id files and list where each document lies in them."""
    path = new_path(spark, "token-ids")
    write_token_ids(table(spark, data_dir, "documents"), path)
    return token_index(spark, path)
