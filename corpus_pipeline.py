"""Clean a corpus of documents and turn it into token ids, stage by stage.

Each stage takes the documents that the one before it kept, as a stored table, and returns
those it keeps; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.byte_bpe import encode_and_decode
from listingflow.llm.decontamination import benchmark_matches
from listingflow.llm.jaccard_join import similar_groups
from listingflow.llm.personal_data import learn_secrets, remove_personal_data
from listingflow.llm.tables import table
from listingflow.llm.toxicity import drop_toxic, learn_toxicity
from listingflow.session import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learnt from the labelled ones."""
    return drop_toxic(docs, learn_toxicity(docs, table(spark, sf_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    groups = similar_groups(docs, size=5, percent=80)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    found = benchmark_matches(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    clean = remove_personal_data(docs, learn_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, n_bytes): byte-level BPE ids and the length of what they decode to."""
    return encode_and_decode(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("token_ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name)
    return docs
