"""Repeated lines against a plain version that compares the lines themselves."""

import hashlib
import random
from collections import defaultdict

import pandas as pd
import pytest

from listingflow.llm.line_dedup import keep_lines, line_dedup, repeated_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(texts: dict, least=20):
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    gone = {k: max(docs) for k, docs in holders.items() if len(k) >= least and len(docs) >= 3}
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if gone.get(key(line), doc) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture
def lined():
    """Texts made up for the test from lines that recur with other case and white space."""
    random.seed(11)
    lines = ["", " ", "short line", "exactly twenty chars", "EXACTLY twenty Chars ", "\tA line of some length, naïve É\r",
             "a line of some length, naïve É", "a line of some length, naïve é", *(f"line number {i} of the lot" for i in range(9))]
    texts = ["\n".join(random.choices(lines, k=random.randrange(25))) for _ in range(60)]
    return [*texts, None, "", "\n", "no other line is like this one\n" * 40, "a line of some length, naïve É\n" * 3000]


def test_kept_lines(documents, lined):
    docs = documents(lined, first=5)
    found = {r.doc_id: tuple(r)[1:] for r in keep_lines(docs, repeated_lines(docs)).collect()}
    assert found == plain(dict(enumerate(lined, 5)))


def test_a_line_in_very_many_documents_over_small_batches(spark, documents):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        texts = [f"the same line in every document\nown line of document {i % 50}" for i in range(400)]
        docs = documents(texts)
        found = {r.doc_id: tuple(r)[1:] for r in keep_lines(docs, repeated_lines(docs)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == plain(dict(enumerate(texts)))


def test_repeated_rows_count_once(documents):
    docs = documents(["a line that two documents hold"] * 2)
    assert repeated_lines(docs.unionByName(docs)).count() == 0


def test_empty_table(documents):
    assert keep_lines(documents([]), repeated_lines(documents([]))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digests_of_the_corpus(spark, data_root, folder):
    docs = pd.read_parquet(f"{data_root}/{folder}/documents.parquet")
    expected = {d: (n, dropped, hashlib.sha256(text.encode()).hexdigest())
                for d, (n, dropped, text) in plain(dict(zip(docs.doc_id, docs.text))).items()}
    found = {r.doc_id: tuple(r)[1:] for r in line_dedup(spark, f"{data_root}/{folder}").collect()}
    assert found == expected and sum(d for _, d, _ in expected.values()) > 0
