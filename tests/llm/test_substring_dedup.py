"""Passage removal against a plain count of all windows."""

import re
from collections import Counter

from listingflow.llm.substring_dedup import remove_duplicate_passages


def expected(texts, window):
    words = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = {}
    for d, w in enumerate(words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        out[d] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_same_as_counting_all_windows(documents, texts):
    assert found(remove_duplicate_passages(documents(texts))) == expected(texts, 35)


def test_overlapping_copies_of_many_lengths(documents):
    base = [f"t{i * i % 97}" for i in range(400)]
    texts = [" ".join(base[i * 13: i * 13 + 20 + i * 5]) for i in range(25)]
    assert found(remove_duplicate_passages(documents(texts))) == expected(texts, 35)


def test_empty_table_and_rows_without_id(spark, documents):
    assert found(remove_duplicate_passages(documents([]))) == {}
    rows = spark.createDataFrame([(None, "a b"), (1, "a b")], "doc_id long, text string")
    assert found(remove_duplicate_passages(rows)) == {1: (2, 0, "a b")}


def test_a_short_passage_that_repeats_within_itself(documents):
    texts = ["same " * 40, "head " + "left right " * 19 + "tail"]
    assert found(remove_duplicate_passages(documents(texts))) == expected(texts, 35)
