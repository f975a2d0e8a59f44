"""The chain on held-out documents and on odd input."""

import os
import tracemalloc

import numpy as np

from listingflow.llm.tables import table
from listingflow.llm.toxicity import _fit, learn_toxicity, score_toxicity


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = table(spark, data, "documents"), table(spark, data, "labels")
    learnt, held = labels.filter("doc_id % 3 > 0"), labels.filter("doc_id % 3 = 0")
    rows = score_toxicity(docs, learn_toxicity(docs, learnt)).join(
        held.select("doc_id", held.toxic.alias("truth")), "doc_id").collect()
    caught = [r.is_toxic for r in rows if r.truth == 1]
    blamed = [r.is_toxic for r in rows if r.truth == 0]
    assert sum(caught) / len(caught) > 0.9 and sum(blamed) / len(blamed) < 0.01


def test_no_labels_nulls_and_empty_tables(spark, documents, texts):
    labels = spark.createDataFrame([(0, None, 1), (None, 1, 1), (999, 1, 0)], "doc_id long, quality int, toxic int")
    chain = learn_toxicity(documents(texts), labels)
    found = score_toxicity(documents(texts), chain).collect()
    assert len(found) == len(texts) and not any(r.is_toxic for r in found)
    assert score_toxicity(documents([]), chain).count() == 0


def test_fitting_holds_a_part_of_the_marks_as_numbers():
    rng = np.random.default_rng(4)
    held = rng.random((40_000, 60)) < 0.3
    tracemalloc.start()
    w = _fit(held, np.zeros((len(held), 0)), held[:, 0].astype(float))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert w[0] > 5 and abs(w[1:-1]).max() < 1
    assert peak < held.size * 8 / 2
