"""The similarity join against a comparison of all pairs."""

import itertools
import random
import re

import pytest

from listingflow.llm import jaccard_join
from listingflow.llm.jaccard_join import similar_documents, similar_groups


def expected(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    links = {i: {j for j, y in enumerate(sets) if i != j and x and y
                 and 100 * len(x & y) >= percent * len(x | y)} for i, x in enumerate(sets)}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(sets[i]), min(seen), len(links[i]))
    return out


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in df.collect()}


def groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_same_as_all_pairs(documents, texts, size, percent):
    random.seed(7)
    for length in (4, 12, 40, 150):
        base = [f"v{random.randrange(60)}" for _ in range(length)]
        for _ in range(25):
            copy = list(base)
            for _ in range(random.randrange(0, 1 + length // 20 + 1)):
                copy[random.randrange(length)] = f"e{random.randrange(1000)}"
            texts.append(" ".join(copy))
    right = expected(texts, size, percent)
    assert found(similar_documents(documents(texts), size, percent)) == right
    assert groups(similar_groups(documents(texts), size, percent)) == {i: x[:2] for i, x in right.items()}


def test_groups_that_hang_together_by_chains(documents):
    """Each text shares enough words with its neighbours only, so no text is like all of its group."""
    words = [f"v{i}" for i in range(400)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, 300, 4)]
    random.seed(3)
    random.shuffle(texts)
    right = {i: x[:2] for i, x in expected(texts, 5, 80).items()}
    assert {x[1] for x in right.values()} == {0}
    assert groups(similar_groups(documents(texts))) == right


def test_empty_table_nulls_and_repeated_rows(spark, documents):
    assert found(similar_documents(documents([]))) == {}
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (5, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(rows).collect())) == [(3, 1, 3, 0), (5, 0, 5, 0)]
    assert groups(similar_groups(documents([]))) == {}
    assert sorted(map(tuple, similar_groups(rows).collect())) == [(3, 1, 3), (5, 0, 5)]


def test_long_texts_are_ruled_out_by_their_sketches(documents, monkeypatch):
    """Long texts that are half alike are not compared in full; close ones are compared and linked."""
    parts = [" ".join(f"s{i}x{k}" for k in range(1000)) for i in range(4)]
    texts = [f"{a} {b}" for a, b in itertools.combinations(parts, 2)]
    texts += [texts[0] + " and more", texts[1].replace("s0x70 ", "")]
    compared = []

    def sets_of(docs, ids, size, f=jaccard_join._sets_of):
        compared.extend(r[0] for r in ids.collect())
        return f(docs, ids, size)

    monkeypatch.setattr(jaccard_join, "_sets_of", sets_of)
    assert groups(similar_groups(documents(texts), 3, 80)) == {i: x[:2] for i, x in expected(texts, 3, 80).items()}
    assert set(compared) == {0, 1, 6, 7}


def test_links_are_counted_across_blocks(documents, monkeypatch):
    """A group cut into many blocks gives the same counts as one compared in a single task."""
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", 100)
    random.seed(5)
    base = [f"v{i}" for i in range(60)]
    texts = []
    for i in range(40):
        copy = list(base)
        for _ in range(i % 4):
            copy[random.randrange(60)] = f"e{random.randrange(50)}"
        texts.append(" ".join(copy))
    right = expected(texts, 3, 80)
    assert len({x[2] for x in right.values()}) > 3
    assert found(similar_documents(documents(texts), 3, 80)) == right
