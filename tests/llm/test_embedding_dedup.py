"""Linked vectors against all pairs in double precision."""

import numpy as np

from listingflow.llm import embedding_dedup
from listingflow.llm.embedding_dedup import similar_vectors


def expected(rows, threshold=0.95):
    ok = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = list(ok)
    x = np.stack([ok[i] / np.linalg.norm(ok[i]) for i in ids])
    near = x @ x.T >= threshold
    out = {i: (0, i) for i, _ in rows}
    for k, i in enumerate(ids):
        seen, todo = {k}, [k]
        while todo:
            new = set(np.flatnonzero(near[todo.pop()]).tolist()) - seen
            seen |= new
            todo += new
        out[i] = (int(near[k].sum()) - 1, min(ids[s] for s in seen))
    return out


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1500, 32))
    near = base[:300] + rng.normal(size=(300, 32)) * rng.uniform(0.05, 0.4, (300, 1))
    crowd = base[7] + rng.normal(size=(400, 32)) * 0.02
    vectors = np.concatenate([base, near, crowd, base[:20], base[:5] * 3]).astype("float32").tolist()
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31]
    rows = list(enumerate(vectors + odd))
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    got, want = {r.vec_id: (r.n_links, r.component_id) for r in found}, expected(rows)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert np.mean([got[i] == want[i] for i in want]) > 0.97


def test_every_link_is_found_with_hundreds_of_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 4)
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    # Vectors of one topic have a cosine of about 0.8, those of a pair just over 0.95.
    topics = np.repeat(unit(rng.normal(size=(4, 32))), 200, axis=0)
    base = unit(topics * 2 + unit(rng.normal(size=(800, 32))))
    near = base + 0.32 * unit(rng.normal(size=(800, 32)))
    rows = list(enumerate(np.concatenate([base, near]).tolist()))
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = expected(rows)
    assert sum(n for n, _ in want.values()) > 800
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want


def test_empty_table_repeated_rows_and_two_lengths(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    assert similar_vectors(make([])).count() == 0
    rows = make([(1, [1.0, 0.0], "x"), (1, [1.0, 0.0], "x"), (2, [1.0, 0.01], None), (3, [1.0], "x"), (None, [1.0, 0.0], "x")])
    assert sorted(map(tuple, similar_vectors(rows).collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
