"""Greedy tiling on planted passages."""

import random

from listingflow.llm.decontamination import benchmark_matches


def test_planted_reordered_and_clean(spark, documents):
    random.seed(11)
    say = lambda n: [f"z{random.randrange(500)}" for _ in range(n)]
    items = [(i, " ".join(say(20 + i))) for i in range(12)]
    w = [t.split() for _, t in items]
    texts = [
        " ".join(say(50) + w[0] + say(9)),                       # whole
        " ".join(say(5) + w[1][11:] + say(30) + w[1][:11]),      # halves in the other order
        (" ".join(w[2])).upper().replace(" ", ", "),             # case and punctuation
        " ".join(say(40) + w[3][:7] + say(10)),                  # a third only
        " ".join(say(300)), None, "", " ".join(w[4] + w[5]),
        " ".join(say(40)) + ' "which MOON turns backwards" ' + " ".join(say(9)),  # an item of four words
        "which moon turns", "backwards",                         # its words, over two texts
    ]
    bench = spark.createDataFrame(items + [(50, None), (51, ""), (52, "z1 z2"), (None, "z3"),
                                           (53, "Which moon turns backwards?"), (54, "q")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_covered, r.n_words) for r in benchmark_matches(documents(texts), bench).collect()}
    assert found == {(0, 0): (20, 20), (1, 1): (21, 21), (2, 2): (22, 22), (7, 4): (24, 24), (7, 5): (25, 25), (8, 53): (4, 4)}
    assert benchmark_matches(documents([]), bench).count() == 0
    assert benchmark_matches(documents(texts), bench.limit(0)).count() == 0
