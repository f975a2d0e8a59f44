"""String removal against a plain table of first occurrences."""

from collections import Counter
from uuid import uuid4

from listingflow.llm import suffix_dedup
from listingflow.llm.suffix_dedup import remove_repeated_strings


def expected(texts, length=100):
    seen, out = set(), {}
    for d, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        out[d] = (len(data), len(gone), len([i for i in gone if i - 1 not in gone]),
                  bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def test_same_as_first_occurrences(documents, texts):
    base = "".join(f"{i * i % 89}é-" for i in range(400))
    texts += [base[i * 37: i * 37 + 60 + 17 * i] + "|" + base[9 * i: 9 * i + 130] for i in range(25)]
    assert found(remove_repeated_strings(documents(texts))) == expected(texts)


def test_empty_table_and_repeated_rows(spark, documents, texts):
    twice = spark.createDataFrame([(1, texts[8]), (1, texts[8]), (None, texts[8])], "doc_id long, text string")
    assert found(remove_repeated_strings(twice)) == {1: (len(texts[8]), 0, 0, texts[8].encode())}
    assert found(remove_repeated_strings(documents([]))) == {}


def test_a_short_stretch_that_repeats_within_itself(documents):
    texts = ["=" * 120, "head " + "-+" * 55 + " tail", "".join(map(chr, range(200, 330)))]
    right = expected(texts)
    assert [x[1] for x in right.values()] == [119, 108, 0]
    assert found(remove_repeated_strings(documents(texts))) == right


def test_a_frequent_line_never_meets_in_one_task(documents, tmp_path, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 20)
    compare = suffix_dedup._compare

    def counted(length):
        def run(batches):
            batches = list(batches)
            names = Counter(n for b in batches for n in b.column("name").to_pylist())
            (tmp_path / uuid4().hex).write_text(str(max(names.values(), default=0)))
            yield from compare(length)(iter(batches))
        return run

    monkeypatch.setattr(suffix_dedup, "_compare", counted)
    # An invented licence line, with other text around it in each document, and whole copies.
    line = "".join(chr(97 + i * i % 23) for i in range(11)) + " may be used, copied and changed by anyone " * 3
    around = lambda i, side: " ".join(str((i + 3) * (k + 7) ** 3 % 9973 + side) for k in range(30))
    texts = [around(i, 0) + line + around(i, 1) for i in range(120)] + [around(5, 0) + line + around(5, 1)] * 60
    assert found(remove_repeated_strings(documents(texts))) == expected(texts)
    assert 0 < max(int(f.read_text()) for f in tmp_path.iterdir()) <= 20
