"""Spans against Python's regular expressions; secrets made up for the test."""

import re

from pyspark.sql import functions as F

from listingflow.llm.personal_data import find_personal_data, learn_secrets, redact, remove_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(
            d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


# Invented addresses and numbers, whole, broken and run together.
ODD = [
    "a@b.c_d@e.fr, x@y..z q@w.e.r.t é\U0001f600 me.you+1@ex-ample.co.uk.", "1.2.3.4.5.6.7.8 300.1.1.1 00001.2.3.4 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 5 4111111111111111 0", "4111  1111 1111 1111", "7-4111111111111111",
    "+1 (375) 555-4393, +49 30 1234567 +1 2", "+1234567890123456", "9" * 40_000, "1 " * 20_000, "a" * 40_000,
    "x." * 20_000 + "@a.b", "1." * 20_000, "u@" + "d." * 20_000 + "e", "+1" + " (" * 20_000, "@@@", None, "",
    "00000000000000", "1.1.1.1 " * 300, "x@y.z 1.1.1.1 " * 20_000,
]


def test_fixed_formats(documents, texts):
    given = texts + ODD
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_personal_data(documents(given)).collect()}
    assert found == {i: expected(t) for i, t in enumerate(given)}


def test_secrets_are_learnt_without_labels(documents):
    given = [f"so password=5f{i:03d}d50d5949{i:03d}8 it" for i in range(40)]
    given += [f'the token = "e1{i:03d}f5c922b2ec7cb62c{i:03d}" is' for i in range(40)]
    given += [f"at AKIAMD6{i % 9}HKU6VBLC{i % 7}CCE of" for i in range(40)]
    given += [f"the room Building{i:04d} was abcdefghijkl{i} here" for i in range(200)]
    docs = documents(given)
    weights = learn_secrets(docs)
    found = find_personal_data(docs, weights).filter(F.exists("found", lambda s: s["kind"] == "secret"))
    assert {r.doc_id for r in found.collect()} == set(range(120))
    assert learn_secrets(documents(["nothing here", None])) is None
    assert find_personal_data(documents([]), weights).count() == 0


def test_redaction(documents):
    given = ["mail é a@b.cd now 1.2.3.4", "clean", None, "+4111111111111111 x"]
    rows = redact(find_personal_data(documents(given))).orderBy("doc_id").collect()
    assert [r.text for r in rows[:3]] == ["mail é <email> now <ip>", "clean", None]
    assert "4111" not in rows[3].text and rows[3].text.endswith(" x")


def test_removal_keeps_all_columns(documents):
    given = documents(["mail a@b.cd now", None, "", "1.2.3.4 " * 5_000]).withColumn("found", F.lit("kept")).withColumn("others", F.lit(1))
    clean = remove_personal_data(given)
    assert clean.columns == given.columns
    rows = clean.orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["mail <email> now", None, "", "<ip> " * 5_000]
    assert {(r.found, r.others, r.block) for r in rows} == {("kept", 1, "x")}
