"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and secrets.

The first four kinds have a format that decides.  Secrets such as keys and passwords do not:
their spans come from a classifier trained without hand-made labels.  Labelers that look at a
candidate's shape, at words known to announce secrets and at the context vote on every
candidate; expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is; and the resulting probabilities train a linear span classifier.

Everything runs as built-in column functions.  Only the counts of vote patterns, at most a few
hundred, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import table

# Repeats are possessive and starts are anchored to the beginning of a run, so a match takes
# time linear in the text and no stack, however long a run of letters or digits is.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CANDIDATE = (r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])"
              r"[A-Za-z0-9]{12,}+(?!@)")
CONTEXT_CHARS = 24
LABELERS = ("shape", "gazetteer", "context", "mixture")
FEATURES = ("long", "one_case", "digits", "switches", "assigned", "marked")


def find_all(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, value, before), offsets in code points from 0.

    ``before`` is the text in front of the match, up to the previous one and ``CONTEXT_CHARS``.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    matches = F.transform(F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap")), lambda m: F.struct(
        m["value"].alias("value"), F.right(m["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        (F.length(m["gap"]) + F.length(m["value"])).alias("end")))

    # Each match's end is the sum of the lengths up to it.  Adding the sum 1, 2, 4 and so on places
    # before gives all of them in a few passes, however many matches there are.
    def add(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda m, i: F.struct(
            m["value"].alias("value"), m["before"].alias("before"),
            (m["end"] + F.coalesce(F.when(i >= step, F.get(sums, i - step)["end"]), F.lit(0))).alias("end")))

    doublings = F.sequence(F.lit(0), F.ceil(F.log2(F.length(text) + 1)).cast("int"))
    placed = F.aggregate(F.transform(doublings, lambda k: F.pow(F.lit(2), k).cast("int")), matches, add)
    all_ = F.transform(placed, lambda m: F.struct(
        (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        m["before"].alias("before")))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.when(text.rlike(pattern), all_).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.coalesce(
        d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


_VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3)
    & F.forall(F.split(s["value"], r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255),
    "card": lambda s: _luhn(s["value"]),
    "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
}


def _switches(value: Column) -> Column:
    """Whether letters and digits take turns at least five times."""
    return F.length(F.regexp_replace(value, "[A-Za-z]+|[0-9]+", "x")) >= 5


def _assigned(before: Column) -> Column:
    return before.rlike(r"""[=:]\s*["']?$""")


def _votes(value: Column, before: Column) -> list[Column]:
    """What each of ``LABELERS`` says of a candidate."""
    return [
        value.rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^[0-9a-f]{16,}$"),
        before.rlike("(?i)(password|passwd|pwd|token|secret|api.?key|credential)[^A-Za-z0-9]*$"),
        _assigned(before), _switches(value)]


def _features(value: Column, before: Column) -> list[Column]:
    """The ``FEATURES`` that the classifier sees."""
    return [F.length(value) >= 16, (value == F.upper(value)) | (value == F.lower(value)),
            F.length(_digits(value)) * 5 >= F.length(value), _switches(value), _assigned(before),
            value.rlike("^(AKIA|ASIA)")]


def _candidates(texts: DataFrame) -> DataFrame:
    """Votes and features of every candidate, as 0 and 1."""
    found = texts.select(F.explode(find_all(F.col("text"), _CANDIDATE)).alias("s")).select("s.value", "s.before")
    value, before = F.col("value"), F.col("before")
    return found.select(*(v.cast("int").alias(f"v_{n}") for n, v in zip(LABELERS, _votes(value, before))),
                        *(x.cast("int").alias(f"x_{n}") for n, x in zip(FEATURES, _features(value, before))))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that candidates of each vote pattern are secrets, from the patterns' counts.

    The labelers are taken as independent given the truth; their hit and false-alarm rates and
    the share of secrets are fitted by expectation-maximisation.
    """
    k = len(LABELERS)
    share, hit, false = 0.5, [0.8] * k, [0.2] * k
    total = sum(n for _, n in patterns)
    post = [0.0] * len(patterns)
    for _ in range(rounds):
        for i, (votes, _) in enumerate(patterns):
            yes, no = share, 1 - share
            for v, h, f in zip(votes, hit, false):
                yes *= h if v else 1 - h
                no *= f if v else 1 - f
            post[i] = yes / (yes + no)
        secret = sum(p * n for p, (_, n) in zip(post, patterns))
        share = min(0.99, max(0.01, secret / total))
        for j in range(k):
            told = sum(p * n for p, (v, n) in zip(post, patterns) if v[j])
            blamed = sum((1 - p) * n for p, (v, n) in zip(post, patterns) if v[j])
            hit[j] = (told + 4) / (secret + 5)
            false[j] = (blamed + 1) / (total - secret + 5)
    return post


def _fit(rows: list[tuple[tuple[int, ...], float, int]], rounds: int = 400) -> list[float]:
    """Weights of a logistic model, the constant last, for features, probability and count."""
    w = [0.0] * (len(FEATURES) + 1)
    total = sum(n for _, _, n in rows)
    for _ in range(rounds):
        slope = [1e-3 * v for v in w]
        for x, p, n in rows:
            x = (*x, 1)
            miss = (1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x)))) - p) * n / total
            slope = [s + miss * a for s, a in zip(slope, x)]
        w = [a - 1.5 * s for a, s in zip(w, slope)]
    return w


def learn_secrets(documents: DataFrame) -> list[float] | None:
    """Weights of the span classifier, learnt from all candidates; None if there is none."""
    rows = _candidates(documents.select("text"))
    counts = [tuple(r) for r in rows.groupBy(*rows.columns).count().collect()]
    if not counts:
        return None
    counts.sort()
    k = len(LABELERS)
    votes: dict[tuple[int, ...], int] = {}
    for r in counts:
        votes[r[:k]] = votes.get(r[:k], 0) + r[-1]
    probability = dict(zip(votes, estimate_reliability(list(votes.items()))))
    return _fit([(r[k:-1], probability[r[:k]], r[-1]) for r in counts])


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(documents: DataFrame, secrets: list[float] | None = None) -> DataFrame:
    """``documents`` with ``found``: the spans of all kinds as (kind, start, end), in that order.

    ``secrets`` are the weights of the classifier; without them only the four kinds with a fixed
    format are looked for.  A null text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [_named(kind, F.filter(find_all(text, p), _VALID[kind])) for kind, p in PATTERNS.items()]
    if secrets:
        def score(s: Column) -> Column:
            z = F.lit(secrets[-1])
            for w, rule in zip(secrets, _features(s["value"], s["before"])):
                z = z + F.when(rule, w).otherwise(0.0)
            return z >= 0
        kinds.append(_named("secret", F.filter(find_all(text, _CANDIDATE), score)))
    return documents.withColumn("found", F.concat(*kinds))


def redact(documents: DataFrame) -> DataFrame:
    """Replace the spans in ``found`` by their kind in angle brackets and drop ``found``."""
    def cut(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]),
                                   F.lit("<"), s["kind"], F.lit(">"))).otherwise(done["out"]).alias("out"))
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut)
    clean = F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    return documents.withColumn("text", F.when(F.size("found") > 0, clean).otherwise(F.col("text"))).drop("found")


def remove_personal_data(documents: DataFrame, secrets: list[float] | None = None) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind.

    All other columns stay as they are, whatever their names.  A null text stays null, and
    repeated rows stay repeated.
    """
    others = F.struct(*(c for c in documents.columns if c != "text")).alias("others")
    clean = redact(find_personal_data(documents.select("text", others), secrets))
    return clean.select(*("text" if c == "text" else F.col("others")[c].alias(c) for c in documents.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the spans and a digest of the fixed-format ones.

    Rows without ``doc_id`` are left out, repeated rows give a row each.
    """
    docs = table(spark, data_dir, "documents").filter("doc_id is not null").select("doc_id", "text")
    found = find_personal_data(docs, learn_secrets(docs))
    base = F.filter("found", lambda s: s["kind"] != "secret")
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(write(base), 256).alias("base_sha256"), write(F.col("found")).alias("spans"),
                        count("secret").alias("n_secret"))
