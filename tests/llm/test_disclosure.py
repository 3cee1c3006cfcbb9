"""Personal data against plain pattern matching, and revealing words in copied texts. All values are made up."""

import random
import re

from hirewright.llm import disclosure

SHORT = "x a@b.c y"


def passes_luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_copies_neither_hide_nor_make_evidence(spark):
    notes = [f"note {i} zebulon wrote from zeb@mail.example today" for i in range(4)]
    others = [f"note {i} wrote from home today" for i in range(4, 60)]
    rows = list(enumerate(notes * 20 + others))
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == clean[4] == "note 0  wrote from [EMAIL] today"
    copied = list(enumerate(notes[:1] * 50 + others))
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(spark.createDataFrame(copied, "doc_id long, text string")).collect()}
    assert clean[0] == "note 0 zebulon wrote from [EMAIL] today"


def test_words_inside_other_values_are_no_terms(spark):
    # Many short values stand between the long one and the end of its passage.
    rows = [(i, f"{'q' * 300}zeb{i}@mail.example " + "a@b.c " * 40 + f"{i} end") for i in range(5)] + [(i, f"plain {i}") for i in range(5, 60)]
    found = disclosure.personal_data_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        if r["doc_id"] < 5:
            terms = [s.split(":") for s in r["spans"].split(",") if s.startswith("term")]
            assert {rows[r["doc_id"]][1][int(a) : int(b)] for _, a, b in terms} <= {"end", str(r["doc_id"])}


def test_words_are_counted_before_they_meet_candidates(spark, monkeypatch):
    plans, real = {}, disclosure.saved

    def keep(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return real(df, name)

    monkeypatch.setattr(disclosure, "saved", keep)
    # The names and addresses are made up for the test.
    docs = spark.createDataFrame([(i, f"Zork {i} wrote from zork@example.com") for i in range(5)], "doc_id long, text string")
    disclosure.terms_by_text(docs)
    plan = plans["disclosure-counts"]
    assert 0 <= plan.index("Join") < plan.index("Aggregate")
