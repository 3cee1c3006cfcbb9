"""The quality score on made-up labels that only words, or only a late passage, can explain."""

import random

from hirewright.llm import passage_attention as P

GOOD, BAD = [f"good{i}" for i in range(30)], [f"evil{i}" for i in range(30)]


def documents(n, passages):
    """Rows of doc_id, text, quality: bad ones differ from good ones in their last passage alone."""
    draw, rows = random.Random(6), []
    for i in range(n):
        words = [draw.choice(GOOD) for _ in range(P.PASSAGE * passages)]
        if i % 2:
            words[-P.PASSAGE :] = [draw.choice(BAD) for _ in range(P.PASSAGE)]
        rows.append((i, " ".join(words), 1 - i % 2))
    return rows


def right_ones(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = P.score_with_holdout(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).where("held_out").collect()
    truth = {r[0]: r[2] for r in rows}
    return sum(r["predicted"] == truth[r["doc_id"]] for r in scored) / len(scored), {r["doc_id"]: r["score"] for r in scored}


def test_a_late_passage_decides(spark):
    share, scores = right_ones(spark, documents(150, 5) + [(1000 + i, " ".join([*GOOD * 300, *(BAD if i % 2 else GOOD) * 5]), 1 - i % 2) for i in range(9)])
    assert share > 0.9
    again = right_ones(spark, documents(150, 5) + [(1000 + i, " ".join([*GOOD * 300, *(BAD if i % 2 else GOOD) * 5]), 1 - i % 2) for i in range(9)])
    assert again[1] == scores


def test_sample_takes_whole_documents(spark, monkeypatch):
    rows = documents(30, 4)
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, quality int")
    monkeypatch.setattr(P, "SAMPLE_PASSAGES", 50)
    bags, labels = P.sample_bags(docs, docs, "doc_id", "text", "quality", 20)
    assert len(bags) == len(labels) == 12 and {len(b) for b in bags} == {4}
