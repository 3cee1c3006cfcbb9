import datetime as dt

from hirewright.plans.feed import feed_batch_source, load_feed
from tests.bruteforce import sequential_statuses
from tests.test_loads import LONG, seeded_store

FEED_SCHEMA = ("batch_id bigint, seq bigint, sent_at timestamp, id bigint, name string, datetime timestamp_ntz, "
               "department_id bigint, job_id bigint")


def made_up_feed(spark):
    """Invented feed batches: batch 3 is sent before batch 2, batch 2 arrives twice."""
    t = dt.datetime(2021, 5, 1)
    rows = []
    sent = {1: t, 2: t + dt.timedelta(days=2), 3: t + dt.timedelta(days=1), 4: t + dt.timedelta(days=3)}
    for b in (1, 2, 3, 4):
        for s in range(1, 7):
            key = 13 if s == 3 else (2 if (b, s) == (1, 5) else b * 10 + s)
            name = LONG if (b + s) % 7 == 0 else ("" if (b, s) == (1, 2) else f"N{b}{s}")
            dept = 998 if (b, s) in {(2, 1), (3, 4)} else 1 + s % 3
            ident = None if (b, s) == (4, 6) else key
            rows.append((b, s, sent[b], ident, name, dt.datetime(2021, 4, s), dept, 1))
    rows += [r for r in rows if r[0] == 2]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_feed_positions_are_dense_in_send_order(spark):
    out = feed_batch_source(made_up_feed(spark)).orderBy("ord").collect()
    assert [r["ord"] for r in out] == list(range(1, 25))
    assert [r["batch_id"] for r in out[::6]] == [1, 3, 2, 4]


def test_feed_load_matches_sequential_batches(spark):
    store = seeded_store(spark, hires=(2,))
    staged = load_feed(store, made_up_feed(spark), "f1")
    rows = [r.asDict() for r in staged.collect()]
    assert len(rows) == 24
    for r in rows:
        r["verdict"] = None
    expected = sequential_statuses(
        rows, {2}, {"department_id": {1, 2, 3}, "job_id": {1, 2, 3}},
        unit_of=lambda r: (r["sent_at"], r["batch_id"]), row_order=lambda r: r["seq"],
        fk_columns=["department_id", "job_id"],
    )
    assert {i: r["status"] for i, r in enumerate(rows)} == expected
    assert {r["status"] for r in rows} >= {"inserted", "duplicate_existing", "rejected_fk", "over_limit", "invalid"}
    again = load_feed(store, made_up_feed(spark), "f2").collect()
    assert all(r["status"] != "inserted" for r in again)


def test_feed_batches_over_the_cap_are_refused(spark):
    store = seeded_store(spark)
    staged = load_feed(store, made_up_feed(spark), "f1", max_rows=5)
    by_batch = {}
    for r in staged.collect():
        by_batch.setdefault(r["batch_id"], set()).add(r["status"])
    assert by_batch[3] == {"batch_refused"}
    assert "batch_refused" not in by_batch[4]
