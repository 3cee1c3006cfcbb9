"""Retries, rebuilds, corrections and restated quarters on made-up uploads, against values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from hirewright.contracts import HIRES
from hirewright.plans import load as L
from hirewright.plans import recovery, reports
from hirewright.plans.corrections import feed_versions, hire_corrections, upload_versions
from hirewright.sources.tables import HiringStore
from tests.test_loads import seeded_store, statuses
from tests.uploads import hire_file, uploads

FILES = [
    (1, "h1.csv", "hired_employees", hire_file("100,A,2020-12-31,10,1", "101,B,2021-01-01,20,1", "102,C,2021-01-01,1,1", "103,D,2021-01-01,999,1")),
    (2, "h2.csv", "hired_employees", hire_file("100,A again,2020-12-31,10,1", "101,B again,2021-01-01,10,1")),
    (3, "d1.csv", "departments", "id,department\n10,Ten\n20,Twenty\n"),
    (4, "h3.csv", "hired_employees", hire_file("101,B last,2021-01-01,10,1", "104,E,2020-09-30T23:59:59,10,1")),
    (5, "x.csv", "people", hire_file("105,F,2021-01-01,1,1")),
]


def test_rejected_hires_are_loaded_once_their_parents_are_there(spark):
    store, up = seeded_store(spark), uploads(spark, FILES)
    first = L.replay_uploads(store, up, "r1")["hired_employees"]
    second = recovery.retry_rejected(first, up, "retry-1")
    # 101 was stored by file 4 meanwhile; of the two copies of 100 the earlier file's is tried first.
    assert statuses(second) == {
        (1, 1): "inserted", (1, 2): "duplicate_existing", (1, 4): "rejected_fk", (2, 1): "duplicate_existing", (2, 2): "duplicate_existing"}
    names = {r["id"]: r["name"] for r in store.table("hired_employees").collect()}
    assert names == {100: "A", 101: "B last", 102: "C", 104: "E"}
    assert [r["id"] for r in second.quarantine("fk").collect()] == [103]
    summed = {r["file_id"]: (r["inserted"], r["rejected_fk"]) for r in second.summary().collect()}
    assert summed == {1: (1, 1), 2: (0, 0)}
    third = recovery.retry_rejected(second, up, "retry-2")
    assert statuses(third) == {(1, 4): "rejected_fk"} and store.table("hired_employees").count() == 4


def test_a_rebuild_keeps_only_what_uploads_brought(spark):
    store, up = seeded_store(spark, hires=(100, 5)), uploads(spark, [*FILES, (6, "j.csv", "jobs", "id,job\n1,One\n")])
    rebuilt, outputs = recovery.rebuild_from_uploads(store, up, "b1")
    rows = {(r["id"], r["name"], r["file_id"]) for r in outputs["hired_employees"].inserted().collect()}
    assert rows == {(100, "A", 1), (101, "B", 1), (104, "E", 4)}
    assert {r["id"] for r in rebuilt.table("hired_employees").collect()} == {100, 101, 104}
    reopened = HiringStore.over(spark, store.root)
    assert {r["id"] for r in reopened.table("departments").collect()} == {10, 20}
    assert [r["id"] for r in outputs["hired_employees"].quarantine("fk").orderBy("id").collect()] == [102, 103]
    again, outputs = recovery.rebuild_from_uploads(reopened, up, "b2")
    assert {(r["id"], r["name"], r["file_id"]) for r in outputs["hired_employees"].inserted().collect()} == rows
    assert again.table("hired_employees").count() == 3


def test_quarters_changed_by_late_uploads(spark):
    store, up = seeded_store(spark, hires=(1,)), uploads(spark, FILES)
    outputs = L.replay_uploads(store, up, "r1")
    recovery.retry_rejected(outputs["hired_employees"], up, "retry-1")
    tables = [store.table(t) for t in ("hired_employees", "departments", "jobs")]
    uploaded = outputs["hired_employees"].inserted()
    got = {tuple(r) for r in reports.restated_quarters(tables[0], uploaded, *tables[1:]).collect()}
    assert got == {(2020, 3, "Ten", "Job 1", 0, 1)}  # uploads arrive from 2021-01-01 on
    arrived = uploaded.withColumn("received_at", F.lit(dt.datetime(2021, 4, 1)))
    got = {tuple(r) for r in reports.restated_quarters(tables[0], arrived, *tables[1:]).collect()}
    assert got == {(2020, 3, "Ten", "Job 1", 0, 1), (2021, 1, "Ten", "Job 1", 0, 1), (2021, 1, "Dept 1", "Job 1", 0, 1)}
    on_time = uploaded.withColumn("received_at", F.lit(dt.datetime(2020, 9, 30, 23, 59, 59)))
    assert reports.restated_quarters(tables[0], on_time, *tables[1:]).count() == 0


def test_corrections_take_the_latest_version(spark):
    at = lambda hour: dt.datetime(2022, 1, 1, hour)
    day = dt.datetime(2021, 1, 1)
    stored = spark.createDataFrame([(1, "Ann", day, 1, 1), (2, "Bo", day, None, 1), (3, "Cy", day, 1, 1), (4, "Di", day, 1, 1), (5, "Ed", day, 1, 1)], HIRES.schema)
    clean = spark.createDataFrame(
        [(1, "Anna", day, 1, 1, at(1), 1, 1), (1, "Ann", day, 1, 1, at(2), 2, 1),  # back to what is stored
         (2, "Bo", day, 1, 1, at(1), 1, 2),                                        # stored null
         (3, "cy ", day, 1, 1, at(3), 1, 3), (9, "New", day, 1, 1, at(1), 1, 4),
         (4, "Dora", day, 2, 1, at(1), 1, 5), (4, "Dora", day, 3, 1, at(1), 1, 6)],
        "id long, name string, datetime timestamp_ntz, department_id long, job_id long, received_at timestamp, file_id long, record int")
    feed = spark.createDataFrame(
        [(7, 1, at(3), 3, "Cyd", day, 1, 2)] * 2 + [(7, 2, at(4), 4, None, day, 1, 1), (8, 1, at(0), 5, "", day, 1, 1)],
        "batch_id long, seq long, sent_at timestamp, id long, name string, datetime timestamp_ntz, department_id long, job_id long")
    got = {r["id"]: (r["name"], r["department_id"], r["job_id"], r["changed"]) for r in
           hire_corrections(stored, upload_versions(clean).unionByName(feed_versions(feed))).collect()}
    assert got == {
        2: ("Bo", 1, 1, ["department_id"]), 3: ("Cyd", 1, 2, ["name", "job_id"]),
        4: ("Dora", 3, 1, ["name", "department_id"]), 5: ("", 1, 1, ["name"])}
