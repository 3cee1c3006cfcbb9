import datetime as dt

from pyspark.sql import functions as F

from hirewright.contracts import DEPARTMENTS, HIRES, JOBS
from hirewright.plans import load as L
from hirewright.session import new_run_dir
from hirewright.sources.tables import HiringStore
from tests.bruteforce import sequential_statuses
from tests.uploads import hire_file, uploads

LONG = "N" * 151


def seeded_store(spark, hires=(), departments=(1, 2, 3), jobs=(1, 2, 3)):
    root = new_run_dir(spark, "test-load")
    store = HiringStore.over(spark, root, None)
    spark.createDataFrame([(i, f"Dept {i}") for i in departments], DEPARTMENTS.schema).write.parquet(f"{root}/departments/load=seed")
    spark.createDataFrame([(i, f"Job {i}") for i in jobs], JOBS.schema).write.parquet(f"{root}/jobs/load=seed")
    spark.createDataFrame([(i, "Old", dt.datetime(2020, 1, 1), 1, 1) for i in hires], HIRES.schema).write.parquet(
        f"{root}/hired_employees/load=seed")
    return store


def statuses(out):
    return {(r["file_id"], r["record"]): r["status"] for r in out.rows().collect()}


def summary(out):
    return out.summary().collect()[0]


def test_first_copy_without_parent_blocks_later_copy(spark):
    store = seeded_store(spark)
    files = [(1, "a.csv", "hired_employees", hire_file("7,A,2021-01-01,999,1", "7,B,2021-01-01,1,1"))]
    out = L.load_uploads(store, uploads(spark, files), HIRES, "l1")
    assert statuses(out) == {(1, 1): "rejected_fk", (1, 2): "duplicate_infile"}
    s = summary(out)
    assert (s["duplicates"], s["rejected_fk"], s["inserted"]) == (2, 1, 0)


def test_invalid_first_copy_does_not_claim_key(spark):
    store = seeded_store(spark)
    files = [(1, "a.csv", "hired_employees", hire_file("7,,2021-01-01,1,1", "7,B,2021-01-01,1,1"))]
    s = summary(L.load_uploads(store, uploads(spark, files), HIRES, "l1"))
    assert (s["invalid_rows"], s["duplicates"], s["inserted"]) == (1, 0, 1)


def test_stored_and_repeated_counts_once_and_quarantines_every_copy(spark):
    store = seeded_store(spark, hires=(1,))
    files = [(1, "a.csv", "hired_employees", hire_file(*["1,A,2021-01-01,1,1"] * 3, "2,B,2021-01-01,1,1"))]
    out = L.load_uploads(store, uploads(spark, files), HIRES, "l1")
    assert summary(out)["duplicates"] == 1
    assert out.quarantine("existing").count() == 3


def test_reload_adds_nothing(spark):
    store = seeded_store(spark)
    rows = [f"{i},N{i},2021-0{1 + i % 9}-01,1,2" for i in range(10, 20)]
    up = uploads(spark, [(1, "a.csv", "hired_employees", hire_file(*rows))])
    first = summary(L.load_uploads(store, up, HIRES, "first"))
    second = summary(L.load_uploads(store, up, HIRES, "second"))
    assert first["inserted"] == 10
    assert (second["inserted"], second["duplicates"], second["total"]) == (0, 10, 0)
    assert store.table("hired_employees").count() == 10


def test_key_in_two_files_one_batch_versus_two_loads(spark):
    files = [(1, "a.csv", "hired_employees", hire_file("7,A,2021-01-01,999,1")),
             (2, "b.csv", "hired_employees", hire_file("7,B,2021-01-01,1,1"))]
    batch = L.load_uploads(seeded_store(spark), uploads(spark, files), HIRES, "l1")
    assert summary(batch)["inserted"] == 0
    store = seeded_store(spark)
    outs = L.replay_uploads(store, uploads(spark, files), "r1")
    assert statuses(outs["hired_employees"]) == {(1, 1): "rejected_fk", (2, 1): "inserted"}


def test_replay_parents_count_from_their_file_on(spark):
    store = seeded_store(spark)
    files = [
        (1, "d1.csv", "departments", "id,department\n10,Ten\n1,Again\n11," + "D" * 101 + "\n12,A\n12,B\n"),
        (2, "h1.csv", "hired_employees", hire_file("100,A,2021-01-01,10,1", "101,B,2021-01-01,20,1", "102,C,2021-01-01,1,30")),
        (3, "d2.csv", "departments", "id,department\n20,Twenty\n"),
        (4, "h2.csv", "hired_employees", hire_file("101,B,2021-01-01,20,1", "100,A,2021-01-01,10,1",
                                                   f"103,{LONG},2021-01-01,1,1", "103,D,2021-01-01,1,1")),
        (5, "h3.csv", "hired_employees", hire_file("103,D,2021-01-01,1,1")),
        (6, "j1.csv", "jobs", "id,job\n30,Thirty\n"),
        (7, "h4.csv", "hired_employees", hire_file("102,C,2021-01-01,1,30")),
        (8, "x.csv", "employees", hire_file("104,E,2021-01-01,1,1")),
    ]
    outs = L.replay_uploads(store, uploads(spark, files), "r1")
    assert statuses(outs["departments"]) == {
        (1, 1): "inserted", (1, 2): "duplicate_existing", (1, 3): "over_limit", (1, 4): "inserted",
        (1, 5): "duplicate_infile", (3, 1): "inserted"}
    assert statuses(outs["hired_employees"]) == {
        (2, 1): "inserted", (2, 2): "rejected_fk", (2, 3): "rejected_fk",
        (4, 1): "inserted", (4, 2): "duplicate_existing", (4, 3): "over_limit", (4, 4): "duplicate_infile",
        (5, 1): "inserted", (7, 1): "inserted"}
    report = {r["file_id"]: r for r in L.replay_report(store, uploads(spark, files), outs).collect()}
    assert report[8]["outcome"] == "refused" and report[8]["reason"] == "unknown_table"
    assert report[4]["duplicates"] == 1 + 2
    assert sorted(r["id"] for r in store.table("hired_employees").collect()) == [100, 101, 102, 103]


def test_set_based_resolution_matches_sequential_loads(spark):
    """Many files with repeated, stored and parent-less keys: per-file statuses equal a
    plain loop that loads one file after another."""
    lines = []
    files = []
    for f in range(1, 9):
        body = []
        for k in range(12):
            key = (f * 7 + k * 3) % 17 + 1
            dept = 999 if (f + k) % 5 == 0 else 1 + k % 3
            name = LONG if (f * k) % 11 == 3 else f"N{f}_{k}"
            body.append(f"{key},{name},2021-01-01,{dept},1")
        files.append((f, f"f{f}.csv", "hired_employees", hire_file(*body)))
        lines.extend(body)
    store = seeded_store(spark, hires=(1, 2))
    outs = L.replay_uploads(store, uploads(spark, files), "r1")
    rows = [r.asDict() for r in outs["hired_employees"].rows().collect()]
    expected = sequential_statuses(
        rows, {1, 2}, {"department_id": {1, 2, 3}, "job_id": {1, 2, 3}},
        unit_of=lambda r: r["file_id"], row_order=lambda r: r["record"], fk_columns=["department_id", "job_id"],
    )
    assert {i: r["status"] for i, r in enumerate(rows)} == expected
    batch = L.load_uploads(seeded_store(spark, hires=(1, 2)), uploads(spark, files), HIRES, "b1")
    brows = [r.asDict() for r in batch.rows().collect()]
    bexpected = sequential_statuses(
        brows, {1, 2}, {"department_id": {1, 2, 3}, "job_id": {1, 2, 3}},
        unit_of=lambda r: 0, row_order=lambda r: (r["file_id"], r["record"]), fk_columns=["department_id", "job_id"],
    )
    assert {i: r["status"] for i, r in enumerate(brows)} == bexpected
