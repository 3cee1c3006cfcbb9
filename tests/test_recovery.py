"""Loads that stop half-way, refused files, clean loads and resets. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from hirewright.contracts import HIRES
from hirewright.functions.numbers import truncate_to_long
from hirewright.plans import load as L
from hirewright.plans import reports
from hirewright.plans.validation import file_integrity_check, upload_csv_scan
from hirewright.session import new_run_dir
from hirewright.sources.tables import HiringStore
from tests.test_loads import seeded_store, statuses
from tests.uploads import hire_file, uploads

FILES = [
    (1, "h1.csv", "hired_employees", hire_file("100,A,2021-01-01,10,1", "101,B,2021-01-01,1,1", "x,C,2021-01-01,1,1")),
    (2, "d1.csv", "departments", "id,department\n10,Ten\n"),
]


def state(store, outs):
    tables = {t: sorted(map(tuple, store.table(t).collect()), key=str) for t in ("departments", "jobs", "hired_employees")}
    sides = {t: (statuses(o), sorted(map(str, o.summary().collect())), sorted(map(str, o.quarantined().collect()))) for t, o in outs.items()}
    return tables, sides


@pytest.mark.parametrize("stop_at", ["append", "write_quarantine"])
def test_a_stopped_replay_ends_like_an_uninterrupted_one(spark, monkeypatch, stop_at):
    whole = seeded_store(spark)
    want = state(whole, L.replay_uploads(whole, uploads(spark, FILES), "r1"))
    store = seeded_store(spark)
    owner = HiringStore if stop_at == "append" else L
    real, calls = getattr(owner, stop_at), []

    def stop(*args, **named):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args, **named)

    with monkeypatch.context() as patch:
        patch.setattr(owner, stop_at, stop)
        with pytest.raises(RuntimeError):
            L.replay_uploads(store, uploads(spark, FILES), "r1")
    got = state(store, L.replay_uploads(store, uploads(spark, FILES), "r1"))
    assert got == want
    assert got[1]["hired_employees"][0][1, 1] == "rejected_fk"


def test_rows_of_refused_files_are_quarantined(spark):
    files = [(1, "a.csv", "hired_employees", hire_file(*[f"{i},N,2021-01-01,1,1" for i in range(4)], ",N,2021-01-01,1,1"))]
    out = L.load_uploads(seeded_store(spark), uploads(spark, files), HIRES, "l1", max_rows=3)
    refused = out.quarantine("refused").collect()
    assert sorted(r["record"] for r in refused) == [1, 2, 3, 4]
    assert {r["error"] for r in refused} == {"too_many_rows"}
    assert out.quarantine("invalid").count() == 1
    summed = out.file_summary().collect()[0]
    assert (summed["rows_read"], summed["total"], summed["invalid_rows"]) == (5, 0, 1)


def test_a_clean_load_has_empty_quarantines(spark):
    files = [(1, "a.csv", "hired_employees", hire_file("5,N,2021-01-01,1,1"))]
    out = L.load_uploads(seeded_store(spark), uploads(spark, files), HIRES, "l1")
    for reason in ("invalid", "existing", "infile", "fk"):
        assert out.quarantine(reason).collect() == []


def test_a_reset_lasts(spark):
    root = new_run_dir(spark, "test-reset")
    store = HiringStore.over(spark, root)
    rows = spark.createDataFrame([(1, "One")], "id long, department string")
    store.append("departments", rows, "l1")
    store.reset("departments")
    again = HiringStore.over(spark, root)
    assert again.table("departments").count() == 0
    again.append("departments", rows, "l2")
    assert HiringStore.over(spark, root).table("departments").count() == 1


def test_text_edges(spark):
    files = [
        (1, "a.csv", "hired_employees", hire_file("1,A\rB,2021-01-01,1,1")),
        (2, "b.csv", "hired_employees", "\n" + hire_file("1,A,2021-01-01,1,1")),
    ]
    up = uploads(spark, files)
    assert [r["name"] for r in upload_csv_scan(up).collect()] == ["A\rB"]
    assert {r["file_id"]: r["reason"] for r in file_integrity_check(up).collect()} == {1: None, 2: None}
    numbers = spark.createDataFrame([("12\n",), ("12",), ("-3.7",)], "t string").select(truncate_to_long(F.col("t")))
    assert [r[0] for r in numbers.collect()] == [None, 12, -3]


def test_collated_report_keeps_departments_apart(spark):
    hires = spark.sql("select timestamp_ntz'2021-02-01' as datetime, d as department_id, j as job_id from values (1, 1), (2, 1), (1, 2), (2, 2) as t(d, j)")
    departments = spark.createDataFrame([(1, "Logistics"), (2, "logistics")], "id long, department string")
    jobs = spark.createDataFrame([(1, "Zoo"), (2, "Édit")], "id long, job string")
    rows = reports.hired_by_quarter_collated(hires, departments, jobs).collect()
    assert [(r["department"], r["job"]) for r in rows] == [
        ("logistics", "Édit"), ("logistics", "Zoo"), ("Logistics", "Édit"), ("Logistics", "Zoo")]
