"""Recovered, withdrawn and merged rows on made-up uploads, against hand-worked values and plain replays."""

import datetime as dt

from hirewright.contracts import DEPARTMENTS, HIRES, JOBS, LOAD_ORDER
from hirewright.plans import load as L
from hirewright.plans import recovery, reports
from hirewright.plans.merging import merge_shared_names
from hirewright.session import new_run_dir
from hirewright.sources.tables import HiringStore
from tests.test_loads import seeded_store, statuses
from tests.uploads import hire_file, uploads


def stored(store):
    return {t: sorted(map(tuple, store.table(t).collect()), key=str) for t in LOAD_ORDER}


def test_refused_files_are_read_leniently(spark):
    latin = hire_file("10,Zoë,2021-01-01,1,1").encode("latin-1")
    files = [
        (1, "latin.csv", "hired_employees", latin),
        (2, "bom.csv", "hired_employees", b"\xef\xbb\xbf" + hire_file("11,José,2021-01-01,1,40").encode("latin-1")),
        (3, "order.csv", "hired_employees", "Job_ID, name ,note,ID,datetime,department_id\n1,Ann,x,12,2021-01-01,1\n\n1,Bo,,12,2021-01-01,1,,\n1,Cy,,13,2021-01-01,1,,late\n,,only a note,,,\n"),
        (4, "semicolon.csv", "hired_employees", "id;name;datetime;department_id;job_id\n14;A;2021-01-01;1;1\n"),
        (5, "twice.csv", "hired_employees", "id,ID,name,datetime,department_id,job_id\n15,15,A,2021-01-01,1,1\n"),
        (6, "open.csv", "hired_employees", hire_file('16,"A,2021-01-01,1,1')),
        (7, "long.csv", "hired_employees", hire_file("17,A,2021-01-01,1,1", "18,B,2021-01-01,1,1", "19,C,2021-01-01,1,1")),
        (8, "wrong.txt", "hired_employees", latin),
        (9, "good.csv", "hired_employees", hire_file("17,First,2021-01-01,1,1")),
        (10, "jobs.csv", "jobs", "job,id\nForty,40\n"),
    ]
    store, up = seeded_store(spark), uploads(spark, files)
    first = L.replay_uploads(store, up, "r1", max_rows=2)
    second = recovery.recover_refused(first, up, "again")
    assert statuses(second["jobs"]) == {(10, 1): "inserted"}
    assert statuses(second["hired_employees"]) == {
        (1, 1): "inserted", (2, 1): "inserted",
        (3, 1): "inserted", (3, 2): "duplicate_infile", (3, 3): "invalid", (3, 4): "blank",
        (7, 1): "duplicate_existing", (7, 2): "inserted", (7, 3): "inserted"}
    assert {r["file_id"]: r["reason"] for r in second["hired_employees"].refused().collect()} == {4: "bad_header", 5: "bad_header", 6: "unparseable"}
    names = {r["id"]: r["name"] for r in store.table("hired_employees").collect()}
    assert names == {10: "Zoë", 11: "José", 12: "Ann", 17: "First", 18: "B", 19: "C"}
    assert {r["error"] for r in second["hired_employees"].quarantine("invalid").collect()} == {"surplus_field"}
    staged = store.read_side("staging", "hired_employees", "again", "records")
    assert {(r["file_id"], r["record"]) for r in staged.collect()} == set(statuses(second["hired_employees"]))
    before = stored(store)
    recovery.recover_refused(first, up, "once more")
    assert stored(store) == before


DELIVERIES = [
    (1, "h1.csv", "hired_employees", hire_file("100,A,2021-01-01,1,1", "101,B,2021-01-01,1,1")),
    (2, "d.csv", "departments", "id,department\n10,Ten\n"),
    (3, "h2.csv", "hired_employees", hire_file("102,C,2021-01-01,1,1", "103,D,2021-01-01,1,1")),
    (4, "h3.csv", "hired_employees", hire_file("102,C later,2021-01-01,2,1", "104,E,2021-01-01,10,1", "103,D later,2021-01-01,999,1")),
]


def test_withdrawn_uploads_leave_no_trace(spark):
    store, up = seeded_store(spark, hires=(5,)), uploads(spark, DELIVERIES)
    first = L.replay_uploads(store, up, "r1")
    hour = lambda h: dt.datetime(2021, 1, 1, h, tzinfo=dt.UTC)
    after = recovery.withdraw_uploads(first, hour(2), hour(4), "w1")
    got = {r["id"]: (r["inserted_by"], r["replaced_by"], r["name"]) for r in recovery.replaced_hires(first["hired_employees"], after["hired_employees"]).collect()}
    assert got == {102: (3, 4, "C later"), 103: (3, None, None), 104: (4, None, None)}

    plain = seeded_store(spark, hires=(5,))
    L.replay_uploads(plain, up.where("file_id in (1, 4)"), "r1")
    reopened = HiringStore.over(spark, store.root)
    assert stored(reopened) == stored(after["jobs"].store) == stored(plain)
    again = recovery.withdraw_uploads(first, hour(2), hour(4), "w1")
    assert stored(again["jobs"].store) == stored(plain)


def test_shared_names_are_merged_once(spark):
    root, day = new_run_dir(spark, "test-merge"), dt.datetime(2021, 5, 1)
    store = HiringStore.over(spark, root, None)
    dims = [(7, "Ops"), (3, "Ops"), (4, "ops"), (5, "Ops "), (9, "Ops"), (6, None), (8, None)]
    hires = [(1, "A", day, 7, 3), (2, "B", day, 3, 9), (3, "C", day, 4, 5), (4, "D", day, None, 7), (5, "E", day, 99, None), (6, "F", day, 8, 3)]
    for contract, rows in ((DEPARTMENTS, dims), (JOBS, dims), (HIRES, hires)):
        spark.createDataFrame(rows, contract.schema).write.parquet(f"{root}/{contract.name}/load=seed")
    report = lambda s: sorted(map(tuple, reports.hired_by_quarter(*[s.table(t) for t in ("hired_employees", "departments", "jobs")]).collect()), key=str)
    merged, changed = merge_shared_names(store, "m1")
    assert {tuple(r) for r in changed.collect()} == {(1, 3, 3), (2, 3, 3), (4, None, 3)}
    assert sorted(r["id"] for r in merged.table("departments").collect()) == [3, 4, 5, 6, 8]
    assert sorted(tuple(r) for r in merged.table("hired_employees").select("id", "name").collect()) == [(h[0], h[1]) for h in hires]
    assert report(merged) == report(store)
    same, changed = merge_shared_names(HiringStore.over(spark, root), "m2")
    assert changed.count() == 0 and stored(same) == stored(merged)
