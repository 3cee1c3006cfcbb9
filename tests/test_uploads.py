from pyspark.sql import functions as F

from hirewright.contracts import HIRES
from hirewright.plans import validation
from hirewright.plans.load import stage_uploads
from tests.uploads import HIRE_HEADER, hire_file, uploads

# Made-up files covering the dirty cases an upload can have.
FILES = [
    (1, "a.csv", "hired_employees", "﻿" + hire_file("1,Ann,2021-01-05T10:00:00Z,1,1", end="\r\n")),
    (2, "b.CSV", "hired_employees", hire_file('2,"Doe, Jane",2021-02-01,1,2', '3,"Say ""hi""",2021-03-01,2,2',
                                              '4,"Two\nLines",2021-03-02,2,1', "", ",,,,", "5,NA,2021-01-01,1,1")),
    (3, "c.csv", "hired_employees", b""),
    (4, "d.csv", "hired_employees", hire_file("6,D\xedaz,2021-01-01,1,1").encode("latin-1")),
    (5, "e.csv", "hired_employees", hire_file('7,"open,2021-01-01,1,1')),
    (6, "f.csv", "hired_employees", hire_file("8,Eve,2021-01-01,1,1,extra")),
    (7, "g.txt", "hired_employees", hire_file("9,Max,2021-01-01,1,1")),
    (8, "h.csv", "hired_employees", hire_file("10,Kim,2021-01-01,1,1", header="id,name,datetime,department_id,Job_id")),
    (9, "i.csv", "hired_employees", HIRE_HEADER + "\n"),
    (10, "j.csv", "hired_employees", " \n\n  \n"),
    (11, "k.csv", "hired_employees", HIRE_HEADER + "\n11,Lee,2021-01-01,1,1"),
]


def test_file_integrity_reasons(spark):
    out = {r["file_id"]: r["reason"] for r in validation.file_integrity_check(uploads(spark, FILES)).collect()}
    assert out[1] is None and out[2] is None
    assert out[3] == "empty_file" and out[10] == "empty_file"
    assert out[4] == "bad_encoding"
    assert out[5] == "unclosed_quote"
    assert out[6] == "too_many_fields"
    assert out[9] is None and out[11] is None


def test_header_check_strips_bom_and_line_end(spark):
    out = {r["file_id"]: (r["header"], r["ok"]) for r in validation.header_check(uploads(spark, FILES)).collect()}
    assert out[1] == (HIRE_HEADER, True)
    assert out[8] == ("id,name,datetime,department_id,Job_id", False)
    assert 3 not in out and 4 not in out


def test_csv_scan_keeps_quotes_line_breaks_and_order(spark):
    rows = validation.upload_csv_scan(uploads(spark, FILES)).where(F.col("file_id") == 2).orderBy("record").collect()
    assert [r["record"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0]["name"] == "Doe, Jane"
    assert rows[1]["name"] == 'Say "hi"'
    assert rows[2]["name"] == "Two\nLines"
    assert [rows[3][c] for c in HIRES.columns] == [None] * 5
    assert rows[4]["name"] == "NA"


def test_staged_statuses_and_verdicts(spark, store):
    staged = stage_uploads(store, uploads(spark, FILES), HIRES, "t1")
    verdicts = {r["file_id"]: r["verdict"] for r in staged.files.collect()}
    assert verdicts[1] is None and verdicts[2] is None and verdicts[11] is None
    assert verdicts[3] == "empty_file"
    assert verdicts[4] == verdicts[5] == verdicts[6] == "unparseable"
    assert verdicts[7] == "bad_extension"
    assert verdicts[8] == "bad_header"
    assert verdicts[9] == "no_rows"
    pre = {(r["file_id"], r["record"]): r["pre_status"] for r in staged.rows().collect()}
    assert pre[(2, 4)] == "blank"
    assert pre[(2, 5)] == "invalid"
    assert pre[(1, 1)] is None and pre[(11, 1)] is None


def test_size_gate_counts_usable_rows(spark, store):
    good = [f"{i},N{i},2021-01-01,1,1" for i in range(1, 6)]
    files = [(1, "a.csv", "hired_employees", hire_file(*good, ",,,,", "x1,Bad,2021-01-01,1,1"))]
    staged = stage_uploads(store, uploads(spark, files), HIRES, "t2", max_rows=4)
    gate = validation.batch_size_gate(staged, max_rows=4).collect()
    assert [(r["rows"], r["verdict"]) for r in gate] == [(5, "too_large")]
    assert staged.files.collect()[0]["verdict"] == "too_many_rows"
