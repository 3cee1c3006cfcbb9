"""Exact results of the checks that hire uploads pass through. All uploads are made up."""

import datetime as dt

import pytest

from hirewright.contracts import HIRES
from hirewright.plans import keys, validation
from hirewright.plans import load as L
from tests.test_loads import seeded_store
from tests.uploads import hire_file, uploads

FIVE = "7,Ann,2021-03-01,1,1"
FILES = [
    (1, "a.csv", "hired_employees", hire_file(
        "10,Ann,2021-03-01T10:00:00-05:00,1,2",  # 1
        ",NA,,null,",                            # 2 blank
        "11,,INVALID,1,1",                       # 3 no name
        "12,Bo,2021-02-30,1,1",                  # 4 no such day
        "x13,Cy,2021-03-01,1,1",                 # 5 id is no number
        "14.9,Di,2021-03-01,1,y",                # 6 job is no number
        '15,"E, ""F""",20210301,1,1',            # 7 not ISO 8601
        f"16,{'N' * 151},2021-03-01,1,1",        # 8 name too long
        "3000000000,Gil,2021-03-01,1.7,1",       # 9 beyond 32 bits
        "17,Hal,2021-03-01,999,888",             # 10 no such parents
        "17,Ida,2021-03-02,1,888",               # 11 repeated id
        "1,Jo,2021-03-01,1,1",                   # 12 stored
        "18,Kim",                                # 13 short
    )),
    (2, "B.CSV", "hired_employees", hire_file("17,Lee,2021-03-01,1,1", "1,Mo,2021-03-01,1,1", end="\r\n")),
    (3, "c.txt", "hired_employees", hire_file("30,Not read,2021-03-01,1,1")),
    (4, "d.csv", "hired_employees", f"id,name\n{FIVE}\n"),
    (5, "e.csv", "hired_employees", f"id,name\n{FIVE}\n{FIVE},more\n"),
    (6, "f.csv", "hired_employees", hire_file(FIVE, FIVE + ",more")),
    (7, "g.csv", "hired_employees", f"\n{hire_file(FIVE)}"),
    (8, "h.csv", "jobs", f"id,job\n{FIVE}\n"),
    (9, "i.csv", "employees", hire_file(FIVE)),
    (10, "j.csv", "hired_employees", hire_file()),
    (11, "k.csv", "hired_employees", b""),
    (12, "l.csv", "hired_employees", hire_file(FIVE).encode() + b"\xff\n"),
    (13, "m.csv", "hired_employees", hire_file('8,"Open,2021-03-01,1,1')),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def staged(spark):
    store = seeded_store(spark, hires=(1, 2))
    return store, L.stage_uploads(store, uploads(spark, FILES), HIRES, "check")


def test_file_checks(spark):
    up = uploads(spark, FILES)
    reasons = {r["file_id"]: r["reason"] for r in validation.file_integrity_check(up).collect()}
    assert reasons == {
        1: None, 2: None, 3: None, 4: None, 5: "too_many_fields", 6: "too_many_fields", 7: None, 8: "too_many_fields", 9: None,
        10: None, 11: "empty_file", 12: "bad_encoding", 13: "unclosed_quote",
    }
    headers = {r["file_id"]: (r["header"], r["ok"]) for r in validation.header_check(up).collect()}
    assert set(headers) == {k for k, v in reasons.items() if v is None}
    assert headers[4] == ("id,name", False) and headers[7] == ("", False) and headers[2][1] and not headers[9][1]


def test_scan_reads_accepted_files_only(spark):
    got = rows(validation.upload_csv_scan(uploads(spark, FILES)))
    assert {r[0] for r in got} == {1, 2} and len(got) == 15
    assert (1, 2, None, "NA", None, "null", None) in got and (1, 13, "18", "Kim", None, None, None) in got
    assert (1, 7, "15", 'E, "F"', "20210301", "1", "1") in got


def test_record_checks(staged):
    _, up = staged
    at = lambda df: {(r["file_id"], r["record"]) for r in df.collect()}
    everything = {(1, i) for i in range(1, 14)} | {(2, 1), (2, 2)}
    assert at(validation.drop_blank_rows(up)) == everything - {(1, 2)}
    missing = {r["record"]: r["first_missing"] for r in validation.required_field_check(up).collect() if r["missing"]}
    assert missing == {3: "name", 13: "datetime"}
    assert {r["record"] for r in validation.timestamp_check(up).collect() if not r["ok"]} == {3, 4, 7}
    assert rows(validation.invalid_row_reasons(up)) == [
        (1, 13, "null_field"), (1, 3, "null_field"), (1, 4, "bad_timestamp"), (1, 7, "bad_timestamp")]
    assert rows(validation.uncoercible_rows(up)) == [(1, 5, "id"), (1, 6, "job_id")]
    assert (1, 2, None, None, None, None, None) in rows(validation.null_token_normalize(up))
    numbers = {(r["file_id"], r["record"]): tuple(r)[2:] for r in validation.coerce_numeric_ids(up).collect()}
    assert numbers[1, 6] == (14, 1, None) and numbers[1, 9] == (3000000000, 1, 1) and numbers[1, 5] == (None, 1, 1)
    times = {(r["file_id"], r["record"]): r["datetime"] for r in validation.parse_hire_timestamps(up).collect()}
    assert times[1, 1] == dt.datetime(2021, 3, 1, 15) and times[1, 4] is None and (1, 2) not in times


def test_clean_rows_and_limits(staged):
    store, up = staged
    clean = {(r["file_id"], r["record"]) for r in validation.validate_hire_files(up).collect()}
    assert clean == {(1, i) for i in (1, 8, 9, 10, 11, 12)} | {(2, 1), (2, 2)}
    assert rows(validation.column_limit_check(up)) == [(1, 8, "name"), (1, 9, "id")]
    typed = validation.typed_projection(up)
    assert dict(typed.dtypes)["id"] == "int" and typed.count() == 6
    assert (1, 1, 10, "Ann", dt.datetime(2021, 3, 1, 15), 1, 2) in rows(typed)
    failed = rows(validation.foreign_key_check(up, {t: store.table(t) for t in ("departments", "jobs")}))
    assert [r[:4] for r in failed] == [(1, 10, 17, "department_id"), (1, 11, 17, "job_id")]
    assert failed[0][4] == "foreign key violation: department_id 999 not found in departments"
    rejected = {r["record"]: (r["reason"], r["fields"][0]) for r in validation.rejected_records(up).collect()}
    assert rejected == {3: ("null_field", "11"), 4: ("bad_timestamp", "12"), 5: ("uncoercible", "x13"), 6: ("uncoercible", "14.9"),
                        7: ("bad_timestamp", "15"), 13: ("null_field", "18")}
    assert rows(validation.batch_size_gate(up, 5)) == [(1, 6, "too_large"), (10, 0, "empty"), (2, 2, "ok")]


def test_key_checks(staged):
    store, up = staged
    hires = store.table("hired_employees")
    assert rows(keys.rows_with_stored_keys(up, hires)) == [(1, 12, 1), (2, 2, 1)]
    assert rows(keys.rows_with_new_keys(up, hires)) == [(1, 1, 10), (1, 10, 17), (1, 11, 17), (1, 8, 16), (1, 9, 3000000000), (2, 1, 17)]
    assert rows(keys.repeated_key_rows(up, hires)) == [(1, 10, 17, 3), (1, 11, 17, 3), (2, 1, 17, 3)]
    assert rows(keys.first_copy_per_key(up, hires)) == [(10, 1, 1), (16, 1, 8), (17, 1, 10), (3000000000, 1, 9)]
    assert rows(keys.duplicate_counts(up, hires)) == [(1, 3, 4)]


def test_quarantined_values(spark):
    out = L.load_uploads(seeded_store(spark, hires=(1, 2)), uploads(spark, FILES), HIRES, "l1")
    texts = [f"t_{c}" for c in HIRES.columns]
    invalid = {(r["file_id"], r["record"]): (tuple(r[t] for t in texts), r["error"]) for r in out.quarantine("invalid").collect()}
    assert set(invalid) == {(1, 3), (1, 4), (1, 7), (1, 13)}
    assert invalid[1, 7] == (("15", 'E, "F"', "20210301", "1", "1"), "bad_timestamp")
    assert rows(out.quarantine("existing").select("file_id", "record", "id", "name")) == [(1, 12, 1, "Jo"), (2, 2, 1, "Mo")]
    assert rows(out.quarantine("infile").select("file_id", "record", "id", "kept")) == [(1, 10, 17, True), (1, 11, 17, False), (2, 1, 17, False)]
    assert rows(out.quarantine("fk").select("file_id", "record", "id", "failed_key")) == [(1, 10, 17, "department_id")]
    refused = {r["file_id"]: r["reason"] for r in out.refused().collect()}
    assert refused == {3: "bad_extension", 4: "bad_header", 5: "unparseable", 6: "unparseable", 7: "bad_header", 10: "no_rows",
                       11: "empty_file", 12: "unparseable", 13: "unparseable"}
