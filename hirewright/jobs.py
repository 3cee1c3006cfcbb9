"""Runnable jobs: one function per report, check or load, each taking (spark, data_dir).

``data_dir`` holds the tables as Parquet (``<name>.parquet``): departments, jobs,
hired_employees, upload_files and hire_feed. Jobs that load write to a fresh run folder
under the session's shared checkpoint folder, seeded from ``data_dir``, which is only
read. Each job returns a DataFrame; loads run when the job is called and the returned
frame reads back what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewright.contracts import DEPARTMENTS, HIRES, JOBS, contract_for
from hirewright.plans import audit, corrections, feed, keys, merging, recovery, reports, validation
from hirewright.plans import load as L
from hirewright.session import configure, new_run_dir
from hirewright.sources.tables import HiringStore

DEFAULT_YEAR = reports.DEFAULT_YEAR


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    configure(spark)
    return (read_table(spark, data_dir, "hired_employees"), read_table(spark, data_dir, "departments"),
            read_table(spark, data_dir, "jobs"))


def new_store(spark: SparkSession, data_dir: str, name: str) -> HiringStore:
    """A store seeded from ``data_dir`` in a fresh run folder."""
    configure(spark)
    return HiringStore.over(spark, new_run_dir(spark, name), data_dir)


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


# Reports -------------------------------------------------------------------------------

def hired_by_quarter(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.hired_by_quarter(*_star(spark, data_dir), year=year)


def hired_by_quarter_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hired_by_quarter_all_years(*_star(spark, data_dir))


def hired_by_quarter_collated(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.hired_by_quarter_collated(*_star(spark, data_dir), year=year)


def departments_above_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    hires, departments, _ = _star(spark, data_dir)
    return reports.departments_above_mean(hires, departments, year)


def hires_in_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    from hirewright.operators.reports import hires_in_year as in_year
    return in_year(_star(spark, data_dir)[0], year)


def hires_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.hires_per_department(_star(spark, data_dir)[0], year)


def mean_hires_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.mean_hires_per_department(_star(spark, data_dir)[0], year)


def quarter_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.quarter_counts_by_ids(_star(spark, data_dir)[0], year)


def report_totals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.report_totals(*_star(spark, data_dir), year=year)


def hire_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hire_star_join(*_star(spark, data_dir))


def hire_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    hires, departments, _ = _star(spark, data_dir)
    return reports.hire_department_join(hires, departments)


def hires_dropped_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hires_dropped_from_reports(*_star(spark, data_dir))


def stored_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.stored_integrity_audit(*_star(spark, data_dir))


def stored_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.stored_key_scan(_star(spark, data_dir)[0])


# File checks and validation ------------------------------------------------------------

def csv_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return validation.csv_file_filter(_uploads(spark, data_dir))


def file_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return validation.file_integrity_check(_uploads(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return validation.header_check(_uploads(spark, data_dir))


def upload_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return validation.upload_csv_scan(_uploads(spark, data_dir))


def staged_hire_uploads(spark: SparkSession, data_dir: str, name: str = "validate") -> tuple[HiringStore, L.StagedUploads]:
    """Parse and check the hire uploads once, in a fresh run folder."""
    store = new_store(spark, data_dir, name)
    return store, L.stage_uploads(store, _uploads(spark, data_dir), HIRES, "check")


def _staged(spark: SparkSession, data_dir: str) -> L.StagedUploads:
    return staged_hire_uploads(spark, data_dir)[1]


def null_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.null_token_normalize(_staged(spark, data_dir))


def parse_hire_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.parse_hire_timestamps(_staged(spark, data_dir))


def coerce_numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.coerce_numeric_ids(_staged(spark, data_dir))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.drop_blank_rows(_staged(spark, data_dir))


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.required_field_check(_staged(spark, data_dir))


def timestamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.timestamp_check(_staged(spark, data_dir))


def invalid_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.invalid_row_reasons(_staged(spark, data_dir))


def uncoercible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.uncoercible_rows(_staged(spark, data_dir))


def validate_hire_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_hire_files(_staged(spark, data_dir))


def column_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.column_limit_check(_staged(spark, data_dir))


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.typed_projection(_staged(spark, data_dir))


def batch_size_gate(spark: SparkSession, data_dir: str, max_rows: int = L.DEFAULT_MAX_ROWS) -> DataFrame:
    return validation.batch_size_gate(_staged(spark, data_dir), max_rows)


def cross_file_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cross_file_key_conflicts(validation.validated_rows(_staged(spark, data_dir)))


def _key_inputs(spark: SparkSession, data_dir: str) -> tuple[L.StagedUploads, DataFrame]:
    store, staged = staged_hire_uploads(spark, data_dir, "keys")
    return staged, store.table("hired_employees")


def rows_with_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.rows_with_stored_keys(*_key_inputs(spark, data_dir))


def rows_with_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.rows_with_new_keys(*_key_inputs(spark, data_dir))


def repeated_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.repeated_key_rows(*_key_inputs(spark, data_dir))


def first_copy_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.first_copy_per_key(*_key_inputs(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.duplicate_counts(*_key_inputs(spark, data_dir))


# Loads ---------------------------------------------------------------------------------

def run_hire_load(spark: SparkSession, data_dir: str, name: str = "load-hires",
                  max_rows: int | None = L.DEFAULT_MAX_ROWS) -> L.LoadOutput:
    store = new_store(spark, data_dir, name)
    return L.load_uploads(store, _uploads(spark, data_dir), HIRES, "hires-1", max_rows)


def load_hires(spark: SparkSession, data_dir: str, max_rows: int | None = L.DEFAULT_MAX_ROWS) -> DataFrame:
    return run_hire_load(spark, data_dir, max_rows=max_rows).rows().select("file_id", "record", "id", "status")


def load_departments(spark: SparkSession, data_dir: str, max_rows: int | None = L.DEFAULT_MAX_ROWS) -> DataFrame:
    store = new_store(spark, data_dir, "load-departments")
    out = L.load_uploads(store, _uploads(spark, data_dir), DEPARTMENTS, "departments-1", max_rows)
    return out.rows().select("file_id", "record", "id", "status")


def load_jobs(spark: SparkSession, data_dir: str, max_rows: int | None = L.DEFAULT_MAX_ROWS) -> DataFrame:
    store = new_store(spark, data_dir, "load-jobs")
    out = L.load_uploads(store, _uploads(spark, data_dir), JOBS, "jobs-1", max_rows)
    return out.rows().select("file_id", "record", "id", "status")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hire_load(spark, data_dir).summary().select(
        "table", "rows_read", "total", "inserted", "rejected_fk", "duplicates", "invalid_rows", "message"
    )


def load_summary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hire load's summary for each upload, as written with the load."""
    return run_hire_load(spark, data_dir).file_summary()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that the per-file replay quarantined, by table and reason."""
    _, outputs = run_replay(spark, data_dir, "replay-quarantine")
    status_of = {folder: status for status, folder in L.QUARANTINE_REASONS.items()} | {"infile": "duplicate_infile"}
    named = F.create_map(*[F.lit(x) for pair in status_of.items() for x in pair])
    parts = [
        out.quarantined().select(
            "file_id", "record", named[F.col("reason")].alias("reason"), F.lit(table).alias("table_name"), "id",
            F.array(*[F.col(f"t_{c}") for c in contract_for(table).columns]).alias("fields"),
        )
        for table, out in outputs.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rejected_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all three tables' uploads that validation rejects, with reason and text."""
    store, parts = new_store(spark, data_dir, "rejected-records"), []
    for contract in (DEPARTMENTS, JOBS, HIRES):
        staged = L.stage_uploads(store, _uploads(spark, data_dir), contract, "validation")
        parts.append(validation.rejected_records(staged, contract))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hire rows whose department or job does not exist."""
    store, staged = staged_hire_uploads(spark, data_dir, "foreign-keys")
    return validation.foreign_key_check(staged, {t: store.table(t) for t in ("departments", "jobs")})


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    q = run_hire_load(spark, data_dir).quarantine("invalid")
    return q.select("file_id", "record", *[F.col(f"t_{c}").alias(c) for c in HIRES.columns], "error")


def quarantine_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hire_load(spark, data_dir).quarantine("existing").select("file_id", "record", *HIRES.columns)


def quarantine_infile(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hire_load(spark, data_dir).quarantine("infile").select("file_id", "record", *HIRES.columns, "kept")


def quarantine_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hire_load(spark, data_dir).quarantine("fk").select("file_id", "record", "id", "error")


def append_new_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_hire_load(spark, data_dir, "append-hires")
    return out.store.table("hired_employees")


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hire upload: the file verdict and how its records fared in the hire load."""
    out = run_hire_load(spark, data_dir, "file-quality")
    counts = L.load_aggregates(out.rows(), ["file_id"])
    files = out.files().select("file_id", "verdict", "pre_verdict")
    joined = files.join(counts, "file_id", "left")
    counted = F.col("pre_verdict").isNull()

    def count(c):
        return F.when(counted, F.coalesce(F.col(c), F.lit(0))).cast("long")

    return joined.select(
        "file_id",
        F.coalesce(F.col("verdict"), F.lit("ok")).alias("verdict"),
        count("rows_read").alias("rows_read"),
        count("blank").alias("blank"),
        count("invalid").alias("invalid"),
        count("uncoercible").alias("uncoercible"),
        F.when(counted, F.coalesce(F.col("duplicate_existing") + F.col("duplicate_infile"), F.lit(0))).cast("long").alias("duplicates"),
        count("over_limit").alias("over_limit"),
        count("rejected_fk").alias("rejected_fk"),
        count("inserted").alias("inserted"),
    )


def reload_hire_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hire uploads twice; the second load's counts by status."""
    store = new_store(spark, data_dir, "reload-hires")
    uploads = _uploads(spark, data_dir)
    L.load_uploads(store, uploads, HIRES, "first")
    second = L.load_uploads(store, uploads, HIRES, "second")
    return L.load_aggregates(second.rows(), []).select("rows_read", *L.STATUSES)


def run_replay(spark: SparkSession, data_dir: str, name: str = "replay",
               max_rows: int | None = L.DEFAULT_MAX_ROWS) -> tuple[HiringStore, dict]:
    store = new_store(spark, data_dir, name)
    return store, L.replay_uploads(store, _uploads(spark, data_dir), "replay-1", max_rows)


def replay_uploads(spark: SparkSession, data_dir: str, max_rows: int | None = L.DEFAULT_MAX_ROWS) -> DataFrame:
    store, outputs = run_replay(spark, data_dir, max_rows=max_rows)
    return L.replay_report(store, _uploads(spark, data_dir), outputs)


def hired_by_quarter_after_uploads(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    store, _ = run_replay(spark, data_dir, "replay-report")
    return reports.hired_by_quarter(
        store.table("hired_employees"), store.table("departments"), store.table("jobs"), year
    )


def restated_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a replay of all uploads: quarter figures that late uploads changed."""
    store, outputs = run_replay(spark, data_dir, "restated-quarters")
    uploaded = outputs[HIRES.name].inserted().select("received_at", "datetime", "department_id", "job_id")
    return reports.restated_quarters(store.table("hired_employees"), uploaded, store.table("departments"), store.table("jobs"))


def retry_rejected_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a replay of all uploads: the hires rejected for a missing parent, loaded again."""
    _, outputs = run_replay(spark, data_dir, "retry-rejected")
    retried = recovery.retry_rejected(outputs[HIRES.name], _uploads(spark, data_dir), "retry-1")
    return retried.rows().select("file_id", "record", "id", "status")


def recover_refused_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a replay of all uploads: the rows of files refused for their form, loaded leniently."""
    _, outputs = run_replay(spark, data_dir, "recover-refused")
    parts = [out.rows().select("file_id", "record", "id", "status")
             for out in recovery.recover_refused(outputs, _uploads(spark, data_dir), "recovery-1").values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def withdraw_uploads(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=dt.UTC),
                     until: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.UTC)) -> DataFrame:
    """After a replay of all uploads: undo those received from ``since`` up to ``until``; the hires this removed or replaced."""
    _, outputs = run_replay(spark, data_dir, "withdraw-uploads")
    after = recovery.withdraw_uploads(outputs, since, until, "withdrawal-1")
    return recovery.replaced_hires(outputs[HIRES.name], after[HIRES.name])


def merge_shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge departments and jobs that share a name; the hires that this repointed."""
    return merging.merge_shared_names(new_store(spark, data_dir, "merge-names"), "merge-1")[1]


def rebuild_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the stored tables, rebuild them from the uploads alone and return the hires."""
    _, outputs = recovery.rebuild_from_uploads(new_store(spark, data_dir, "rebuild"), _uploads(spark, data_dir), "rebuild-1")
    return outputs[HIRES.name].inserted().select(*HIRES.columns, "file_id")


def hire_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hires that uploads or the feed sent again with other values."""
    clean = corrections.upload_versions(validation.validated_rows(_staged(spark, data_dir)))
    versions = clean.unionByName(corrections.feed_versions(read_table(spark, data_dir, "hire_feed")))
    return corrections.hire_corrections(read_table(spark, data_dir, "hired_employees"), versions)


def feed_batch_source(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return feed.feed_batch_source(read_table(spark, data_dir, "hire_feed"))


def feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return feed.feed_replays(read_table(spark, data_dir, "hire_feed"))


def load_hires_from_feed(spark: SparkSession, data_dir: str, max_rows: int | None = L.DEFAULT_MAX_ROWS) -> DataFrame:
    store = new_store(spark, data_dir, "load-feed")
    staged = feed.load_feed(store, read_table(spark, data_dir, "hire_feed"), "feed-1", max_rows)
    return staged.select("batch_id", "seq", "id", "status")


# Streaming -----------------------------------------------------------------------------

def stream_hire_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stored hire uploads one by one and load them as a stream until all are
    processed; the hires the stream inserted, with the file that carried each."""
    from hirewright.streaming.uploads import land_uploads, start_hire_upload_stream, stream_inserted_hires

    store = new_store(spark, data_dir, "stream-hires")
    uploads = _uploads(spark, data_dir).where(F.col("target_table") == HIRES.name)
    land_uploads(uploads, f"{store.root}/_landing")
    start_hire_upload_stream(spark, f"{store.root}/_landing", uploads.schema, store, f"{store.root}/_checkpoint").awaitTermination()
    return stream_inserted_hires(store)


# Table management ----------------------------------------------------------------------

def reset_hiring_tables(spark: SparkSession, data_dir: str, table: str = "departments") -> DataFrame:
    """Empty ``table`` and its dependents in a store seeded from ``data_dir``."""
    from hirewright.plans.tables import reset_hiring_tables as reset

    return reset(new_store(spark, data_dir, "reset"), table)[1]


def jdbc_hire_store(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Append the stored hires to a database table over JDBC and read them back by id ranges.

    Without ``url``, an in-memory Derby database inside this JVM is used; it is reachable
    only by this process (local mode), so the job needs no database server.
    """
    import uuid

    from hirewright.sources.jdbc import JdbcTable, jdbc_round_trip

    hires = _star(spark, data_dir)[0]
    props = {}
    if url is None:
        url = f"jdbc:derby:memory:hirewright_{uuid.uuid4().hex[:8]};create=true"
        props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return jdbc_round_trip(spark, hires, JdbcTable(url, "HIRED_EMPLOYEES", props))
