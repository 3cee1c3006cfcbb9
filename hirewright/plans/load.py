"""Validated loads of CSV uploads into the stored tables.

Every record of an accepted file gets exactly one status, the first that applies:
blank, invalid, uncoercible, file_refused, duplicate_existing, duplicate_infile,
over_limit, rejected_fk, inserted. Files are refused as a whole, with a reason, for a
bad extension, an unknown table, an empty or unparseable body, a wrong header, or no /
too many usable rows; a refused file never blocks another.

Two shapes of load share the same classification:

* ``batch``: all files of one table are one load, records in (received_at, file_id,
  record) order;
* ``per_file``: each file is its own load against everything loaded before it, in
  arrival order, across all three tables (parents first available from their file on).

The classified records are written once to the load's staging folder; the append, the
quarantines and the summaries all read that copy.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirewright.contracts import HIRES, LOAD_ORDER, TableContract, contract_for
from hirewright.operators import keys as K
from hirewright.operators.ordinal import with_position
from hirewright.operators.validate import check_records
from hirewright.sources.tables import HiringStore
from hirewright.sources.uploads import (
    FILE_COLUMNS,
    field_counts,
    integrity_reason,
    parse_upload_files,
    pre_count_verdict,
    records_with_files,
)

DEFAULT_MAX_ROWS = 2000

STATUSES = (
    "blank",
    "invalid",
    "uncoercible",
    "file_refused",
    "duplicate_existing",
    "duplicate_infile",
    "over_limit",
    "rejected_fk",
    "inserted",
)

# Room for record numbers below a file's rank in a batch's row order.
RECORD_BITS = 31


@dataclass
class StagedUploads:
    """Checked records and file verdicts of one table's uploads, staged once for a load."""

    files: DataFrame  # one row per upload: verdicts, usable count
    records: DataFrame  # one row per record, header record included (record 0)

    def rows(self) -> DataFrame:
        """Data records of files not refused before the size check, with the file verdict."""
        files = self.files.where(F.col("pre_verdict").isNull()).select("file_id", "verdict")
        return self.records.where(F.col("record") > 0).join(files, "file_id")


def checked_records(parsed: DataFrame, contract: TableContract) -> DataFrame:
    """Every record of the parsed files, split, normalised, typed and checked."""
    recs = records_with_files(parsed).select(
        "file_id", "received_at", "file", F.col("pos").cast("int").alias("record"), F.size("fields").alias("nfields"), "fields"
    )
    return check_records(recs, contract)


def file_verdicts(records: DataFrame, contract: TableContract | None, max_rows: int | None) -> DataFrame:
    """Per upload: integrity reason, verdict before and after the row count, usable rows."""
    usable = F.count_if((F.col("record") > 0) & F.col("pre_status").isNull()).alias("usable")
    counts = field_counts(records, "record", F.col("nfields"), usable)
    files = records.where(F.col("file").isNotNull()).select("file_id", "received_at", "file.*")
    files = files.join(counts, "file_id").withColumn("integrity_reason", integrity_reason())
    files = files.withColumn("pre_verdict", pre_count_verdict(files, contract))
    files = files.withColumn("usable", F.when(F.col("pre_verdict").isNull(), F.col("usable")))
    size_verdict = F.when(F.col("usable") == 0, F.lit("no_rows"))
    if max_rows is not None:
        size_verdict = size_verdict.when(F.col("usable") > max_rows, F.lit("too_many_rows"))
    return files.withColumn("verdict", F.coalesce(F.col("pre_verdict"), size_verdict)).drop("header_fields", "first_fields", "max_fields")


def file_ranks(store: HiringStore, uploads: DataFrame, load_id: str) -> DataFrame:
    """Every upload's position in arrival order (received_at, then file_id), from 1, found once per load."""
    if not store.has_side("staging", "uploads", load_id, "ranks"):
        ranked = with_position(uploads.select("file_id", "received_at"), ["received_at", "file_id"], "file_rank")
        store.write_side("staging", "uploads", load_id, ranked.select("file_id", "file_rank"), "ranks")
    return store.read_side("staging", "uploads", load_id, "ranks")


def stage_uploads(store: HiringStore, uploads: DataFrame, contract: TableContract, load_id: str,
                  max_rows: int | None = DEFAULT_MAX_ROWS) -> StagedUploads:
    """Parse and check the uploads meant for ``contract``'s table, writing the result once.

    File bodies are decoded in one pass. File verdicts are then computed from the staged
    records, which carry the facts of their file.
    """
    table = contract.name
    parsed = parse_upload_files(uploads.where(F.col("target_table") == table))
    store.write_side("staging", table, load_id, checked_records(parsed, contract), "records")
    records = store.read_side("staging", table, load_id, "records")
    store.write_side("staging", table, load_id, file_verdicts(records, contract, max_rows), "files")
    return StagedUploads(store.read_side("staging", table, load_id, "files"), records.drop("file"))


def unknown_table_files(uploads: DataFrame) -> DataFrame:
    """Uploads whose target is none of the hiring tables, with their refusal reason."""
    parsed = parse_upload_files(
        uploads.where(~F.coalesce(F.col("target_table").isin(*LOAD_ORDER), F.lit(False)))
    ).drop("records")
    files = parsed.withColumn("integrity_reason", F.col("body_reason"))
    return files.select(*FILE_COLUMNS, "header", pre_count_verdict(files, None).alias("verdict"))


def classify_records(
    rows: DataFrame,
    contract: TableContract,
    stored_keys: DataFrame,
    parents: list[K.ParentKeys],
    per_file: bool,
) -> DataFrame:
    """Give every record its status (see the module docstring)."""
    rows = rows.withColumn("eligible", F.col("pre_status").isNull() & F.col("verdict").isNull())
    if per_file:
        unit, row = F.col("file_rank"), F.col("record")
    else:
        unit, row = F.lit(0), F.shiftleft(F.col("file_rank"), RECORD_BITS) + F.col("record")
    resolved = K.resolve_keys(
        rows, key=contract.key, unit=unit, row=row, stored_keys=stored_keys, parents=parents,
    )
    status = F.coalesce(
        F.col("pre_status"), F.when(F.col("verdict").isNotNull(), F.lit("file_refused")), F.col("key_status")
    )
    return resolved.withColumn("status", status).drop("_row", "eligible", "key_status")


def parent_keys_for(contract: TableContract, store: HiringStore, inserted: dict[str, DataFrame] | None = None) -> list[K.ParentKeys]:
    """Parent keys of each foreign key; with ``inserted``, keys added by earlier files count
    from their file on (per-file loads), otherwise only stored keys count (batch loads)."""
    out = []
    for fk, parent in contract.foreign_keys:
        table = store.table(parent)
        if inserted is not None and parent in inserted:
            out.append(K.parent_keys_with_inserts(fk, table, inserted[parent]))
        else:
            out.append(K.parent_keys_from_table(fk, table))
    return out


def fk_error(contract: TableContract) -> Column:
    """Readable foreign-key error naming the missing parent."""
    expr = None
    for fk, parent in contract.foreign_keys:
        msg = F.format_string(f"foreign key violation: {fk} %s not found in {parent}", F.col(fk).cast("string"))
        cond = F.col("failed_key") == fk
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr if expr is not None else F.lit(None).cast("string")


@dataclass
class LoadOutput:
    """Where one load's results were written, with readers for them."""

    store: HiringStore
    table: str
    load_id: str

    def rows(self) -> DataFrame:
        return self.store.read_side("staging", self.table, self.load_id, "classified")

    def inserted(self) -> DataFrame:
        """The rows that the load stored, with the file that each came from."""
        return self.rows().where(F.col("status") == "inserted")

    def files(self) -> DataFrame:
        return self.store.read_side("staging", self.table, self.load_id, "files")

    def quarantined(self) -> DataFrame:
        """All rejected records with the ``reason`` folder that they lie in; none after a clean load."""
        path = self.store.side_path("quarantine", self.table, self.load_id)
        columns = contract_for(self.table).columns
        typed = self.rows().schema
        text, typed_columns = [f"t_{c} string" for c in columns], [f"{c} {typed[c].dataType.simpleString()}" for c in columns]
        details = ["error string", "`column` string", "failed_key string", "kept boolean", "reason string"]
        schema = ", ".join(["file_id bigint", "record int", *text, *typed_columns, *details])
        return self.store.spark.read.schema(schema).parquet(path)

    def quarantine(self, reason: str) -> DataFrame:
        """Rejected records of one reason folder: a value of ``QUARANTINE_REASONS``, or infile."""
        return self.quarantined().where(F.col("reason") == reason).drop("reason")

    def file_summary(self) -> DataFrame:
        return self.store.read_side("file_summary", self.table, self.load_id)

    def summary(self) -> DataFrame:
        return self.store.read_side("summary", self.table, self.load_id)

    def refused(self) -> DataFrame:
        return self.store.read_side("refused", self.table, self.load_id)


def status_counts(rows: DataFrame, group: list[str]) -> list[Column]:
    return [F.count_if(F.col("status") == s).alias(s) for s in STATUSES]


def summary_columns(table: str) -> list[Column]:
    """Summary counts from per-load aggregates (``stored_keys`` and ``repeated_rows`` included)."""
    duplicates = F.col("stored_keys") + F.col("repeated_rows")
    return [
        F.lit(table).alias("table"),
        F.col("rows_read"),
        (F.col("over_limit") + F.col("rejected_fk") + F.col("inserted")).alias("total"),
        F.col("inserted"),
        F.col("rejected_fk"),
        duplicates.alias("duplicates"),
        F.col("invalid").alias("invalid_rows"),
        F.format_string(
            f"Inserted %d, %d invalid, %d duplicates, %d rejected by foreign key in {table}",
            F.col("inserted"), F.col("invalid"), duplicates, F.col("rejected_fk"),
        ).alias("message"),
    ]


def load_aggregates(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per load: rows read, per-status counts, distinct stored keys met and repeated rows."""
    fresh = F.col("status").isin("duplicate_infile", "over_limit", "rejected_fk", "inserted")
    grouped = rows.groupBy(*group) if group else rows
    return grouped.agg(
        F.count(F.lit(1)).alias("rows_read"),
        *status_counts(rows, group),
        F.count_distinct(F.when(F.col("status") == "duplicate_existing", F.col("id"))).alias("stored_keys"),
        F.count_if(fresh & (F.col("copies") > 1)).alias("repeated_rows"),
    )


# Quarantine folders and the record statuses that go to them. A repeated key's rows go to
# ``infile`` (the kept copy included) besides their own status folder.
QUARANTINE_REASONS = {
    "invalid": "invalid",
    "uncoercible": "uncoercible",
    "file_refused": "refused",
    "duplicate_existing": "existing",
    "over_limit": "over_limit",
    "rejected_fk": "fk",
}


def write_quarantine(store: HiringStore, contract: TableContract, load_id: str, staged: DataFrame) -> str:
    """Write every rejected record once per reason folder, in a single pass over the load.

    Each record keeps its texts as read (``t_<column>``), its typed values and the reason
    details: ``error`` for invalid rows and rows of refused files, ``column`` for uncoercible and over-limit rows,
    ``failed_key`` and a foreign-key ``error`` for rejected rows, ``kept`` for repeated keys.
    """
    reason_of = None
    for status, folder in QUARANTINE_REASONS.items():
        cond = F.col("status") == status
        reason_of = F.when(cond, F.lit(folder)) if reason_of is None else reason_of.when(cond, F.lit(folder))
    repeated = F.col("status").isin("duplicate_infile", "over_limit", "rejected_fk", "inserted") & (F.col("copies") > 1)
    reasons = F.array_compact(F.array(reason_of, F.when(repeated, F.lit("infile"))))
    detail_column = F.when(F.col("status") == "uncoercible", F.col("bad_number")).when(
        F.col("status") == "over_limit", F.col("limit_column"))
    error = F.when(F.col("status") == "rejected_fk", fk_error(contract)).when(
        F.col("status") == "file_refused", F.col("verdict")).otherwise(F.col("error"))
    rejected = staged.where((F.col("status") != "inserted") | repeated).select(
        "file_id", "record",
        *[F.col(f"t_{c}") for c in contract.columns],
        *contract.columns,
        error.alias("error"), detail_column.alias("column"), "failed_key", "kept",
        F.explode(reasons).alias("reason"),
    )
    path = store.side_path("quarantine", contract.name, load_id)
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    return path


def summarise_files(out: LoadOutput) -> DataFrame:
    """The load summary of each upload; only ``file_id`` is set for files refused unread."""
    counts = load_aggregates(out.rows(), ["file_id"])
    numbers = [c for c in counts.columns if c != "file_id"]
    files = out.files().select("file_id", "pre_verdict").join(counts, "file_id", "left")
    files = files.select("file_id", "pre_verdict", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])
    summed = files.select("file_id", "pre_verdict", *summary_columns(out.table))
    read = F.col("pre_verdict").isNull()
    return summed.select("file_id", *[F.when(read, F.col(c)).alias(c) for c in summed.columns[3:]])


def run_together(spark: SparkSession, steps: list[Callable[[], object]]) -> None:
    """Run independent writes at the same time; once all have ended, the first error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def write_load_outputs(store: HiringStore, contract: TableContract, load_id: str, per_file: bool) -> LoadOutput:
    """Append, quarantine and summarise the load's staged records.

    The steps need only the staged records, so they run side by side: for a small file, starting
    a write takes longer than the write. Every step can run again after a stop: the staged
    records never change, and the append skips keys that it has stored already.
    """
    table = contract.name
    out = LoadOutput(store, table, load_id)
    staged = out.rows()
    typed_cols = list(contract.columns)
    inserted = staged.where(F.col("status") == "inserted").select(*typed_cols)
    group = ["file_id"] if per_file else []
    summary = load_aggregates(staged, group)
    per_status = [F.col(c).alias(f"status_{c}") for c in STATUSES]
    summary = summary.select(*group, *summary_columns(table), *per_status)
    refused = out.files().where(F.col("verdict").isNotNull()).select("file_id", "file_name", F.col("verdict").alias("reason"))
    steps = [
        lambda: store.append(table, inserted, load_id, checked=True),
        lambda: write_quarantine(store, contract, load_id, staged),
        lambda: store.write_side("summary", table, load_id, summary if per_file else summary.coalesce(1)),
        lambda: store.write_side("refused", table, load_id, refused),
    ]
    if not per_file:
        steps.append(lambda: store.write_side("file_summary", table, load_id, summarise_files(out)))
    run_together(store.spark, steps)
    return out


def load_uploads(store: HiringStore, uploads: DataFrame, contract: TableContract, load_id: str,
                 max_rows: int | None = DEFAULT_MAX_ROWS) -> LoadOutput:
    """Load every upload meant for ``contract``'s table as one batch.

    Nothing is appended before all records are classified. Running the same load id again
    after a stop goes on from the finished classification, so it gives what an
    uninterrupted load gives.
    """
    if not store.has_side("staging", contract.name, load_id, "classified"):
        staged = stage_uploads(store, uploads, contract, load_id, max_rows)
        classified = classify_records(
            staged.rows().join(file_ranks(store, uploads, load_id), "file_id"), contract, store.table(contract.name).select(contract.key),
            parent_keys_for(contract, store), per_file=False,
        )
        store.write_side("staging", contract.name, load_id, classified, "classified")
    return write_load_outputs(store, contract, load_id, per_file=False)


def classify_replay(store: HiringStore, uploads: DataFrame, load_id: str, max_rows: int | None = DEFAULT_MAX_ROWS,
                    tables=LOAD_ORDER, ranks: DataFrame | None = None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Classify every upload as its own load in arrival order, across the hiring tables.

    Returns, per table, (files, records). ``ranks`` gives each file_id's file_rank where the
    caller knows the order already.
    """
    def stage(contract: TableContract) -> DataFrame:
        staged = stage_uploads(store, uploads, contract, load_id, max_rows)
        return staged.rows().join(ranks or file_ranks(store, uploads, load_id), "file_id")

    return classify_in_order(store, load_id, stage, tables)


def classify_in_order(store: HiringStore, load_id: str, stage: Callable[[TableContract], DataFrame],
                      tables=LOAD_ORDER) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Classify staged records, each file as its own load by ``file_rank``; per table, (files, records).

    ``stage`` writes a table's file verdicts to the load's staging folder and returns its
    records. Parents are resolved first, and a parent key inserted by a file is available to
    files that arrive after it. Tables that are classified already are read back.
    """
    out: dict[str, tuple[DataFrame, DataFrame]] = {}
    inserted: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        contract = contract_for(name)
        if not store.has_side("staging", name, load_id, "classified"):
            classified = classify_records(
                stage(contract), contract, store.table(name).select(contract.key),
                parent_keys_for(contract, store, inserted), per_file=True,
            )
            store.write_side("staging", name, load_id, classified, "classified")
        classified = store.read_side("staging", name, load_id, "classified")
        out[name] = (store.read_side("staging", name, load_id, "files"), classified)
        inserted[name] = classified.where(F.col("status") == "inserted").select(contract.key, "_unit")
    return out


def replay_uploads(store: HiringStore, uploads: DataFrame, load_id: str, max_rows: int | None = DEFAULT_MAX_ROWS) -> dict[str, LoadOutput]:
    """Process every upload, each file its own load, appending to all three tables.

    All three tables are classified before any is appended to, and a rerun of the same load
    id keeps what was classified. A stopped replay thus ends as an uninterrupted one.
    """
    classify_replay(store, uploads, load_id, max_rows)
    outputs = {}
    for name in LOAD_ORDER:
        outputs[name] = write_load_outputs(store, contract_for(name), load_id, per_file=True)
    record_unknown_tables(store, uploads, load_id)
    return outputs


def record_unknown_tables(store: HiringStore, uploads: DataFrame, load_id: str) -> None:
    """Write uploads for none of the hiring tables to the load's refused files."""
    refused = unknown_table_files(uploads).select("file_id", "file_name", F.col("verdict").alias("reason"))
    store.write_side("refused", "unknown", load_id, refused)


def replay_report(store: HiringStore, uploads: DataFrame, outputs: dict[str, LoadOutput]) -> DataFrame:
    """One row per upload: outcome, refusal reason and the load's counts."""
    parts = []
    for name, out in outputs.items():
        files = out.files().select("file_id", "verdict")
        summ = out.summary().select("file_id", "total", "inserted", "rejected_fk", "duplicates", "invalid_rows")
        parts.append(files.join(summ, "file_id", "left"))
    unknown = store.read_side("refused", "unknown", next(iter(outputs.values())).load_id).select(
        "file_id", F.col("reason").alias("verdict"))
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    allf = allf.unionByName(unknown, allowMissingColumns=True)
    refused = F.col("verdict").isNotNull()
    size_refusal = F.col("verdict").isin("no_rows", "too_many_rows")
    return allf.select(
        "file_id",
        F.when(refused, F.lit("refused")).otherwise(F.lit("loaded")).alias("outcome"),
        F.col("verdict").alias("reason"),
        *[F.when(~refused, F.col(c)).cast("long").alias(c) for c in ("total", "inserted", "rejected_fk", "duplicates")],
        F.when(~refused, F.col("invalid_rows"))
        .when(size_refusal, F.coalesce(F.col("invalid_rows"), F.lit(0)))
        .cast("long").alias("invalid_rows"),
    )
