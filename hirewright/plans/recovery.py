"""Loads that start again.

Rejected hires are retried once their parents have come, refused files once they can be read
in a more lenient way. Uploads of a faulty delivery are withdrawn, and all tables can be rebuilt
from the uploads alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import HIRES, LOAD_ORDER, TableContract, contract_for
from hirewright.operators.validate import check_records
from hirewright.plans import load as L
from hirewright.sources.tables import HiringStore
from hirewright.sources.uploads import as_utf8, header_places, parse_upload_files, records_by_name

# Checks that rejected rows have passed already, with the types that a load gives them.
PASSED = {"verdict": "string", "pre_status": "string", "error": "string", "bad_number": "string", "limit_column": "string"}


def retry_rejected(first: L.LoadOutput, uploads: DataFrame, load_id: str) -> L.LoadOutput:
    """Load the rows again that ``first`` rejected for a missing parent.

    The rows come from the quarantine of ``first``. Each file's rows are one load, in arrival
    order, against the tables as they are now, so parents that arrived later count. Rows that
    fail again go to the quarantine of ``load_id``, which can be retried in turn.
    """
    store, contract = first.store, contract_for(first.table)
    if not store.has_side("staging", contract.name, load_id, "classified"):
        rejected = first.quarantine("fk").drop("error", "column", "failed_key", "kept")
        rejected = rejected.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in PASSED.items()])
        store.write_side("staging", contract.name, load_id, first.files().join(rejected.select("file_id"), "file_id", "left_semi"), "files")
        classified = L.classify_records(
            rejected.join(L.file_ranks(store, uploads, load_id), "file_id"), contract, store.table(contract.name).select(contract.key),
            L.parent_keys_for(contract, store), per_file=True,
        )
        store.write_side("staging", contract.name, load_id, classified, "classified")
    return L.write_load_outputs(store, contract, load_id, per_file=True)


def rebuild_from_uploads(store: HiringStore, uploads: DataFrame, load_id: str, max_rows: int | None = L.DEFAULT_MAX_ROWS):
    """Empty all tables and load every upload again, parents first; returns the new store and each table's load.

    Within a table each file is its own load, in arrival order. All parents that uploads
    bring are known before the first hire, whenever they arrived. A rebuild that was stopped
    goes on when it runs again with the same load id on a store opened anew.
    """
    if not store.has_side("staging", LOAD_ORDER[0], load_id, "classified"):
        for name in LOAD_ORDER[:-1]:
            store = store.reset(name)
    outputs = {}
    for name in LOAD_ORDER:
        L.classify_replay(store, uploads, load_id, max_rows, tables=(name,))
        outputs[name] = L.write_load_outputs(store, contract_for(name), load_id, per_file=True)
    L.record_unknown_tables(store, uploads, load_id)
    return store, outputs


# Refusals that may come from a file's form alone: its length, encoding, header or surplus fields.
RECOVERABLE = ("unparseable", "bad_header", "too_many_rows")


def recover_refused(first: dict[str, L.LoadOutput], uploads: DataFrame, load_id: str) -> dict[str, L.LoadOutput]:
    """Load the usable rows of files that ``first`` refused as a whole; returns each table's load.

    Files may have any length, any column order, further columns and ISO-8859-1 text. One with an
    open quote, or without a clear place for each expected column, stays refused. Parents are
    loaded first, and within a table each file is its own load, in arrival order.
    """
    outputs = {}
    for name in LOAD_ORDER:
        store, contract = first[name].store, contract_for(name)
        refused = first[name].files().where(F.col("verdict").isin(*RECOVERABLE)).select("file_id")
        again = uploads.join(refused, "file_id", "left_semi")

        def stage(contract: TableContract) -> DataFrame:
            return stage_leniently(store, again, contract, load_id).join(L.file_ranks(store, uploads, load_id), "file_id")

        L.classify_in_order(store, load_id, stage, tables=(name,))
        outputs[name] = L.write_load_outputs(store, contract, load_id, per_file=True)
    return outputs


def stage_leniently(store: HiringStore, uploads: DataFrame, contract: TableContract, load_id: str) -> DataFrame:
    """Stage the verdicts and checked records of files whose columns are found by name; returns the records.

    A value beyond the header's last column makes its record invalid. The records are written once,
    as classifying them reads them several times.
    """
    located = header_places(parse_upload_files(uploads.withColumn("content", as_utf8(F.col("content")))), contract)
    verdict = F.when(F.col("body_reason").isNotNull(), F.lit("unparseable")).when(F.col("places").isNull(), F.lit("bad_header"))
    files = located.select("file_id", "file_name", "received_at", verdict.alias("pre_verdict"), verdict.alias("verdict"))
    store.write_side("staging", contract.name, load_id, files, "files")
    rows = check_records(records_by_name(located, contract), contract)
    surplus = F.col("surplus")
    checked = rows.select(
        *[c for c in rows.columns if c not in ("surplus", "error", "pre_status")],
        F.when(surplus, F.lit("surplus_field")).otherwise(F.col("error")).alias("error"),
        F.when(surplus, F.lit("invalid")).otherwise(F.col("pre_status")).alias("pre_status"),
        F.lit(None).cast("string").alias("verdict"),
    )
    store.write_side("staging", contract.name, load_id, checked, "records")
    return store.read_side("staging", contract.name, load_id, "records")


def withdraw_uploads(first: dict[str, L.LoadOutput], since: dt.datetime, until: dt.datetime, load_id: str) -> dict[str, L.LoadOutput]:
    """Leave the tables as if the uploads received from ``since`` up to ``until`` had never arrived.

    ``first`` is the replay that loaded them, and must be the latest load of its store. Its
    records are staged and checked already, so only their order against each other is
    decided again, for the files that stay. These become a load of their own in place of
    ``first``. A withdrawal that was stopped goes on when it runs again with the same load id.
    """
    old = first[HIRES.name]
    store = old.store.without(old.load_id)
    stays = ~F.coalesce((F.col("received_at") >= since) & (F.col("received_at") < until), F.lit(False))

    def stage(contract: TableContract) -> DataFrame:
        store.write_side("staging", contract.name, load_id, first[contract.name].files().where(stays), "files")
        records = store.read_side("staging", contract.name, old.load_id, "records").drop("file")
        staged = L.StagedUploads(store.read_side("staging", contract.name, load_id, "files"), records)
        return staged.rows().join(store.read_side("staging", "uploads", old.load_id, "ranks"), "file_id")

    L.classify_in_order(store, load_id, stage)
    old.store.withdraw(old.load_id)
    return {name: L.write_load_outputs(store, contract_for(name), load_id, per_file=True) for name in LOAD_ORDER}


def replaced_hires(before: L.LoadOutput, after: L.LoadOutput) -> DataFrame:
    """Hires that ``before`` had stored and that are gone in ``after`` or come from another file there."""
    old = before.inserted().select("id", F.col("file_id").alias("inserted_by"))
    new = after.inserted().select("id", F.col("file_id").alias("replaced_by"), *[c for c in HIRES.columns if c != HIRES.key])
    return old.join(new, "id", "left").where(~F.col("inserted_by").eqNullSafe(F.col("replaced_by")))
