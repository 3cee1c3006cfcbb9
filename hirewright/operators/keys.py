"""Key resolution for loads: stored keys, repeated keys, first copies and foreign keys.

A load is a sequence of units (one file, one feed batch, or one whole batch of files),
each checked against everything stored before it. The sequence is resolved in one
set-based pass, with no per-unit job:

* per (key, unit), the first remaining row is the unit's candidate; later rows in the
  unit are ``duplicate_infile``;
* a candidate is insertable when it breaks no column limit and its parents exist by the
  time of its unit;
* per key, the first unit with an insertable candidate inserts it; every row of the key
  in a later unit is ``duplicate_existing``, as is every row of a key stored beforehand.

Only keys, positions, foreign keys and limits take part; the wide rows are joined once,
on their position, with what was decided for them. Aggregations combine map-side, so a
key repeated very often is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DUPLICATE_EXISTING = "duplicate_existing"
DUPLICATE_INFILE = "duplicate_infile"
OVER_LIMIT = "over_limit"
REJECTED_FK = "rejected_fk"
INSERTED = "inserted"



@dataclass(frozen=True)
class ParentKeys:
    """Keys of a parent table and the unit from which each is available (null: always)."""

    fk_column: str
    keys: DataFrame  # columns: _pid, _avail


def stored_key_hits(batch_keys: DataFrame, stored_keys: DataFrame, key: str) -> DataFrame:
    """Distinct stored keys that also occur in the batch.

    Spark sends the batch keys to the scan of the stored keys when their size allows it.
    """
    batch_keys = batch_keys.select(key).distinct()
    stored = stored_keys.select(key)
    return stored.join(batch_keys, key, "left_semi").distinct()


def flag_stored(rows: DataFrame, stored_keys: DataFrame, key: str, flag: str = "is_stored") -> DataFrame:
    """Add ``flag``: whether the row's key is already stored (other columns are not compared)."""
    hits = stored_key_hits(rows, stored_keys, key).withColumn(flag, F.lit(True))
    return rows.join(hits, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def parent_keys_from_table(fk_column: str, parent: DataFrame, key: str = "id") -> ParentKeys:
    """Parent keys that exist before any unit of the load."""
    keys = parent.select(F.col(key).alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    return ParentKeys(fk_column, keys.withColumn("_avail", F.lit(None).cast("long")))


def parent_keys_with_inserts(fk_column: str, parent: DataFrame, inserted: DataFrame, key: str = "id") -> ParentKeys:
    """Stored parent keys plus keys inserted during the load, available after their unit."""
    stored = parent_keys_from_table(fk_column, parent, key).keys
    added = inserted.select(F.col(key).alias("_pid"), F.col("_unit").cast("long").alias("_avail"))
    return ParentKeys(fk_column, stored.unionByName(added))


def resolve_keys(
    rows: DataFrame,
    *,
    key: str,
    unit: Column,
    row: Column,
    stored_keys: DataFrame,
    parents: list[ParentKeys] = (),
    eligible: str = "eligible",
    limit_column: str = "limit_column",
) -> DataFrame:
    """Classify the eligible rows of a load by key; other rows pass through with null status.

    No two rows may share both ``unit`` and ``row``.

    ``unit`` orders the load's units and ``row`` orders rows within a unit; both are
    longs, so every aggregate here is a hash aggregate. Adds ``_unit``, ``key_status``
    (duplicate_existing, duplicate_infile, over_limit, rejected_fk or inserted),
    ``failed_key`` (first missing parent of a candidate), ``kept`` (the row is its unit's
    candidate), ``copies`` (remaining rows of the key in the unit) and ``is_stored``.
    """
    rows = rows.withColumn("_unit", unit.cast("long")).withColumn("_row", row.cast("long"))
    parent_columns = [p.fk_column for p in parents]
    narrow = rows.where(F.col(eligible)).select("_unit", "_row", key, *parent_columns, limit_column)
    elig = flag_stored(narrow, stored_keys, key)
    fresh = elig.where(~F.col("is_stored"))
    seen = elig.where(F.col("is_stored")).withColumn("key_status", F.lit(DUPLICATE_EXISTING))

    first = fresh.groupBy(key, "_unit").agg(F.count(F.lit(1)).alias("copies"), F.min("_row").alias("_first"))
    fresh = fresh.join(first, [key, "_unit"])
    failed = None
    for p in parents:
        pid, avail = f"_pid_{p.fk_column}", f"_avail_{p.fk_column}"
        pk = p.keys.withColumnRenamed("_pid", pid).withColumnRenamed("_avail", avail)
        fresh = fresh.join(pk, F.col(p.fk_column) == F.col(pid), "left")
        ok = F.col(pid).isNotNull() & (F.col(avail).isNull() | (F.col(avail) < F.col("_unit")))
        fresh = fresh.withColumn(f"_ok_{p.fk_column}", ok).drop(pid, avail)
        ok_col = F.col(f"_ok_{p.fk_column}")
        failed = F.when(~ok_col, F.lit(p.fk_column)) if failed is None else failed.when(~ok_col, F.lit(p.fk_column))
    fresh = fresh.withColumn("failed_key", failed if failed is not None else F.lit(None).cast("string"))
    fresh = fresh.drop(*[f"_ok_{p.fk_column}" for p in parents])
    kept = F.col("_row") == F.col("_first")
    insertable = kept & F.col(limit_column).isNull() & F.col("failed_key").isNull()
    first_insert = fresh.groupBy(key).agg(F.min(F.when(insertable, F.col("_unit"))).alias("_tins"))
    fresh = fresh.join(first_insert, key, "left")

    status = (
        F.when(F.col("_tins").isNotNull() & (F.col("_unit") > F.col("_tins")), F.lit(DUPLICATE_EXISTING))
        .when(~kept, F.lit(DUPLICATE_INFILE))
        .when(F.col(limit_column).isNotNull(), F.lit(OVER_LIMIT))
        .when(F.col("failed_key").isNotNull(), F.lit(REJECTED_FK))
        .otherwise(F.lit(INSERTED))
    )
    fresh = fresh.withColumn("key_status", status).withColumn("kept", kept).drop("_first", "_tins")
    fresh = fresh.withColumn("failed_key", F.when(F.col("key_status") == REJECTED_FK, F.col("failed_key")))
    decided = fresh.unionByName(seen, allowMissingColumns=True).drop(key, *parent_columns, limit_column)
    return rows.join(decided, ["_unit", "_row"], "left")
