"""Table management: create missing tables, reset a table with its dependents, seed rows
with generated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirewright.contracts import LOAD_ORDER, contract_for
from hirewright.operators.ordinal import with_position
from hirewright.sources.tables import HiringStore

TABLE_STATE = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("created", T.BooleanType(), False),
    T.StructField("rows", T.LongType(), False),
])


def _row_counts(store: HiringStore) -> DataFrame:
    parts = [store.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in LOAD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_hiring_tables(store: HiringStore) -> DataFrame:
    """Create whichever hiring tables are missing, empty with their contract schema.

    Existing tables keep their schema and rows; running it twice changes nothing. One
    row per table: whether this run created it, and its row count afterwards.
    """
    created = []
    for name in LOAD_ORDER:
        if not store.exists(name):
            store.create(name)
            created.append(name)
    flags = store.spark.createDataFrame([(t, t in created) for t in LOAD_ORDER], "table_name string, created boolean")
    return flags.join(_row_counts(store), "table_name").select("table_name", "created", "rows")


def reset_hiring_tables(store: HiringStore, table: str) -> tuple[HiringStore, DataFrame]:
    """Empty ``table`` and every table referring to it; returns the new store and the row
    count of each table afterwards."""
    contract_for(table)
    after = store.reset(table)
    return after, _row_counts(after)


def seed_with_identity(store: HiringStore, table: str, rows: DataFrame, order: str, load_id: str) -> DataFrame:
    """Append rows that carry no id, numbering them m+1, m+2, ... in ``order``.

    ``m`` is the largest stored id (0 for an empty table). Numbers are dense positions in
    a global sort, computed without gathering the rows in one partition.
    """
    contract = contract_for(table)
    top = store.table(table).agg(F.max(contract.key).alias("m")).first()["m"] or 0
    numbered = with_position(rows, [order], contract.key, start=int(top) + 1)
    seeded = numbered.select(*contract.columns)
    store.append(table, seeded, load_id)
    return store.table(table).join(seeded.select(contract.key), contract.key, "left_semi")
