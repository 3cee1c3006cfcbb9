"""Departments and jobs that share a name, merged into one id each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import DEPARTMENTS, HIRES, JOBS
from hirewright.sources.tables import HiringStore


def ids_to_merge(dimension: DataFrame, name: str) -> DataFrame:
    """Ids whose name a lower id has too, with the lowest such id as ``kept``.

    Names compare exactly. Rows without a name are not merged.
    """
    lowest = dimension.groupBy(name).agg(F.min("id").alias("kept"))
    return dimension.join(lowest, name).where(F.col("id") > F.col("kept")).select("id", "kept")


def merge_shared_names(store: HiringStore, load_id: str) -> tuple[HiringStore, DataFrame]:
    """Merge departments, and jobs, of equal name and repoint their hires to the lowest id.

    Returns the store afterwards and the hires that changed, with their new department_id and
    job_id. The merged ids are written first: they are few, so hires meet them without a
    shuffle. All three tables change over together at the end. Where no name is shared,
    nothing is rewritten.
    """
    hires, kept, tables, any_merged = store.table(HIRES.name), {}, {}, False
    for contract, fk in ((DEPARTMENTS, "department_id"), (JOBS, "job_id")):
        rows = store.table(contract.name)
        store.write_side("merged", contract.name, load_id, ids_to_merge(rows, contract.columns[1]).coalesce(1))
        merged = store.read_side("merged", contract.name, load_id)
        any_merged = any_merged or not merged.isEmpty()
        tables[contract.name] = rows.join(merged, "id", "left_anti")
        kept[fk] = F.col(f"_{fk}")
        hires = hires.join(merged.select(F.col("id").alias(fk), F.col("kept").alias(f"_{fk}")), fk, "left")
    repointed = {fk: F.coalesce(new, F.col(fk)) for fk, new in kept.items()}
    changed = hires.where(kept["department_id"].isNotNull() | kept["job_id"].isNotNull())
    store.write_side("merged", HIRES.name, load_id, changed.select("id", *[c.alias(fk) for fk, c in repointed.items()]))
    if any_merged:
        store = store.rewrite(tables | {HIRES.name: hires.withColumns(repointed)})
    return store, store.read_side("merged", HIRES.name, load_id)
