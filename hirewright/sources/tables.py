"""Stored hiring tables: append-only Parquet tables over optional read-only seed data.

A store keeps, per table, a list of read-only seed locations (such as an existing
warehouse copy of the table) plus its own folder that loads append to, one sub-folder per
load (``<root>/<table>/load=<id>``). Reading a table is the union of both. A load retried after
a stop stores no key twice. Nothing stored is
ever updated or deleted: a table that is reset or rewritten starts a new store folder, which
the store remembers in ``<root>/_resets``, and the rows of a load that is withdrawn stay where
they are but are no longer read (``<root>/_withdrawn``).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirewright.contracts import LOAD_ORDER, contract_for, dependents_of
from hirewright.operators.keys import stored_key_hits


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("load", T.StringType(), True)])


@dataclass(frozen=True)
class HiringStore:
    """The three hiring tables of one warehouse location."""

    spark: SparkSession
    root: str
    seeds: dict[str, tuple[str, ...]] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    withdrawn: frozenset[str] = frozenset()  # loads whose rows are no longer read
    schemas: dict[str, T.StructType] = field(default_factory=dict, compare=False)  # by path, so files are not opened for them again

    @classmethod
    def over(cls, spark: SparkSession, root: str, seed_dir: str | None = None, tables=LOAD_ORDER) -> "HiringStore":
        """A store under ``root`` whose tables start from ``<seed_dir>/<table>.parquet``."""
        seeds = {t: (f"{seed_dir}/{t}.parquet",) for t in tables} if seed_dir else {}
        store = cls(spark, root, seeds, {t: f"{root}/{t}" for t in LOAD_ORDER})
        if store.finished(f"{root}/_resets"):
            latest = spark.read.parquet(f"{root}/_resets").groupBy("table").agg(F.max_by("folder", "turn").alias("folder"))
            for row in latest.collect():  # one row per table at most
                store = store._moved({row["table"]: row["folder"]})
        if store.finished(f"{root}/_withdrawn"):
            store = store.without(*[row["load"] for row in spark.read.parquet(f"{root}/_withdrawn").collect()])
        return store

    def finished(self, path: str) -> bool:
        """True when a write to ``path`` has run to its end."""
        jvm = self.spark._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(marker)

    def _moved(self, folders: dict[str, str]) -> "HiringStore":
        seeds = {t: p for t, p in self.seeds.items() if t not in folders}
        return replace(self, seeds=seeds, folders=self.folders | folders)

    def folder(self, name: str) -> str:
        return self.folders.get(name, f"{self.root}/{name}")

    def _read_own(self, name: str) -> DataFrame | None:
        own = self._read_folder(self.folder(name), _with_load(contract_for(name).schema))
        return None if own is None else own.where(~F.col("load").isin(*self.withdrawn)).drop("load")

    def _read_folder(self, path: str, schema: T.StructType) -> DataFrame | None:
        """The Parquet files under ``path``; None where there is no such folder."""
        try:
            return self.spark.read.schema(schema).option("basePath", path).parquet(path)
        except AnalysisException:
            return None

    def _read_seed(self, name: str) -> DataFrame | None:
        contract = contract_for(name)
        paths = self.seeds.get(name, ())
        if not paths:
            return None
        known = "\n".join(paths)
        if known not in self.schemas:
            self.schemas[known] = self.spark.read.parquet(*paths).schema
        df = self.spark.read.schema(self.schemas[known]).parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields])

    def exists(self, name: str) -> bool:
        return self._read_seed(name) is not None or self._read_own(name) is not None

    def table(self, name: str) -> DataFrame:
        """The stored rows of a table, in the contract's columns and types."""
        parts = [p for p in (self._read_seed(name), self._read_own(name)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], contract_for(name).schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def create(self, name: str) -> None:
        """Create the table's folder, empty, with the contract schema."""
        empty = self.spark.createDataFrame([], contract_for(name).schema)
        empty.write.mode("append").parquet(f"{self.folder(name)}/load=created")

    def append(self, name: str, rows: DataFrame, load_id: str, checked: bool = False) -> None:
        """Append rows whose key is not stored yet; stored rows are never changed.

        A load that has compared its keys with the stored ones says so with ``checked``. Its
        rows are then written as they are, except those that a stopped run of the same load
        has written already, so the stored table is not read again.
        """
        contract = contract_for(name)
        path = f"{self.folder(name)}/load={load_id}"
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields])
        if checked and self.finished(path):
            return
        stored = self._read_folder(path, contract.schema) if checked else self.table(name)
        if stored is not None:
            rows = rows.join(stored_key_hits(rows, stored, contract.key), contract.key, "left_anti")
        rows.write.mode("append").parquet(path)

    def reset(self, name: str) -> "HiringStore":
        """A store in which ``name`` and every table referring to it are empty.

        The emptied tables get new folders; nothing stored is deleted. The returned store
        uses them, and so does every store opened on this root from then on.
        """
        folders = self._new_folders({name, *dependents_of(name)})
        out = self._moved(folders)
        for t in folders:
            out.create(t)
        self._remember(folders)
        return out

    def rewrite(self, tables: dict[str, DataFrame]) -> "HiringStore":
        """A store in which each of ``tables`` holds the given rows instead.

        The rows are written to new folders, and all tables change over together once the last
        is written. A rewrite that was stopped before leaves the store as it was.
        """
        folders = self._new_folders(tables)
        for t, rows in tables.items():
            rows.select(*contract_for(t).columns).write.parquet(f"{folders[t]}/load=rewritten")
        self._remember(folders)
        return self._moved(folders)

    def _new_folders(self, tables) -> dict[str, str]:
        epoch = uuid.uuid4().hex[:8]
        return {t: f"{self.root}/{t}-{epoch}" for t in tables}

    def _remember(self, folders: dict[str, str]) -> None:
        moves = self.spark.createDataFrame([(t, f, time.time_ns()) for t, f in folders.items()], "table string, folder string, turn long")
        moves.coalesce(1).write.mode("append").parquet(f"{self.root}/_resets")

    def without(self, *load_ids: str) -> "HiringStore":
        """This store as it reads without the rows of some loads."""
        return replace(self, withdrawn=self.withdrawn | set(load_ids))

    def withdraw(self, load_id: str) -> "HiringStore":
        """Stop reading a load's rows, here and in every store opened on this root from now on."""
        if load_id not in self.withdrawn:
            self.spark.createDataFrame([(load_id,)], "load string").coalesce(1).write.mode("append").parquet(f"{self.root}/_withdrawn")
        return self.without(load_id)

    # Side outputs of loads: quarantines, summaries and refused files, one folder per load.
    def side_path(self, kind: str, table: str, load_id: str, reason: str | None = None) -> str:
        parts = [self.root, f"_{kind}", table] + ([reason] if reason else []) + [f"load={load_id}"]
        return "/".join(parts)

    def write_side(self, kind: str, table: str, load_id: str, df: DataFrame, reason: str | None = None) -> str:
        path = self.side_path(kind, table, load_id, reason)
        df.write.mode("overwrite").parquet(path)
        self.schemas[path] = df.schema
        return path

    def has_side(self, kind: str, table: str, load_id: str, reason: str | None = None) -> bool:
        return self.finished(self.side_path(kind, table, load_id, reason))

    def read_side(self, kind: str, table: str, load_id: str, reason: str | None = None) -> DataFrame:
        path = self.side_path(kind, table, load_id, reason)
        known = self.schemas.get(path)
        return (self.spark.read.schema(known) if known else self.spark.read).parquet(path)
