"""Intermediate tables that outlive executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirewright.session import finished_write, new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read that copy from then on.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``make()``, written under ``folder`` unless an earlier run has done so.

    Each attempt writes to a folder of its own, and only a finished one is read.
    """
    if not finished_write(spark, f"{folder}/*"):
        make().write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")
    return spark.read.parquet(finished_write(spark, f"{folder}/*"))
