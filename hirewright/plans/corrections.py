"""Stored hires that were sent again with other values, which loads ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import HIRES

VALUES = [c for c in HIRES.columns if c != HIRES.key]


def upload_versions(clean: DataFrame) -> DataFrame:
    """Versions of hires in validated upload rows: the hire's columns and ``sent``, which orders versions."""
    sent = F.struct(F.col("received_at").alias("at"), F.lit(0).alias("source"), F.col("file_id").alias("unit"), F.col("record").cast("long").alias("row"))
    return clean.select(*HIRES.columns, sent.alias("sent"))


def feed_versions(feed: DataFrame) -> DataFrame:
    """Versions of hires in complete feed rows; at equal times they come after uploads."""
    sent = F.struct(F.col("sent_at").alias("at"), F.lit(1).alias("source"), F.col("batch_id").alias("unit"), F.col("seq").alias("row"))
    return feed.dropna(subset=list(HIRES.columns)).select(*HIRES.columns, sent.alias("sent"))


def hire_corrections(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored hires whose latest version differs, with that version's values and the changed columns.

    Versions are reduced to the latest per id before they meet the stored hires. A stored
    null differs from any value.
    """
    latest = versions.groupBy(HIRES.key).agg(F.max_by(F.struct(*VALUES), "sent").alias("new"))
    stored = stored.select(HIRES.key, F.struct(*VALUES).alias("old"))
    names = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in VALUES]
    found = stored.join(latest, HIRES.key).withColumn("changed", F.array_compact(F.array(*names)))
    return found.where(F.size("changed") > 0).select(HIRES.key, "new.*", "changed")
