"""The typed hire feed: batches delivered at least once, each loaded as one unit.

Rows equal in (batch_id, seq) are copies from a redelivery and count once. Batches are
loaded in (sent_at, batch_id) order, rows by seq, each against the hires stored before
it; the whole sequence is resolved in one set-based pass (see ``operators.keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import HIRES
from hirewright.operators import keys as K
from hirewright.operators.ordinal import with_position
from hirewright.operators.validate import limit_column
from hirewright.plans.load import DEFAULT_MAX_ROWS, STATUSES, fk_error, load_aggregates, summary_columns
from hirewright.sources.tables import HiringStore


def feed_records(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, seq): redelivered copies removed, values unchanged."""
    return feed.distinct()


def feed_batch_source(feed: DataFrame) -> DataFrame:
    """Load input from the feed: distinct records with ``ord``, their position when batches
    are ordered by (sent_at, batch_id) and rows by seq, counting from 1."""
    rows = feed_records(feed)
    with_ord = with_position(rows, ["sent_at", "batch_id", "seq"], "ord")
    return with_ord.select("batch_id", "seq", "ord", *HIRES.columns)


def feed_replays(feed: DataFrame) -> DataFrame:
    """Batches some of whose records arrived more than once, with their size and the
    largest number of deliveries of one record."""
    per_seq = feed.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    return per_seq.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("n").alias("deliveries")
    ).where(F.col("deliveries") > 1)


def classify_feed(store: HiringStore, feed: DataFrame, max_rows: int | None = DEFAULT_MAX_ROWS) -> DataFrame:
    """Every record of a feed without copies, with its load status (see the module docstring)."""
    rows = feed.select("batch_id", "seq", "sent_at", *HIRES.columns)
    missing = F.lit(False)
    for c in HIRES.columns:
        missing = missing | F.col(c).isNull()
    rows = rows.withColumn("pre_status", F.when(missing, F.lit("invalid"))).withColumn(
        "error", F.when(missing, F.lit("null_field"))
    ).withColumn("limit_column", limit_column(HIRES))
    usable = rows.groupBy("batch_id").agg(F.count_if(F.col("pre_status").isNull()).alias("usable"))
    verdict = F.when(F.col("usable") == 0, F.lit("no_rows"))
    if max_rows is not None:
        verdict = verdict.when(F.col("usable") > max_rows, F.lit("too_many_rows"))
    ranks = with_position(rows.select("batch_id", "sent_at").distinct(), ["sent_at", "batch_id"], "batch_rank")
    batches = usable.select("batch_id", verdict.alias("verdict")).join(ranks.select("batch_id", "batch_rank"), "batch_id")
    rows = rows.join(batches, "batch_id")
    rows = rows.withColumn("eligible", F.col("pre_status").isNull() & F.col("verdict").isNull())
    parents = [K.parent_keys_from_table(fk, store.table(parent)) for fk, parent in HIRES.foreign_keys]
    resolved = K.resolve_keys(
        rows, key="id", unit=F.col("batch_rank"), row=F.col("seq"),
        stored_keys=store.table(HIRES.name).select("id"), parents=parents,
    )
    status = F.coalesce(
        F.col("pre_status"), F.when(F.col("verdict").isNotNull(), F.lit("batch_refused")), F.col("key_status")
    )
    return resolved.withColumn("status", status).drop("_row", "_unit", "eligible", "key_status", "batch_rank")


def load_feed(store: HiringStore, feed: DataFrame, load_id: str, max_rows: int | None = DEFAULT_MAX_ROWS) -> DataFrame:
    """Load the feed into the stored hires; returns the staged classified records.

    Writes, under the load id: the staged records, the appended hires, one quarantine per
    reason (batch_id, seq and values), and one summary row per batch.
    """
    table = HIRES.name
    if not store.has_side("staging", table, load_id, "feed"):
        store.write_side("staging", table, load_id, feed_records(feed), "feed_records")
        records = store.read_side("staging", table, load_id, "feed_records")
        store.write_side("staging", table, load_id, classify_feed(store, records, max_rows), "feed")
    staged = store.read_side("staging", table, load_id, "feed")
    store.append(table, staged.where(F.col("status") == "inserted").select(*HIRES.columns), load_id, checked=True)
    repeated = F.col("status").isin("duplicate_infile", "over_limit", "rejected_fk", "inserted") & (F.col("copies") > 1)
    reason = (
        F.when(F.col("status") == "invalid", F.lit("invalid"))
        .when(F.col("status") == "batch_refused", F.lit("batch_refused"))
        .when(F.col("status") == "duplicate_existing", F.lit("existing"))
        .when(F.col("status") == "over_limit", F.lit("over_limit"))
        .when(F.col("status") == "rejected_fk", F.lit("fk"))
    )
    rejected = staged.where((F.col("status") != "inserted") | repeated).select(
        "batch_id", "seq", *HIRES.columns,
        F.when(F.col("status") == "rejected_fk", fk_error(HIRES)).otherwise(F.col("error")).alias("error"),
        F.when(F.col("status") == "over_limit", F.col("limit_column")).alias("column"),
        "kept",
        F.explode(F.array_compact(F.array(reason, F.when(repeated, F.lit("infile"))))).alias("reason"),
    )
    rejected.write.mode("overwrite").partitionBy("reason").parquet(store.side_path("quarantine", table, load_id))
    summary = load_aggregates(staged.withColumn(
        "status", F.when(F.col("status") == "batch_refused", F.lit("file_refused")).otherwise(F.col("status"))
    ), ["batch_id"])
    summary = summary.select("batch_id", *summary_columns(table),
                             *[F.col(s).alias(f"status_{s}") for s in STATUSES if s not in ("blank", "uncoercible")])
    store.write_side("summary", table, load_id, summary)
    return staged
