"""Dense positions in a global order, without moving all rows to one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: list[Column | str], name: str = "ord", start: int = 1) -> DataFrame:
    """Add ``name``: the row's position (from ``start``) when ``df`` is sorted by ``order``.

    The rows are range-partitioned and sorted, then checkpointed to the shared checkpoint
    folder so partitions and their order are fixed. A row's position is its partition's
    offset (a prefix sum over one count per partition, a list as long as the partition
    count) plus its index inside the partition, which ``monotonically_increasing_id``
    carries in its low bits. Ties in ``order`` must not occur.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = with_id.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = {}, start
    for row in sorted(counts, key=lambda r: r["pid"]):
        offsets[row["pid"]] = running
        running += row["n"]
    if not offsets:
        return with_id.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return with_id.withColumn(name, (F.element_at(offset_map, pid) + local).cast("long")).drop("_mid")
