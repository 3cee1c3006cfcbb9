"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a row's hash bits to shards. It starts with one shard for
everything; only a shard over the byte limit is split, on one more bit. Growing data
thus splits the shards that overflow and leaves all others as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.llm.scratch import saved

SHARD_BYTES = 512 << 20
HASH_BITS = 64
# Bits looked at beyond an even split; few buckets need more.
SPARE_BITS = 4


def hash_bits(*columns: Column) -> Column:
    """The 64 bits of the columns' hash as a string of 0 and 1."""
    return F.lpad(F.bin(F.xxhash64(*columns)), HASH_BITS, "0")


def build_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Shards for rows of ``bits`` and ``bytes``: columns shard (a bit prefix), depth, shard_bytes, n_rows.

    Sums per prefix are taken once at a depth that suits nearly all buckets; buckets that
    still overflow there are looked at again with more bits. A shard can exceed the limit
    only if all its rows have equal bits, that is, equal keys.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    known, shards, waiting = -1, [], sizes
    while True:
        fine = waiting.groupBy(F.substring("bits", 1, depth).alias("bits")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))
        prefixes = F.explode(F.sequence(F.lit(known + 1), F.lit(depth))).alias("depth")
        sums = fine.select("*", prefixes).groupBy("depth", F.expr("substring(bits, 1, depth)").alias("shard"))
        sums = saved(sums.agg(F.sum("bytes").alias("shard_bytes"), F.sum("n_rows").alias("n_rows")), "shard-sums")
        fits = (F.col("shard_bytes") <= limit) | (F.col("depth") == HASH_BITS)
        parent_full = sums.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("parent"))
        children = sums.where(fits).withColumn("parent", F.expr("substring(shard, 1, depth - 1)"))
        first = children.where(F.col("depth") == known + 1)
        split = children.where(F.col("depth") > known + 1).join(parent_full, ["depth", "parent"], "left_semi")
        shards.append(first.unionByName(split).drop("parent"))
        over = saved(sums.where(~fits & (F.col("depth") == depth)).select("shard"), "shard-over")
        if over.isEmpty():
            break
        waiting = waiting.join(over, F.substring("bits", 1, depth) == F.col("shard"), "left_semi")
        known, depth = depth, min(HASH_BITS, depth + 2 * SPARE_BITS)
    out = shards[0]
    for more in shards[1:]:
        out = out.unionByName(more)
    return saved(out.select("shard", "depth", "shard_bytes", "n_rows"), "shard-directory")


def assign_shards(
    docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per row: ``key``, n_bytes of the text, shard, depth, shard_bytes and over_limit.

    Null and empty texts have 0 bytes. Rows of one key stay together; ``over_limit`` marks
    a shard that one key alone makes too large.
    """
    sizes = docs.select(
        key, *keep, hash_bits(F.col(key)).alias("bits"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes")
    )
    sizes = saved(sizes, "shard-sizes")
    directory = build_directory(sizes, limit)
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect())  # at most one per hash bit
    if not depths:
        depths = [0]
    prefix = F.explode(F.array(*[F.substring("bits", 1, d) for d in depths])).alias("shard")
    rows = sizes.select(key, *keep, F.col("bytes").alias("n_bytes"), prefix)
    placed = rows.join(directory.drop("n_rows"), "shard")
    return placed.select(key, *keep, "n_bytes", "shard", "depth", "shard_bytes", (F.col("shard_bytes") > limit).alias("over_limit"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the documents under ``path``, one folder per shard; keys must be unique."""
    sharded = docs.join(assigned.select(key, "shard"), key)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
