"""A trie of conversations: every distinct beginning is a node, with what its branch holds.

A conversation's turns become positional columns, and one SQL ROLLUP over them aggregates
the beginnings of all lengths together. A row has room for ``BLOCK`` turns. Longer
conversations continue in further rows, keyed by the node that the row before ended at.
That key is the exclusive or of hashes of the turns so far and their positions, so all
rows are known beforehand and one rollup serves conversations of any length.

Sums over branches need no walk through the levels. A node is named by its smallest member
and its depth, so each conversation names a stretch of nodes down to its own end. A branch
is then the stretches of all its members, less what its own name has above the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewright.llm.scratch import saved

BLOCK = 8  # turns in one row
ID_BITS = 8  # conversation ids that differ only in these bits are joined to one text before digesting
TURNS = [f"t{i}" for i in range(BLOCK)]


@dataclass
class PrefixTrie:
    """nodes: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars and
    the node's key (a, b); ends: the node (a, b) at which each conversation (conv_id) ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_blocks(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows of up to ``BLOCK`` turns: conv_id, block, prior_a and prior_b (the node before), t0, t1, ..., last."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("x"), F.xxhash64(F.lit("second"), *said).alias("y"), F.length(said[1]).alias("chars"),
    )
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    rows = rows.withColumn("at", F.row_number().over(by_turn) - 1)
    rows = rows.withColumn("t", F.struct(F.xxhash64("at", "x", "y").alias("a"), F.xxhash64("at", "y", "x").alias("b"), "chars"))
    by_place = Window.partitionBy("conv_id").orderBy("at")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.select(
        "conv_id", "at",
        *[F.coalesce(F.bit_xor(f"t.{side}").over(before), F.lit(0)).alias(f"prior_{side}") for side in "ab"],
        *[F.lead("t", i).over(by_place).alias(name) for i, name in enumerate(TURNS)],
        F.lead("at", BLOCK).over(by_place).isNull().alias("last"),
    )
    blocks = blocks.where(F.col("at") % BLOCK == 0).withColumn("block", F.floor(F.col("at") / BLOCK))
    return saved(blocks.drop("at"), "trie-blocks")


def node_key(side: str) -> Column:
    """One half of the key of the node that a row's turns lead to."""
    return reduce(lambda key, t: key.bitwiseXOR(F.coalesce(F.col(f"{t}.{side}"), F.lit(0))), TURNS, F.col(f"prior_{side}")).alias(side)


def roll_up(blocks: DataFrame, sums: str) -> DataFrame:
    """The SQL aggregates ``sums`` for every node below the root: a, b, depth, turn (the last one) and the sums."""
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, prior_a, prior_b, {", ".join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, {sums}
        FROM {{blocks}} GROUP BY block, prior_a, prior_b, ROLLUP({", ".join(TURNS)})""",
        blocks=blocks,
    )
    turn = F.get(F.array(*TURNS), F.col("level") - 1)
    names = rolled.columns[rolled.columns.index("level") + 1 :]
    nodes = rolled.select(node_key("a"), node_key("b"), (F.col("block") * BLOCK + F.col("level")).alias("depth"), turn.alias("turn"), *names)
    return nodes.where(F.col("turn").isNotNull())


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv="conv_id", turn="turn", role="role", text="text"
) -> PrefixTrie:
    """The trie of all conversations, from the root (depth 0, no turn) down.

    Turns are ordered by ``turn``, null first; equal ones by a hash. Turns are equal when role
    and text are, null being empty. Rows without a conversation id are left out; ids are
    integers. ``conversations`` lists all ids, where some have no turns. Per node:
    parent_conv_id names the parent (null for the root), n_leaves counts the childless nodes
    of the branch, and saved_chars the characters that storing its turns once saves. Without
    conversations there are no nodes. Texts of any length count as one hash and a length.
    """
    blocks = turn_blocks(turns, conv, turn, role, text)
    started = blocks.where("block = 0").select("conv_id")
    ids = started if conversations is None else saved(conversations.select(F.col(conv).cast("long").alias("conv_id")).dropna().distinct(), "trie-ids")

    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    none = F.lit(0).cast("long")
    root = root.select(none.alias("a"), none.alias("b"), none.alias("depth"), F.lit(None).cast("long").alias("up_a"),
                       F.lit(None).cast("long").alias("up_b"), F.lit(0).alias("chars"), "conv_id", "n_convs")
    below = roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs").select(
        "a", "b", "depth", F.col("a").bitwiseXOR(F.col("turn.a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("turn.b")).alias("up_b"),
        "turn.chars", "conv_id", "n_convs",
    )
    nodes = saved(root.unionByName(below), "trie-nodes")

    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", none))
    leaf = (F.col("n_children") == 0).cast("long")
    nodes = nodes.withColumn("leaf", leaf).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    nodes = saved(nodes, "trie-children")

    stretches = saved(nodes.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")), "trie-stretches")
    branches = roll_up(blocks.join(stretches, "conv_id"), "sum(leaves) AS leaves, sum(saved) AS all_saved").drop("depth", "turn")
    whole = stretches.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("all_saved"))
    branches = branches.unionByName(whole.select(none.alias("a"), none.alias("b"), "leaves", "all_saved"))

    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.select("*", *[F.coalesce(F.sum(c).over(above), none).alias(f"{c}_above") for c in ("leaf", "saved")])
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    parents = saved(parents, "trie-parents")
    nodes = nodes.join(branches, ["a", "b"]).join(parents, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves") - F.col("leaf_above")).alias("n_leaves"),
        (F.col("all_saved") - F.col("saved_above")).alias("saved_chars"), "a", "b",
    )
    ends = blocks.where("last").select(node_key("a"), node_key("b"), "conv_id")
    if conversations is not None:
        ends = ends.unionByName(ids.join(started, "conv_id", "left_anti").select(none.alias("a"), none.alias("b"), "conv_id"))
    return PrefixTrie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node (a, b) the SHA-256 of the ids of conversations that end there, ascending, joined by commas.

    Ids are first joined in pieces of at most 2^ID_BITS, over all tasks. A node's pieces then
    stream through one digest in order, which never holds more than a batch of them.
    """
    piece = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    pieces = ends.groupBy("a", "b", F.shiftright("conv_id", ID_BITS).alias("piece")).agg(piece)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        row = lambda done: pa.RecordBatch.from_pylist(done, schema=pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    running.update(b"," + ids.encode())
                else:
                    if node:
                        done.append({"a": node[0], "b": node[1], "ends_sha256": running.hexdigest()})
                    node, running = (a, b), sha256(ids.encode())
            yield row(done)
        if node:
            yield row([{"a": node[0], "b": node[1], "ends_sha256": running.hexdigest()}])

    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return ordered.select("a", "b", "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")


def trie_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes, each with a digest of the conversations that end at it."""
    found = trie.nodes.join(end_digests(trie.ends), ["a", "b"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
