"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.llm.scratch import saved


def connect(links: DataFrame) -> DataFrame:
    """Per linked node: node and component, the least node that it reaches.

    In each round every node joins the neighbour (or itself) that draws the lowest lot, and
    joined nodes become one. Random lots shrink long chains and stars alike, so the rounds
    grow with the logarithm of the number of nodes. Where nodes end up is followed from the
    last round back to the first, so each round's moves are joined once. ``links`` has the
    columns a and b; without links there are no rows.
    """
    edges = saved(links.where("a <> b").select("a", "b").distinct(), "graph-edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(rounds) + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lot = lambda c: F.xxhash64(F.lit(turn), F.col(c))
        lowest = both.groupBy("a").agg(F.min(F.struct(lot("b").alias("lot"), F.col("b").alias("to"))).alias("best"))
        target = F.when(F.col("best.lot") < lot("a"), F.col("best.to")).otherwise(F.col("a"))
        moves = saved(lowest.select(F.col("a").alias("node"), target.alias("at")), "graph-moves")
        rounds.append(moves)
        edges = edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
        edges = saved(edges.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "graph-edges")
    place = edges.toDF("node", "at")
    for moves in reversed(rounds):
        place = moves.join(place.toDF("at", "later"), "at", "left").select("node", F.coalesce("later", "at").alias("at"))
    place = saved(place, "graph-places")
    least = saved(place.groupBy("at").agg(F.min("node").alias("component")), "graph-least")
    return saved(place.join(least, "at").select("node", "component"), "graph-components")
