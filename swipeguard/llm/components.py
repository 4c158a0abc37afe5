"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from swipeguard.session import checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges(a, b)``; equal labels mean one component.

    Each pass moves every node onto the neighbour (or itself) that comes first in a
    pass-specific random order and redraws the links between the places reached, so chains
    and stars both shrink by a constant factor per pass.  Links and labels stay distributed;
    each pass cuts its lineage with a reliable checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).checkpoint()
    labels = (edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
              .select("node", F.col("node").alias("label")).checkpoint())
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"),
                                  F.col(c).alias("place"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        moves = (both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                 .select(F.col("a").alias("from"),
                         F.least(F.col("best"), rank("a")).getField("place").alias("to"))
                 .checkpoint())
        labels = (labels.join(moves, labels.label == moves["from"], "left")
                  .select("node", F.coalesce("to", "label").alias("label")).checkpoint())
        to_a = moves.select(F.col("from").alias("a"), F.col("to").alias("na"))
        to_b = moves.select(F.col("from").alias("b"), F.col("to").alias("nb"))
        edges = (edges.join(to_a, "a").join(to_b, "b").where("na <> nb")
                 .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b"))
                 .distinct().checkpoint())
    return labels
