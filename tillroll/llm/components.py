"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for each end of ``links`` (``a``, ``b``, both long).

    The component is one of its nodes.  In each round every node moves to the neighbour
    with the smallest hash (or stays, if its own is smaller), and the links are rewritten
    between the nodes that are left.  Hash order makes long chains shrink by a constant
    factor a round.  Every round is written to shared storage.
    """
    def order(name: str):
        return F.xxhash64(name)

    edges = store(links.where("a <> b").select("a", "b").distinct(), "components")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(F.struct(order("b").alias("h"), F.col("b").alias("n"))).alias("m"))
        moves = store(nearest.select(
            F.col("a").alias("node"),
            F.when(F.col("m.h") < order("a"), F.col("m.n")).otherwise(F.col("a")).alias("to")), "components")
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            labels = store(labels.join(moves.withColumnRenamed("node", "component"), "component", "left")
                           .select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = (edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                .join(moves.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b"))
        edges = store(ends.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .distinct(), "components")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
