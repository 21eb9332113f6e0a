"""Connected components of a large graph by repeated contraction, entirely in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it reaches.

    Each pass points every node at its smallest neighbour, follows that pointer once more, and
    replaces both ends of each link by what they point at; links inside a group vanish. A star
    of any size is gone after two passes, a path of n nodes after about log n. Nothing is gathered
    per node: a hub costs one row for each of its links. Rows with a null end are ignored.
    """
    edges = cut_lineage(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        nearest = both.groupBy(F.col("e.a").alias("v")).agg(F.min("e.b").alias("low")).select("v", F.least("v", "low").alias("to"))
        nearest = cut_lineage(nearest)
        hop = nearest.select(F.col("v").alias("to"), F.col("to").alias("further"))
        jump = cut_lineage(nearest.join(hop, "to").select("v", F.col("further").alias("to")))
        groups = cut_lineage(
            groups.join(jump, F.col("component") == F.col("v"), "left")
            .select("node", F.coalesce("to", "component").alias("component")))
        edges = cut_lineage(
            edges.join(jump.select(F.col("v").alias("a"), F.col("to").alias("to_a")), "a")
            .join(jump.select(F.col("v").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    return groups
