"""Connected components of an edge table, by alternating stars.

Every round replaces each node's neighbours by the smallest node known near
it, as joins and grouped minima. No task sees more than one edge at a time
and nothing but two totals per round reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize, work_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges ``a > b``: links each node to its neighbourhood's minimum."""
    if large:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b: long) with its component's smallest node.

    Returns (node, root). Nodes without an edge to another node are not in
    the result. Repeated edges, loops and edges with a null end are allowed
    and add nothing. Every round is written to the shared work folder, so a
    lost executor costs one round at most.
    """
    spark = edges.sparkSession
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(ordered.where("a > b").distinct(), work_dir(spark, "components"))
    seen = None
    while True:
        total = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if total == seen or not total[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = total
        current = materialize(_star(_star(current, True), False), work_dir(spark, "components"))
