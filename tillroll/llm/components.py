"""Connected components of an edge table, by repeated small-star and large-star steps."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_workspace


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node with the smallest of them.

    The large star looks at neighbours above the node, the small star at those below.
    """
    flipped = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    around = edges.union(flipped) if large else edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = around.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("low"))
    joined = around.join(least, "src")
    if large:
        linked = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        linked = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            least.select("src", F.col("low").alias("dst")))
    return linked.where("src <> dst").distinct()


def _settled(edges: DataFrame) -> bool:
    """True when every node with an edge down has just that one, to a node with none."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("dst", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
        "down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``src``, ``dst``: long) with the least node it reaches.

    Returns ``node``, ``component``; nodes without an edge to another node are absent.
    Each round is written to the shared folder, so a lost executor costs one round at
    most.  The rounds grow with the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    folder = new_workspace(spark, "components")
    now = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    for at in count():
        now.write.parquet(f"{folder}/{at}")
        now = spark.read.parquet(f"{folder}/{at}")
        if _settled(now):
            return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                now.select("dst", "dst").distinct())
        now = _star(_star(now, large=True), large=False)
    raise AssertionError("unreachable")
