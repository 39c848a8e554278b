"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.store import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (integer columns a and b) with its component's smallest node.

    Returns distinct (node, component); nodes that occur in no edge are not listed, and
    rows with a null are ignored. Each round hangs nodes on the smallest node they can see,
    first from larger neighbours, then from smaller ones, so paths halve and every component
    ends as a star. Rounds are stored in the shared folder, which also cuts lineage. Nothing
    but two sums per round comes to the driver.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before, step = store(edges.distinct(), f"{folder}/0"), None, 0
    while True:
        sums = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or sums[0] == 0:
            return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(current.select("b", "b")).distinct())
        before, step = sums, step + 1
        current = store(_small_star(_large_star(current)), f"{folder}/{step}")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node in its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    return (joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least")).distinct())
