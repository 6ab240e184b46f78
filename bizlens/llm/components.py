"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.sources.tables import fresh_dir, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b`` bigint) with the smallest node it can reach.

    Returns (``node``, ``component``), one row per node that has an edge to
    another node. Alternates "large star" and "small star" steps: each hangs a
    node's neighbours on the smallest of them, until all hang on their
    component's smallest node. The number of steps grows with the logarithm
    of the graph's size, and no step gathers a node's neighbours in one row.
    Every round is written to the shared folder, so a lost executor costs one
    round. Null ends and self-loops are ignored.
    """
    spark = edges.sparkSession
    root = fresh_dir(spark, "components")

    def saved(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        table = write_table(df, f"{root}/{step}")
        # the sum of 31-bit hashes can't overflow, whatever the number of edges
        state = table.agg(F.count("*"), F.sum(F.shiftrightunsigned(F.xxhash64("a", "b"), 33))).first()
        return table, tuple(state)

    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, state = saved(down, 0)
    step = 1
    while state[0]:
        current, new = saved(_small_star(_large_star(current)), step)
        step += 1
        if new == state:
            break
        state = new
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    hung = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(least.select("a", F.col("m").alias("b"))).distinct()
