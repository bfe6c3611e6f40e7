"""Connected components of a large graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.saved import saved


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    handed = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.unionByName(smallest.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge (a, b); a component is named by its smallest node.

    Edges are rewritten until each component is a star around its smallest
    node, which takes about as many rounds as the logarithm of the longest
    path. No component is ever gathered in one place: every round is one
    aggregate and one join, and a very large component only makes that join
    uneven, which adaptive execution splits. Self-links and repeated edges are
    allowed; no edges give no rows.
    """
    step = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    print_of = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    before = step.agg(*print_of).first()
    while before[0]:
        step = saved(_hang_smaller(_hang_larger(step).distinct()).distinct())
        after = step.agg(*print_of).first()
        if after == before:
            break
        before = after
    children = step.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return children.unionByName(step.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
