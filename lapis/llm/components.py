"""Connected components of a graph too large for one machine.

Alternating star steps: every node passes the smallest node it knows to its larger,
then to its smaller neighbours, until each component is a star around its smallest
node.  Both steps are a grouped minimum and a join, so a node with very many
neighbours is combined before the shuffle and split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Here every edge leads from the larger node ``a`` to the smaller ``b``.
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    lower = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.union(least.select("a", F.col("m").alias("b"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` that is not its component's smallest.

    ``edges`` has two columns of one integer type, in either direction; repeated edges
    and loops are allowed.
    """
    a, b = edges.columns
    links = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "component-links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = stored(_small_star(_large_star(links)), "component-links")
