"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the smallest
    node around it. Counting and joining instead of grouping keeps a node with
    very many neighbours from landing in one task."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.join(least, "a")
    if large:
        out = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every linked node other than the roots: root is the
    smallest node it can reach. The number of steps grows with the logarithm of
    the longest path; each is written out, so a lost executor repeats one step."""
    now = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b").distinct()
    now, before = staged(now, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = staged(_star(_star(now, large=True), large=False), "links")
