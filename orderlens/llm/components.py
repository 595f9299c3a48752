"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import store


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u").select(F.inline(F.array(F.struct(F.col("v").alias("u"), "m"), F.struct("u", "m")))).withColumnRenamed("m", "v")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node that has a link; a component is named by its smallest node.

    Each round hangs all neighbours of a node on the smallest one, first over
    links in both directions, then over links to smaller nodes only.  Chains
    shrink by half at least, so few rounds are needed.  Every round is written
    to the shared folder; only a count and a checksum reach the driver.
    """
    now = store(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = now.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        large = _to_smallest(both).where("u != v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        now = store(_to_smallest(down).where("u != v").distinct(), "links")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component")).groupBy("node").agg(F.min("component").alias("component"))
