"""Connected components of a graph given as links, computed by joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node around it.

    ``larger`` moves the neighbours that are larger than the node, else the smaller ones and the
    node itself. Both keep components as they are; in turn they flatten each to a star around its
    smallest node, in a number of rounds that grows with the logarithm of its size.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.filter("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.filter("b > a") if larger else near
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        hung = hung.union(least.select("a", F.col("least").alias("b")))
    return hung.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it is linked to.

    Links may repeat, and a node may be linked to itself; nodes are not null. Each round is written to the
    shared folder, which cuts the lineage and survives lost executors. Links stay distributed; a
    node with very many links is split by adaptive joins.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    own = links.filter("a = b").select("a", "b")
    current = materialize(links.select("a", "b").filter("a <> b").distinct(), "components")
    before, now = None, state(current)
    while now != before:
        current = materialize(_star(_star(current, larger=True), larger=False), "components")
        before, now = now, state(current)
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
    alone = own.select(F.col("a").alias("node")).distinct().join(found, "node", "left_anti")
    return found.union(alone.select("node", F.col("node").alias("component")))
