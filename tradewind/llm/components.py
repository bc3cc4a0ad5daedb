"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradewind.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns ``node`` and ``component`` for each node that has a link to another
    node; self links and links with a null end are ignored. Alternates two
    steps that hang every node under the smallest neighbour it knows until
    nothing changes, which takes a number of passes logarithmic in the longest
    chain. Links are only joined and aggregated: a node with very many links
    is pre-aggregated, and its join partition can be split.
    """
    x, y = F.col(a), F.col(b)
    tree = links.where(x != y).select(F.greatest(x, y).alias("child"), F.least(x, y).alias("parent")).distinct()
    before = None
    while True:
        seen = Observation()
        tree = stored(tree.observe(seen, F.count("*").alias("n"), F.sum(
            F.xxhash64("child", "parent").cast("decimal(38,0)")).alias("digest")), "components")
        now = (seen.get["n"], seen.get["digest"])
        if now == before or not now[0]:
            return tree.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
                tree.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
        before = now
        tree = _hang_smaller(_hang_larger(tree))


def _hang_larger(tree: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours under the smallest of the node and its neighbours."""
    both = tree.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionByName(
        tree.select(F.col("parent").alias("node"), F.col("child").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("child"), F.least("node", "least").alias("parent")).distinct())


def _hang_smaller(tree: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them."""
    least = tree.groupBy("child").agg(F.min("parent").alias("least"))
    moved = (tree.join(least, "child").where("parent > least")
             .select(F.col("parent").alias("child"), F.col("least").alias("parent")))
    return moved.unionByName(least.select("child", F.col("least").alias("parent"))).distinct()
