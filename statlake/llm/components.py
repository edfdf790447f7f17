"""Connected components of a link table by alternating large and small stars.

The smallest neighbours are stored before they are joined. Read back, they are a plain side of the
join, so Spark can split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "smallest-neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = staged(down.groupBy("a").agg(F.min("b").alias("root")), "smallest-neighbours")
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionAll(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is the smallest node of its component.

    ``links`` has two comparable, non-null columns ``a`` and ``b``; repeated links and
    loops are allowed. Nodes without a link to another node don't appear. Each round halves
    long chains, so the number of rounds follows the logarithm of the longest path.
    """
    current = staged(links.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        current = staged(_small_star(_large_star(current)), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
