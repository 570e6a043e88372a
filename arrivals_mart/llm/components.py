"""Connected components of a large graph, by alternating star contractions.

Each round links every node to the smallest node near it, first among its larger neighbours, then
among its smaller ones, until each component is a star around its smallest node. Rounds grow with
the logarithm of the longest path. No node's neighbours are gathered in one place: minima are
aggregated and joined back, so a node with very many links is split like any other skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.workspace import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """`links` (a > b): connect each node's larger neighbours to the smallest node next to it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    near = both.join(least, both.a == least.node).where("b > a")
    return near.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """`links` (a > b): connect each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), "m")
    near = links.join(least, links.a == least.node).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.union(least.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node that a link joins to another, with the smallest node of its component.

    `links` may repeat links, give them in either direction and hold self-links; nulls are ignored.
    Returns node and component. Checkpoints go to the session's shared folder.
    """
    checkpoint_root(links.sparkSession)
    first, second = F.col(a), F.col(b)
    now = links.where(first != second).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    now, before = now.distinct().checkpoint(), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        now = _small_star(_large_star(now)).checkpoint()
