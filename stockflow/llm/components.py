"""Connected components of a link table, by alternating stars.

Each round joins every node's larger neighbours, then its smaller ones, to the
smallest node around it, until every component is one star around its smallest
member.  Rounds grow with the logarithm of the longest chain.  A node's
smallest neighbour is a partial aggregate, so a node with very many links costs
one row for each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize


def _around(links: DataFrame) -> DataFrame:
    """(u, m): each node's smallest neighbour."""
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component_id) for every node of ``links``.

    ``links`` has two long columns, in either order and with repeats; a link of
    a node with itself makes it known and joins nothing, a link with a null is
    left out.  ``component_id`` is the smallest node reachable.  Each round is
    written under ``folder``.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(a.isNotNull() & b.isNotNull()).distinct(), f"{folder}/links")
    before, turn = None, 0
    while True:
        # u > v except for loops; state tells whether a round changed a link.
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _around(both).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(links.where("u = v")).distinct())
        large = materialize(large, f"{folder}/large-{turn}")
        least = _around(large)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        links = materialize(small, f"{folder}/small-{turn}")
    return (links.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .unionByName(links.select(F.col("v").alias("id"), F.col("v").alias("component_id")))
            .groupBy("id").agg(F.min("component_id").alias("component_id")))
