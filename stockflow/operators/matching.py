"""Greedy matching of supply to demand as overlapping intervals.

Where demand is served in one order from supply in another, each unit has a place on
both sides.  Running totals turn every entry into an interval of places; the units
that a supply gives to a demand are where their intervals overlap.  All
ends of intervals are put in one line, so the work grows with the entries and
not with their pairs, and nothing is served in a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_in_order(demand: DataFrame, supply: DataFrame, key: str) -> DataFrame:
    """Serve ``demand`` from ``supply`` within each ``key``, both in ascending ``place``.

    Both have key, place (unique within the key), name and units; entries without units above 0 take no
    part.  Returns key, demand and supply (their names) and units; demand without supply left has a
    NULL supply, supply that nobody needs a NULL demand.
    """
    before = Window.partitionBy(key).orderBy("place")
    sides = []
    for side, rows in (("demand", demand), ("supply", supply)):
        upto = F.sum("units").over(before)
        rows = rows.where("units > 0").select(key, F.struct("name").alias(side), (upto - F.col("units")).alias("start"),
                                              upto.alias("end"))
        total = rows.groupBy(key).agg(F.max("end").alias("start"))
        # A struct without a name marks the end of a side, so that its last entry does not run on.
        none = F.struct(F.lit(None).cast(rows.schema[side].dataType[0].dataType).alias("name"))
        sides.append(rows.select(key, "start", side).unionByName(total.select(key, "start", none.alias(side))))
    edges = (sides[0].unionByName(sides[1], allowMissingColumns=True)
             .groupBy(key, "start").agg(F.max("demand").alias("demand"), F.max("supply").alias("supply")))
    along = Window.partitionBy(key).orderBy("start")
    names = [F.last(side, ignorenulls=True).over(along)["name"].alias(side) for side in ("demand", "supply")]
    return (edges.select(key, *names, (F.lead("start").over(along) - F.col("start")).cast("long").alias("units"))
            .where("units > 0 and (demand is not null or supply is not null)"))
