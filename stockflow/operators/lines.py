"""Order-line sets shared by the sales reports.

Exported order lines may be repeated in full; every report counts a repeated
row once.  Deduplication is planned so that it shares its shuffle with the
join that follows: lines are hash-partitioned by ``order_id`` once, the
distinct step runs inside those partitions (a hash partitioning on a subset of
the row's columns already clusters equal rows) and the join to the order
headers reuses the same partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stockflow.functions.expr import not_cancelled


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines with full-row repeats collapsed, partitioned by order.

    An order line's id identifies it: two stored rows with one id are copies
    of the same line.  Deduplicating on (order_id, id) is therefore the same
    as on the full row, but lets the scan skip columns a report does not use
    (the audit timestamps), and runs inside the shuffle by order that the
    join to the order headers needs anyway.
    """
    return items.repartition("order_id").dropDuplicates(["order_id", "id"])


def sold_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct order lines whose order exists and is not cancelled.

    Status compares ignoring case and trailing spaces; NULL and unknown
    statuses count as not cancelled.  Adds the order's ``client_id``.
    """
    headers = (t["order_headers"].where(not_cancelled("status"))
               .select(t["order_headers"]["id"].alias("order_id"), "client_id", "order_date"))
    return distinct_lines(t["order_items"]).join(headers, "order_id", "inner")
