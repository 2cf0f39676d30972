"""Postings kept as versions of the stored tables, and their reversal.

``post_version`` posts lines and publishes all stored tables as they are then,
so that the next posting starts from there.  ``reverse_cancelled`` gives
back what the lines of cancelled orders took.  The lines it has undone are part
of the version it publishes: either both the new stocks and the record of
these lines are visible, or neither is, so no line is ever undone twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expr import has_status, line_value
from stockflow.operators import fold as fo
from stockflow.plans import posting
from stockflow.schema import MONEY_SUM, STORED_TABLES
from stockflow.session import materialize
from stockflow.sources.versions import TableVersions

Tables = Mapping[str, DataFrame]

#: Stored tables that a posting changes in place: the value it changes, and the stocks' names in a posting.
VALUES = {"products": "stock", "product_configurations": "stock", "product_items": "stock",
          "order_headers": "total_price"}
STOCKS = {"products": fo.OUT_PRODUCT, "product_configurations": fo.OUT_CONFIG, "product_items": fo.OUT_BATCH}


def post_version(versions: TableVersions, t: Tables, lines: DataFrame,
                 as_of: dt.datetime = posting.AS_OF) -> int:
    """Post ``lines`` against the stored tables ``t`` and publish all of them as a new version.

    Besides the stored tables the version has ``posted_lines``, the outcome of every
    line posted so far; a line whose seq is there is not posted again.
    """
    earlier = t["posted_lines"] if "posted_lines" in t else None
    if earlier is not None:
        lines = lines.join(earlier, "seq", "left_anti")
    t = {name: t[name] for name in STORED_TABLES} | {"incoming_order_lines": lines}
    result = posting.post_lines(t, f"{versions.work_folder()}/posting")
    added = posting.new_order_items(t, result.outcomes)
    changed = {name: posting.apply_stock(t[name], result.changes, kind, as_of) for name, kind in STOCKS.items()}
    changed["order_headers"] = posting.apply_totals(t["order_headers"], posting.order_additions(result.outcomes), as_of)
    changed["order_items"] = t["order_items"].unionByName(added.select(t["order_items"].columns))
    posted = result.outcomes.select(*posting.POST_COLUMNS)
    changed["posted_lines"] = posted if earlier is None else earlier.unionByName(posted)
    return versions.publish({name: t[name] for name in STORED_TABLES} | changed)


def version_changes(before: Tables, after: Tables, names: Mapping[str, str] = VALUES) -> DataFrame:
    """Rows whose value differs between two versions: table_name, id, old_value and new_value."""
    parts = []
    for name, value in names.items():
        old = before[name].select("id", F.col(value).cast(MONEY_SUM).alias("old_value"))
        new = after[name].select("id", F.col(value).cast(MONEY_SUM).alias("new_value"))
        parts.append(old.join(new, "id").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
                     .select(F.lit(name).alias("table_name"), "id", "old_value", "new_value"))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return changes


def publish_posted_tables(t: Tables, root: str) -> DataFrame:
    """Post the incoming lines as a new version under ``root``; returns what it changed.

    Where ``root`` already has versions, the posting starts from the newest one.
    """
    spark = t["incoming_order_lines"].sparkSession
    versions = TableVersions(spark, root)
    before = t if versions.newest() is None else versions.load()
    version = post_version(versions, before, t["incoming_order_lines"])
    after = versions.load(version)
    updated = version_changes(before, after).select("table_name", "id", F.lit("updated").alias("change"),
                                                    "old_value", "new_value")
    none = F.lit(None).cast(MONEY_SUM)
    inserted = after["order_items"].join(before["order_items"], "id", "left_anti").select(
        F.lit("order_items").alias("table_name"), "id", F.lit("inserted").alias("change"),
        none.alias("old_value"), none.alias("new_value"))
    return updated.unionByName(inserted)


def reverse_cancelled(versions: TableVersions, as_of: dt.datetime = posting.AS_OF) -> DataFrame:
    """Undo the posted lines of cancelled orders in the newest version; returns what that changed.

    Units return to the line's configuration, product and batch, and its value
    leaves the order's total.  Lines that ``reversed_lines`` names were undone before.
    Where nothing is left to undo, no version is published.
    """
    t = versions.load()
    cancelled = t["order_headers"].where(has_status("status", "cancelled")).select(F.col("id").alias("order_id"))
    lines = t["posted_lines"].where("outcome = 'accepted'").join(cancelled, "order_id", "left_semi")
    if "reversed_lines" in t:
        lines = lines.join(t["reversed_lines"], "seq", "left_anti")
    products = t["product_configurations"].select(F.col("id").alias("configuration_id"), "product_id")
    lines = materialize(lines.join(products, "configuration_id"), f"{versions.work_folder()}/undone")
    if lines.isEmpty():
        return version_changes(t, t)
    changed = {}
    for name, key in (("products", "product_id"), ("product_configurations", "configuration_id"),
                      ("product_items", "batch_id")):
        back = lines.groupBy(F.col(key).alias("id")).agg(F.sum("quantity").alias("back"))
        stock = t[name].join(back, "id").select(F.lit(STOCKS[name]).alias("rtype"), "id",
                                                (F.col("stock") + F.col("back")).alias("stock"))
        changed[name] = posting.apply_stock(t[name], stock, STOCKS[name], as_of)
    off = lines.groupBy("order_id").agg((-F.sum(line_value("price_per_unit", "quantity"))).cast(MONEY_SUM).alias("added"))
    changed["order_headers"] = posting.apply_totals(t["order_headers"], off, as_of)
    undone = lines.select("seq")
    changed["reversed_lines"] = t["reversed_lines"].unionByName(undone) if "reversed_lines" in t else undone
    return version_changes(t, versions.load(versions.publish(changed)))


def reverse_cancelled_orders(t: Tables, root: str) -> DataFrame:
    """Post the incoming lines, unless ``root`` has a version already, then undo those of cancelled orders."""
    versions = TableVersions(t["incoming_order_lines"].sparkSession, root)
    if versions.newest() is None:
        post_version(versions, t, t["incoming_order_lines"])
    return reverse_cancelled(versions).select(
        "table_name", "id", F.col("old_value").alias("value_posted"), F.col("new_value").alias("value_after"))
