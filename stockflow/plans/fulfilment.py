"""Sold units that no batch covers: where to take them from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expr import has_status
from stockflow.operators.first_fit import first_fit
from stockflow.operators.matching import match_in_order
from stockflow.plans import posting

Tables = Mapping[str, DataFrame]


def warehouse_transfer_suggestions(t: Tables, folder: str) -> DataFrame:
    """Units to move per configuration, from warehouses without orders for it to those that ran short.

    Admitted lines take stock only from batches in the warehouse that serves their
    client.  What finds no batch is the warehouse's shortage; the batches of a
    warehouse without lines are spare.  The largest shortage is filled first, from the largest spare.
    """
    known = t["storage_fields"].select(F.col("id").alias("storage_field_id"))
    served = t["client_warehouses"].select("client_id", "storage_field_id").join(known, "storage_field_id", "left_semi")
    orders = t["order_headers"].select(F.col("id").alias("order_id"), "client_id")
    admitted = posting.post_lines(t, folder, allocate=False).outcomes.where("outcome = 'accepted' and quantity > 0")
    lines = (admitted.select("seq", "order_id", "configuration_id", "quantity").join(orders, "order_id")
             .join(served, "client_id").select("seq", "configuration_id", "storage_field_id", "quantity"))
    batches = t["product_items"].join(known, "storage_field_id", "left_semi")
    place = ["configuration_id", "storage_field_id"]
    taken, _ = first_fit(lines, batches, f"{folder}/own-warehouse", within=place)
    asked = taken.groupBy(*place).agg(
        F.sum(F.when(F.col("batch_id").isNull(), F.col("quantity")).otherwise(0)).alias("units"))
    spare = (batches.where("stock > 0").groupBy(*place).agg(F.sum("stock").alias("units"))
             .join(asked, place, "left_anti"))
    largest = F.struct((-F.col("units")).alias("most"), "storage_field_id").alias("place")
    sides = [x.select("configuration_id", largest, F.col("storage_field_id").alias("name"), "units") for x in (asked, spare)]
    return match_in_order(*sides, "configuration_id").where("demand is not null and supply is not null").select(
        "configuration_id", F.col("supply").alias("from_storage_field_id"), F.col("demand").alias("to_storage_field_id"),
        "units")


def promise_waiting_lines(t: Tables, folder: str) -> DataFrame:
    """Promise the units of open production jobs to accepted lines without a batch, first come, first served.

    Units that no job covers are a row without a job.
    """
    waiting = posting.post_lines(t, folder).outcomes.where("outcome = 'accepted' and quantity > 0 and batch_id is null")
    lines = waiting.select("configuration_id", F.struct("seq").alias("place"), F.struct("seq", "order_id").alias("name"),
                           F.col("quantity").cast("long").alias("units"))
    batches = t["product_items"].select(F.col("id").alias("product_item_id"), "configuration_id")
    jobs = (t["manufacturing_items"].where(has_status("status", "new", "producing")).join(batches, "product_item_id")
            .select("configuration_id", F.struct("created_at", "id").alias("place"), F.col("id").alias("name"),
                    F.col("count").cast("long").alias("units")))
    return match_in_order(lines, jobs, "configuration_id").where("demand is not null").select(
        "demand.seq", "demand.order_id", F.col("supply").alias("manufacturing_item_id"), "units")
