"""Raw materials: how long they stay short, and where they went."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expr import has_status
from stockflow.plans import posting
from stockflow.plans.changes import resolve_used_materials

Tables = Mapping[str, DataFrame]


def supplier_lead_time_report(t: Tables) -> DataFrame:
    """Shortfalls of each raw material and how long they lasted until a delivery ended them.

    Stock levels are rebuilt backwards from the stored stock by undoing usage and
    deliveries.  The changes after an instant are those of later days, summed
    once per day, and those of the rest of its day, so that a busy material is spread
    over many small windows.
    """
    used = resolve_used_materials(t).select("raw_material_id", F.col("recorded_at").alias("at"),
                                            (-F.col("count")).cast("long").alias("change"))
    received = t["raw_material_receipts"].select("raw_material_id", F.col("received_at").alias("at"),
                                                 F.col("quantity").cast("long").alias("change"))
    changes = (used.unionByName(received).groupBy("raw_material_id", "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    days = changes.groupBy("raw_material_id", "day").agg(F.sum("change").alias("total"))
    later_days = Window.partitionBy("raw_material_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("raw_material_id", "day", F.coalesce(F.sum("total").over(later_days), F.lit(0)).alias("later"))
    rest = Window.partitionBy("raw_material_id", "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    stock = t["raw_materials"].select(F.col("id").alias("raw_material_id"), "stock")
    after = F.col("stock") - F.col("later") - F.coalesce(F.sum("change").over(rest), F.lit(0))
    levels = (changes.join(days, ["raw_material_id", "day"]).join(stock, "raw_material_id")
              .select("raw_material_id", "at", after.alias("after"), (after - F.col("change")).alias("before")))
    # Only changes that cross zero begin or end a shortfall, and these two alternate.
    crossing = levels.where("(before < 0) != (after < 0)").withColumn(
        "until", F.lead("at").over(Window.partitionBy("raw_material_id").orderBy("at")))
    days_short = (F.unix_micros("until") - F.unix_micros("at")) / F.lit(86400e6)
    short = crossing.where("after < 0").groupBy("raw_material_id").agg(
        F.count("*").alias("shortfalls"), F.count("until").alias("restocked"), F.avg(days_short).alias("avg_days"),
        F.max(days_short).alias("max_days"), F.max(F.when(F.col("until").isNull(), F.col("at"))).alias("open_since"))
    return stock.join(short, "raw_material_id", "left").select(
        "raw_material_id", F.coalesce("shortfalls", F.lit(0)).alias("shortfalls"),
        F.coalesce("restocked", F.lit(0)).alias("restocked"), "avg_days", "max_days", "open_since")


def contained_materials(t: Tables) -> DataFrame:
    """(batch_id, raw_material_id): what finished jobs put into each batch, once however many jobs used it."""
    made = t["manufacturing_items"].where(has_status("status", "made")).select(
        F.col("id").alias("manufacturing_item_id"), F.col("product_item_id").alias("batch_id"))
    return (resolve_used_materials(t).where(F.col("count") > 0).join(made, "manufacturing_item_id")
            .select("batch_id", "raw_material_id").distinct())


def trace_recalled_materials(t: Tables, folder: str) -> DataFrame:
    """Clients who received goods made with each raw material, by the lines a posting delivers.

    Deliveries are summed up per batch and order before they meet the materials of their batch.
    """
    delivered = posting.post_lines(t, folder).outcomes.where("outcome = 'accepted' and quantity > 0 and batch_id is not null")
    clients = t["order_headers"].select(F.col("id").alias("order_id"), "client_id")
    units = delivered.groupBy("batch_id", "order_id").agg(F.sum("quantity").alias("units")).join(clients, "order_id")
    return (units.join(contained_materials(t), "batch_id").groupBy("raw_material_id", "client_id")
            .agg(F.countDistinct("order_id").alias("orders"), F.countDistinct("batch_id").alias("batches"),
                 F.sum("units").alias("units")))


def find_suspect_materials(t: Tables) -> DataFrame:
    """Raw materials whose batches are defective more often than other batches of the same configurations.

    ``expected`` is the number of defective batches if each had the share of its
    configuration; a ratio well above 1 makes a material suspect.
    """
    contained = contained_materials(t)
    defective = t["defected_products"].where(F.col("count") > 0).select(
        F.col("product_item_id").alias("batch_id"), F.lit(1).alias("defective")).distinct()
    compared = (t["product_items"].select(F.col("id").alias("batch_id"), "configuration_id")
                .join(contained, "batch_id", "left_semi").join(defective, "batch_id", "left").na.fill(0, ["defective"]))
    share = compared.groupBy("configuration_id").agg(F.avg("defective").alias("share"))
    rated = contained.join(compared.join(share, "configuration_id"), "batch_id").groupBy("raw_material_id").agg(
        F.count("*").alias("batches"), F.sum("defective").alias("defective_batches"), F.sum("share").alias("expected"))
    return rated.withColumn("ratio", F.try_divide("defective_batches", "expected"))
