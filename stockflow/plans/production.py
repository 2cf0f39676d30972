"""Releasing production jobs against the raw materials in stock."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expr import has_status
from stockflow.operators.ids import dense_ids
from stockflow.operators.reserve import BLOCK_REQUESTS, NEEDS, reserve
from stockflow.plans.changes import resolve_used_materials
from stockflow.plans.posting import AS_OF, apply_stock
from stockflow.sources.tables import write_tables

Tables = Mapping[str, DataFrame]


def release_production_jobs(t: Tables, folder: str, as_of: dt.datetime = AS_OF,
                            block_jobs: int = BLOCK_REQUESTS) -> DataFrame:
    """Release waiting jobs, oldest first, as far as the materials in stock allow.

    A job is released if the stock left by earlier ones covers all materials it
    needs, which then leave the stock; otherwise it is held and takes nothing.
    Jobs share materials, so all of them form one chain of reservations, which
    is walked in blocks of about ``block_jobs``.

    Writes raw_materials with the remaining stock and manufacturing_items with
    the released jobs as ``producing`` to ``folder``.  Returns for each waiting job
    its outcome and the lowest id among the materials that are missing.
    """
    spark = t["manufacturing_items"].sparkSession
    waiting = (t["manufacturing_items"].where(has_status("status", "new"))
               .select(F.col("id").alias("manufacturing_item_id"), "created_at"))
    need = F.struct(F.col("raw_material_id").alias("resource"), F.col("count").cast("long").alias("amount"))
    needs = (resolve_used_materials(t).groupBy("manufacturing_item_id")
             .agg(F.array_sort(F.collect_list(need)).cast(NEEDS).alias("needs")))
    requests = dense_ids(waiting, ["created_at", "manufacturing_item_id"], name="position").join(
        needs, "manufacturing_item_id", "left").select(
        F.lit(0).cast("long").alias("chain"), "position", F.coalesce("needs", F.array().cast(NEEDS)).alias("needs"),
        F.lit(True).alias("judged"), "manufacturing_item_id")
    stocks = t["raw_materials"].select(
        F.lit(0).cast("long").alias("chain"), F.col("id").alias("resource"), F.col("stock").cast("long"))
    reserved = reserve(requests, stocks, f"{folder}/reservations", block_requests=block_jobs)

    # The lowest id among all materials that fall short: needs are in id order.
    missing = F.get(F.col("needs")["resource"], F.col("refused_by"))
    (reserved.decisions.select("manufacturing_item_id",
                               F.when(F.col("refused_by").isNull(), "released").otherwise("held").alias("outcome"),
                               missing.alias("missing_material_id"))
     .write.parquet(f"{folder}/job_outcomes"))
    outcomes = spark.read.parquet(f"{folder}/job_outcomes")
    left = reserved.stocks.select(F.lit("material").alias("rtype"), F.col("resource").alias("id"), "stock")
    released = outcomes.where("outcome = 'released'").select(
        F.col("manufacturing_item_id").alias("id"), F.lit(True).alias("_released"))
    items = t["manufacturing_items"]
    started = items.join(released, "id", "left").withColumns({
        "status": F.when(F.col("_released"), "producing").otherwise(F.col("status")),
        "updated_at": F.when(F.col("_released"), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))})
    write_tables({"raw_materials": apply_stock(t["raw_materials"], left, "material", as_of),
                  "manufacturing_items": started.select(items.columns)}, folder)
    return outcomes
