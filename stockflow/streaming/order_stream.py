"""Structured Streaming jobs over the incoming order lines.

* ``stream_order_posting``: every micro-batch is one run on ``CurrentTables``
  (see ``stockflow.plans.current``).  Stock and totals are keyed three ways
  (product, configuration, order), so they live in tables rather than in one
  keyed state store.  The state store only remembers which seqs have come.
* ``stream_low_stock_alerts``: posting as above, plus an alert the first time
  a configuration's stock crosses below a threshold, written once.
* ``hourly_sales`` / ``order_totals``: deduplicated by seq in the state store,
  aggregated in update mode and upserted into a versioned table.
* ``late_lines``: an append-only file sink, exactly once through its log.
* ``hourly_sales_watermarked``: the same as ``hourly_sales`` without lines that
  arrive too long after their event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expr import line_value
from stockflow.plans.current import CurrentTables
from stockflow.plans.posting import POST_COLUMNS
from stockflow.schema import MONEY, MONEY_SUM
from stockflow.streaming.sources import UpsertTable

OUTCOME = ("seq long, order_id long, configuration_id long, quantity int, price_per_unit decimal(12,2), "
           "outcome string, batch_id long")
ALERT = "configuration_id long, seq long, stock_after long"


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _kept_current(groups: DataFrame, keys: list[str], root: str) -> DataFrame:
    """The table of all ``groups`` under ``root``, brought up to date; empty as long as no line has come."""
    table = UpsertTable(groups.sparkSession, f"{root}/output", keys)
    _run(groups.writeStream.outputMode("update").foreachBatch(
        lambda df, k: table.upsert(df, int(k))), f"{root}/checkpoint")
    latest = table.latest()
    return groups.sparkSession.createDataFrame([], groups.schema) if latest is None else latest


def stream_order_posting(stream: DataFrame, base, root: str) -> CurrentTables:
    """Post all lines of ``stream``, each seq once; the returned tables are current after every micro-batch.

    Called again with the same ``root``, it goes on behind the last micro-batch.
    """
    current = CurrentTables(stream.sparkSession, base, f"{root}/posted")
    _run(stream.dropDuplicates(["seq"]).writeStream.foreachBatch(lambda lines, k: current.post(int(k), lines)),
         f"{root}/checkpoint")
    return current


def posting_outcomes(current: CurrentTables) -> DataFrame:
    """The outcome of every line posted so far."""
    outcomes = current.read("outcomes")
    if outcomes is None:
        return current.spark.createDataFrame([], OUTCOME).select(*POST_COLUMNS)
    return outcomes.select(*POST_COLUMNS)


def stream_low_stock_alerts(stream: DataFrame, base, root: str, threshold: int = 10) -> DataFrame:
    """Post the stream and alert at the first line taking a configuration below ``threshold``.

    Alerts are committed together with their micro-batch, so each is raised once.
    """
    current = CurrentTables(stream.sparkSession, base, f"{root}/posted")

    def crossings(outcomes: DataFrame) -> DataFrame:
        after = F.col("config_stock_after")
        found = (outcomes.where((F.col("outcome") == "accepted") & (after < threshold)
                                & (after + F.col("quantity") >= threshold))
                 .groupBy("configuration_id").agg(F.min_by(F.struct("seq", after), "seq").alias("a"))
                 .select("configuration_id", "a.seq", F.col("a.config_stock_after").alias("stock_after")))
        earlier = current.read("alerts")
        return found if earlier is None else found.join(earlier, "configuration_id", "left_anti")

    _run(stream.dropDuplicates(["seq"]).writeStream.foreachBatch(
        lambda lines, k: current.post(int(k), lines, {"alerts": crossings})), f"{root}/checkpoint")
    alerts = current.read("alerts")
    return stream.sparkSession.createDataFrame([], ALERT) if alerts is None else alerts


def hourly_sales(stream: DataFrame, root: str) -> DataFrame:
    """Units and given value per configuration and event hour of all lines in ``stream``, however late."""
    lines = stream.dropDuplicates(["seq"]).where(F.col("quantity").isNotNull())
    agg = lines.groupBy("configuration_id", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum(F.when(F.col("price_per_unit").isNotNull(),
                     line_value("price_per_unit", "quantity"))).cast(MONEY_SUM)
        .alias("given_value"))
    return _kept_current(agg, ["configuration_id", "hour"], root)


def order_totals(stream: DataFrame, configurations: DataFrame, root: str) -> DataFrame:
    """Running count, units and value of incoming lines per order, before stock checks."""
    cat = configurations.select(F.col("id").alias("configuration_id"),
                                F.col("price").alias("catalog_price"))
    lines = stream.dropDuplicates(["seq"]).join(cat, "configuration_id", "left")
    filled = F.when(F.col("price_per_unit").isNull() | (F.col("price_per_unit") == 0),
                    F.col("catalog_price")).otherwise(F.col("price_per_unit")).cast(MONEY)
    agg = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum(line_value(filled, "quantity")).cast(MONEY_SUM).alias("value"),
        F.max("arrival_time").alias("last_arrival"))
    return _kept_current(agg, ["order_id"], root)


def late_lines(stream: DataFrame, root: str, late_seconds: int = 3600) -> DataFrame:
    """Lines arriving more than ``late_seconds`` after their event time."""
    lateness = F.floor((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6) \
        .cast("long")
    late = (stream.dropDuplicates(["seq"])
            .select("seq", "order_id", "event_time", "arrival_time",
                    lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > late_seconds))
    _run(late.writeStream.format("parquet").option("path", f"{root}/output"),
         f"{root}/checkpoint")
    return stream.sparkSession.read.schema(late.schema).parquet(f"{root}/output")


def hourly_sales_watermarked(stream: DataFrame, root: str,
                             allowed_lateness: str = "6 hours") -> DataFrame:
    """Hourly units per configuration, without lines that arrive over ``allowed_lateness`` after their event.

    Each line's own times decide, so the result does not depend on how the
    stream is cut into micro-batches, and all hours are there once it is drained.
    """
    late = F.col("arrival_time") > F.col("event_time") + F.expr(f"INTERVAL {allowed_lateness}")
    in_time = stream.where(~F.coalesce(late, F.lit(False)))
    return hourly_sales(in_time, root).select("configuration_id", "hour", "lines", "units")
