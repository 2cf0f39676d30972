"""Scheduled and request-driven posting built on the posting ledger.

* ``post_daily_order_lines``: one run per UTC arrival day, in day order, each
  starting from the state the previous day's run committed.  Rerunning a day
  replaces its effects instead of repeating them.
* ``place_orders``: opens a new order for each group of requested lines and
  posts those lines against it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators import fold as fo
from stockflow.operators.ids import dense_ids
from stockflow.plans import posting
from stockflow.plans.ledger import Ledger
from stockflow.schema import MONEY, MONEY_SUM

Tables = Mapping[str, DataFrame]


class DailyLedger(Ledger):
    """A ledger with one run per UTC arrival day.

    Prices and references do not depend on stock, so ``prepare`` checks all
    lines once and writes them by day (``lines/run_key=k``), and the given stock
    (``stock``) with all batches of a configuration in one row.  A day then
    reads only its lines and the stock left by the day before.  One fold
    writes its outcomes together with all stock (``fold/run_key=k``); what it adds to
    order totals follows (``totals/run_key=k``).

    Copies of a line share its arrival time, hence its day, so no earlier day
    can have posted one of a day's lines.
    """

    def _stock(self, key: int | None) -> DataFrame:
        """All stock as day ``key`` left it, or as given."""
        if not key:
            return self.spark.read.schema(fo.STOCK).parquet(f"{self.root}/stock")
        schema = T.StructType([fo.FOLD_OUTPUT["rtype"], *fo.STOCK.fields])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/fold/run_key={key}")
        return rows.where(F.col("rtype") == fo.OUT_STOCK).drop("rtype")

    def prepare(self) -> None:
        """Check and write all lines and the given stock, unless an earlier call did."""
        done = f"{self.root}/_prepared"
        try:
            self.spark.read.schema("id long").parquet(done)
            return
        except AnalysisException:  # not prepared yet
            pass
        day = F.to_date("arrival_time")
        lines = self.base["incoming_order_lines"].withColumn(
            "run_key", F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day))
        checked = posting.checked_lines(self.base, lines, "run_key")
        (fo.line_rows(checked, "run_key").hint("rebalance", "run_key")
         .write.mode("overwrite").partitionBy("run_key").parquet(f"{self.root}/lines"))
        stock = fo.state_rows(self.base["products"], self.base["product_configurations"],
                              self.base["product_items"])
        fo.packed_stock(stock).write.mode("overwrite").parquet(f"{self.root}/stock")
        self.spark.range(0, 1, 1, 1).write.mode("overwrite").parquet(done)

    def days(self) -> list[int]:
        """Run keys of all days with lines, ascending (one small row per calendar day)."""
        keys = self.spark.read.parquet(f"{self.root}/lines").select("run_key").distinct()
        return sorted(r["run_key"] for r in keys.collect())

    def stock_state(self, key: int | None) -> DataFrame:
        return fo.stock_levels(self._stock(key)).groupBy("rtype", "id").agg(F.min("stock").alias("stock"))

    def post_day(self, key: int, committed: list[int] | None = None) -> None:
        """Post (or re-post) the lines of day ``key`` and commit them."""
        done = self.committed() if committed is None else committed
        before = self._stock(max((k for k in done if k < key), default=None))
        lines = self.spark.read.schema(fo.FOLD_INPUT).parquet(f"{self.root}/lines/run_key={key}")
        fold = f"{self.root}/fold/run_key={key}"
        fo.carry_stock(before, lines).write.mode("overwrite").parquet(fold)
        folded = self.spark.read.schema(fo.FOLD_OUTPUT).parquet(fold)
        posting.order_additions(posting.line_outcomes(folded)).write.mode("overwrite").parquet(
            f"{self.root}/totals/run_key={key}")
        self.commit(key)


def post_daily_order_lines(t: Tables, root: str) -> DataFrame:
    """Post every arrival day in order; returns seq, run_day, outcome and batch_id.

    Days that an earlier call with the same ``root`` committed are not posted
    again, so a call after a failure goes on where it stopped.
    """
    ledger = DailyLedger(t["incoming_order_lines"].sparkSession, t, root)
    ledger.prepare()
    done = ledger.committed()
    for key in ledger.days():
        if key not in done:
            ledger.post_day(key, committed=done)
            done.append(key)
    ledger.write_final(f"{root}/final")
    return daily_outcomes(ledger)


def daily_outcomes(ledger: Ledger) -> DataFrame:
    key = F.col("run_key")
    run_day = F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"),
                          (key % 100).cast("int"))
    return ledger.outcomes().select("seq", run_day.alias("run_day"), "outcome", "batch_id")


def order_requests(t: Tables) -> DataFrame:
    """One request per distinct order id of the incoming lines that names an existing order.

    request_id (the original order id), client_id, order_date (arrival of the
    request's smallest seq), first_seq and the new order id (dense above the
    current maximum, in first_seq order).
    """
    lines = t["incoming_order_lines"]
    first = lines.groupBy("order_id").agg(
        F.min_by("arrival_time", "seq").alias("order_date"), F.min("seq").alias("first_seq"))
    heads = t["order_headers"].select(F.col("id").alias("order_id"), "client_id")
    req = first.join(heads, "order_id", "inner").withColumnRenamed("order_id", "request_id")
    start = t["order_headers"].agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return dense_ids(req, ["first_seq", "request_id"], start, "order_id")


def place_orders(t: Tables, root: str, as_of: dt.datetime = posting.AS_OF) -> DataFrame:
    """Open the requested orders, post their lines, write the effects; report per request."""
    spark = t["incoming_order_lines"].sparkSession
    req = order_requests(t).checkpoint(eager=True)
    new_heads = req.select(F.col("order_id").alias("id"), "client_id",
                           F.lit(0).cast(MONEY).alias("total_price"), "order_date",
                           F.lit("new").alias("status"), F.col("order_date").alias("created_at"),
                           F.col("order_date").alias("updated_at"))
    headers = t["order_headers"].unionByName(new_heads)
    lines = (t["incoming_order_lines"]
             .join(req.select(F.col("request_id").alias("order_id"),
                              F.col("order_id").alias("_new")), "order_id", "inner")
             .withColumn("order_id", F.col("_new")).drop("_new"))
    ledger = Ledger(spark, {**{n: t[n] for n in t}, "order_headers": headers}, root)
    ledger.post(1, lines, skip_posted=False)
    ledger.write_final(f"{root}/final", as_of)
    out = ledger.outcomes()
    per = out.groupBy("order_id").agg(
        F.count(F.when(F.col("outcome") == "accepted", 1)).alias("lines_accepted"),
        F.count(F.when(F.col("outcome") != "accepted", 1)).alias("lines_rejected"),
        F.sum(F.when(F.col("outcome") == "accepted",
                     (F.col("price_per_unit") * F.col("quantity")))).cast(MONEY_SUM)
        .alias("total_price"))
    return req.join(per, "order_id", "left").select(
        "request_id", "order_id", "client_id", "order_date",
        F.coalesce("lines_accepted", F.lit(0)).cast("long").alias("lines_accepted"),
        F.coalesce("lines_rejected", F.lit(0)).cast("long").alias("lines_rejected"),
        F.coalesce("total_price", F.lit(0)).cast(MONEY_SUM).alias("total_price"))
