"""Incremental posting: runs that each build on the state the previous run wrote.

A ledger is a folder.  Run ``k`` (a day, a micro-batch) writes:

* ``fold/run_key=k``: the fold's output, holding each line's outcome
  (accepted lines carry their filled price, so order totals and appended
  lines derive from these) and the stock rows it changed;
* ``stock/run_key=k``: the stock of every product, configuration and batch
  changed since the base tables, as it stands after the run (one narrow
  table, ``rtype, id, stock``, carried forward from the previous run).

Only then is ``k`` appended to ``_ledger``, which is the commit: a run whose
ledger row is missing never happened, and rerunning it overwrites its
folders, so a rerun after a failure (or after a completed run) leaves the
same state and outcomes as running it once.

Run ``k`` starts from the newest committed run below ``k`` (or the base
tables) and, when asked, skips every seq an earlier committed run already
posted, so a replayed line posts nothing more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import fold as fo
from stockflow.operators.ids import dense_ids
from stockflow.plans import posting
from stockflow.schema import MONEY_SUM
from stockflow.sources.tables import Tables, write_all

STOCK_TABLES = {"products": fo.OUT_PRODUCT, "product_configurations": fo.OUT_CONFIG,
                "product_items": fo.OUT_BATCH}


class Ledger:
    def __init__(self, spark: SparkSession, base: Mapping[str, DataFrame], root: str):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")

    # Committed runs -----------------------------------------------------

    def committed(self) -> list[int]:
        """Committed run keys, ascending (one small row per run)."""
        try:
            led = self.spark.read.parquet(f"{self.root}/_ledger")
        except AnalysisException:  # no run committed yet
            return []
        return sorted({r["run_key"] for r in led.collect()})

    def _stock_path(self, key: int) -> str:
        return f"{self.root}/stock/run_key={key}"


    def stock_state(self, key: int | None) -> DataFrame:
        """Changed stock (rtype, id, stock) as left by committed run ``key`` (empty for None)."""
        if key is None:
            return self.spark.createDataFrame([], "rtype string, id long, stock long")
        return self.spark.read.parquet(self._stock_path(key))

    def tables_after(self, key: int | None, as_of: dt.datetime = posting.AS_OF) -> Tables:
        """The base tables with the stock left by committed run ``key``."""
        frames = {n: self.base[n] for n in self.base}
        state = self.stock_state(key)
        for name, rtype in STOCK_TABLES.items():
            frames[name] = posting.apply_stock(self.base[name], state, rtype, as_of)
        return Tables(frames, self.spark)

    # Running ------------------------------------------------------------

    def post(self, key: int, lines: DataFrame, skip_posted: bool = True,
             orders: DataFrame | None = None, committed: list[int] | None = None) -> DataFrame:
        """Post ``lines`` (incoming rows) as run ``key`` and commit it; returns its outcomes.

        ``committed`` may pass the committed run keys when the caller already
        knows them (a loop over runs), saving a read of the ledger.
        """
        done = self.committed() if committed is None else committed
        earlier = [k for k in done if k < key]
        prev = earlier[-1] if earlier else None
        t = self.tables_after(prev)
        if orders is not None:
            t = Tables({**{n: t[n] for n in t}, "order_headers": orders}, self.spark)
        if skip_posted and earlier:
            lines = lines.join(self.outcomes(earlier).select("seq"), "seq", "left_anti")
        fold = f"{self.root}/fold/run_key={key}"
        result = posting.fold_lines(t, fold, lines)
        state = self.stock_state(prev)
        carried = state.join(result.changes.select("rtype", "id"), ["rtype", "id"], "left_anti")
        carried.unionByName(result.changes).write.mode("overwrite").parquet(self._stock_path(key))
        self.commit(key)
        return result.outcomes

    def commit(self, key: int) -> None:
        """Enter run ``key`` in the ledger, once all its files are written."""
        self.spark.range(0, 1, 1, 1).select(F.lit(key).cast("long").alias("run_key")) \
            .write.mode("append").parquet(f"{self.root}/_ledger")

    # Reading results ----------------------------------------------------

    def outcomes(self, keys: list[int] | None = None) -> DataFrame:
        """Outcomes of committed runs (with ``run_key``)."""
        keys = keys if keys is not None else self.committed()
        if not keys:
            return self.spark.createDataFrame([], "seq long, run_key long")
        folded = (self.spark.read.option("basePath", f"{self.root}/fold")
                  .parquet(*[f"{self.root}/fold/run_key={k}" for k in keys]))
        return posting.line_outcomes(folded)

    def final_tables(self, as_of: dt.datetime = posting.AS_OF) -> dict[str, DataFrame]:
        """Stock tables after the newest committed run, order totals raised by every run,
        and the accepted lines as order_items rows with ids above the base maximum."""
        runs = self.committed()
        t = self.tables_after(runs[-1] if runs else None, as_of)
        out = {name: t[name] for name in STOCK_TABLES}
        outcomes = self.outcomes(runs)
        if runs:
            added = posting.order_additions(outcomes).select(
                "order_id", F.col("added").cast(MONEY_SUM))
            out["order_headers"] = posting.apply_totals(self.base["order_headers"], added, as_of)
            accepted = outcomes.where(F.col("outcome") == "accepted")
            arrival = posting.distinct_incoming(self.base).select("seq", "arrival_time")
            start = self.base["order_items"].agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
            numbered = dense_ids(accepted.join(arrival, "seq", "left"), ["run_key", "seq"],
                                 start, "id")
            out["order_items_appended"] = numbered.select(
                "id", "order_id", "configuration_id", "price_per_unit", "quantity",
                F.col("arrival_time").alias("created_at"),
                F.col("arrival_time").alias("updated_at"))
        else:
            out["order_headers"] = self.base["order_headers"]
        return out

    def write_final(self, folder: str, as_of: dt.datetime = posting.AS_OF) -> None:
        """Write the final stock tables, order totals and appended lines under ``folder``."""
        write_all({f"{folder}/{name}": df for name, df in self.final_tables(as_of).items()}, "overwrite")
