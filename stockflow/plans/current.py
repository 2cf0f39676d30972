"""Stored tables that stay current while lines are posted run by run.

A run (a micro-batch) writes its outcomes and what it adds to stocks and order
totals, then enters them in a list; that entry is the commit.  Tables are read as
the given ones plus all that was added, so they are right between any two runs.
Now and then the additions so far are summed up, and later readers take the sum
instead.  A run therefore costs what its own lines need, however many came before.

A run that is already in the list is not posted again.  One that failed on its way
left only files that no entry names.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.expr import line_value
from stockflow.operators.ids import dense_ids
from stockflow.plans import posting
from stockflow.schema import MONEY_SUM
from stockflow.sources.tables import Tables

#: Runs after which their additions are summed up.
RUNS_BETWEEN_SUMS = 20

_LIST = "run long, name string, folder string, last_item long"
_ADDED = "table_name string, id long, units long, value decimal(18,2)"


class CurrentTables:
    """``base`` with the lines posted so far under the folder ``root``."""

    def __init__(self, spark: SparkSession, base: Mapping[str, DataFrame], root: str) -> None:
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")

    def _entries(self) -> list:
        """A few rows for each run."""
        try:
            return sorted(self.spark.read.schema(_LIST).parquet(f"{self.root}/_runs").collect())
        except AnalysisException:  # no run yet
            return []

    def committed(self) -> list[int]:
        """Runs posted so far, ascending."""
        return sorted({e["run"] for e in self._entries()})

    def read(self, name: str) -> DataFrame | None:
        """All rows that runs wrote under ``name`` ("outcomes", or one of those given to ``post``)."""
        folders = [e["folder"] for e in self._entries() if e["name"] == name]
        return self.spark.read.parquet(*folders) if folders else None

    def _added(self, entries: list) -> DataFrame:
        """Units and value added to each row of the stored tables."""
        summed = [e for e in entries if e["name"] == "sum"][-1:]
        since = summed[0]["run"] if summed else -1
        folders = [e["folder"] for e in summed + [e for e in entries if e["name"] == "added" and e["run"] > since]]
        if not folders:
            return self.spark.createDataFrame([], _ADDED)
        return (self.spark.read.schema(_ADDED).parquet(*folders).groupBy("table_name", "id")
                .agg(F.sum("units").alias("units"), F.sum("value").cast(MONEY_SUM).alias("value")))

    def tables(self, as_of: dt.datetime = posting.AS_OF) -> Tables:
        """All tables as they are now; ``updated_at`` is ``as_of`` where a posting changed the row."""
        return self._tables(self._entries(), as_of)

    def _tables(self, entries: list, as_of: dt.datetime = posting.AS_OF) -> Tables:
        added, now = self._added(entries), {name: self.base[name] for name in self.base}
        for name, column, more in (("products", "stock", "units"), ("product_configurations", "stock", "units"),
                                   ("product_items", "stock", "units"), ("order_headers", "total_price", "value")):
            table = self.base[name]
            own = added.where(F.col("table_name") == name).select("id", F.col(more).alias("_more")).where("_more != 0")
            changed = {column: (F.col(column) + F.coalesce("_more", F.lit(0))).cast(table.schema[column].dataType),
                       "updated_at": F.when(F.col("_more").isNotNull(), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))}
            now[name] = table.join(own, "id", "left").withColumns(changed).select(table.columns)
        folders = [e["folder"] for e in entries if e["name"] == "outcomes"]
        if folders and "order_items" in self.base:
            items = self.base["order_items"]
            new = self.spark.read.parquet(*folders).where("item_id is not null").select(
                F.col("item_id").alias("id"), "order_id", "configuration_id", "price_per_unit", "quantity",
                F.col("arrival_time").alias("created_at"), F.col("arrival_time").alias("updated_at"))
            now["order_items"] = items.unionByName(new.select(items.columns))
        return Tables(now, self.spark)

    def post(self, run: int, lines: DataFrame,
             also: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Post ``lines`` as ``run``, unless it is posted already.

        No line may have been part of an earlier run.  ``also`` names further results
        to derive from the run's outcomes and to commit with them.
        """
        entries = self._entries()
        if any(e["run"] == run for e in entries):
            return
        folder = f"{self.root}/runs/{run}-{uuid.uuid4().hex}"
        lines.write.parquet(f"{folder}/lines")
        lines = self.spark.read.schema(lines.schema).parquet(f"{folder}/lines")
        t = self._tables(entries)
        asked = lines.select("configuration_id").distinct()
        t = t.replace(product_items=t["product_items"].join(asked, "configuration_id", "left_semi"))
        outcomes = posting.post_lines(t, f"{folder}/posting", lines).outcomes

        start = max((e["last_item"] for e in entries), default=None)
        if start is None:
            start = self.base["order_items"].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        numbered = dense_ids(outcomes.where("outcome = 'accepted'"), ["seq"], start, "item_id")
        products = self.base["product_configurations"].select(F.col("id").alias("configuration_id"), "product_id")
        (numbered.unionByName(outcomes.where("outcome != 'accepted'"), allowMissingColumns=True)
         .join(lines.select("seq", "arrival_time").dropDuplicates(["seq"]), "seq").join(products, "configuration_id", "left")
         .write.parquet(f"{folder}/outcomes"))
        outcomes = self.spark.read.parquet(f"{folder}/outcomes")
        _additions(outcomes).write.parquet(f"{folder}/added")
        new = {"outcomes": f"{folder}/outcomes", "added": f"{folder}/added"}
        for name, derive in (also or {}).items():
            derive(outcomes).write.parquet(f"{folder}/{name}")
            new[name] = f"{folder}/{name}"
        last = outcomes.agg(F.coalesce(F.max("item_id"), F.lit(start))).first()[0]
        listed = [(run, name, where, last) for name, where in new.items()]
        if len({e["run"] for e in entries}) % RUNS_BETWEEN_SUMS == RUNS_BETWEEN_SUMS - 1:
            every = [*entries, *self.spark.createDataFrame(listed, _LIST).collect()]
            self._added(every).write.parquet(f"{folder}/sum")
            listed.append((run, "sum", f"{folder}/sum", last))
        self.spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")


def _additions(outcomes: DataFrame) -> DataFrame:
    """What accepted lines add to the stock of configurations, products and batches and to order totals."""
    units = -F.col("quantity").cast("long")

    def row(table: str, key: str, units, value, where=None):
        entry = F.struct(F.lit(table).alias("table_name"), F.col(key).alias("id"), units.cast("long").alias("units"),
                         value.cast(MONEY_SUM).alias("value"))
        return entry if where is None else F.when(where, entry)

    rows = F.array_compact(F.array(
        row("product_configurations", "configuration_id", units, F.lit(0)),
        row("products", "product_id", units, F.lit(0), F.col("product_stock_after").isNotNull()),
        row("product_items", "batch_id", units, F.lit(0), F.col("batch_id").isNotNull()),
        row("order_headers", "order_id", F.lit(0), line_value("price_per_unit", "quantity"))))
    return (outcomes.where("outcome = 'accepted'").select(F.inline(rows)).groupBy("table_name", "id")
            .agg(F.sum("units").alias("units"), F.sum("value").cast(MONEY_SUM).alias("value")))
