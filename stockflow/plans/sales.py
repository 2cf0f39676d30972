"""Sales and client reports over orders and order lines.

"Sold lines" are the distinct order lines of orders that exist and are not
cancelled (see ``stockflow.operators.lines``).  Every report is one lazy plan:
aggregations run partially on each partition before their shuffle, so a
configuration or client that holds a large share of the lines costs one
partial row per partition, not one task holding all of its lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expr import (
    has_status, hours_between, line_value, money_sum, month_start, not_cancelled,
    status_group, whole_days,
)
from stockflow.operators.lines import distinct_lines, sold_lines
from stockflow.schema import MONEY_SUM, ORDER_STATUSES

Tables = Mapping[str, DataFrame]

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _units_revenue(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("quantity").cast("long").alias("units"),
        money_sum(line_value("price_per_unit", "quantity")).alias("revenue"))


def top_selling_configurations(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` best-selling configurations by units, then revenue, then id.

    The top-n is taken with a distributed ordered limit, so only ``n`` rows per
    partition reach the final sort.
    """
    per_config = _units_revenue(sold_lines(t), "configuration_id")
    top = per_config.orderBy(F.desc("units"), F.desc("revenue"), "configuration_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("units"), F.desc("revenue"),
                                              "configuration_id")).cast("int")
    return top.select(rank.alias("rank"), "configuration_id", "units", "revenue")


def stock_turnover(t: Tables) -> DataFrame:
    """Units sold relative to current stock per configuration (NULL at zero stock)."""
    sold = sold_lines(t).groupBy("configuration_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"))
    configs = t["product_configurations"].select(F.col("id").alias("configuration_id"), "stock")
    return (configs.join(sold, "configuration_id", "left")
            .select("configuration_id",
                    F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                    "stock",
                    F.when(F.col("stock") == 0, None)
                    .otherwise(F.coalesce("units_sold", F.lit(0)).cast("double")
                               / F.col("stock").cast("double")).alias("turnover")))


def daily_sales_running_total(t: Tables) -> DataFrame:
    """Daily units and revenue per product, with running totals over its days."""
    configs = t["product_configurations"].select(
        F.col("id").alias("configuration_id"), "product_id")
    daily = _units_revenue(
        sold_lines(t).join(configs, "configuration_id", "inner")
        .withColumn("day", F.to_date("order_date")), "product_id", "day")
    running = Window.partitionBy("product_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "product_id", "day", "units", "revenue",
        F.sum("units").over(running).cast("long").alias("running_units"),
        F.sum("revenue").over(running).cast(MONEY_SUM).alias("running_revenue"))


def revenue_rollup_by_product(t: Tables) -> DataFrame:
    """Units and revenue per configuration, subtotalled per product, with a grand total."""
    configs = t["product_configurations"].select(
        F.col("id").alias("configuration_id"), "product_id")
    lines = sold_lines(t).join(configs, "configuration_id", "left")
    agg = lines.rollup("product_id", "configuration_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        money_sum(line_value("price_per_unit", "quantity")).alias("revenue"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "configuration")
             .when(F.col("gid") == 1, "product").otherwise("total"))
    return agg.select(level.alias("level"), "product_id", "configuration_id", "units", "revenue")


def basket_pairs(t: Tables, min_orders: int = 2) -> DataFrame:
    """Pairs of configurations bought together in at least ``min_orders`` orders.

    A configuration found in fewer than ``min_orders`` orders cannot be part of
    a reported pair, so it is pruned before the self-join; each order then
    emits only the pairs that can reach the threshold.
    """
    contains = (sold_lines(t).where(F.col("quantity") > 0)
                .select("order_id", "configuration_id").distinct())
    baskets = contains.select("order_id").distinct().agg(F.count("*").alias("n"))
    frequent = (contains.groupBy("configuration_id").agg(F.count("*").alias("k"))
                .where(F.col("k") >= min_orders).select("configuration_id"))
    kept = contains.join(frequent, "configuration_id", "left_semi")
    a = kept.select("order_id", F.col("configuration_id").alias("config_a"))
    b = kept.select("order_id", F.col("configuration_id").alias("config_b"))
    pairs = (a.join(b, "order_id").where(F.col("config_a") < F.col("config_b"))
             .groupBy("config_a", "config_b").agg(F.count("*").alias("orders"))
             .where(F.col("orders") >= min_orders))
    total = baskets.select("n").scalar()
    return pairs.select("config_a", "config_b", "orders",
                        (F.col("orders").cast("double") / total.cast("double")).alias("support"))


def price_deviation_from_catalog(t: Tables) -> DataFrame:
    """How far charged prices stray from the catalog price, per configuration."""
    configs = t["product_configurations"].select(
        F.col("id").alias("configuration_id"), F.col("price").alias("catalog_price"))
    lines = distinct_lines(t["order_items"]).join(configs, "configuration_id", "inner")
    ratio = F.when(F.col("catalog_price") != 0,
                   F.col("price_per_unit").cast("double") / F.col("catalog_price").cast("double"))
    return lines.groupBy("configuration_id", "catalog_price").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("price_per_unit") != F.col("catalog_price"), 1)).alias("off_catalog"),
        F.avg(ratio).alias("avg_ratio"))


def order_size_distribution(t: Tables) -> DataFrame:
    """How many orders have zero, one, two or more distinct lines."""
    per_order = distinct_lines(t["order_items"]).groupBy("order_id").agg(
        F.count("*").alias("lines"))
    headers = t["order_headers"].select(F.col("id").alias("order_id"))
    sizes = (headers.join(per_order, "order_id", "left")
             .select(F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))
    dist = sizes.groupBy("lines").agg(F.count("*").alias("orders"))
    total = headers.agg(F.count("*")).scalar()
    return dist.select("lines", "orders",
                       (F.col("orders").cast("double") / total.cast("double")).alias("share"))


def order_line_totals(t: Tables) -> DataFrame:
    """Per order id named by a distinct line: line_total and the number of lines."""
    return distinct_lines(t["order_items"]).groupBy("order_id").agg(
        money_sum(line_value("price_per_unit", "quantity")).alias("line_total"),
        F.count("*").alias("lines"))


def order_total_mismatches(t: Tables) -> DataFrame:
    """Orders with lines whose stored total differs from the value of those lines."""
    headers = t["order_headers"].select(F.col("id").alias("order_id"),
                                        F.col("total_price").alias("stored_total"))
    joined = headers.join(order_line_totals(t), "order_id", "inner")
    return (joined.where(F.col("stored_total") != F.col("line_total"))
            .select(F.col("order_id").alias("id"), "stored_total", "line_total",
                    (F.col("stored_total") - F.col("line_total")).cast(MONEY_SUM)
                    .alias("difference"), "lines"))


def _counted_orders(t: Tables) -> DataFrame:
    return t["order_headers"].where(not_cancelled("status"))


def client_lifetime_value(t: Tables) -> DataFrame:
    """Order count, stored revenue and first and last order per client."""
    per_client = _counted_orders(t).groupBy("client_id").agg(
        F.count("*").alias("orders"), money_sum("total_price").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    clients = t["client_accounts"].select(F.col("id").alias("client_id"))
    return clients.join(per_client, "client_id", "left").select(
        "client_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        "first_order_date", "last_order_date")


def monthly_revenue_by_status(t: Tables) -> DataFrame:
    """Order counts and stored revenue per month and status group."""
    h = t["order_headers"]
    return (h.groupBy(month_start("order_date").alias("month"),
                      status_group("status", ORDER_STATUSES).alias("status"))
            .agg(F.count("*").alias("orders"), money_sum("total_price").alias("revenue")))


def order_fulfillment_time(t: Tables) -> DataFrame:
    """Hours from order to last update of shipped orders, per order month."""
    shipped = t["order_headers"].where(has_status("status", "shipped"))
    hours = hours_between("order_date", "updated_at")
    return shipped.groupBy(month_start("order_date").alias("month")).agg(
        F.count("*").alias("orders"), F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"))


def top_clients_per_month(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` clients with the highest stored revenue in each month.

    The rank filter is planned as a per-partition group limit before the
    shuffle by month, so a month with many clients sends only its local top
    ``n`` rows across the network.
    """
    per = _counted_orders(t).groupBy(month_start("order_date").alias("month"), "client_id").agg(
        money_sum("total_price").alias("revenue"), F.count("*").alias("orders"))
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), "client_id")
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("month", "rank", "client_id", "revenue", "orders"))


def dormant_clients(t: Tables, as_of: dt.datetime = AS_OF, days: int = 180) -> DataFrame:
    """Clients whose latest counted order is more than ``days`` before ``as_of``, or who have none."""
    as_of_c = F.lit(as_of).cast("timestamp")
    last = _counted_orders(t).groupBy("client_id").agg(F.max("order_date").alias("last_order_date"))
    clients = t["client_accounts"].select(F.col("id").alias("client_id"))
    cutoff = as_of_c - F.make_dt_interval(F.lit(days))
    joined = clients.join(last, "client_id", "left")
    return (joined.where(F.col("last_order_date").isNull() | (F.col("last_order_date") < cutoff))
            .select("client_id", "last_order_date",
                    whole_days("last_order_date", as_of_c).alias("days_since")))


def monthly_cohort_retention(t: Tables) -> DataFrame:
    """Share of each monthly first-order cohort that orders again k months later.

    Every cohort gets a row for each k up to the last month with counted
    orders, active or not.
    """
    active = (_counted_orders(t)
              .select("client_id", month_start("order_date").alias("month")).distinct())
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    months_after = F.months_between("month", "cohort_month").cast("int")
    per_k = (active.join(cohorts, "client_id")
             .groupBy("cohort_month", months_after.alias("months_after"))
             .agg(F.count("*").alias("active")))
    last_month = active.agg(F.max("month")).scalar()
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int")))
        .alias("months_after"))
    return (grid.join(per_k, ["cohort_month", "months_after"], "left")
            .select("cohort_month", F.col("months_after").cast("int").alias("months_after"),
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    "cohort_size",
                    (F.coalesce("active", F.lit(0)).cast("double")
                     / F.col("cohort_size").cast("double")).alias("retention")))


def backorder_exposure(t: Tables) -> DataFrame:
    """Configurations whose units on open (new or paid) orders exceed their stock."""
    open_orders = (t["order_headers"].where(has_status("status", "new", "paid"))
                   .select(F.col("id").alias("order_id")))
    lines = distinct_lines(t["order_items"]).join(open_orders, "order_id", "left_semi")
    per = lines.groupBy("configuration_id").agg(
        F.sum("quantity").cast("long").alias("open_units"),
        F.countDistinct("order_id").alias("open_orders"))
    configs = t["product_configurations"].select(F.col("id").alias("configuration_id"), "stock")
    joined = per.join(configs, "configuration_id", "left")
    return (joined.where(F.col("stock").isNull() | (F.col("open_units") > F.col("stock")))
            .select("configuration_id", "open_units", "open_orders", "stock",
                    (F.col("open_units") - F.col("stock")).cast("long").alias("shortfall")))


def order_summary(t: Tables) -> DataFrame:
    """Every order of a known client with its date, client name and stored total."""
    clients = t["client_accounts"].select(
        F.col("id").alias("client_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("client_name"))
    orders = t["order_headers"].select(F.col("id").alias("order_id"), "client_id",
                                       "order_date", "total_price")
    return orders.join(clients, "client_id", "inner").select(
        "order_id", "order_date", "client_name", "total_price")


def build_sales_table(t: Tables) -> DataFrame:
    """Every distinct order line with its order, client, product and catalog price.

    What comes from a missing order, client, configuration or product is NULL; no line is lost.
    """
    orders = t["order_headers"].select(F.col("id").alias("order_id"), "order_date", "client_id",
                                       status_group("status", ORDER_STATUSES).alias("status"))
    clients = t["client_accounts"].select(
        F.col("id").alias("client_id"), F.concat("first_name", F.lit(" "), "last_name").alias("client_name"))
    configs = t["product_configurations"].select(F.col("id").alias("configuration_id"), "product_id",
                                                 F.col("price").alias("catalog_price"))
    products = t["products"].select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (distinct_lines(t["order_items"]).join(orders, "order_id", "left").join(clients, "client_id", "left")
            .join(configs, "configuration_id", "left").join(products, "product_id", "left")
            .select(F.col("id").alias("line_id"), "order_id", "order_date", "status", "client_id", "client_name",
                    "product_id", "product_name", "configuration_id", "catalog_price", "price_per_unit", "quantity",
                    line_value("price_per_unit", "quantity").alias("amount")))


def most_frequent_client(t: Tables) -> DataFrame:
    """One row: the client id occurring most often in the order headers, ties to the lowest."""
    return (t["order_headers"].where(F.col("client_id").isNotNull())
            .groupBy("client_id").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "client_id").limit(1).select("client_id"))


def orders_by_client(t: Tables, client: int | DataFrame | None) -> DataFrame:
    """All orders of one client: id, order date, stored total and status.

    ``client`` is an id or a one-row DataFrame with a ``client_id`` column; an
    unknown or NULL id gives no rows.
    """
    h = t["order_headers"]
    if isinstance(client, DataFrame):
        one = F.broadcast(client.select("client_id").limit(1))
        h = h.join(one, "client_id", "left_semi")
    elif client is None:
        h = h.where(F.lit(False))
    else:
        h = h.where(F.col("client_id") == F.lit(client))
    return h.select("id", "order_date", "total_price", "status")


def approx_distinct_buyers_per_configuration(t: Tables, rsd: float | None = None) -> DataFrame:
    """Distinct buyers per configuration, within five percent on every row.

    Spark's HyperLogLog++ keeps no exact sparse mode, so a configuration with
    a handful of buyers can come out one off (over ten percent).  The default
    is therefore an exact two-phase distinct count: (configuration, client)
    pairs are deduplicated map-side and shuffled on both columns, so even a
    configuration bought by a third of all clients spreads over every
    partition, and only the final per-configuration count is grouped.
    ``rsd`` switches to the HyperLogLog++ sketch for callers who accept its
    error.
    """
    lines = sold_lines(t)
    if rsd is not None:
        return lines.groupBy("configuration_id").agg(
            F.approx_count_distinct("client_id", rsd).cast("double").alias("buyers_estimate"))
    pairs = lines.select("configuration_id", "client_id").where(
        F.col("client_id").isNotNull()).distinct()
    return pairs.groupBy("configuration_id").agg(F.count("*").cast("double")
                                                 .alias("buyers_estimate"))


def approx_order_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of stored order value per month.

    Uses Spark's mergeable quantile sketch; relative rank error is
    ``1 / accuracy``.
    """
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = _counted_orders(t).groupBy(month_start("order_date").alias("month")).agg(
        F.count("*").alias("orders"), q.alias("q"))
    return agg.select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_configurations(t: Tables, share: float = 0.01) -> DataFrame:
    """Configurations holding at least ``share`` of units sold (positive quantities).

    Units are summed with map-side partial aggregation, a mergeable summary
    whose size per partition is the number of configurations seen there; the
    result is exact, which meets any error bound.
    """
    per = (sold_lines(t).where(F.col("quantity") > 0).groupBy("configuration_id")
           .agg(F.sum("quantity").cast("double").alias("units_estimate")))
    total = per.agg(F.sum("units_estimate")).scalar()
    return per.where(F.col("units_estimate") >= total * F.lit(share))


def sample_orders_by_status(t: Tables, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of orders within each status group.

    Each order is kept independently when a hash of its id and the seed falls
    below ``fraction``; the decision needs no shuffle and no ordering.
    """
    from stockflow.functions.expr import uniform
    h = t["order_headers"]
    keep = uniform(seed, "order_headers", "sample", "id") < F.lit(fraction)
    return h.where(keep).withColumn("status_group", status_group("status", ORDER_STATUSES))
