"""Runnable jobs: one function per report or data operation.

Each job takes a ``SparkSession`` and the folder holding the table files
(``{folder}/{table}.parquet``) and returns a DataFrame.  Jobs that change
tables also write their results to ``folder``, by default a fresh one inside the
cluster's ``spark.checkpoint.dir``, and return what they wrote, read back.  They
never replace files: one-off jobs need a folder without earlier results, while
jobs that go on from where they stopped (streams, daily and versioned postings)
find their own state in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.plans import (changes, clients, fulfilment, generate, materials, operations, planning, posting,
                             production, publishing, quality, sales, scheduled)
from stockflow.streaming import order_stream
from stockflow.streaming.sources import incoming_lines_stream
from stockflow.schema import ALL_TABLES, STORED_TABLES
from stockflow.session import materialize, run_folder
from stockflow.sources import writers
from stockflow.sources.tables import Tables, load_tables, write_tables

UTC = dt.timezone.utc


def _folder(spark: SparkSession, folder: str | None, job: str) -> str:
    return folder or run_folder(spark, job)


def order_summary(spark: SparkSession, path: str) -> DataFrame:
    return sales.order_summary(load_tables(spark, path))


def orders_by_client(spark: SparkSession, path: str) -> DataFrame:
    """Orders of the client with the most orders (the lookup's test argument)."""
    t = load_tables(spark, path)
    return sales.orders_by_client(t, sales.most_frequent_client(t))


def top_selling_configurations(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_selling_configurations(load_tables(spark, path), 10)


def stock_turnover(spark: SparkSession, path: str) -> DataFrame:
    return sales.stock_turnover(load_tables(spark, path))


def daily_sales_running_total(spark: SparkSession, path: str) -> DataFrame:
    return sales.daily_sales_running_total(load_tables(spark, path))


def revenue_rollup_by_product(spark: SparkSession, path: str) -> DataFrame:
    return sales.revenue_rollup_by_product(load_tables(spark, path))


def basket_pairs(spark: SparkSession, path: str) -> DataFrame:
    return sales.basket_pairs(load_tables(spark, path))


def price_deviation_from_catalog(spark: SparkSession, path: str) -> DataFrame:
    return sales.price_deviation_from_catalog(load_tables(spark, path))


def order_size_distribution(spark: SparkSession, path: str) -> DataFrame:
    return sales.order_size_distribution(load_tables(spark, path))


def order_total_mismatches(spark: SparkSession, path: str) -> DataFrame:
    return sales.order_total_mismatches(load_tables(spark, path))


def client_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return sales.client_lifetime_value(load_tables(spark, path))


def monthly_revenue_by_status(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_revenue_by_status(load_tables(spark, path))


def order_fulfillment_time(spark: SparkSession, path: str) -> DataFrame:
    return sales.order_fulfillment_time(load_tables(spark, path))


def top_clients_per_month(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_clients_per_month(load_tables(spark, path))


def dormant_clients(spark: SparkSession, path: str) -> DataFrame:
    return sales.dormant_clients(load_tables(spark, path))


def monthly_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_cohort_retention(load_tables(spark, path))


def backorder_exposure(spark: SparkSession, path: str) -> DataFrame:
    return sales.backorder_exposure(load_tables(spark, path))


def approx_distinct_buyers_per_configuration(spark: SparkSession, path: str) -> DataFrame:
    return sales.approx_distinct_buyers_per_configuration(load_tables(spark, path))


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return sales.approx_order_value_quantiles(load_tables(spark, path))


def approx_heavy_configurations(spark: SparkSession, path: str) -> DataFrame:
    return sales.approx_heavy_configurations(load_tables(spark, path))


def sample_orders_by_status(spark: SparkSession, path: str) -> DataFrame:
    return sales.sample_orders_by_status(load_tables(spark, path))


# Posting incoming order lines.  Jobs that change tables write them under a
# fresh folder in spark.checkpoint.dir.

def fill_unit_price(spark: SparkSession, path: str) -> DataFrame:
    return posting.fill_unit_price(load_tables(spark, path))


def first_fit_batch(spark: SparkSession, path: str) -> DataFrame:
    return posting.first_fit_batch(load_tables(spark, path))


def admit_order_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return posting.admit_order_lines(load_tables(spark, path), _folder(spark, folder, "admit_order_lines"))


def allocate_batches(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return posting.allocate_batches(load_tables(spark, path), _folder(spark, folder, "allocate_batches"))


def deduct_configuration_stock(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return posting.deduct_configuration_stock(load_tables(spark, path),
                                              _folder(spark, folder, "deduct_configuration_stock"))


def deduct_product_stock(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return posting.deduct_product_stock(load_tables(spark, path),
                                        _folder(spark, folder, "deduct_product_stock"))


def increment_order_totals(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return posting.increment_order_totals(load_tables(spark, path),
                                          _folder(spark, folder, "increment_order_totals"))


def post_order_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return posting.post_order_lines(load_tables(spark, path), _folder(spark, folder, "post_order_lines"))


def posting_exceptions_report(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Post the incoming lines and report the rejected ones by reason, configuration and day."""
    t = load_tables(spark, path)
    result = posting.post_lines(t, _folder(spark, folder, "posting_exceptions_report"))
    return posting.posting_exceptions_report(t, result)


def stock_movement_journal(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Post the incoming lines and list every stock change with its before and after."""
    t = load_tables(spark, path)
    result = posting.post_lines(t, _folder(spark, folder, "stock_movement_journal"))
    return posting.stock_movement_journal(t, result)


def batch_allocation_by_warehouse(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Post the incoming lines and report units taken per warehouse and day."""
    t = load_tables(spark, path)
    result = posting.post_lines(t, _folder(spark, folder, "batch_allocation_by_warehouse"))
    return posting.batch_allocation_by_warehouse(t, result)


def publish_posted_tables(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Post the incoming lines as a complete new version of the stored tables and list what changed.

    Called again with the same ``folder``, it goes on from the version it finds there.
    """
    return publishing.publish_posted_tables(load_tables(spark, path), _folder(spark, folder, "publish_posted_tables"))


def reverse_cancelled_orders(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Undo the posted lines of cancelled orders; a second call with the same ``folder`` undoes nothing twice."""
    return publishing.reverse_cancelled_orders(load_tables(spark, path),
                                               _folder(spark, folder, "reverse_cancelled_orders"))


def release_production_jobs(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Release waiting production jobs, oldest first, as far as the raw materials in stock allow."""
    return production.release_production_jobs(load_tables(spark, path), _folder(spark, folder, "release_production_jobs"))


def warehouse_transfer_suggestions(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Suggest stock transfers from warehouses nobody orders from to those that ran short."""
    return fulfilment.warehouse_transfer_suggestions(load_tables(spark, path),
                                                     _folder(spark, folder, "warehouse_transfer_suggestions"))


def promise_waiting_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Promise the units of open production jobs to sold lines that found no batch."""
    return fulfilment.promise_waiting_lines(load_tables(spark, path), _folder(spark, folder, "promise_waiting_lines"))


def trace_recalled_materials(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Trace every raw material to the clients who received goods made with it."""
    return materials.trace_recalled_materials(load_tables(spark, path), _folder(spark, folder, "trace_recalled_materials"))


def find_suspect_materials(spark: SparkSession, path: str) -> DataFrame:
    return materials.find_suspect_materials(load_tables(spark, path))


def supplier_lead_time_report(spark: SparkSession, path: str) -> DataFrame:
    return materials.supplier_lead_time_report(load_tables(spark, path))


def build_sales_table(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Build and write the analysts' sales table."""
    return materialize(sales.build_sales_table(load_tables(spark, path)),
                       f"{_folder(spark, folder, 'build_sales_table')}/sales")


# Data quality and loading.

def validate_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_rows(load_tables(spark, path))


def validate_unique(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_unique(load_tables(spark, path))


def validate_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_foreign_keys(load_tables(spark, path))


def ingest_operational_tables(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return quality.ingest_operational_tables(spark, path, _folder(spark, folder, "ingest"))


# Bulk changes.

def apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Incoming lines as order_items inserts that omit id and the audit columns."""
    rows = changes.incoming_as_inserts(load_tables(spark, path))
    out = changes.apply_defaults(rows, "order_items", dt.datetime(2026, 1, 1, tzinfo=UTC))
    return out.select("seq", "order_id", "configuration_id", "price_per_unit", "quantity",
                      "created_at", "updated_at")


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """Ids for the orders that incoming lines name but no header carries yet."""
    t = load_tables(spark, path)
    return changes.assign_ids(changes.orders_to_create(t), "request_key", "first_seq",
                              t["order_headers"]).select("request_key", "first_seq", "new_id")


def insert_order_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return changes.insert_order_lines(load_tables(spark, path),
                                      _folder(spark, folder, "insert_order_lines"))


def update_order_status(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Cancel orders still new that were placed before 2025-12-20."""
    t = load_tables(spark, path)
    out = changes.cancel_stale_orders(t, dt.datetime(2025, 12, 20, tzinfo=UTC),
                                      dt.datetime(2026, 1, 1, tzinfo=UTC))
    folder = _folder(spark, folder, "update_order_status")
    out.drop("changed").write.parquet(f"{folder}/order_headers")
    return out.select("id", "status", "updated_at", "changed")


def upsert_used_materials(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    out = changes.resolve_used_materials(load_tables(spark, path))
    folder = _folder(spark, folder, "upsert_used_materials")
    out.write.parquet(f"{folder}/manufacturing_used_materials")
    return spark.read.parquet(f"{folder}/manufacturing_used_materials")


def _write_and_report(spark: SparkSession, t: Tables, kept: dict, names, verb: str,
                      job: str) -> DataFrame:
    folder = run_folder(spark, job)
    write_tables(kept, folder, names)
    after = load_tables(spark, folder)
    return changes.change_report(t, after, names, verb)


def cascade_delete_products(spark: SparkSession, path: str) -> DataFrame:
    """Delete every product whose id is divisible by 50, with all its dependents."""
    t = load_tables(spark, path)
    kept = changes.cascade_delete(t, "products", F.col("id") % 50 == 0)
    return _write_and_report(spark, t, kept, STORED_TABLES, "deleted", "cascade_delete_products")


def cascade_delete_clients(spark: SparkSession, path: str) -> DataFrame:
    """Delete every client whose id is divisible by 97, with their orders and lines."""
    t = load_tables(spark, path)
    names = ("client_accounts", "order_headers", "order_items")
    kept = changes.cascade_delete(t, "client_accounts", F.col("id") % 97 == 0, names)
    return _write_and_report(spark, t, kept, names, "deleted", "cascade_delete_clients")


def purge_orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    kept = changes.purge_orphans(t)
    return _write_and_report(spark, t, kept, STORED_TABLES, "removed", "purge_orphan_rows")


def recompute_order_totals(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    report, headers = changes.recompute_totals(load_tables(spark, path))
    folder = _folder(spark, folder, "recompute_order_totals")
    headers.write.parquet(f"{folder}/order_headers")
    return report


def dedupe_order_items(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    folder = _folder(spark, folder, "dedupe_order_items")
    load_tables(spark, path)["order_items"].distinct().write.parquet(
        f"{folder}/order_items")
    return spark.read.parquet(f"{folder}/order_items")


def dedupe_incoming_lines(spark: SparkSession, path: str) -> DataFrame:
    return changes.dedupe_incoming(load_tables(spark, path))


def migrate_catalog_prices(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    report, tables = changes.migrate_prices(load_tables(spark, path))
    folder = _folder(spark, folder, "migrate_catalog_prices")
    write_tables(tables, folder)
    return report


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return changes.table_row_counts(load_tables(spark, path))


def key_bounds(spark: SparkSession, path: str) -> DataFrame:
    return changes.key_bounds(load_tables(spark, path), ALL_TABLES)


def configuration_stock(spark: SparkSession, path: str) -> DataFrame:
    """Stock of configuration 1017."""
    return changes.configuration_stock(load_tables(spark, path), 1017)


def write_documented_tables(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    t = load_tables(spark, path)
    folder = _folder(spark, folder, "write_documented_tables")
    writers.write_documented(t, folder)
    return writers.describe_written(spark, folder)


CLUSTER_KEYS = (("order_headers", ("client_id", "order_date")),
                ("order_items", ("order_id",)),
                ("product_items", ("configuration_id",)))


def write_clustered_tables(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    t = load_tables(spark, path)
    folder = _folder(spark, folder, "write_clustered_tables")
    parts = []
    for name, keys in CLUSTER_KEYS:
        writers.write_clustered(t[name], keys, f"{folder}/{name}.parquet")
        parts.append(spark.read.parquet(f"{folder}/{name}.parquet")
                     .agg(F.count("*").alias("rows_written"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(",".join(keys)).alias("cluster_keys"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Inventory, production and catalog reports.

def warehouse_stock_by_configuration(spark: SparkSession, path: str) -> DataFrame:
    return operations.warehouse_stock_by_configuration(load_tables(spark, path))


def stock_level_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return operations.stock_level_reconciliation(load_tables(spark, path))


def batch_aging(spark: SparkSession, path: str) -> DataFrame:
    return operations.batch_aging(load_tables(spark, path))


def manufacturing_status_summary(spark: SparkSession, path: str) -> DataFrame:
    return operations.manufacturing_status_summary(load_tables(spark, path))


def manufacturing_throughput(spark: SparkSession, path: str) -> DataFrame:
    return operations.manufacturing_throughput(load_tables(spark, path))


def raw_material_consumption(spark: SparkSession, path: str) -> DataFrame:
    return operations.raw_material_consumption(load_tables(spark, path))


def raw_material_shortfall(spark: SparkSession, path: str) -> DataFrame:
    return operations.raw_material_shortfall(load_tables(spark, path))


def material_usage_per_unit(spark: SparkSession, path: str) -> DataFrame:
    return operations.material_usage_per_unit(load_tables(spark, path))


def defect_losses_by_configuration(spark: SparkSession, path: str) -> DataFrame:
    return operations.defect_losses_by_configuration(load_tables(spark, path))


def defect_rate_by_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return operations.defect_rate_by_warehouse(load_tables(spark, path))


def catalog_consistency(spark: SparkSession, path: str) -> DataFrame:
    return operations.catalog_consistency(load_tables(spark, path))


# Duplicate clients.

def duplicate_client_candidates(spark: SparkSession, path: str) -> DataFrame:
    return clients.duplicate_client_candidates(load_tables(spark, path))


def link_duplicate_clients(spark: SparkSession, path: str) -> DataFrame:
    return clients.link_duplicate_clients(load_tables(spark, path))


def merge_duplicate_clients(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Merge linked duplicate accounts into one each and move their orders there."""
    return clients.merge_duplicate_clients(load_tables(spark, path), _folder(spark, folder, "merge_duplicate_clients"))


# Generation.  Clients and orders grow with ``scale``; 1 gives the default sizes.

def _typed_like(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df`` with the types that ``table`` gives the columns both have."""
    types = {f.name: f.dataType for f in table.schema.fields}
    return df.select(*[F.col(c).cast(types.get(c, df.schema[c].dataType)).alias(c)
                       for c in df.columns])


def generate_storage_fields(spark: SparkSession, path: str) -> DataFrame:
    return _typed_like(generate.generate_storage_fields(spark, 10),
                       load_tables(spark, path)["storage_fields"])


def generate_raw_materials(spark: SparkSession, path: str) -> DataFrame:
    return _typed_like(generate.generate_raw_materials(spark, 50, seed=1),
                       load_tables(spark, path)["raw_materials"])


def generate_products(spark: SparkSession, path: str) -> DataFrame:
    return _typed_like(generate.generate_products(spark, 100, seed=1),
                       load_tables(spark, path)["products"])


def generate_configurations(spark: SparkSession, path: str) -> DataFrame:
    out = generate.generate_configurations(load_tables(spark, path)["products"], seed=1)
    return out.select("id", "product_id", "name", "is_main", "price", "stock")


def generate_batches(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    out = generate.generate_batches(spark, 200_000, t["product_configurations"],
                                    t["storage_fields"], seed=1)
    return out.select("id", "configuration_id", "storage_field_id", "description", "stock")


def generate_clients(spark: SparkSession, path: str, scale: float = 1.0) -> DataFrame:
    out = _typed_like(generate.generate_clients(spark, max(1, round(20_000 * scale))),
                      load_tables(spark, path)["client_accounts"])
    return out.select("id", "first_name", "last_name", "description", "manager_id", "phone",
                      "email")


def generate_orders(spark: SparkSession, path: str, scale: float = 1.0, folder: str | None = None) -> DataFrame:
    t = load_tables(spark, path)
    orders, lines = generate.generate_orders(spark, max(1, round(500_000 * scale)),
                                             t["client_accounts"], t["product_configurations"], 4,
                                             seed=1)
    folder = _folder(spark, folder, "generate_orders")
    lines.write.parquet(f"{folder}/order_items")
    orders.write.parquet(f"{folder}/orders")
    return spark.read.parquet(f"{folder}/orders")


def generate_manufacturing_items(spark: SparkSession, path: str) -> DataFrame:
    out = generate.generate_manufacturing_items(load_tables(spark, path)["product_items"], seed=1)
    return out.select("id", "product_item_id", "description", "status", "count")


def generate_used_materials(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return generate.generate_used_materials(t["manufacturing_items"], t["raw_materials"], seed=1)


def generate_defects(spark: SparkSession, path: str) -> DataFrame:
    out = generate.generate_defects(load_tables(spark, path)["manufacturing_items"], 0.1, seed=1)
    return out.select("id", "product_item_id", "description", "losses", "count")


def seed_operational_dataset(spark: SparkSession, path: str, scale: float = 1.0, folder: str | None = None) -> DataFrame:
    """Generate and write all eleven tables at ``scale``; report their row counts."""
    tables = generate.seed_dataset(spark, scale, seed=1)
    folder = _folder(spark, folder, "seed_operational_dataset")
    write_tables(tables, folder)
    return changes.table_row_counts(load_tables(spark, folder)).select(
        F.col("Table").alias("table_name"), F.col("Rows").alias("rows"))


# Scheduled, request-driven and streaming posting.

def post_daily_order_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return scheduled.post_daily_order_lines(load_tables(spark, path),
                                            _folder(spark, folder, "post_daily_order_lines"))


def place_orders(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return scheduled.place_orders(load_tables(spark, path), _folder(spark, folder, "place_orders"))


def _incoming_stream(spark: SparkSession, path: str) -> DataFrame:
    return incoming_lines_stream(spark, path, "incoming_order_lines.parquet")


def stream_order_posting(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    ledger = order_stream.stream_order_posting(
        _incoming_stream(spark, path), load_tables(spark, path),
        _folder(spark, folder, "stream_order_posting"))
    return order_stream.posting_outcomes(ledger)


def stream_low_stock_alerts(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return order_stream.stream_low_stock_alerts(
        _incoming_stream(spark, path), load_tables(spark, path),
        _folder(spark, folder, "stream_low_stock_alerts"), threshold=10)


def stream_hourly_sales(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return order_stream.hourly_sales(_incoming_stream(spark, path),
                                     _folder(spark, folder, "stream_hourly_sales"))


def stream_order_totals(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return order_stream.order_totals(_incoming_stream(spark, path),
                                     load_tables(spark, path)["product_configurations"],
                                     _folder(spark, folder, "stream_order_totals"))


def stream_late_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return order_stream.late_lines(_incoming_stream(spark, path),
                                   _folder(spark, folder, "stream_late_lines"))


def stream_hourly_sales_watermarked(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return order_stream.hourly_sales_watermarked(_incoming_stream(spark, path),
                                                 _folder(spark, folder, "stream_hourly_sales_wm"))


# Planning models.

def forecast_configuration_demand(spark: SparkSession, path: str) -> DataFrame:
    return planning.forecast_configuration_demand(load_tables(spark, path))


def predict_job_defects(spark: SparkSession, path: str) -> DataFrame:
    return planning.predict_job_defects(load_tables(spark, path))


def material_reorder_plan(spark: SparkSession, path: str) -> DataFrame:
    return planning.material_reorder_plan(load_tables(spark, path))


def segment_clients(spark: SparkSession, path: str) -> DataFrame:
    return planning.segment_clients(load_tables(spark, path))
