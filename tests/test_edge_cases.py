"""Edge cases of the bulk changes, checks and reports on rows built here."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from stockflow.plans import changes, quality, sales, scheduled
from stockflow.plans.posting import post_order_lines
from stockflow.schema import STORED_TABLES, spec
from stockflow.session import run_folder
from stockflow.sources.tables import Tables

D = decimal.Decimal
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, spec(name).struct)


def empty_tables(spark, **given):
    frames = {n: frame(spark, n, []) for n in STORED_TABLES + ("incoming_order_lines",)}
    frames.update({k: frame(spark, k, v) for k, v in given.items()})
    return Tables(frames, spark)


def test_defaults_fill_omitted_columns_only(spark):
    rows = spark.createDataFrame([(1, 5, D("1.00"), None)],
                                 "client_id long, id long, total_price decimal(12,2), status string")
    out = changes.apply_defaults(rows, "order_headers", T0).first()
    assert out["status"] is None  # given explicitly as NULL, so kept
    omitted = changes.apply_defaults(rows.drop("status"), "order_headers", T0).first()
    assert omitted["status"] == "new" and omitted["created_at"] == T0.replace(tzinfo=None)


def test_price_migration_rounds_half_away_from_zero(spark):
    t = empty_tables(spark, products=[(i, "p", None, True, D(p), 1, T0, T0) for i, p in
                                      enumerate(["10.49", "10.50", "-10.50"], 1)])
    report, _ = changes.migrate_prices(t)
    assert [r["new_price"] for r in report.orderBy("id").collect()] == [10, 11, -11]


def test_row_rules(spark):
    t = empty_tables(
        spark,
        products=[(1, "ok", None, True, D("1.00"), -1, T0, T0),
                  (2, "x" * 101, None, True, D("1.00"), 0, T0, T0)],
        order_headers=[(1, 1, D("0.00"), T0, "lost", T0, T0), (2, 1, D("0.00"), T0, "Paid ", T0, T0)],
        client_accounts=[(1, "a", "b", None, None, None, None, T0, T0)],
        product_items=[(1, 1, 1, None, -1, T0, T0)],
        order_items=[(1, 1, 1, D("1.00"), -2, T0, T0)])
    got = {(r["table_name"], r["row_key"], r["rule"]) for r in quality.validate_rows(t).collect()}
    assert got == {("products", "1", "range:stock"), ("products", "2", "length:name"),
                   ("order_headers", "1", "enum:status"),
                   ("client_accounts", "1", "not_null:phone")}


def test_unique_email_under_collation(spark):
    # Made-up accounts for the test: the addresses and phones belong to no one.
    emails = ["ann@example.com", "ANN@example.com", "ánn@example.com", "ann@example.com ",
              None, None]
    t = empty_tables(spark, client_accounts=[
        (i, "a", "b", None, None, f"+3800000000{i}", e, T0 + dt.timedelta(seconds=i), T0)
        for i, e in enumerate(emails, 1)])
    got = {(r["row_key"], r["holder_key"]) for r in quality.validate_unique(t).collect()
           if r["key_name"] == "email"}
    assert got == {("2", "1"), ("3", "1"), ("4", "1")}


def test_different_rows_with_one_id_clash_and_copies_do_not(spark):
    later = T0 + dt.timedelta(microseconds=1)
    t = empty_tables(spark, products=[
        (1, "a", None, True, D("1"), 5, T0, T0), (1, "b", None, True, D("1"), 5, later, T0),
        (2, "c", None, True, D("1"), 5, T0, T0), (2, "c", None, True, D("1"), 5, T0, T0),
        (3, "d", None, True, D("1"), 5, T0, T0), (3, "d", None, True, D("1"), 5, T0, later)])
    got = [tuple(r) for r in quality.validate_unique(t).collect()]
    assert sorted(got) == [("products", "id", "1", "1", "1"), ("products", "id", "3", "3", "3")]


def test_upsert_replaces_counts(spark):
    t = empty_tables(spark, manufacturing_used_materials=[(1, 1, 1, T0, 10), (1, 1, 3, T0, 11),
                                                          (1, 1, 3, T0, 11)])
    r = changes.resolve_used_materials(t).first()
    assert (r["count"], r["entry_seq"], r["reports"]) == (3, 11, 2)


def test_update_to_same_value_keeps_updated_at(spark):
    t = empty_tables(spark, order_headers=[(1, 1, D("0"), T0, "cancelled", T0, T0),
                                           (2, 1, D("0"), T0, "new", T0, T0)])
    out = changes.update_rows(t["order_headers"], F.lit(True), {"status": F.lit("cancelled")})
    got = {r["id"]: (r["changed"], r["updated_at"]) for r in out.collect()}
    assert got[1] == (False, T0.replace(tzinfo=None))
    assert got[2][0] is True and got[2][1] == dt.datetime(2026, 1, 1)


def test_recompute_keeps_total_of_order_without_lines(spark):
    t = empty_tables(spark, order_headers=[(1, 1, D("5.00"), T0, "new", T0, T0)])
    report, _ = changes.recompute_totals(t)
    r = report.first()
    assert (r["new_total"], r["changed"]) == (D("5.00"), False)


def test_row_counts_include_empty_tables(spark):
    t = empty_tables(spark, products=[(1, "p", None, True, D("1"), 1, T0, T0)])
    got = {r["Table"]: r["Rows"] for r in changes.table_row_counts(t).collect()}
    assert got["products"] == 1 and got["order_items"] == 0 and len(got) == 11


@pytest.mark.parametrize("client", [999, None])
def test_unknown_client_has_no_orders(spark, client):
    t = empty_tables(spark, order_headers=[(1, 1, D("0"), T0, "new", T0, T0)])
    assert sales.orders_by_client(t, client).count() == 0


def test_cascade_keeps_dangling_rows_and_totals(spark):
    t = empty_tables(
        spark,
        products=[(1, "p1", None, True, D("1"), 5, T0, T0), (2, "p2", None, True, D("1"), 5, T0, T0)],
        product_configurations=[(1, 1, "c1", True, D("1"), 5, T0, T0),
                                (3, 2, "c3", True, D("1"), 5, T0, T0),
                                (4, 77, "dangling", True, D("1"), 5, T0, T0)],
        product_items=[(1, 1, 1, None, 1, T0, T0), (2, 3, 1, None, 1, T0, T0)],
        manufacturing_items=[(1, 1, None, "new", 1, T0, T0)],
        manufacturing_used_materials=[(1, 1, 1, T0, 1)],
        order_headers=[(1, 1, D("9.00"), T0, "new", T0, T0)],
        order_items=[(1, 1, 1, D("1"), 1, T0, T0), (11, 1, 3, D("1"), 1, T0, T0)])
    kept = changes.cascade_delete(t, "products", F.col("id") == 1)
    ids = {n: sorted(r[0] for r in kept[n].select(spec(n).row_key).collect()) for n in kept}
    assert ids["product_configurations"] == [3, 4]
    assert ids["order_items"] == [11]
    assert ids["product_items"] == [2]
    assert ids["manufacturing_items"] == [] and ids["manufacturing_used_materials"] == []
    assert kept["order_headers"].first()["total_price"] == D("9.00")


def test_daily_runs_equal_one_posting_and_rerun_is_idempotent(spark):
    def day(d, h=0):
        return dt.datetime(2025, 10, d, h, tzinfo=dt.timezone.utc)

    t = empty_tables(
        spark,
        products=[(1, "p", None, True, D("1"), 10, T0, T0)],
        product_configurations=[(1, 1, "c", True, D("2.00"), 8, T0, T0)],
        product_items=[(1, 1, 1, None, 3, T0, T0), (2, 1, 1, None, 5, day(1), T0)],
        order_headers=[(1, 1, D("0"), T0, "new", T0, T0)],
        incoming_order_lines=[(1, 1, 1, None, 4, day(1), day(1, 1)),
                              (2, 1, 1, None, 3, day(1), day(1, 2)),
                              (3, 1, 1, None, 3, day(2), day(2, 5)),
                              (3, 1, 1, None, 3, day(2), day(2, 5)),
                              (4, 1, 1, None, 1, day(3), day(3, 1))])
    root = run_folder(spark, "daily-test")
    daily = {r["seq"]: (r["outcome"], r["batch_id"])
             for r in scheduled.post_daily_order_lines(t, root).collect()}
    once = {r["seq"]: (r["outcome"], r["batch_id"])
            for r in post_order_lines(t, run_folder(spark, "once")).collect()}
    assert daily == once == {1: ("accepted", 2), 2: ("accepted", 1), 3: ("config_stock", None),
                             4: ("accepted", 2)}
    ledger = scheduled.DailyLedger(spark, t, root)
    totals = spark.read.parquet(f"{root}/totals")
    assert {(r["run_key"], r["order_id"]): r["added"] for r in totals.collect()} == {
        (20251001, 1): D("14.00"), (20251003, 1): D("2.00")}
    ledger.post_day(20251002)
    again = {r["seq"]: (r["outcome"], r["batch_id"])
             for r in scheduled.daily_outcomes(ledger).collect()}
    assert again == daily
    stock = ledger.final_tables()["product_configurations"].first()["stock"]
    assert stock == 0


def test_daily_runs_pass_on_one_stock_row_for_all_batches_of_a_configuration(spark):
    t = empty_tables(
        spark,
        products=[(1, "p", None, True, D("1"), 900, T0, T0)],
        product_configurations=[(1, 1, "c", True, D("2.00"), 900, T0, T0), (2, 1, "d", False, D("2.00"), 5, T0, T0)],
        product_items=[(k, 1 + k % 2, 1, None, k, T0, T0) for k in range(1, 101)],
        order_headers=[(1, 1, D("0"), T0, "new", T0, T0)],
        incoming_order_lines=[(k, 1, 1, None, 50, T0, T0 + dt.timedelta(days=k)) for k in (1, 2)])
    root = run_folder(spark, "daily-stock")
    assert {r["batch_id"] for r in scheduled.post_daily_order_lines(t, root).collect()} == {50, 52}
    runs = spark.read.parquet(f"{root}/fold").where("rtype = 'stock'")
    assert {r["count"] for r in runs.groupBy("run_key").count().collect()} == {1 + 2 + 2}
    last = scheduled.DailyLedger(spark, t, root)
    stock = {r["id"]: r["stock"] for r in last.stock_state(last.committed()[-1]).where("rtype = 'batch'").collect()}
    assert stock == {k: {50: 0, 52: 2}.get(k, k) for k in range(1, 101)}


def test_migrate_schema_rounds_decimal_to_int(spark):
    df = spark.createDataFrame([(D("10.49"),), (D("10.50"),), (D("-10.50"),)], "price decimal(12,2)")
    got = [r["price"] for r in changes.migrate_schema(df, {"price": "int"}).collect()]
    assert got == [10, 11, -11]


def test_upsert_rows_last_value_wins(spark):
    stored = spark.createDataFrame([(1, 1, 1)], "job long, material long, count int")
    new = spark.createDataFrame([(1, 1, 3, 5), (2, 1, 2, 6), (2, 1, 4, 7)],
                                "job long, material long, count int, seq long")
    got = sorted(map(tuple, changes.upsert_rows(stored, new, ["job", "material"], "seq").collect()))
    assert got == [(1, 1, 3), (2, 1, 4)]


def test_insert_rows_checks_each_row_and_numbers_the_rest(spark):
    # Made-up accounts for the test: the addresses and phones belong to no one.
    t = empty_tables(spark, client_accounts=[
        (1, "a", "b", None, None, "+380000000001", "ann@example.com", T0, T0)])
    rows = spark.createDataFrame(
        [(10, "c", "d", "+380000000002", "ANN@example.com "),   # email taken under the collation
         (11, "e", "f", "+380000000003", "bob@example.com"),
         (12, "g", "h", "+380000000003", "carl@example.com"),   # phone taken by the row before
         (13, "i", "j", None, "dan@example.com"),               # phone missing
         (14, "k", "l", "+380000000005", None)],
        "req long, first_name string, last_name string, phone string, email string")
    table, rejected = changes.insert_rows(t, "client_accounts", rows, ["req"], T0)
    got = {r["id"]: r["email"] for r in table.collect()}
    assert got == {1: "ann@example.com", 2: "bob@example.com", 3: None}
    why = {r["req"]: sorted(r["_rules"]) for r in rejected.collect()}
    assert why == {10: ["unique:email"], 12: ["unique:phone"], 13: ["not_null:phone"]}


def test_update_through_a_join(spark):
    t = empty_tables(spark, product_configurations=[(1, 1, "a", True, D("1"), 5, T0, T0),
                                                    (2, 1, "b", False, D("1"), 7, T0, T0),
                                                    (3, 1, "c", False, D("1"), 9, T0, T0)])
    deltas = spark.createDataFrame([(1, 2), (2, 0)], "id long, units long")
    out = changes.update_from(t["product_configurations"], deltas, "id",
                              {"stock": F.col("stock") - F.col("src_units")})
    got = {r["id"]: (r["stock"], r["changed"]) for r in out.collect()}
    assert got == {1: (3, True), 2: (7, False), 3: (9, False)}
