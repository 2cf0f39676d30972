"""Order posting against the sequential model and a hand-worked case."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from stockflow.plans import posting
from stockflow.schema import spec
from stockflow.session import run_folder
from stockflow.sources.tables import Tables, load_tables
from tests.conftest import data_dir
from tests.posting_model import model_from_tables

D = decimal.Decimal


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def posted(spark, request):
    t = load_tables(spark, data_dir(request.param))
    folder = run_folder(spark, "test_post")
    out = posting.post_order_lines(t, folder)
    return t, folder, {r["seq"]: r for r in out.collect()}


def test_outcomes_match_sequential_model(posted):
    t, _, got = posted
    want, _ = model_from_tables(t)
    assert set(got) == set(want)
    for seq, w in want.items():
        g = got[seq]
        assert g["outcome"] == w["outcome"], seq
        assert g["batch_id"] == w["batch_id"], seq
        assert g["price_per_unit"] == w["price"], seq


def test_written_state_matches_model(spark, posted):
    t, folder, _ = posted
    _, state = model_from_tables(t)
    configs = {r["id"]: r["stock"] for r in spark.read.parquet(f"{folder}/product_configurations").collect()}
    assert configs == state["configs"]
    products = {r["id"]: r["stock"] for r in spark.read.parquet(f"{folder}/products").collect()}
    assert products == state["products"]
    batches = {r["id"]: r["stock"] for r in spark.read.parquet(f"{folder}/product_items").collect()}
    assert batches == state["batches"]
    totals = {r["id"]: r["total_price"] for r in spark.read.parquet(f"{folder}/order_headers").collect()}
    assert totals == state["totals"]


def test_appended_lines_have_dense_ids(spark, posted):
    t, folder, got = posted
    new = spark.read.parquet(f"{folder}/order_items_appended").orderBy("id").collect()
    accepted = sorted(s for s, r in got.items() if r["outcome"] == "accepted")
    top = t["order_items"].agg(F.max("id")).first()[0]
    assert [r["id"] for r in new] == list(range(top + 1, top + 1 + len(accepted)))


def test_admission_stocks_match_model(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    got = {r["seq"]: r for r in posting.admit_order_lines(t, run_folder(spark, "t")).collect()}
    want, _ = model_from_tables(t, allocate=False)
    for seq, w in want.items():
        assert got[seq]["outcome"] == w["outcome"]
        assert got[seq]["config_stock_after"] == w["config_stock_after"]
        assert got[seq]["product_stock_after"] == w["product_stock_after"]


def test_first_fit_matches_brute_force(spark):
    t = load_tables(spark, data_dir("odd"))
    got = {r["seq"]: r["batch_id"] for r in posting.first_fit_batch(t).collect()}
    batches = [r.asDict() for r in t["product_items"].collect()]
    for ln in t["incoming_order_lines"].collect():
        fits = [b for b in batches if b["configuration_id"] == ln["configuration_id"]
                and ln["quantity"] is not None and b["stock"] >= ln["quantity"]]
        best = min(fits, key=lambda b: (b["created_at"], b["id"]))["id"] if fits else None
        assert got[ln["seq"]] == best, ln["seq"]


def _golden_tables(spark):
    """The hand-worked posting case: two products, three variants, five batches."""
    def day(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    t0 = day(1)

    def df(name, rows):
        return spark.createDataFrame(rows, spec(name).struct)

    return Tables({
        "products": df("products", [(1, "P1", None, True, D("1.00"), 20, t0, t0),
                                    (2, "P2", None, True, D("1.00"), 100, t0, t0)]),
        "product_configurations": df("product_configurations", [
            (1, 1, "C1", True, D("10.00"), 15, t0, t0),
            (2, 1, "C2", False, D("25.50"), 10, t0, t0),
            (3, 2, "C3", True, D("7.25"), 50, t0, t0)]),
        "product_items": df("product_items", [
            (1, 1, 1, None, 3, day(1), t0), (2, 1, 1, None, 8, day(2), t0),
            (3, 1, 1, None, 8, day(2), t0), (4, 2, 1, None, 4, day(1), t0),
            (5, 2, 1, None, 4, day(2), t0)]),
        "order_headers": df("order_headers", [(o, 1, D("0.00"), t0, "new", t0, t0) for o in (1, 2, 3)]),
        "order_items": df("order_items", []),
        "incoming_order_lines": df("incoming_order_lines", [
            (s, o, c, p, q, t0, t0) for s, o, c, p, q in [
                (1, 1, 1, None, 5), (2, 1, 1, D("0.00"), 3), (3, 1, 2, D("20.00"), 6),
                (4, 2, 1, None, 8), (5, 2, 1, None, 7), (6, 2, 1, D("9.99"), 4),
                (7, 2, 2, None, -2), (8, 2, 99, D("5.00"), 1), (9, 2, 99, None, 1),
                (10, 99, 3, None, 1), (11, 2, 3, None, 2),
                (6, 2, 1, D("9.99"), 4)]]),  # a replayed copy of seq 6
    })


def test_golden_case(spark):
    t = _golden_tables(spark)
    folder = run_folder(spark, "golden")
    got = {r["seq"]: r for r in posting.post_order_lines(t, folder).collect()}
    expected = {
        1: ("accepted", D("10.00"), 2), 2: ("accepted", D("10.00"), 1),
        3: ("accepted", D("20.00"), None), 4: ("config_stock", None, None),
        5: ("product_stock", None, None), 6: ("accepted", D("9.99"), 3),
        7: ("accepted", D("25.50"), 4), 8: ("foreign_key", None, None),
        9: ("not_null", None, None), 10: ("foreign_key", None, None),
        11: ("accepted", D("7.25"), None),
    }
    assert {s: (r["outcome"], r["price_per_unit"], r["batch_id"]) for s, r in got.items()} == expected
    def read(name, column):
        return [r[column] for r in spark.read.parquet(f"{folder}/{name}").orderBy("id").collect()]

    assert read("products", "stock") == [4, 98]
    assert read("product_configurations", "stock") == [3, 6, 48]
    assert read("product_items", "stock") == [0, 3, 4, 6, 4]
    assert read("order_headers", "total_price") == [D("200.00"), D("3.46"), D("0.00")]


def test_exception_and_allocation_reports_match_model(spark):
    t = load_tables(spark, data_dir("odd"))
    want, _ = model_from_tables(t)
    result = posting.post_lines(t, run_folder(spark, "reports"))
    day = {r["seq"]: r["arrival_time"].date() for r in t["incoming_order_lines"].collect()}
    cfg = {r["seq"]: r["configuration_id"] for r in t["incoming_order_lines"].collect()}
    qty = {r["seq"]: r["quantity"] for r in t["incoming_order_lines"].collect()}
    exp = {}
    for seq, w in want.items():
        if w["outcome"] == "accepted":
            continue
        key = (w["outcome"], cfg[seq], day[seq])
        lines, units, missing = exp.get(key, (0, None, None))
        q = qty[seq]
        units = (units or 0) + q if q is not None else units
        gap = None
        if w["outcome"] == "config_stock":
            gap = q - w["config_stock_after"]
        elif w["outcome"] == "product_stock":
            gap = q - w["product_stock_after"]
        missing = (missing or 0) + gap if gap is not None else missing
        exp[key] = (lines + 1, units, missing)
    got = {(r["reason"], r["configuration_id"], r["day"]): (r["lines"], r["units"], r["missing_units"])
           for r in posting.posting_exceptions_report(t, result).collect()}
    assert got == exp
    wh = {r["id"]: r["storage_field_id"] for r in t["product_items"].collect()}
    alloc = {}
    for seq, w in want.items():
        if w["batch_id"] is not None:
            key = (wh[w["batch_id"]], day[seq])
            n, u = alloc.get(key, (0, 0))
            alloc[key] = (n + 1, u + qty[seq])
    got_a = {(r["storage_field_id"], r["day"]): (r["lines"], r["units"])
             for r in posting.batch_allocation_by_warehouse(t, result).collect()}
    assert got_a == alloc


def test_journal_movements_add_up_to_the_stock_changes(spark):
    t = load_tables(spark, data_dir("odd"))
    want, state = model_from_tables(t)
    result = posting.post_lines(t, run_folder(spark, "journal"))
    j = posting.stock_movement_journal(t, result)
    for level, table, final in (("configuration", "product_configurations", state["configs"]),
                                ("product", "products", state["products"]),
                                ("batch", "product_items", state["batches"])):
        start = {r["id"]: r["stock"] for r in t[table].collect()}
        moved = {r["entity_id"]: r["c"] for r in
                 j.where(F.col("level") == level).groupBy("entity_id")
                 .agg(F.sum("change").alias("c")).collect()}
        for k, v in final.items():
            assert start[k] + moved.get(k, 0) == v, (level, k)
    assert j.where(F.col("stock_before") + F.col("change") != F.col("stock_after")).count() == 0


def test_outcomes_do_not_depend_on_partitioning(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out = posting.post_order_lines(t, run_folder(spark, f"parts-{n}"))
            runs.append(sorted(map(tuple, out.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]
