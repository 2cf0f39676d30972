"""Streaming jobs: micro-batch splits, replays and restarts give the batch result."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import current, posting
from stockflow.session import run_folder
from stockflow.sources.tables import load_tables
from stockflow.streaming import order_stream
from stockflow.streaming.sources import incoming_lines_stream
from tests.conftest import data_dir
from tests.posting_model import model_from_tables


def _split_lines(spark, t, parts, folder, replay_into=None):
    """Write the incoming lines as ``parts`` files in seq order, plus replayed copies."""
    lines = t["incoming_order_lines"]
    bounds = lines.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        chunk = lines.where(cond)
        if replay_into is not None and i == replay_into:
            # Copies of the first chunk's lines delivered again later.
            first = lines.where(F.col("seq") <= edges[1]).limit(25)
            chunk = chunk.unionByName(first)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(parts)]


def _stage(spark, src_dirs, dest, upto):
    """Copy the first ``upto`` chunks into the stream's input folder, one file each."""
    for i, d in enumerate(src_dirs[:upto]):
        target = f"{dest}/incoming_order_lines_{i:02d}.parquet"
        if not os.path.exists(target):
            part = [f for f in os.listdir(d) if f.startswith("part-") and f.endswith(".parquet")]
            shutil.copy(os.path.join(d, part[0]), target)
            os.utime(target, (i + 1, i + 1))  # streams take files by age, and quick copies may share theirs


@pytest.fixture(scope="module")
def small(spark):
    return load_tables(spark, data_dir("sf0.001"))


def test_stream_posting_equals_batch_after_restart(spark, small):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    chunks = _split_lines(spark, small, 3, f"{scratch}/chunks", replay_into=2)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    root = f"{scratch}/job"
    _stage(spark, chunks, inbox, 1)
    stream = incoming_lines_stream(spark, inbox, max_files_per_trigger=1)
    ledger = order_stream.stream_order_posting(stream, small, root)
    # The tables are right between two micro-batches.
    first = small.replace(incoming_order_lines=spark.read.parquet(chunks[0]))
    _, state = model_from_tables(first)
    now = ledger.tables()
    for name, column, part in (("products", "stock", "products"), ("product_configurations", "stock", "configs"),
                               ("product_items", "stock", "batches"), ("order_headers", "total_price", "totals")):
        assert {r["id"]: r[column] for r in now[name].collect()} == state[part], name
    # Restart from the same checkpoint after more files arrive.
    _stage(spark, chunks, inbox, 3)
    stream = incoming_lines_stream(spark, inbox, max_files_per_trigger=1)
    ledger = order_stream.stream_order_posting(stream, small, root)
    got = {r["seq"]: (r["outcome"], r["batch_id"], r["price_per_unit"])
           for r in order_stream.posting_outcomes(ledger).collect()}
    batch = posting.post_order_lines(small, run_folder(spark, "stream-batch"))
    want = {r["seq"]: (r["outcome"], r["batch_id"], r["price_per_unit"]) for r in batch.collect()}
    assert len(ledger.committed()) == 3
    assert got == want
    final = ledger.tables()
    top = small["order_items"].agg(F.max("id")).first()[0]
    accepted = sum(outcome == "accepted" for outcome, _, _ in want.values())
    assert [r["id"] for r in final["order_items"].where(F.col("id") > top).orderBy("id").collect()] == list(
        range(top + 1, top + 1 + accepted))
    batch_cfg = posting.post_lines(small, run_folder(spark, "stream-batch2")).changes
    cfg = {r["id"]: r["stock"] for r in final["product_configurations"].collect()}
    for r in batch_cfg.where(F.col("rtype") == "config").collect():
        assert cfg[r["id"]] == r["stock"]


def test_stream_aggregates_match_batch_definitions(spark, small):
    scratch = tempfile.mkdtemp(prefix="stream-agg-")
    chunks = _split_lines(spark, small, 2, f"{scratch}/chunks", replay_into=1)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    _stage(spark, chunks, inbox, 2)
    lines = small["incoming_order_lines"].dropDuplicates(["seq"])

    got = order_stream.hourly_sales(
        incoming_lines_stream(spark, inbox, max_files_per_trigger=1), f"{scratch}/hourly")
    want = (lines.where(F.col("quantity").isNotNull())
            .groupBy("configuration_id", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units")))
    assert sorted(map(tuple, got.select("configuration_id", "hour", "lines", "units").collect())) \
        == sorted(map(tuple, want.collect()))

    in_time = order_stream.hourly_sales_watermarked(
        incoming_lines_stream(spark, inbox, max_files_per_trigger=1), f"{scratch}/in-time")
    want = (lines.where("quantity IS NOT NULL AND arrival_time <= event_time + INTERVAL 6 HOURS")
            .groupBy("configuration_id", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units")))
    assert sorted(map(tuple, in_time.collect())) == sorted(map(tuple, want.collect()))

    late = order_stream.late_lines(
        incoming_lines_stream(spark, inbox, max_files_per_trigger=1), f"{scratch}/late")
    secs = F.floor((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6)
    want_late = lines.where(secs > 3600).select("seq")
    assert sorted(r["seq"] for r in late.collect()) == sorted(r["seq"] for r in want_late.collect())

    totals = order_stream.order_totals(
        incoming_lines_stream(spark, inbox, max_files_per_trigger=1),
        small["product_configurations"], f"{scratch}/totals")
    want_t = lines.groupBy("order_id").agg(F.count("*").alias("lines"),
                                           F.max("arrival_time").alias("last_arrival"))
    assert sorted(map(tuple, totals.select("order_id", "lines", "last_arrival").collect())) \
        == sorted(map(tuple, want_t.collect()))


def test_low_stock_alerts_match_the_sequential_model(spark, small):
    scratch = tempfile.mkdtemp(prefix="alerts-")
    chunks = _split_lines(spark, small, 2, f"{scratch}/chunks")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    _stage(spark, chunks, inbox, 2)
    got = order_stream.stream_low_stock_alerts(
        incoming_lines_stream(spark, inbox, max_files_per_trigger=1), small,
        f"{scratch}/job", threshold=10)
    got = {r["configuration_id"]: (r["seq"], r["stock_after"]) for r in got.collect()}
    want_out, _ = model_from_tables(small)
    lines = {r["seq"]: r for r in small["incoming_order_lines"].collect()}
    want = {}
    for seq in sorted(want_out):
        w = want_out[seq]
        cid = lines[seq]["configuration_id"]
        if w["outcome"] != "accepted" or cid in want :
            continue
        after = w["config_stock_after"]
        if after < 10 <= after + lines[seq]["quantity"]:
            want[cid] = (seq, after)
    assert got == want


def test_a_stock_lifted_by_returns_alerts_once(spark, small, monkeypatch):
    monkeypatch.setattr(current, "RUNS_BETWEEN_SUMS", 2)
    config = small["product_configurations"].join(small["products"].where("stock > 100").select(
        F.col("id").alias("product_id")), "product_id", "left_semi").orderBy("id").first()
    order = small["order_headers"].first()["id"]
    stock = small["product_configurations"].withColumn(
        "stock", F.when(F.col("id") == config["id"], 4).otherwise(F.col("stock")))
    root, line = tempfile.mkdtemp(prefix="returns-"), small["incoming_order_lines"].first().asDict()
    os.makedirs(f"{root}/inbox")
    # Made-up lines: a sale below the threshold, a return that lifts the stock, then sales.
    for k, quantity in enumerate([1, -20, 15, 1, -9, 9], 1):
        row = line | {"seq": k, "order_id": order, "configuration_id": config["id"], "quantity": quantity}
        spark.createDataFrame([row], small["incoming_order_lines"].schema).coalesce(1).write.parquet(f"{root}/part{k}")
        _stage(spark, [f"{root}/part{i}" for i in range(1, k + 1)], f"{root}/inbox", k)
        if k % 3 == 0:  # the job stops and starts again
            got = order_stream.stream_low_stock_alerts(
                incoming_lines_stream(spark, f"{root}/inbox", max_files_per_trigger=1),
                small.replace(product_configurations=stock), f"{root}/job")
            assert list(map(tuple, got.collect())) == [(config["id"], 3, 8)]


@pytest.fixture(scope="module")
def table_folders(spark, small):
    """A folder whose tables are folders of several files, as Spark writes them."""
    path = tempfile.mkdtemp(prefix="stream-tables-")
    for name in ("incoming_order_lines", "product_configurations", "order_headers"):
        small[name].repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def test_hourly_sales_of_a_table_in_several_files(spark, small, table_folders):
    got = jobs.stream_hourly_sales(spark, table_folders)
    want = small["incoming_order_lines"].dropDuplicates(["seq"]).where("quantity IS NOT NULL")
    assert got.agg(F.sum("lines")).first()[0] == want.count()
    assert sorted(got.collect()) == sorted(jobs.stream_hourly_sales(spark, data_dir("sf0.001")).collect())


def test_hourly_sales_in_time_of_a_table_in_several_files(spark, table_folders, tmp_path):
    got = jobs.stream_hourly_sales_watermarked(spark, table_folders)
    assert sorted(got.collect()) == sorted(jobs.stream_hourly_sales_watermarked(spark, data_dir("sf0.001")).collect())
    none = order_stream.hourly_sales_watermarked(incoming_lines_stream(spark, str(tmp_path)), f"{tmp_path}/job")
    assert none.schema.names == got.schema.names and none.isEmpty()


def test_late_lines_of_a_table_in_several_files(spark, table_folders, tmp_path):
    got = jobs.stream_late_lines(spark, table_folders)
    assert sorted(got.collect()) == sorted(jobs.stream_late_lines(spark, data_dir("sf0.001")).collect())
    none = order_stream.late_lines(incoming_lines_stream(spark, str(tmp_path)), f"{tmp_path}/job")
    assert none.schema.names == got.schema.names and none.isEmpty()


def test_order_totals_of_a_table_in_several_files(spark, small, table_folders, tmp_path):
    got = jobs.stream_order_totals(spark, table_folders)
    assert sorted(got.collect()) == sorted(jobs.stream_order_totals(spark, data_dir("sf0.001")).collect())
    none = order_stream.order_totals(incoming_lines_stream(spark, str(tmp_path)), small["product_configurations"],
                                     f"{tmp_path}/job")
    assert none.schema.names == got.schema.names and none.isEmpty()
