"""Ordered reservations, production releases and published versions against plain loops."""

import decimal
import random

import pytest
from pyspark.sql import functions as F

from stockflow.operators.reserve import NEEDS, reserve
from stockflow.plans import posting, production, publishing
from stockflow.schema import spec
from stockflow.session import run_folder
from stockflow.sources.tables import load_tables
from stockflow.sources.versions import TableVersions
from tests.conftest import data_dir
from tests.posting_model import model_from_tables

D = decimal.Decimal


def in_order(requests, stocks):
    """Decisions and final stocks of the plain loop: {(chain, position): (refused_by, left)}."""
    level, out = dict(stocks), {}
    for chain, position, needs, judged in sorted(requests, key=lambda r: r[:2]):
        if (chain, position) in out:
            continue
        refused = next((k for k, (r, a) in enumerate(needs)
                        if (chain, r) not in level or level[chain, r] < a), None) if judged else None
        if judged and refused is None:
            for r, a in needs:
                level[chain, r] -= a
        out[chain, position] = refused, [level.get((chain, r)) for r, _ in needs]
    return out, level


@pytest.mark.parametrize("seed, block", [(1, 7), (2, 40), (3, 100_000)])
def test_reservations_equal_the_walk_in_order(spark, seed, block):
    r = random.Random(seed)
    # Chain 0 holds most requests and its resources are shared; some amounts return stock.
    stocks = {(c, k): r.choice([-3, 0, 5, 60, 400]) for c in range(4) for k in range(5)}
    requests = []
    for position in range(900):
        chain = r.choice([0, 0, 0, 0, 1, 2, 3, 9])
        needs = [(k, r.choice([1, 1, 2, 3, 8, 40, 0, -2])) for k in sorted(r.sample(range(6), r.choice([0, 1, 2, 3])))]
        requests.append((chain, position, needs, r.random() < 0.95))
    requests += requests[100:130]  # copies
    got = reserve(spark.createDataFrame(requests, f"chain long, position long, needs {NEEDS}, judged boolean"),
                  spark.createDataFrame([(*k, v) for k, v in stocks.items()], "chain long, resource long, stock long"),
                  run_folder(spark, "reserve"), block_requests=block)
    want, level = in_order(requests, stocks)
    rows = got.decisions.collect()
    assert len(rows) == len(want)
    assert {(x.chain, x.position): (x.refused_by, x.left) for x in rows} == want
    assert {(x.chain, x.resource): x.stock for x in got.stocks.collect()} == level


def test_only_long_chains_are_cut_and_keep_bounds(spark):
    requests = [(chain, k * 1000, [(1, 1)], True) for chain, n in ((1, 6), (2, 30)) for k in range(n)]
    folder = run_folder(spark, "whole")
    got = reserve(spark.createDataFrame(requests, f"chain long, position long, needs {NEEDS}, judged boolean"),
                  spark.createDataFrame([(1, 1, 4), (2, 1, 4)], "chain long, resource long, stock long"), folder,
                  block_requests=6)
    granted = got.decisions.where("refused_by is null").groupBy("chain").count()
    assert {tuple(x) for x in granted.collect()} == {(1, 4), (2, 4)}
    uses = spark.read.parquet(f"{folder}/walks").where("use is not null")
    assert {x.block for x in uses.where("chain = 1").collect()} == {-1}
    assert {x.block for x in uses.where("chain = 2").collect()} == set(range(5))


def test_a_busy_product_is_posted_in_several_blocks(spark):
    t = load_tables(spark, data_dir("odd"))
    want, state = model_from_tables(t)
    result = posting.post_lines(t, run_folder(spark, "blocks"), block_lines=20)
    got = {x.seq: (x.outcome, x.batch_id, x.config_stock_after, x.product_stock_after) for x in result.outcomes.collect()}
    assert got == {k: (w["outcome"], w["batch_id"], w["config_stock_after"], w["product_stock_after"])
                   for k, w in want.items()}
    stock = {x.id: x.stock for x in result.changes.where("rtype = 'config'").collect()}
    assert stock.items() <= state["configs"].items()


@pytest.mark.parametrize("scale, block", [("odd", 100_000), ("sf0.01", 50)])
def test_released_jobs_equal_a_plain_loop(spark, scale, block):
    t = load_tables(spark, data_dir(scale))
    folder = run_folder(spark, "release")
    got = {x.manufacturing_item_id: (x.outcome, x.missing_material_id)
           for x in production.release_production_jobs(t, folder, block_jobs=block).collect()}
    latest = {}
    for x in t["manufacturing_used_materials"].collect():
        key = x.manufacturing_item_id, x.raw_material_id
        if key not in latest or x.entry_seq > latest[key].entry_seq:
            latest[key] = x
    needs = {}
    for (job, material), x in sorted(latest.items()):
        needs.setdefault(job, []).append((material, x["count"]))
    stock = {x.id: x.stock for x in t["raw_materials"].collect()}
    want = {}
    for job in sorted(t["manufacturing_items"].collect(), key=lambda x: (x.created_at, x.id)):
        if (job.status or "").rstrip(" ").lower() != "new":
            continue
        missing = [m for m, n in needs.get(job.id, []) if m not in stock or stock[m] - n < 0]
        if not missing:
            for m, n in needs.get(job.id, []):
                stock[m] -= n
        want[job.id] = ("held", min(missing)) if missing else ("released", None)
    assert got == want and {"held", "released"} == {x[0] for x in want.values()}
    after = load_tables(spark, folder)
    assert {x.id: x.stock for x in after["raw_materials"].collect()} == stock
    before = {x.id: x for x in t["manufacturing_items"].collect()}
    for x in after["manufacturing_items"].collect():
        released = want.get(x.id, ("", None))[0] == "released"
        assert x.status == ("producing" if released else before[x.id].status)
        assert (x.updated_at == before[x.id].updated_at) == (not released)


def values(t, name):
    column = publishing.VALUES[name]
    return {x.id: x[column] for x in t[name].select("id", column).collect()}


def test_a_second_posting_starts_from_the_published_version(spark):
    t = load_tables(spark, data_dir("odd"))
    middle = t["incoming_order_lines"].approxQuantile("seq", [0.5], 0)[0]
    root = run_folder(spark, "versions")
    for half in (F.col("seq") <= middle, F.lit(True)):  # the second delivery repeats the first
        part = t.replace(incoming_order_lines=t["incoming_order_lines"].where(half))
        changes = publishing.publish_posted_tables(part, root).collect()
    versions = TableVersions(spark, root)
    after, between = versions.load(), versions.load(1)
    want, state = model_from_tables(t)
    for name, part in (("products", "products"), ("product_configurations", "configs"),
                       ("product_items", "batches"), ("order_headers", "totals")):
        assert values(after, name) == state[part], name
        old, new = values(between, name), values(after, name)
        assert {(x.id, x.old_value, x.new_value) for x in changes if x.table_name == name} == {
            (k, D(old[k]), D(new[k])) for k in old if old[k] != new[k]}
    top = t["order_items"].agg(F.max("id")).first()[0]
    accepted = sum(w["outcome"] == "accepted" for w in want.values())
    assert after["order_items"].where(F.col("id") > top).agg(F.min("id"), F.max("id"), F.count("*")).first() == (
        top + 1, top + accepted, accepted)
    for name in ("storage_fields", "manufacturing_used_materials"):
        assert after[name].schema == spec(name).struct and after[name].exceptAll(t[name]).isEmpty()


def test_cancelled_orders_are_reversed_once(spark):
    t = load_tables(spark, data_dir("odd"))
    root = run_folder(spark, "reverse")
    got = {(x.table_name, x.id): (x.value_posted, x.value_after)
           for x in publishing.reverse_cancelled_orders(t, root).collect()}
    out, state = model_from_tables(t)
    posted = {("products", k): v for k, v in state["products"].items()} \
        | {("product_configurations", k): v for k, v in state["configs"].items()} \
        | {("product_items", k): v for k, v in state["batches"].items()} \
        | {("order_headers", k): v for k, v in state["totals"].items()}
    after = dict(posted)
    cancelled = {x.id for x in t["order_headers"].collect() if (x.status or "").rstrip(" ").lower() == "cancelled"}
    product = {x.id: x.product_id for x in t["product_configurations"].collect()}
    for x in t["incoming_order_lines"].dropDuplicates(["seq"]).collect():
        if x.order_id in cancelled and out[x.seq]["outcome"] == "accepted":
            for key, back in ((("products", product[x.configuration_id]), x.quantity),
                              (("product_configurations", x.configuration_id), x.quantity),
                              (("product_items", out[x.seq]["batch_id"]), x.quantity),
                              (("order_headers", x.order_id), -out[x.seq]["price"] * x.quantity)):
                if key in after:
                    after[key] += back
    assert got == {k: (D(posted[k]), D(after[k])) for k in posted if posted[k] != after[k]} and got
    version = TableVersions(spark, root).newest()
    assert publishing.reverse_cancelled_orders(t, root).isEmpty()
    assert TableVersions(spark, root).newest() == version


def test_failed_publication_stays_invisible(spark):
    versions = TableVersions(spark, run_folder(spark, "failed"))
    assert versions.newest() is None
    good = spark.createDataFrame([(1,)], "seq long")
    versions.publish({"posted_lines": good})
    with pytest.raises(Exception, match="made to fail"):
        versions.publish({"posted_lines": good.select(F.raise_error(F.lit("made to fail")).cast("long").alias("seq"))})
    assert versions.newest() == 1 and versions.load()["posted_lines"].count() == 1
