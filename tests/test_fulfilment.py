"""Transfers, promises, recalls, lead times and merged clients against plain loops over small tables."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import clients, fulfilment, materials
from stockflow.session import run_folder
from stockflow.sources.tables import load_tables
from tests.conftest import data_dir
from tests.posting_model import model_from_tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(spark, request):
    t = load_tables(spark, data_dir(request.param))
    lines = {x.seq: x for x in t["incoming_order_lines"].collect()}
    return t, lines, model_from_tables(t)[0]


def status(x):
    return (x.status or "").rstrip(" ").lower()


def usage(t):
    latest = {}
    for x in sorted(t["manufacturing_used_materials"].collect(), key=lambda x: x.entry_seq):
        latest[x.manufacturing_item_id, x.raw_material_id] = x
    return latest


def test_transfers_equal_a_plain_loop(spark, case):
    t, lines, posted = case
    known = {x.id for x in t["storage_fields"].collect()}
    served = {x.client_id: x.storage_field_id for x in t["client_warehouses"].collect() if x.storage_field_id in known}
    client = {x.id: x.client_id for x in t["order_headers"].collect()}
    batches = {}
    for b in sorted(t["product_items"].collect(), key=lambda b: (b.created_at, b.id)):
        if b.storage_field_id in known:
            batches.setdefault((b.configuration_id, b.storage_field_id), []).append(b.stock)
    spare = {k: sum(s for s in v if s > 0) for k, v in batches.items()}
    short = {}
    for seq in sorted(posted):
        x = lines[seq]
        if posted[seq]["outcome"] != "accepted" or x.quantity <= 0 or client[x.order_id] not in served:
            continue
        place = x.configuration_id, served[client[x.order_id]]
        short.setdefault(place, 0)
        own = batches.get(place, [])
        fit = next((k for k, s in enumerate(own) if s >= x.quantity), None)
        if fit is None:
            short[place] += x.quantity
        else:
            own[fit] -= x.quantity
    want = {}
    for config in {c for c, _ in short}:
        left = {w: n for (c, w), n in spare.items() if c == config and (c, w) not in short}
        givers = [[n, w] for n, w in sorted(((n, w) for w, n in left.items()), key=lambda x: (-x[0], x[1]))]
        for need, to in sorted(((n, w) for (c, w), n in short.items() if c == config), key=lambda x: (-x[0], x[1])):
            for giver in givers:
                units = min(need, giver[0])
                if units > 0:
                    want[config, giver[1], to] = units
                    need, giver[0] = need - units, giver[0] - units
    got = {tuple(x)[:3]: x.units for x in fulfilment.warehouse_transfer_suggestions(t, run_folder(spark, "move")).collect()}
    assert got == want and want


def test_promises_equal_a_plain_loop(spark, case):
    t, lines, posted = case
    config = {x.id: x.configuration_id for x in t["product_items"].collect()}
    open_jobs = {}
    for x in sorted(t["manufacturing_items"].collect(), key=lambda x: (x.created_at, x.id)):
        if status(x) in ("new", "producing") and x["count"] > 0 and x.product_item_id in config:
            open_jobs.setdefault(config[x.product_item_id], []).append([x["count"], x.id])
    want = set()
    for seq in sorted(posted):
        x, need = lines[seq], lines[seq].quantity
        if posted[seq]["outcome"] != "accepted" or need <= 0 or posted[seq]["batch_id"] is not None:
            continue
        for job in open_jobs.get(x.configuration_id, []):
            units = min(need, job[0])
            if units:
                want.add((seq, x.order_id, job[1], units))
                need, job[0] = need - units, job[0] - units
        if need:
            want.add((seq, x.order_id, None, need))
    got = [tuple(x) for x in fulfilment.promise_waiting_lines(t, run_folder(spark, "promise")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_recalled_materials_equal_a_plain_loop(spark, case):
    t, lines, posted = case
    made = {x.id: x.product_item_id for x in t["manufacturing_items"].collect() if status(x) == "made"}
    contained = {}
    for (job, material), x in usage(t).items():
        if job in made and x["count"] > 0:
            contained.setdefault(made[job], set()).add(material)
    client = {x.id: x.client_id for x in t["order_headers"].collect()}
    found = {}
    for seq, x in posted.items():
        line = lines[seq]
        if x["batch_id"] is not None and line.quantity > 0:
            for material in contained.get(x["batch_id"], ()):
                found.setdefault((material, client[line.order_id]), []).append((line.order_id, x["batch_id"], line.quantity))
    want = {k: (len({o for o, _, _ in v}), len({b for _, b, _ in v}), sum(q for _, _, q in v)) for k, v in found.items()}
    got = {(x.raw_material_id, x.client_id): (x.orders, x.batches, x.units)
           for x in materials.trace_recalled_materials(t, run_folder(spark, "recall")).collect()}
    assert got == want and want


def lead_times(stock, events):
    """(shortfalls, restocked, longest, open since) of one material, undoing its events from the last one."""
    by_time = [(at, sum(n for _, n in group)) for at, group in
               itertools.groupby(sorted(events, key=lambda x: x[0]), key=lambda x: x[0])]
    level = stock - sum(n for _, n in by_time)
    begun, since, spans = 0, None, []
    for at, n in by_time:
        before, level = level, level + n
        if before >= 0 > level:
            begun, since = begun + 1, at
        elif before < 0 <= level and since is not None:
            spans.append((at - since) / dt.timedelta(days=1))
            since = None
    return begun, len(spans), max(spans, default=None), since


def check_lead_times(t):
    events = {}
    for (_, material), x in usage(t).items():
        events.setdefault(material, []).append((x.recorded_at, -x["count"]))
    for x in t["raw_material_receipts"].collect():
        events.setdefault(x.raw_material_id, []).append((x.received_at, x.quantity))
    got = {x.raw_material_id: x for x in materials.supplier_lead_time_report(t).collect()}
    stock = {x.id: x.stock for x in t["raw_materials"].collect()}
    assert set(got) == set(stock)
    for k, x in got.items():
        begun, restocked, longest, since = lead_times(stock[k], events.get(k, []))
        assert (x.shortfalls, x.restocked, x.open_since) == (begun, restocked, since), k
        assert x.max_days == longest or math.isclose(x.max_days, longest)
    return got


def test_lead_times_equal_a_plain_loop(case):
    got = check_lead_times(case[0])
    assert any(x.shortfalls for x in got.values())


def test_changes_at_one_instant_act_as_one(spark):
    t, day = load_tables(spark, data_dir("odd")), dt.datetime(2025, 1, 1)
    material, report = t["raw_materials"].first()["id"], t["manufacturing_used_materials"].first().asDict()
    used = [report | {"manufacturing_item_id": k, "raw_material_id": material, "count": n, "entry_seq": k,
                      "recorded_at": day + dt.timedelta(hours=h)} for k, (n, h) in enumerate([(5, 0), (9, 1), (4, 1), (2, 30)])]
    received = [(k, material, n, day + dt.timedelta(hours=h)) for k, (n, h) in enumerate([(20, 1), (1, 30), (3, 31)])]
    small = t.replace(
        raw_materials=t["raw_materials"].where(F.col("id") == material).withColumn("stock", F.lit(2)),
        manufacturing_used_materials=spark.createDataFrame(used, t["manufacturing_used_materials"].schema),
        raw_material_receipts=spark.createDataFrame(received, t["raw_material_receipts"].schema))
    x = check_lead_times(small)[material]
    assert (x.shortfalls, x.restocked) == (1, 1) and math.isclose(x.avg_days, 1 / 24)


def test_merged_clients_keep_orders_and_match_nobody(spark, case):
    t, folder = case[0], run_folder(spark, "merge")
    got = {x.client_id: x for x in clients.merge_duplicate_clients(t, folder).collect()}
    group = {x.client_id: x.group_id for x in clients.link_duplicate_clients(t).collect()}
    members = {}
    for x in sorted(t["client_accounts"].collect(), key=lambda x: x.id):
        members.setdefault(group.get(x.id, x.id), []).append(x)
    orders = {}
    for x in t["order_headers"].collect():
        into = group.get(x.client_id, x.client_id)
        orders[into] = orders.get(into, 0) + 1
    assert set(got) == set(members) and any(len(m) > 1 for m in members.values())
    for k, own in members.items():
        assert (got[k].merged_accounts, got[k].orders) == (len(own) - 1, orders.get(k, 0))
        for c in ("phone", "email", "description", "manager_id"):
            assert got[k][c] == next((x[c] for x in own if x[c] is not None), None)
    after = load_tables(spark, folder)
    assert clients.duplicate_client_candidates(after).isEmpty()
    assert after["order_headers"].count() == t["order_headers"].count()
    assert spark.read.parquet(f"{folder}/merged_clients.parquet").count() == sum(len(m) - 1 for m in members.values())


def test_sales_table_is_written(spark):
    folder = run_folder(spark, "sales")
    rows = jobs.build_sales_table(spark, data_dir("odd"), folder).count()
    assert rows == spark.read.parquet(f"{folder}/sales").count() > 0
