"""Approximate and sampling reports within their stated bounds, against exact answers."""

import math

import numpy as np
from pyspark.sql import functions as F

from stockflow.functions.expr import not_cancelled, status_group
from stockflow.operators.lines import sold_lines
from stockflow.plans import sales
from stockflow.schema import ORDER_STATUSES
from stockflow.sources.tables import load_tables
from tests.conftest import data_dir


def test_distinct_buyers_within_five_percent(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    exact = {r[0]: r[1] for r in sold_lines(t).groupBy("configuration_id")
             .agg(F.countDistinct("client_id")).collect()}
    got = {r[0]: r[1] for r in sales.approx_distinct_buyers_per_configuration(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_within_rank_error(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    got = {r["month"]: r for r in sales.approx_order_value_quantiles(t).collect()}
    vals = {}
    h = t["order_headers"].where(not_cancelled("status")).select(
        F.date_trunc("month", "order_date").alias("m"), F.col("total_price").cast("double"))
    for m, v in h.collect():
        vals.setdefault(m, []).append(v)
    assert set(got) == set(vals)
    for m, v in vals.items():
        a = np.sort(np.array(v))
        n = len(a)
        assert got[m]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[m][col]
            lo = np.searchsorted(a, x, "left") + 1
            hi = np.searchsorted(a, x, "right")
            assert x in set(a)
            assert hi >= (q - 0.01) * n and lo <= (q + 0.01) * n, (m, q)


def test_heavy_configurations_bounds(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    per = {r[0]: r[1] for r in sold_lines(t).where(F.col("quantity") > 0)
           .groupBy("configuration_id").agg(F.sum("quantity")).collect()}
    total = sum(per.values())
    got = {r[0]: r[1] for r in sales.approx_heavy_configurations(t).collect()}
    for k, v in per.items():
        if v >= 0.01 * total:
            assert k in got
        if v < 0.009 * total:
            assert k not in got
    assert all(abs(got[k] - per[k]) <= 0.001 * total for k in got)


def test_sample_size_per_status_group(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    n = {r[0]: r[1] for r in t["order_headers"].groupBy(
        status_group("status", ORDER_STATUSES)).count().collect()}
    kept = {r[0]: r[1] for r in sales.sample_orders_by_status(t).groupBy("status_group")
            .count().collect()}
    for g, size in n.items():
        k = kept.get(g, 0)
        assert abs(k - 0.01 * size) <= 4 * math.sqrt(0.01 * size) + 2, (g, k, size)
    again = sales.sample_orders_by_status(t).select("id").collect()
    assert sorted(again) == sorted(sales.sample_orders_by_status(t).select("id").collect())
