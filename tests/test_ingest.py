"""Validated loading: strict schemas, accounting and transitive quarantine."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.plans import quality
from stockflow.schema import ALL_TABLES, spec
from stockflow.session import materialize, run_folder
from stockflow.sources.tables import SchemaMismatch, load_tables
from tests.conftest import data_dir


def test_report_accounts_for_every_row(spark):
    folder = run_folder(spark, "ingest-test")
    report = {r["table_name"]: r for r in
              quality.ingest_operational_tables(spark, data_dir("odd"), folder).collect()}
    assert set(report) == set(ALL_TABLES)
    t = load_tables(spark, data_dir("odd"))
    for name, r in report.items():
        assert r["rows_read"] == t[name].count()
        assert r["rows_read"] == r["duplicates_dropped"] + r["rows_quarantined"] + r["rows_kept"]
    clean = load_tables(spark, f"{folder}/clean")
    # Every reference of a kept row resolves among kept rows, and no kept row breaks a rule.
    assert quality.validate_foreign_keys(clean).count() == 0
    assert quality.validate_rows(clean).count() == 0
    assert quality.validate_unique(clean).count() == 0
    q = spark.read.parquet(f"{folder}/quarantine")
    assert q.where(F.size("rules") == 0).count() == 0


def test_schema_mismatch_fails_the_whole_load(spark):
    src = tempfile.mkdtemp(prefix="ingest-bad-")
    for name in ALL_TABLES:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"),
                    os.path.join(src, f"{name}.parquet"))
    bad = load_tables(spark, data_dir("sf0.001"))["products"].withColumn(
        "stock", F.col("stock").cast("long"))
    os.remove(os.path.join(src, "products.parquet"))
    bad.write.parquet(os.path.join(src, "products.parquet"))
    folder = run_folder(spark, "ingest-bad")
    with pytest.raises(SchemaMismatch):
        quality.ingest_operational_tables(spark, src, folder)
    assert not os.path.exists(folder.replace("file:", ""))


def test_rows_of_clean_tables_are_not_shuffled(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    client = t["client_accounts"].first().asDict()
    # Made-up accounts: a copy, and a second account with the first one's email.
    rows = [client, client, client | {"id": -1, "phone": "1"}, client | {"id": -2, "phone": "2", "email": "b@example.org"}]
    clients = spark.createDataFrame(rows, t["client_accounts"].schema)
    folder = run_folder(spark, "ingest-marked")
    marked = quality._marked(clients, spec("client_accounts"), {}, f"{folder}/clients")
    assert marked.count() == 3
    assert marked.where(F.size("_rules") > 0).count() == 1
    headers = t["order_headers"].where("id IS NOT NULL").dropDuplicates(["id"]).coalesce(1)
    headers = materialize(headers, f"{folder}/headers")
    marked = quality._marked(headers, spec("order_headers"), t, f"{folder}/checks")
    plan = marked._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert marked.count() == headers.count() and len(wide) <= 1  # the one of rows without a key
