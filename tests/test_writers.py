"""Writers: clustered layout and documented schemas."""

import glob
import os

import pyarrow.parquet as pq

from stockflow.session import run_folder
from stockflow.sources import writers
from stockflow.sources.tables import load_tables
from tests.conftest import data_dir


def test_clustered_files_are_sorted_and_disjoint(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    folder = run_folder(spark, "clustered").replace("file:", "")
    path = f"{folder}/order_headers.parquet"
    writers.write_clustered(t["order_headers"], ["client_id", "order_date"], path, partitions=6)
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        tab = pq.read_table(f, columns=["client_id", "order_date"]).to_pylist()
        keys = [(r["client_id"], r["order_date"]) for r in tab]
        if not keys:
            continue
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    assert len(ranges) > 1
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
    written = spark.read.parquet(path)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, t["order_headers"].collect()))


def test_documented_tables_keep_schema_and_carry_descriptions(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    folder = run_folder(spark, "documented")
    writers.write_documented(t, folder, ["products", "order_items"])
    out = writers.describe_written(spark, folder, ["products", "order_items"]).collect()
    assert all(r["description"] for r in out)
    for name in ("products", "order_items"):
        cols = [(r["column_name"], r["data_type"]) for r in out if r["table_name"] == name]
        assert cols == [(f.name, f.dataType.simpleString()) for f in t[name].schema.fields]
        assert {r["rows"] for r in out if r["table_name"] == name} == {t[name].count()}
