"""Writers that add meaning or layout to stored tables.

* ``write_documented``: every column carries its description in the Spark
  field metadata (key ``comment``), which Parquet stores in the file footer
  and every Spark reader sees; the table's own description goes into a small
  ``_catalog`` table beside the data, one row per table.
* ``write_clustered``: rows are range-partitioned and sorted by the cluster
  keys, so each file covers a disjoint key range and Parquet min/max
  statistics let a selective read skip most files and row groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.schema import STORED_TABLES, spec


def documented(df: DataFrame, table: str) -> DataFrame:
    """``df`` with each declared column's description attached as metadata."""
    s = spec(table)
    cols = []
    for f in df.schema.fields:
        desc = s.column(f.name).description if f.name in s.column_names else ""
        meta = dict(f.metadata)
        meta["comment"] = desc or f"Column {f.name} of {table}."
        cols.append(F.col(f.name).alias(f.name, metadata=meta))
    return df.select(*cols)


def write_documented(tables: Mapping[str, DataFrame], folder: str,
                     names: Sequence[str] = STORED_TABLES) -> None:
    """Write tables with column descriptions, plus the ``_catalog`` of table descriptions."""
    spark = next(iter(tables[n] for n in names)).sparkSession
    for name in names:
        documented(tables[name], name).write.parquet(f"{folder}/{name}.parquet")
    catalog = spark.createDataFrame(
        [(n, spec(n).description, f"{folder}/{n}.parquet") for n in names],
        "table_name string, description string, path string")
    catalog.write.parquet(f"{folder}/_catalog")


def describe_written(spark, folder: str, names: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Read written tables back: one row per column with type, description and row count."""
    parts = []
    for name in names:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        cols = [(name, f.name, f.dataType.simpleString(), f.metadata.get("comment"))
                for f in df.schema.fields]
        meta = spark.createDataFrame(
            cols, "table_name string, column_name string, data_type string, description string")
        rows = df.agg(F.count("*").alias("rows"))
        # A one-row count attached to a per-column list: broadcast of a single row.
        parts.append(meta.join(F.broadcast(rows.select(F.lit(name).alias("table_name"), "rows")),
                               "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_clustered(df: DataFrame, keys: Sequence[str], path: str,
                    partitions: int | None = None) -> None:
    """Rewrite ``df`` so files hold disjoint, sorted ranges of ``keys``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.parquet(path))
