"""Complete versions of the stored tables, each made visible by one small write.

A version lists, for every table, the folder that holds it.  Tables are written
first, into folders of their own; the list is written last.  Until then readers see
the version before, and a run that fails leaves nothing behind that anyone
reads.  A table that did not change keeps its folder, so a new version costs only
what changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schema import TABLES
from stockflow.sources.tables import Tables, read_table, write_tables

_LIST = "version long, table_name string, folder string"


class TableVersions:
    """Versions of a set of tables under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, version: int | None = None) -> tuple[int | None, dict[str, str]]:
        """A version (the newest by default) and the folder of each of its tables."""
        try:
            listed = self.spark.read.schema(_LIST).parquet(f"{self.root}/_versions")
        except AnalysisException:  # nothing published yet
            return None, {}
        if version is None:
            version = listed.agg(F.max("version")).first()[0]
        return version, {r["table_name"]: r["folder"] for r in listed.where(F.col("version") == version).collect()}

    def newest(self) -> int | None:
        """Number of the newest version, None before the first one."""
        return self._folders()[0]

    def work_folder(self) -> str:
        """A new folder for intermediate results."""
        return f"{self.root}/work/{uuid.uuid4().hex}"

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write ``tables`` and make them a new version, with all other tables as they are in the newest one."""
        newest, folders = self._folders()
        version = (newest or 0) + 1
        folder = f"{self.root}/tables/{version}-{uuid.uuid4().hex}"
        write_tables(tables, folder)
        folders |= dict.fromkeys(tables, folder)
        (self.spark.createDataFrame([(version, name, where) for name, where in folders.items()], _LIST)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_versions"))
        return version

    def load(self, version: int | None = None) -> Tables:
        """The tables of a version (the newest by default); stored tables must have exactly their declared columns."""
        _, folders = self._folders(version)
        return Tables({name: read_table(self.spark, folder, name, strict=True) if name in TABLES
                       else self.spark.read.parquet(f"{folder}/{name}.parquet")
                       for name, folder in folders.items()}, self.spark)
