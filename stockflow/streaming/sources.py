"""Streaming sources and an upserting, restart-safe Parquet sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockflow.schema import spec
from stockflow.session import use_utc


def incoming_lines_stream(spark: SparkSession, folder: str, pattern: str = "incoming_order_lines*",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Incoming order lines as a stream of what matches ``pattern`` in ``folder``.

    A match is a Parquet file or, as Spark writes tables, a folder of such
    files.  New files are picked up by later micro-batches;
    the stream's checkpoint records which files were read, so a restart
    neither skips nor rereads a file.
    """
    use_utc(spark)
    reader = spark.readStream.schema(spec("incoming_order_lines").struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams single files only where the path is a pattern; the braces make a plain name one.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


class UpsertTable:
    """A Parquet table kept current from update-mode micro-batches.

    Micro-batch ``k`` writes version ``v=k`` (the previous committed version
    with the batch's keys replaced) and then appends ``k`` to ``_commits``.
    Rerunning ``k`` after a failure overwrites its version, so a replay never
    counts a row twice; readers take the newest committed version.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _commits(self) -> list[int]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/_commits").distinct().collect()
        except AnalysisException:  # nothing committed yet
            return []
        return sorted(r["batch_id"] for r in rows)

    def latest(self, below: int | None = None) -> DataFrame | None:
        done = [k for k in self._commits() if below is None or k < below]
        if not done:
            return None
        return self.spark.read.parquet(f"{self.root}/v={done[-1]}")

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.latest(below=batch_id)
        new = batch if prev is None else prev.join(
            batch.select(*self.keys), self.keys, "left_anti").unionByName(batch)
        new.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append") \
            .parquet(f"{self.root}/_commits")
