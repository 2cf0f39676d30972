"""Reading and writing the operational tables as Parquet.

``Tables`` is an immutable mapping of table name to DataFrame.  Tables are
read lazily with their declared schema, so a job that touches two tables
scans two files, and Catalyst prunes columns and pushes filters into each
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.schema import ALL_TABLES, TABLES, spec
from stockflow.session import use_utc


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps written without a zone are read as UTC wall-clock time.
    return isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType)


def check_schema(name: str, found: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has exactly the declared columns and types."""
    declared = spec(name).struct
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if len(got) != len(want) or any(
            g[0] != w[0] or not _compatible(g[1], w[1]) for g, w in zip(got, want)):
        raise SchemaMismatch(
            f"{name}: found {[(n, t.simpleString()) for n, t in got]}, "
            f"declared {[(n, t.simpleString()) for n, t in want]}")


def read_table(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table from ``{path}/{name}.parquet`` with its declared columns.

    With ``strict`` the file's own schema must match the declaration exactly;
    otherwise the declared columns are selected and cast.  A missing column
    always raises ``SchemaMismatch``.
    """
    use_utc(spark)
    df = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
    if strict:
        check_schema(name, df.schema)
    declared = spec(name).struct
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        if f.name not in present:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Tables(Mapping[str, DataFrame]):
    """Table name to DataFrame, read on first use and then reused."""

    def __init__(self, frames: Mapping[str, DataFrame] | None = None,
                 spark: SparkSession | None = None, path: str | None = None,
                 strict: bool = False):
        self._frames = dict(frames or {})
        self._spark = spark
        self._path = path
        self._strict = strict

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._path is None or name not in TABLES:
                raise KeyError(name)
            self._frames[name] = read_table(self._spark, self._path, name, self._strict)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        if self._path is not None:
            return iter(ALL_TABLES)
        return iter(self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new mapping with some tables replaced."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        out = Tables(merged, self._spark, self._path, self._strict)
        return out

    def only(self, names: Iterable[str]) -> "Tables":
        return Tables({n: self[n] for n in names}, self._spark)


def load_tables(spark: SparkSession, path: str, strict: bool = False) -> Tables:
    """The tables stored under ``path``, read lazily with their declared schemas."""
    use_utc(spark)
    return Tables(spark=spark, path=path, strict=strict)


def write_all(writes: Mapping[str, DataFrame], mode: str = "error", threads: int = 4) -> None:
    """Write several independent DataFrames (path to DataFrame) as concurrent Spark jobs.

    Each write is its own job; submitting them from a few threads lets the
    scheduler run small jobs side by side instead of one after another.
    """
    from concurrent.futures import ThreadPoolExecutor
    items = list(writes.items())
    if len(items) <= 1 or threads <= 1:
        for path, df in items:
            df.write.mode(mode).parquet(path)
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        futures = [pool.submit(lambda p=p, d=d: d.write.mode(mode).parquet(p)) for p, d in items]
        for f in futures:
            f.result()


def write_tables(tables: Mapping[str, DataFrame], path: str, names: Iterable[str] | None = None,
                 mode: str = "error") -> None:
    """Write tables as ``{path}/{name}.parquet`` folders."""
    chosen = names if names is not None else list(tables)
    write_all({f"{path.rstrip('/')}/{name}.parquet": tables[name] for name in chosen}, mode)
