"""Data-quality rules and validated loading.

Parquet enforces no NOT NULL, CHECK, primary, unique or foreign key, so each
rule is a query that returns the rows breaking it.  All rules come from the
table specs in ``stockflow.schema``.

* ``validate_rows``: one scan per table; every rule becomes a nullable string
  and ``explode(array_compact(...))`` emits one row per broken rule.
* ``validate_unique``: values held more than once are counted from the key
  columns alone, and only their rows are compared.  The holder comes from a
  grouped ``min_by`` (partially aggregated, so a key value shared by a third
  of the table still costs one partial row per partition).
* ``validate_foreign_keys``: a left anti join per reference.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.expr import norm_status, unique_text_key
from stockflow.schema import ALL_TABLES, STORED_TABLES, TableSpec, spec
from stockflow.session import materialize, run_folder

Tables = Mapping[str, DataFrame]


def row_key(s: TableSpec) -> Column:
    """The column identifying a row in reports, as text."""
    return F.col(s.row_key).cast("string")


def broken_rules(s: TableSpec) -> Column:
    """Array of the column rules a row breaks, as ``kind:column``."""
    checks = []
    for c in s.columns:
        v = F.col(c.name)
        if not c.nullable:
            checks.append(F.when(v.isNull(), F.lit(f"not_null:{c.name}")))
        if c.enum:
            checks.append(F.when(v.isNotNull() & ~norm_status(v).isin(*c.enum),
                                 F.lit(f"enum:{c.name}")))
        if c.max_length is not None:
            checks.append(F.when(F.char_length(v) > c.max_length, F.lit(f"length:{c.name}")))
        if c.min_value is not None:
            checks.append(F.when(v < F.lit(c.min_value), F.lit(f"range:{c.name}")))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def validate_rows(t: Tables, tables=STORED_TABLES) -> DataFrame:
    """One row per stored row and broken column rule: table_name, row_key, rule."""
    parts = []
    for name in tables:
        s = spec(name)
        parts.append(t[name].select(F.lit(name).alias("table_name"),
                                    row_key(s).alias("row_key"),
                                    F.explode(broken_rules(s)).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def unique_keys(s: TableSpec) -> list[tuple[str, ...]]:
    """The primary key and the unique keys of a table."""
    return [s.primary_key] + list(s.unique_keys)


def _key_expr(df: DataFrame, col: str) -> Column:
    if isinstance(df.schema[col].dataType, T.StringType):
        return unique_text_key(col)
    return F.col(col)


def row_text(s: TableSpec) -> Column:
    """All columns of a row as one text, by which rows with the same id are told apart."""
    return F.to_json(F.struct(*s.column_names), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def _key_columns(key: tuple[str, ...]) -> list[str]:
    return [f"_k{i}" for i in range(len(key))]


def repeated_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Values of ``key`` on more than one row, copies included; NULL never clashes."""
    held = df.dropna(subset=list(key))
    return (held.groupBy(*[_key_expr(df, c).alias(k) for c, k in zip(key, _key_columns(key))])
            .count().where("count > 1").drop("count"))


def unique_violations(df: DataFrame, s: TableSpec, key: tuple[str, ...],
                      repeated: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` that share ``key`` with an earlier, different row.

    Copies identical in all columns count as one row.  Only rows whose key is
    among the ``repeated`` ones are compared.  Returns key_name, row_key,
    key_value, holder_key and row_text.
    """
    repeated = repeated_keys(df, key) if repeated is None else repeated
    kcols = _key_columns(key)
    first = ([-F.col(s.holder_latest)] if s.holder_latest else [F.col(c) for c in s.holder_order])
    value = F.concat_ws("+", *[F.col(c).cast("string") for c in key])
    rows = (df.select("*", *[_key_expr(df, c).alias(k) for c, k in zip(key, kcols)])
            .join(repeated, kcols)
            .select(*kcols, row_key(s).alias("row_key"), value.alias("key_value"),
                    row_text(s).alias("row_text"), F.struct(*first, row_text(s)).alias("_order"))
            .dropDuplicates(["row_text"]))
    holders = rows.groupBy(*kcols).agg(
        F.min_by(F.struct("row_key", "row_text"), "_order").alias("_holder"))
    return (rows.join(holders, kcols).where(F.col("row_text") != F.col("_holder.row_text"))
            .select(F.lit("+".join(key)).alias("key_name"), "row_key", "key_value",
                    F.col("_holder.row_key").alias("holder_key"), "row_text"))


def validate_unique(t: Tables, tables=STORED_TABLES) -> DataFrame:
    """Rows breaking a primary or unique key, the first holder keeping it.

    The repeated values of all number keys are found first, from the key
    columns alone, and written.  They are usually few, and a written table has
    a known size, so Spark broadcasts them where that pays and the full tables
    are not shuffled.
    """
    keys = [(name, key) for name in tables for key in unique_keys(spec(name))]
    numbers = [(name, key) for name, key in keys
               if not any(isinstance(t[name].schema[c].dataType, T.StringType) for c in key)]
    written = None
    for name, key in numbers:
        values = F.array(*[F.col(k).cast("long") for k in _key_columns(key)])
        found = repeated_keys(t[name], key).select(
            F.lit(name).alias("table_name"), F.lit("+".join(key)).alias("key_name"),
            values.alias("key"))
        written = found if written is None else written.unionByName(found)
    if written is not None:
        spark = written.sparkSession
        written = materialize(written, f"{run_folder(spark, 'validate_unique')}/repeated_keys")
    out = None
    for name, key in keys:
        repeated = None
        if (name, key) in numbers:
            repeated = (written.where((F.col("table_name") == name)
                                      & (F.col("key_name") == "+".join(key)))
                        .select(*[F.col("key")[i].alias(k)
                                  for i, k in enumerate(_key_columns(key))]))
        part = unique_violations(t[name], spec(name), key, repeated).select(
            F.lit(name).alias("table_name"), "key_name", "row_key", "key_value", "holder_key")
        out = part if out is None else out.unionByName(part)
    return out


def references(tables=STORED_TABLES):
    """Every declared reference: (child table, foreign key)."""
    return [(name, fk) for name in tables for fk in spec(name).foreign_keys]


def validate_foreign_keys(t: Tables, tables=STORED_TABLES) -> DataFrame:
    """Child rows whose referenced parent id no row carries."""
    parts = []
    for name, fk in references(tables):
        s = spec(name)
        child = t[name].where(F.col(fk.column).isNotNull())
        parent = t[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        parts.append(child.join(parent, fk.column, "left_anti").select(
            F.lit(name).alias("table_name"), row_key(s).alias("row_key"),
            F.lit(fk.column).alias("column"), F.col(fk.column).cast("long").alias("missing_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


#: Rows of a lookup that every executor may hold whole (a few numbers each).
LOOKUP_ROWS = 2_000_000


def _lookup(df: DataFrame, folder: str) -> DataFrame | None:
    """``df`` written and, unless it is long, sent to all executors, so that a table meets it unshuffled; None if empty."""
    written = materialize(df, folder)
    rows = written.count()
    if not rows:
        return None
    return F.broadcast(written) if rows <= LOOKUP_ROWS else written


def _without_copies(raw: DataFrame, key: str, copied: DataFrame | None, only_key: bool) -> DataFrame:
    """``raw`` with one row of all that are equal (in ``key`` alone, with ``only_key``); ``copied`` has the repeated keys."""
    def once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates([key]) if only_key else rows.distinct()

    single, several = raw.where(F.col(key).isNotNull()), raw.where(F.col(key).isNull())
    if copied is not None:
        copied = copied.withColumnRenamed("_k0", key)
        single, several = single.join(copied, key, "left_anti"), several.unionByName(single.join(copied, key, "left_semi"))
    return single.unionByName(once(several))


def _latest_reports(reports: DataFrame, repeated: DataFrame | None) -> DataFrame:
    """Usage reports without those that a later one for the same job and material replaces."""
    job_material = ["manufacturing_item_id", "raw_material_id"]
    reports = reports.dropna(subset=[*job_material, "entry_seq"])
    if repeated is None:
        return reports
    repeated = repeated.select(*[F.col(k).alias(c) for k, c in zip(("_k0", "_k1"), job_material)])
    latest = reports.join(repeated, job_material).groupBy(job_material).agg(F.max("entry_seq").alias("entry_seq"))
    return reports.join(repeated, job_material, "left_anti").unionByName(
        reports.join(repeated, job_material, "left_semi").join(latest, [*job_material, "entry_seq"], "left_semi"))


def _marked(raw: DataFrame, s: TableSpec, kept: Tables, folder: str) -> DataFrame:
    """The rows of a table, copies dropped, with ``_rules``: every rule a row breaks.

    Repeated keys and absent parents are found from the key columns alone and
    written to ``folder``.  They are few as a rule, so whole rows are not shuffled.
    """
    incoming = s.name == "incoming_order_lines"
    keys = [] if incoming else unique_keys(s)
    repeated = {key: _lookup(repeated_keys(raw, key), f"{folder}/repeated/{'+'.join(key)}")
                for key in dict.fromkeys([(s.row_key,), *keys])}
    rows = _without_copies(raw, s.row_key, repeated[(s.row_key,)], only_key=incoming)
    if incoming:
        return rows.withColumn("_rules", F.array().cast("array<string>"))
    if s.name == "manufacturing_used_materials":
        rows = _latest_reports(rows, repeated[s.primary_key])
    marked = rows.withColumn("_rules", broken_rules(s))
    for key in keys:
        if repeated[key] is None:
            continue
        broken = _lookup(unique_violations(rows, s, key, repeated[key]).select(F.col("row_text").alias("_row")),
                         f"{folder}/not_unique/{'+'.join(key)}")
        if broken is not None:
            marked = _add_rule(marked.withColumn("_row", row_text(s)), broken, "_row", f"unique:{'+'.join(key)}").drop("_row")
    for fk in s.foreign_keys:
        parents = kept[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        absent = _lookup(raw.select(fk.column).dropna().distinct().join(parents, fk.column, "left_anti"),
                         f"{folder}/absent/{fk.column}")
        if absent is not None:
            marked = _add_rule(marked, absent, fk.column, f"foreign_key:{fk.column}")
    return marked


def _add_rule(marked: DataFrame, broken: DataFrame, column: str, rule: str) -> DataFrame:
    """Adds ``rule`` to the rows whose ``column`` is among the distinct values ``broken``."""
    found = broken.withColumn("_found", F.lit(True))
    return (marked.join(found, column, "left")
            .withColumn("_rules", F.when(F.col("_found"), F.concat("_rules", F.array(F.lit(rule))))
                        .otherwise(F.col("_rules"))).drop("_found"))


def ingest_operational_tables(spark, path: str, folder: str) -> DataFrame:
    """Load, check and quarantine every table; write clean tables and a load report.

    Each file must match its declared schema, or the whole load fails before
    anything is written.  Full-row copies are dropped (and, for usage reports,
    reports superseded by a later one for the same job and material).  A row
    breaking a column or key rule, or whose parent is absent or quarantined,
    is quarantined; tables are handled parents first, so quarantine flows to
    descendants.
    """
    from stockflow.sources.tables import load_tables
    t = load_tables(spark, path, strict=True)
    frames = {name: t[name] for name in ALL_TABLES}  # schema checks run here, before any write
    kept: dict[str, DataFrame] = {}
    quarantine = None
    for name in ALL_TABLES:
        s = spec(name)
        marked = _marked(frames[name], s, kept, f"{folder}/checks/{name}")
        kept[name] = materialize(marked.where(F.size("_rules") == 0).select(*s.column_names),
                                 f"{folder}/clean/{name}.parquet")
        if name != "incoming_order_lines":
            broken = marked.where(F.size("_rules") > 0).select(
                F.lit(name).alias("table_name"), row_key(s).alias("row_key"), F.col("_rules").alias("rules"))
            quarantine = broken if quarantine is None else quarantine.unionByName(broken)
    quarantine = materialize(quarantine, f"{folder}/quarantine")
    quarantined = {r["table_name"]: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    reports = []
    for name in ALL_TABLES:
        n_read, n_kept, n_broken = frames[name].count(), kept[name].count(), quarantined.get(name, 0)
        reports.append((name, n_read, n_read - n_kept - n_broken, n_broken, n_kept))
    report = spark.createDataFrame(
        reports, "table_name string, rows_read bigint, duplicates_dropped bigint, "
                 "rows_quarantined bigint, rows_kept bigint")
    return materialize(report, f"{folder}/load_report")
