"""Bulk row changes: inserts, updates, upserts, deletes and cleanups.

Plain Parquet files cannot be updated in place, so every change is a pure
function from old tables to new ones; the jobs write the new tables to a
fresh folder.  Each function returns a small report of what it changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expr import has_status, line_value
from stockflow.operators.ids import dense_ids
from stockflow.operators.lines import distinct_lines
from stockflow.schema import MONEY, MONEY_SUM, NOW, STORED_TABLES, spec

Tables = Mapping[str, DataFrame]

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def apply_defaults(rows: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Complete insert rows with the declared defaults of the columns they omit.

    A column present in ``rows`` is kept as given, an explicit NULL included;
    an omitted column takes its declared default (the insert time for
    timestamps) or NULL when it has none.  Extra columns are kept in front.
    """
    s = spec(table)
    cols: list[Column] = [F.col(c) for c in rows.columns if c not in s.column_names]
    for c in s.columns:
        if c.name in rows.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default is NOW:
            cols.append(F.lit(as_of).cast(c.dtype).alias(c.name))
        elif c.has_default and c.default is not None:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def migrate_schema(df: DataFrame, target: dict[str, str]) -> DataFrame:
    """Convert existing rows to changed column types (``{column: sql type}``).

    Decimal to integer conversions round half away from zero, as a database
    column-type change does; a bare cast would truncate.
    """
    cols = []
    for f in df.schema.fields:
        if f.name not in target:
            cols.append(F.col(f.name))
            continue
        to = target[f.name]
        c = F.col(f.name)
        if to in ("int", "integer", "bigint", "long", "smallint") and \
                f.dataType.typeName() in ("decimal", "double", "float"):
            c = F.round(c, 0)
        cols.append(c.cast(to).alias(f.name))
    return df.select(*cols)


def insert_rows(t: Tables, table: str, rows: DataFrame, order_by: Sequence[str],
                as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Append rows (literal or a query result) to ``table`` as checked inserts.

    Omitted columns take their defaults; each row is then checked on its own
    against the column rules, the references (parents must exist) and the
    unique keys (stored rows hold their values first, then new rows in
    ``order_by`` order).  Accepted rows get dense ids above the current
    maximum in ``order_by`` order.  Returns (the table with the accepted rows
    appended, rejected rows with their broken rules).
    """
    from stockflow.plans.quality import broken_rules, unique_violations
    s = spec(table)
    existing = t[table]
    full = apply_defaults(rows, table, as_of)
    extra = [c for c in full.columns if c not in s.column_names]
    has_id = "id" in s.column_names
    if has_id:
        full = full.withColumn("id", F.lit(-1).cast("long"))
    checked = full.withColumn("_rules", broken_rules(s))
    for fk in s.foreign_keys:
        parent = t[fk.parent].select(F.col(fk.parent_column).alias("_pk")).distinct() \
            .withColumn("_found", F.lit(True))
        checked = (checked.join(parent, checked[fk.column] == parent["_pk"], "left")
                   .withColumn("_rules", F.when(F.col("_found").isNull() & F.col(fk.column)
                                                .isNotNull(),
                                                F.concat("_rules", F.array(F.lit(
                                                    f"foreign_key:{fk.column}"))))
                               .otherwise(F.col("_rules")))
                   .drop("_pk", "_found"))
    checked = dense_ids(checked, list(order_by), 0, "_n")
    keys = [k for k in [s.primary_key] + list(s.unique_keys) if k != ("id",)]
    for key in keys:
        # Stored rows come first; new rows follow in insert order.
        old = existing.select(*key, F.lit(0).alias("_grp"), F.lit(0).cast("long").alias("_n"))
        new = checked.select(*key, F.lit(1).alias("_grp"), "_n")
        both = old.unionByName(new).withColumn("_order", F.struct("_grp", "_n"))
        probe = TableSpecView(s, "_n", ("_order",), [*key, "_grp", "_n"])
        v = unique_violations(both.withColumn("_n", F.col("_n").cast("long")), probe, key)
        v = v.select(F.col("row_key").cast("long").alias("_n"),
                     F.lit(f"unique:{'+'.join(key)}").alias("_u"))
        checked = (checked.join(v, "_n", "left")
                   .withColumn("_rules", F.when(F.col("_u").isNotNull(),
                                                F.concat("_rules", F.array("_u")))
                               .otherwise(F.col("_rules"))).drop("_u"))
    ok = checked.where(F.size("_rules") == 0)
    rejected = checked.where(F.size("_rules") > 0).drop("id")
    if has_id:
        ok = dense_ids(ok.drop("id"), ["_n"], max_id(existing), "id")
    appended = existing.unionByName(ok.select(*s.column_names))
    return appended, rejected.select(*extra, *[c for c in s.column_names if c != "id"], "_rules")


class TableSpecView:
    """The parts of a table spec that key checks read, with other columns and holder order."""

    def __init__(self, base, row_key: str, holder_order: tuple[str, ...], column_names: list[str]):
        self.column_names = column_names
        self.name = base.name
        self.row_key = row_key
        self.holder_order = holder_order
        self.holder_latest = None


def upsert_rows(df: DataFrame, rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Insert ``rows``, or on a key clash overwrite: the last value (by ``order_by``) wins.

    Counts and other values are replaced, never added.  Stored rows rank
    before all new rows.
    """
    cols = df.columns
    tagged = (df.select(*cols, F.lit(0).alias("_grp"), F.lit(None).cast("long").alias("_o"))
              .unionByName(rows.select(*cols, F.lit(1).alias("_grp"),
                                       F.col(order_by).cast("long").alias("_o"))))
    latest = F.max_by(F.struct(*cols), F.struct("_grp", "_o"))
    return tagged.groupBy(*keys).agg(latest.alias("_w")).select("_w.*")


def incoming_as_inserts(t: Tables) -> DataFrame:
    """Each distinct incoming line as an order_items insert (seq kept as the request key)."""
    return (t["incoming_order_lines"].dropDuplicates(["seq"])
            .select("seq", "order_id", "configuration_id", "price_per_unit", "quantity"))


def max_id(df: DataFrame, column: str = "id") -> Column:
    """The current largest id (0 for an empty table) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long")).scalar()


def assign_ids(new_keys: DataFrame, key: str, order_by: str, existing: DataFrame) -> DataFrame:
    """Dense ids above the largest id of ``existing``, in ascending ``order_by``.

    ``new_keys`` holds one row per new key; returns it with ``new_id``.
    """
    return dense_ids(new_keys, [order_by, key], max_id(existing), "new_id")


def orders_to_create(t: Tables) -> DataFrame:
    """Order ids named by incoming lines that no order header carries, with their first seq."""
    named = t["incoming_order_lines"].groupBy("order_id").agg(F.min("seq").alias("first_seq"))
    known = t["order_headers"].select(F.col("id").alias("order_id"))
    return named.join(known, "order_id", "left_anti").select(
        F.col("order_id").alias("request_key"), "first_seq")


def insert_order_lines(t: Tables, folder: str | None = None) -> DataFrame:
    """Append incoming lines as plain inserts, checked but without any stock effect.

    A line is ``not_null`` when quantity or price is NULL (prices are not
    filled), else ``foreign_key`` when its order or configuration is absent,
    else ``inserted`` with the next id in seq order.
    """
    lines = incoming_as_inserts(t).join(
        t["incoming_order_lines"].dropDuplicates(["seq"]).select("seq", "arrival_time"), "seq")
    orders = t["order_headers"].select(F.col("id").alias("order_id"), F.lit(1).alias("_o"))
    configs = t["product_configurations"].select(F.col("id").alias("configuration_id"),
                                                 F.lit(1).alias("_c"))
    checked = lines.join(orders, "order_id", "left").join(configs, "configuration_id", "left")
    outcome = (F.when(F.col("quantity").isNull() | F.col("price_per_unit").isNull(), "not_null")
               .when(F.col("_o").isNull() | F.col("_c").isNull(), "foreign_key")
               .otherwise("inserted"))
    checked = checked.withColumn("outcome", outcome)
    inserted = dense_ids(checked.where(F.col("outcome") == "inserted"), ["seq"],
                         max_id(t["order_items"]), "id")
    if folder is not None:
        rows = inserted.select("id", "order_id", "configuration_id", "price_per_unit", "quantity",
                               F.col("arrival_time").alias("created_at"),
                               F.col("arrival_time").alias("updated_at"))
        rows.write.parquet(f"{folder}/order_items_appended")
        (checked.where(F.col("outcome") != "inserted")
         .select("seq", "order_id", "configuration_id", "price_per_unit", "quantity",
                 F.col("outcome").alias("reason"))
         .write.parquet(f"{folder}/rejected_lines"))
    ids = inserted.select("seq", "id")
    return checked.join(ids, "seq", "left").select("seq", "outcome", "id")


def update_rows(df: DataFrame, where: Column, assignments: dict[str, Column],
                as_of: dt.datetime = AS_OF) -> DataFrame:
    """Update rows matching ``where``; updated_at moves only where a value really changes.

    Adds a boolean ``changed`` column.
    """
    changed = F.lit(False)
    new_values = {}
    for c, v in assignments.items():
        nv = F.when(where, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
        new_values[c] = nv
        changed = changed | ~nv.eqNullSafe(F.col(c))
    cols = []
    for c in df.columns:
        if c in new_values:
            cols.append(new_values[c].alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, F.lit(as_of).cast("timestamp")).otherwise(F.col(c))
                        .alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, changed.alias("changed"))


def update_from(df: DataFrame, source: DataFrame, on: str | Sequence[str],
                assignments: dict[str, Column], as_of: dt.datetime = AS_OF) -> DataFrame:
    """Update rows of ``df`` through a join with ``source`` (``UPDATE ... JOIN``).

    ``source`` must hold at most one row per join key; its columns may be
    used in ``assignments`` (prefixed ``src_``).  Rows without a match keep
    their values; updated_at moves only where a value really changes.
    """
    keys = [on] if isinstance(on, str) else list(on)
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in source.columns
                                 if c not in keys], F.lit(True).alias("_matched"))
    joined = df.join(src, keys, "left")
    updated = update_rows(joined, F.coalesce(F.col("_matched"), F.lit(False)), assignments, as_of)
    return updated.select(*df.columns, "changed")


def cancel_stale_orders(t: Tables, cutoff: dt.datetime, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders placed before ``cutoff`` and still new become cancelled."""
    h = t["order_headers"]
    stale = (F.col("order_date") < F.lit(cutoff).cast("timestamp")) & has_status("status", "new")
    return update_rows(h, stale, {"status": F.lit("cancelled")}, as_of)


def resolve_used_materials(t: Tables) -> DataFrame:
    """One row per (job, material): the latest report wins; its count replaces, never adds."""
    reports = t["manufacturing_used_materials"].distinct()
    latest = F.max_by(F.struct("count", "recorded_at", "entry_seq"), "entry_seq")
    return (reports.groupBy("manufacturing_item_id", "raw_material_id")
            .agg(latest.alias("w"), F.count("*").alias("reports"))
            .select("manufacturing_item_id", "raw_material_id", "w.count", "w.recorded_at",
                    "w.entry_seq", "reports"))


def cascade_delete(t: Tables, table: str, where: Column,
                   tables: Sequence[str] = STORED_TABLES) -> dict[str, DataFrame]:
    """The tables left after deleting ``where`` rows of ``table`` and all their dependents.

    A child row goes when any of its parents goes; rows whose parent was
    already missing stay.  Tables are visited parents first: the deleted keys
    of each table are found with left semi joins against its parents' deleted
    keys, and the kept rows with left anti joins.  Tables that reference no
    deleted table are returned unchanged.
    """
    root = t[table]
    gone_keys: dict[str, DataFrame] = {table: root.where(where).select("id").distinct()}
    kept: dict[str, DataFrame] = {table: root.where(~F.coalesce(where, F.lit(False)))}
    for name in tables:
        if name == table:
            continue
        df = t[name]
        fks = [fk for fk in spec(name).foreign_keys if fk.parent in gone_keys]
        if not fks:
            kept[name] = df
            continue
        keep = df
        for fk in fks:
            # Joined by expression, which leaves the columns in their declared order.
            keys = gone_keys[fk.parent].select(F.col("id").alias("_gone"))
            keep = keep.join(keys, F.col(fk.column) == F.col("_gone"), "left_anti")
        kept[name] = keep
        if "id" in df.columns:
            hit = None
            for fk in fks:
                keys = gone_keys[fk.parent].select(F.col("id").alias(fk.column))
                h = df.join(keys, fk.column, "left_semi").select("id")
                hit = h if hit is None else hit.unionByName(h)
            gone_keys[name] = hit.distinct()
    return kept


def change_report(before: Tables, after: Tables, names: Sequence[str], verb: str) -> DataFrame:
    """table_name, rows_before, rows_<verb>, rows_after for each table, as one plan.

    Both versions of a table are tagged and counted in one aggregation.
    """
    parts = []
    for name in names:
        tagged = (before[name].select(F.lit(1).alias("_b"), F.lit(0).alias("_a"))
                  .unionByName(after[name].select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
        counts = tagged.agg(F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("rows_before"),
                            F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("rows_after"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows_before",
                                   (F.col("rows_before") - F.col("rows_after"))
                                   .alias(f"rows_{verb}"), "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purge_orphans(t: Tables, tables: Sequence[str] = STORED_TABLES) -> dict[str, DataFrame]:
    """Tables without rows whose reference names an id no remaining parent row carries.

    A NULL reference names no id, so its row stays.

    Parents are purged before their children, so one pass in dependency order
    reaches the fixed point: children of removed rows go too, and parents
    never lose rows for lack of children.
    """
    out: dict[str, DataFrame] = {}
    for name in tables:
        df = t[name]
        for fk in spec(name).foreign_keys:
            parent = out[fk.parent].select(F.col(fk.parent_column).alias("_parent"))
            known = parent.unionByName(parent.sparkSession.createDataFrame([(None,)], parent.schema)).distinct()
            df = df.join(known, F.col(fk.column).eqNullSafe(F.col("_parent")), "left_semi")
        out[name] = df
    return out


def recompute_totals(t: Tables, as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Order totals recomputed from their distinct lines; orders without lines keep theirs.

    Returns (report, new order_headers).
    """
    per = distinct_lines(t["order_items"]).groupBy("order_id").agg(
        F.sum(line_value("price_per_unit", "quantity")).cast(MONEY_SUM).alias("line_total"))
    h = t["order_headers"]
    joined = h.join(per, h["id"] == per["order_id"], "left")
    new_total = F.coalesce(F.col("line_total"), F.col("total_price").cast(MONEY_SUM))
    changed = new_total != F.col("total_price").cast(MONEY_SUM)
    report = joined.select("id", F.col("total_price").alias("old_total"),
                           new_total.alias("new_total"), changed.alias("changed"))
    cols = []
    for c in h.columns:
        if c == "total_price":
            cols.append(new_total.cast(MONEY).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, F.lit(as_of).cast("timestamp")).otherwise(F.col(c))
                        .alias(c))
        else:
            cols.append(F.col(c))
    return report, joined.select(*cols)


def dedupe_incoming(t: Tables) -> DataFrame:
    """One row per seq with all columns as stored and the number of deliveries."""
    lines = t["incoming_order_lines"]
    return lines.groupBy(*lines.columns).agg(F.count("*").alias("deliveries"))


def migrate_prices(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Catalog prices as whole units, halves rounded away from zero.

    Returns the report (table_name, id, old_price, new_price) and the two
    rewritten tables with an integer price column.
    """
    out = {}
    parts = []
    for name in ("products", "product_configurations"):
        df = t[name]
        new_price = F.round(F.col("price"), 0).cast("int")
        out[name] = df.withColumn("price", new_price)
        parts.append(df.select(F.lit(name).alias("table_name"), "id",
                               F.col("price").alias("old_price"), new_price.alias("new_price")))
    return parts[0].unionByName(parts[1]), out


def table_row_counts(t: Tables, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    """One ``Table, Rows`` row per table, sorted by name, as one lazy plan."""
    parts = [t[name].agg(F.count("*").alias("Rows")).select(F.lit(name).alias("Table"), "Rows")
             for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("Table")


def key_bounds(t: Tables, tables: Sequence[str]) -> DataFrame:
    """Smallest and largest first-column key, row count and distinct keys per table."""
    parts = []
    for name in tables:
        first = t[name].columns[0]
        parts.append(t[name].agg(
            F.min(first).cast("long").alias("min_key"), F.max(first).cast("long").alias("max_key"),
            F.count("*").alias("row_count"), F.countDistinct(first).alias("distinct_keys"))
            .select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def configuration_stock(t: Tables, configuration_id: int) -> DataFrame:
    """Current stock of one configuration; no rows when the id is unknown."""
    return (t["product_configurations"].where(F.col("id") == F.lit(configuration_id))
            .select(F.col("id").alias("configuration_id"), "stock"))
