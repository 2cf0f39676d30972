"""Posting incoming order lines: pricing, admission, allocation and effects.

Posting a line does what the order-line insert triggers of the source
database do, for a whole table of lines at once:

1. a NULL or zero price becomes the configuration's catalog price;
2. the line is rejected as ``not_null`` (quantity or filled price NULL) or
   ``foreign_key`` (order or configuration absent);
3. it is rejected as ``config_stock`` or ``product_stock`` when either stock,
   as left by earlier admitted lines, would fall below zero;
4. otherwise it is accepted: both stocks fall by its quantity, its order's
   total rises by price times quantity, and its whole quantity comes out of
   the oldest batch of its configuration that still holds it (if any).

Step 3 is an ordered reservation (``stockflow.operators.reserve``), which walks
a busy product in several blocks at a time; the lines it admits then take their
batches (``stockflow.operators.first_fit``).  Everything else is joins and
aggregations.  Decisions are written once and every effect (three stock tables,
order totals, appended lines, outcomes) is derived from that written copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expr import line_value
from stockflow.operators import fold as fo
from stockflow.operators.first_fit import first_fit
from stockflow.operators.ids import dense_ids
from stockflow.operators.reserve import BLOCK_REQUESTS, NEEDS, reserve
from stockflow.schema import MONEY, MONEY_SUM
from stockflow.sources.tables import write_all

Tables = Mapping[str, DataFrame]

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def distinct_incoming(t: Tables) -> DataFrame:
    """Incoming lines with replayed copies collapsed: one row per seq."""
    return t["incoming_order_lines"].dropDuplicates(["seq"])


def _filled_price(given: str = "price_per_unit", catalog: str = "catalog_price"):
    return F.when(F.col(given).isNull() | (F.col(given) == 0), F.col(catalog)) \
        .otherwise(F.col(given)).cast(MONEY)


def fill_unit_price(t: Tables) -> DataFrame:
    """Each line's effective unit price: the catalog price when the given one is NULL or zero."""
    configs = t["product_configurations"].select(
        F.col("id").alias("configuration_id"), F.col("price").alias("catalog_price"))
    lines = distinct_incoming(t)
    return lines.join(configs, "configuration_id", "left").select(
        "seq", "configuration_id", F.col("price_per_unit").alias("given_price"),
        _filled_price().alias("price_per_unit"))


def checked_lines(t: Tables, lines: DataFrame | None = None, *keep: str) -> DataFrame:
    """Incoming rows (copies included) with filled price and the stateless checks.

    Adds product_id, catalog_price, filled (the filled price), price_cents and
    pre (a ``PRE_*`` code); the columns ``keep`` stay.  A line whose
    configuration is absent needs no stock, so instead of its (missing)
    product it is keyed by its own negated seq: such lines spread over all
    partitions of the fold and each forms a group of one.
    """
    lines = t["incoming_order_lines"] if lines is None else lines
    configs = t["product_configurations"].select(
        F.col("id").alias("configuration_id"), "product_id",
        F.col("price").alias("catalog_price"), F.lit(True).alias("config_found"))
    orders = t["order_headers"].select(F.col("id").alias("order_id"),
                                       F.lit(True).alias("order_found"))
    df = lines.join(configs, "configuration_id", "left").join(orders, "order_id", "left")
    filled = _filled_price()
    pre = (F.when(F.col("quantity").isNull() | filled.isNull(), F.lit(fo.PRE_NOT_NULL))
           .when(F.col("order_found").isNull() | F.col("config_found").isNull(),
                 F.lit(fo.PRE_FOREIGN_KEY))
           .otherwise(F.lit(fo.PRE_OK)))
    pre = pre + F.when(F.col("quantity").isNull(), F.lit(fo.PRE_NULL_QUANTITY)).otherwise(0)
    return df.select(
        "seq", "order_id", "configuration_id", "quantity", "price_per_unit",
        F.coalesce(F.col("product_id"), -F.col("seq") - F.lit(1)).alias("product_id"),
        "catalog_price", filled.alias("filled"),
        (filled * F.lit(100)).cast("long").alias("price_cents"), pre.alias("pre"),
        "config_found", *keep)


@dataclass
class Posting:
    """The written result of one posting run.

    ``outcomes``: one row per line (seq, order_id, configuration_id,
    quantity, price_per_unit, outcome, batch_id, batch_stock_after,
    config_stock_after, product_stock_after).  ``changes``: final stock of
    every product, configuration and batch whose stock changed (rtype, id,
    stock).
    """
    outcomes: DataFrame
    changes: DataFrame


def stocks(t: Tables) -> DataFrame:
    """Stock of every configuration and product as resources of its product's chain.

    The resource numbers are 2 x id for a configuration and 2 x id + 1 for a product.
    """
    configs = t["product_configurations"].select(
        F.col("product_id").alias("chain"), (F.col("id") * 2).alias("resource"), F.col("stock").cast("long"))
    return configs.unionByName(t["products"].select(
        F.col("id").alias("chain"), (F.col("id") * 2 + 1).alias("resource"), F.col("stock").cast("long")))


def stock_requests(t: Tables, checked: DataFrame) -> DataFrame:
    """Checked lines as requests for the stock of their configuration and then of its product, if present."""
    products = t["products"].select(F.col("id").alias("product_id"), F.lit(True).alias("product_found"))

    def need(resource):
        amount = F.coalesce("quantity", F.lit(0)).cast("long")
        return F.struct(resource.alias("resource"), amount.alias("amount"))

    config, product = need(F.col("configuration_id") * 2), need(F.col("product_id") * 2 + 1)
    needs = (F.when(F.col("config_found").isNull(), F.array().cast(NEEDS))
             .when(F.col("product_found").isNull(), F.array(config)).otherwise(F.array(config, product)))
    return checked.join(products, "product_id", "left").select(
        F.col("product_id").alias("chain"), F.col("seq").alias("position"), needs.alias("needs"),
        (F.col("pre") == fo.PRE_OK).alias("judged"), "order_id", "configuration_id", "quantity", "filled",
        (F.col("pre") % fo.PRE_NULL_QUANTITY).alias("pre"))


def post_lines(t: Tables, folder: str, lines: DataFrame | None = None, allocate: bool = True,
               block_lines: int = BLOCK_REQUESTS) -> Posting:
    """Decide every line in ascending seq and write the decisions to ``folder``.

    With ``allocate`` False no line takes a batch.  A product with more than
    ``block_lines`` lines is spread over several tasks.
    """
    lines = t["incoming_order_lines"] if lines is None else lines
    reserved = reserve(stock_requests(t, checked_lines(t, lines)), stocks(t), f"{folder}/admission",
                       most=lines.count(), block_requests=block_lines)
    accepted = F.col("judged") & F.col("refused_by").isNull()
    outcome = (F.when(F.col("pre") == fo.PRE_NOT_NULL, "not_null").when(F.col("pre") == fo.PRE_FOREIGN_KEY, "foreign_key")
               .when(F.col("refused_by") == 0, "config_stock").when(F.col("refused_by") == 1, "product_stock")
               .otherwise("accepted"))
    decided = reserved.decisions.select(
        F.col("position").alias("seq"), "order_id", "configuration_id", "quantity",
        F.when(accepted, F.col("filled")).alias("price_per_unit"), outcome.alias("outcome"),
        F.get("left", F.lit(0)).alias("config_stock_after"), F.get("left", F.lit(1)).alias("product_stock_after"))
    is_product = F.col("resource") % 2 != 0
    changes = reserved.stocks.select(
        F.when(is_product, fo.OUT_PRODUCT).otherwise(fo.OUT_CONFIG).alias("rtype"),
        F.floor(F.col("resource") / 2).alias("id"), "stock")
    if not allocate:
        none = F.lit(None).cast("long")
        return Posting(decided.withColumns({"batch_id": none, "batch_stock_after": none}), changes)
    taken, batches = first_fit(decided.where("outcome = 'accepted'"), t["product_items"], f"{folder}/allocation")
    return Posting(taken.unionByName(decided.where("outcome != 'accepted'"), allowMissingColumns=True),
                   changes.unionByName(batches.select(F.lit(fo.OUT_BATCH).alias("rtype"), "id", "stock")))


def fold_lines(t: Tables, path: str, lines: DataFrame) -> Posting:
    """Post the few ``lines`` of an incremental run in one ordered fold, written to ``path``.

    Only the stock of the products that the lines name is read.
    """
    rows = fo.fold_input(t["products"], t["product_configurations"], t["product_items"], checked_lines(t, lines),
                         only_touched=True)
    fo.run_fold(rows, adaptive=True).write.mode("overwrite").parquet(path)
    folded = lines.sparkSession.read.parquet(path)
    return Posting(line_outcomes(folded), folded.where(F.col("rtype") != fo.OUT_LINE).select("rtype", "id", "stock"))


def line_outcomes(folded: DataFrame) -> DataFrame:
    """The per-line rows of a written fold output, in the outcome layout."""
    extra = [c for c in folded.columns if c == "run_key"]
    return folded.where(F.col("rtype") == fo.OUT_LINE).select(
        F.col("id").alias("seq"), "order_id", "configuration_id",
        F.col("quantity").cast("int").alias("quantity"),
        F.when(F.col("outcome") == "accepted",
               (F.col("price_cents").cast("decimal(20,0)") / 100).cast(MONEY))
        .alias("price_per_unit"),
        "outcome", "batch_id", "batch_stock_after", "config_stock_after", "product_stock_after",
        *extra)


def apply_stock(df: DataFrame, changes: DataFrame, rtype: str, as_of: dt.datetime) -> DataFrame:
    """``df`` with stock replaced where the posting changed it; updated_at moves there only."""
    ch = changes.where(F.col("rtype") == rtype).select(
        F.col("id").alias("_cid"), F.col("stock").alias("_new"))
    joined = df.join(ch, df["id"] == ch["_cid"], "left")
    moved = F.col("_new").isNotNull() & (F.col("_new") != F.col("stock"))
    cols = []
    for c in df.columns:
        if c == "stock":
            cols.append(F.when(moved, F.col("_new")).otherwise(F.col("stock"))
                        .cast(df.schema["stock"].dataType).alias("stock"))
        elif c == "updated_at":
            cols.append(F.when(moved, F.lit(as_of).cast("timestamp"))
                        .otherwise(F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def order_additions(outcomes: DataFrame) -> DataFrame:
    """Per order: the value of its accepted lines (order_id, added)."""
    return (outcomes.where(F.col("outcome") == "accepted")
            .groupBy("order_id")
            .agg(F.sum(line_value("price_per_unit", "quantity")).cast(MONEY_SUM).alias("added")))


def apply_totals(headers: DataFrame, added: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Headers with totals raised by ``added``; updated_at moves only where the total changed."""
    a = added.select(F.col("order_id").alias("_oid"), "added")
    joined = headers.join(a, headers["id"] == a["_oid"], "left")
    new_total = (F.col("total_price") + F.coalesce("added", F.lit(0))).cast(MONEY)
    moved = F.coalesce(F.col("added"), F.lit(0)) != 0
    cols = []
    for c in headers.columns:
        if c == "total_price":
            cols.append(new_total.alias(c))
        elif c == "updated_at":
            cols.append(F.when(moved, F.lit(as_of).cast("timestamp"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def new_order_items(t: Tables, outcomes: DataFrame, stamp: str | dt.datetime = "arrival",
                    start: int | None = None) -> DataFrame:
    """Accepted lines as order_items rows with dense ids above ``start``, by seq.

    ``start`` defaults to the current largest order_items id.  Lines are
    stamped with their arrival time.
    """
    accepted = outcomes.where(F.col("outcome") == "accepted")
    if start is None:
        start = t["order_items"].agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = dense_ids(accepted, ["seq"], start, "id")
    arrival = distinct_incoming(t).select("seq", "arrival_time")
    numbered = numbered.join(arrival, "seq", "left")
    ts = F.col("arrival_time") if stamp == "arrival" else F.lit(stamp).cast("timestamp")
    return numbered.select("id", "order_id", "configuration_id", "price_per_unit", "quantity",
                           ts.alias("created_at"), ts.alias("updated_at"))


def write_posting_effects(t: Tables, posting: Posting, folder: str,
                          as_of: dt.datetime = AS_OF) -> dict[str, str]:
    """Write the tables a posting changes under ``folder``; returns table to path."""
    paths = {}
    changed = {
        "products": apply_stock(t["products"], posting.changes, fo.OUT_PRODUCT, as_of),
        "product_configurations": apply_stock(t["product_configurations"], posting.changes,
                                               fo.OUT_CONFIG, as_of),
        "product_items": apply_stock(t["product_items"], posting.changes, fo.OUT_BATCH, as_of),
        "order_headers": apply_totals(t["order_headers"], order_additions(posting.outcomes), as_of),
        "order_items_appended": new_order_items(t, posting.outcomes),
        "line_outcomes": posting.outcomes,
    }
    for name in changed:
        paths[name] = f"{folder}/{name}"
    write_all({paths[name]: df for name, df in changed.items()})
    return paths


POST_COLUMNS = ["seq", "order_id", "configuration_id", "quantity", "price_per_unit",
                "outcome", "batch_id"]


def post_order_lines(t: Tables, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Post every incoming line and write all effects; returns each line's outcome."""
    posting = post_lines(t, f"{folder}/fold")
    paths = write_posting_effects(t, posting, folder, as_of)
    spark = posting.outcomes.sparkSession
    return spark.read.parquet(paths["line_outcomes"]).select(*POST_COLUMNS)


def admit_order_lines(t: Tables, folder: str) -> DataFrame:
    """Admission alone: each line's outcome and both stocks just after it is judged."""
    posting = post_lines(t, folder, allocate=False)
    return posting.outcomes.select("seq", "outcome", "config_stock_after", "product_stock_after")


def allocate_batches(t: Tables, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Batch chosen for each admitted line and that batch's stock right after it.

    Writes product_items with every batch's resulting stock to ``folder``.
    """
    posting = post_lines(t, f"{folder}/fold")
    batches = apply_stock(t["product_items"], posting.changes, fo.OUT_BATCH, as_of)
    batches.write.parquet(f"{folder}/product_items")
    return (posting.outcomes.where(F.col("outcome") == "accepted")
            .select("seq", F.col("configuration_id").cast("long"), "quantity", "batch_id",
                    "batch_stock_after"))


def _deduct(t: Tables, folder: str, table: str, key: str, by_product: bool,
            as_of: dt.datetime) -> DataFrame:
    posting = post_lines(t, f"{folder}/fold", allocate=False)
    accepted = posting.outcomes.where(F.col("outcome") == "accepted")
    if by_product:
        configs = t["product_configurations"].select(
            F.col("id").alias("configuration_id"), F.col("product_id").alias("_k"))
        accepted = accepted.join(configs, "configuration_id", "inner")
    else:
        accepted = accepted.withColumn("_k", F.col("configuration_id"))
    units = accepted.groupBy("_k").agg(F.sum("quantity").cast("long").alias("units"))
    base = t[table]
    rtype = fo.OUT_PRODUCT if by_product else fo.OUT_CONFIG
    apply_stock(base, posting.changes, rtype, as_of).write.parquet(
        f"{folder}/{table}")
    return (base.join(units, base["id"] == units["_k"], "left")
            .select(F.col("id").alias(key), F.col("stock").alias("stock_before"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    (F.col("stock") - F.coalesce("units", F.lit(0))).cast("long")
                    .alias("stock_after")))


def deduct_configuration_stock(t: Tables, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each configuration's stock before and after its accepted lines; writes the new table."""
    return _deduct(t, folder, "product_configurations", "configuration_id", False, as_of)


def deduct_product_stock(t: Tables, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each product's stock before and after the accepted lines of its variants."""
    return _deduct(t, folder, "products", "product_id", True, as_of)


def increment_order_totals(t: Tables, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Raise each order's stored total by the value of its newly accepted lines."""
    posting = post_lines(t, f"{folder}/fold")
    added = order_additions(posting.outcomes)
    headers = t["order_headers"]
    apply_totals(headers, added, as_of).write.parquet(
        f"{folder}/order_headers")
    joined = headers.join(added, headers["id"] == added["order_id"], "left")
    add = F.coalesce("added", F.lit(0)).cast(MONEY_SUM)
    return joined.select(F.col("id").alias("order_id"), F.col("total_price").alias("total_before"),
                         add.alias("added"),
                         (F.col("total_price") + add).cast(MONEY_SUM).alias("total_after"))


def first_fit_batch(t: Tables) -> DataFrame:
    """For each line alone, the oldest batch of its configuration whose stored stock covers it.

    Only "record" batches can ever be a first fit: a batch whose stock exceeds
    that of every older batch of its configuration.  They are found from the
    earliest batch per (configuration, stock value), a small aggregate, and
    form a staircase of non-overlapping quantity intervals (previous record's
    stock, this record's stock].  Each line then joins the one interval that
    holds its quantity, so no line is paired with every batch.
    """
    b = t["product_items"]
    first_per_stock = b.groupBy("configuration_id", "stock").agg(
        F.min(F.struct("created_at", "id")).alias("first"))
    larger = Window.partitionBy("configuration_id").orderBy(F.desc("stock")).rowsBetween(
        Window.unboundedPreceding, -1)
    records = (first_per_stock.withColumn("older_larger", F.min("first").over(larger))
               .where(F.col("older_larger").isNull() | (F.col("first") < F.col("older_larger"))))
    by_stock = Window.partitionBy("configuration_id").orderBy("stock")
    stairs = records.select(
        "configuration_id", F.col("stock").alias("hi"),
        F.lag("stock").over(by_stock).alias("lo"), F.col("first.id").alias("batch_id"))
    lines = distinct_incoming(t).select("seq", "configuration_id", "quantity")
    cond = ((lines["configuration_id"] == stairs["configuration_id"])
            & (lines["quantity"] <= stairs["hi"])
            & (stairs["lo"].isNull() | (lines["quantity"] > stairs["lo"])))
    return lines.join(stairs, cond, "left").select(
        "seq", lines["configuration_id"], "quantity", "batch_id")


def posting_exceptions_report(t: Tables, posting_result: Posting) -> DataFrame:
    """Rejected lines of a posting grouped by reason, configuration and arrival day.

    For stock rejections, ``missing_units`` is how many units the stock
    lacked when the line was judged (quantity minus the stock then left).
    """
    arrival = distinct_incoming(t).select("seq", F.to_date("arrival_time").alias("day"))
    rejected = posting_result.outcomes.where(F.col("outcome") != "accepted").join(
        arrival, "seq", "left")
    missing = (F.when(F.col("outcome") == "config_stock",
                      F.col("quantity") - F.col("config_stock_after"))
               .when(F.col("outcome") == "product_stock",
                     F.col("quantity") - F.col("product_stock_after")))
    return rejected.groupBy(F.col("outcome").alias("reason"), "configuration_id", "day").agg(
        F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum(missing).cast("long").alias("missing_units"))


def batch_allocation_by_warehouse(t: Tables, posting_result: Posting) -> DataFrame:
    """Units taken from each warehouse's batches per arrival day by a posting."""
    arrival = distinct_incoming(t).select("seq", F.to_date("arrival_time").alias("day"))
    batches = t["product_items"].select(F.col("id").alias("batch_id"), "storage_field_id")
    taken = (posting_result.outcomes.where(F.col("batch_id").isNotNull())
             .join(batches, "batch_id", "left").join(arrival, "seq", "left"))
    return taken.groupBy("storage_field_id", "day").agg(
        F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("batch_id").alias("batches"))


def _movements(posting_result: Posting) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Product, configuration and batch movements of the accepted lines."""
    acc = posting_result.outcomes.where(F.col("outcome") == "accepted")
    configs = acc.select("seq", F.lit("configuration").alias("level"),
                         F.col("configuration_id").alias("entity_id"), "quantity",
                         F.col("config_stock_after").alias("stock_after"))
    products = acc.where(F.col("product_stock_after").isNotNull()).select(
        "seq", F.lit("product").alias("level"), F.lit(None).cast("long").alias("entity_id"),
        "quantity", F.col("product_stock_after").alias("stock_after"), "configuration_id")
    batches = acc.where(F.col("batch_id").isNotNull()).select(
        "seq", F.lit("batch").alias("level"), F.col("batch_id").alias("entity_id"), "quantity",
        F.col("batch_stock_after").alias("stock_after"))
    return products, configs, batches


def stock_movement_journal(t: Tables, posting_result: Posting) -> DataFrame:
    """One row per stock change made by a posting: level, entity, change, before and after.

    Every accepted line moves its configuration's stock, its product's stock
    (when the product exists) and, when one was allocated, a batch's stock.
    """
    products, configs, batches = _movements(posting_result)
    cfg = t["product_configurations"].select(F.col("id").alias("configuration_id"),
                                             F.col("product_id").alias("_pid"))
    products = (products.join(cfg, "configuration_id", "left")
                .withColumn("entity_id", F.col("_pid")).drop("_pid", "configuration_id"))
    out = configs.unionByName(products).unionByName(batches)
    return out.select("seq", "level", "entity_id", (-F.col("quantity")).cast("long").alias("change"),
                      (F.col("stock_after") + F.col("quantity")).cast("long").alias("stock_before"),
                      F.col("stock_after").cast("long").alias("stock_after"))
