"""Ordered stock fold: admit order lines and allocate them to batches.

Posting a line depends on every earlier line of the same product: a line is
admitted only if its configuration's stock and its product's stock both cover
the quantity as left by the earlier *admitted* lines, and an admitted line
takes its whole quantity from the oldest batch of its configuration that still
holds it.  Rejected lines consume nothing, so neither step is a running sum or
a range join; both are a fold in arrival order.

Variants share their product's stock, so the product is the unit of
independence.  The plan is one shuffle: state rows (the product, its
configurations and their batches) and the product's lines are hash-partitioned
by product id and sorted within each partition by (product, kind, order
keys).  ``mapInPandas`` then streams each partition in Arrow batches, keeping
only the current product's state in memory (its configuration stocks and a
max-segment tree over each configuration's batches).  The lines themselves
are never collected, so a product holding a large share of all lines costs
time in one task but not memory.

Output rows are either one outcome per line or the final stock of each
product, configuration and batch whose stock changed.

Runs that follow each other pass on all stock instead (``carry_stock``).  There
the batches of a configuration are two arrays in one row, so that a run costs
little for batches that none of its lines takes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators import first_fit

# Kinds of input rows, in the order they must reach the fold for one product.
PRODUCT, CONFIG, BATCH, LINE = 0, 1, 2, 3
# Checks already decided before the fold; ``PRE_NULL_QUANTITY`` is added to
# the code when the given quantity is NULL.
PRE_OK, PRE_NOT_NULL, PRE_FOREIGN_KEY = 0, 1, 2
PRE_NULL_QUANTITY = 4

# Kinds of output rows.
OUT_LINE, OUT_PRODUCT, OUT_CONFIG, OUT_BATCH = "line", "product", "config", "batch"

FOLD_INPUT = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("k1", T.LongType()),
    T.StructField("k2", T.LongType()),
    T.StructField("k3", T.LongType()),
    T.StructField("k4", T.LongType()),
    T.StructField("v", T.LongType()),
    T.StructField("pre", T.IntegerType()),
])

FOLD_OUTPUT = T.StructType([
    T.StructField("rtype", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("config_stock_after", T.LongType()),
    T.StructField("product_stock_after", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_stock_after", T.LongType()),
    T.StructField("stock", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("configuration_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price_cents", T.LongType()),
])

# Stock that passes from run to run, one row for all batches of a configuration (oldest first).
STOCK = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("k1", T.LongType()),
    T.StructField("v", T.LongType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("stocks", T.ArrayType(T.LongType())),
])
OUT_STOCK = "stock"
#: Batches in the stock rows that the fold hands over at a time.
STOCK_BATCHES = 500_000


class FirstFit:
    """Batches of one configuration in age order, with a max-segment tree.

    ``take(q)`` finds the leftmost (oldest) batch whose stock is at least
    ``q`` in O(log n) and lowers its stock by ``q``.
    """

    __slots__ = ("ids", "initial", "size", "tree")

    def __init__(self, ids: list[int], stocks: list[int]):
        self.ids = ids
        self.initial = list(stocks)
        size = 1
        while size < max(1, len(stocks)):
            size *= 2
        self.size = size
        neg = float("-inf")
        tree = [neg] * (2 * size)
        tree[size:size + len(stocks)] = stocks
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a >= b else b
        self.tree = tree

    def take(self, q: int) -> tuple[int, int] | None:
        tree = self.tree
        if not self.ids or tree[1] < q:
            return None
        i = 1
        size = self.size
        while i < size:
            i = 2 * i if tree[2 * i] >= q else 2 * i + 1
        left = tree[i] - q
        tree[i] = left
        j = i // 2
        while j:
            a, b = tree[2 * j], tree[2 * j + 1]
            tree[j] = a if a >= b else b
            j //= 2
        return self.ids[i - size], int(left)

    def changed(self) -> Iterator[tuple[int, int]]:
        base = self.size
        for k, (bid, before) in enumerate(zip(self.ids, self.initial)):
            now = self.tree[base + k]
            if now != before:
                yield bid, int(now)


def _stock_frame(rows: list[tuple]) -> pd.DataFrame:
    """Stock rows in the layout of a fold that carries stock."""
    frame = pd.DataFrame(rows, columns=STOCK.names)
    frame.insert(0, "rtype", OUT_STOCK)
    return frame.reindex(columns=[*FOLD_OUTPUT.names, *STOCK.names]).astype(
        {f.name: "Int64" for f in FOLD_OUTPUT.fields if f.dataType == T.LongType()} | {"outcome": "string"})


def _fold_partition(batches: Iterator[pd.DataFrame], allocate: bool = True, carry: bool = False
                    ) -> Iterator[pd.DataFrame]:
    out: dict[str, list] = {f.name: [] for f in FOLD_OUTPUT.fields}

    def emit(rtype, id_, outcome=None, cs=None, ps=None, bid=None, bs=None, stock=None,
             line=(None, None, None, None)):
        out["order_id"].append(line[0])
        out["configuration_id"].append(line[1])
        out["quantity"].append(line[2])
        out["price_cents"].append(line[3])
        out["rtype"].append(rtype)
        out["id"].append(id_)
        out["outcome"].append(outcome)
        out["config_stock_after"].append(cs)
        out["product_stock_after"].append(ps)
        out["batch_id"].append(bid)
        out["batch_stock_after"].append(bs)
        out["stock"].append(stock)

    def flush() -> pd.DataFrame:
        df = pd.DataFrame({
            k: (pd.array(v, dtype="string") if k in ("rtype", "outcome")
                else pd.array(v, dtype="Int64")) for k, v in out.items()})
        for k in out:
            out[k] = []
        if carry:
            df[STOCK.names] = None
        return df

    stock: list[tuple] = []  # rows to carry to the next run
    held = 0  # batches in them
    cur = None
    prod: list = [None, None]  # [product id, stock] of the current product, stock None if absent
    prod_init = None
    cfg: dict[int, int] = {}
    cfg_init: dict[int, int] = {}
    raw_batches: dict[int, tuple[list[int], list[int]]] = {}
    packed: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    fits: dict[int, FirstFit | first_fit.FirstFit] = {}
    last_seq = None

    def carry_product():
        nonlocal held
        if prod[1] is not None:
            stock.append((cur, PRODUCT, prod[0], prod[1], None, None))
        stock.extend((cur, CONFIG, cid, s, None, None) for cid, s in cfg.items())
        for cid, (ids, stocks) in packed.items():
            stock.append((cur, BATCH, cid, 0, ids, fits[cid].stocks() if cid in fits else stocks))
            held += len(ids)

    def close_product():
        if cur is None:
            return
        if carry:
            carry_product()
            return
        if prod[1] is not None and prod[1] != prod_init:
            emit(OUT_PRODUCT, prod[0], stock=prod[1])
        for cid, s in cfg.items():
            if s != cfg_init[cid]:
                emit(OUT_CONFIG, cid, stock=s)
        for ff in fits.values():
            for bid, s in ff.changed():
                emit(OUT_BATCH, bid, stock=s)

    for pdf in batches:
        pids = pdf["pid"].tolist()
        kinds = pdf["kind"].tolist()
        k1 = pdf["k1"].tolist()
        k2 = pdf["k2"].tolist()
        k3 = pdf["k3"].tolist()
        k4 = pdf["k4"].tolist()
        vs = pdf["v"].tolist()
        pres = pdf["pre"].tolist()
        if carry:
            all_ids, all_stocks = pdf["ids"].tolist(), pdf["stocks"].tolist()
        for i in range(len(pids)):
            pid = pids[i]
            if pid != cur:
                close_product()
                cur = pid
                prod = [pid, None]
                prod_init = None
                cfg, cfg_init, raw_batches, packed, fits = {}, {}, {}, {}, {}
                last_seq = None
            kind = kinds[i]
            if kind == LINE:
                seq = k1[i]
                if seq == last_seq:
                    continue  # a replayed copy of the line just judged
                last_seq = seq
                cid = k2[i]
                pre = pres[i]
                q_null = pre >= PRE_NULL_QUANTITY
                pre = pre % PRE_NULL_QUANTITY
                q = int(k3[i])
                attrs = (k4[i], cid, None if q_null else q, vs[i])
                cs = cfg.get(cid)
                ps = prod[1]
                if pre == PRE_NOT_NULL:
                    emit(OUT_LINE, seq, "not_null", cs, ps, line=attrs)
                    continue
                if pre == PRE_FOREIGN_KEY or cs is None:
                    emit(OUT_LINE, seq, "foreign_key", cs, ps, line=attrs)
                    continue
                if cs - q < 0:
                    emit(OUT_LINE, seq, "config_stock", cs, ps, line=attrs)
                    continue
                if ps is not None and ps - q < 0:
                    emit(OUT_LINE, seq, "product_stock", cs, ps, line=attrs)
                    continue
                cs -= q
                cfg[cid] = cs
                if ps is not None:
                    ps -= q
                    prod[1] = ps
                if not allocate:
                    emit(OUT_LINE, seq, "accepted", cs, ps, line=attrs)
                    continue
                ff = fits.get(cid)
                if ff is None and cid in packed:
                    ff = fits[cid] = first_fit.FirstFit(*packed[cid])
                elif ff is None:
                    ids, stocks = raw_batches.pop(cid, ([], []))
                    ff = fits[cid] = FirstFit(ids, stocks)
                hit = ff.take(q)
                if hit is None:
                    emit(OUT_LINE, seq, "accepted", cs, ps, line=attrs)
                else:
                    emit(OUT_LINE, seq, "accepted", cs, ps, hit[0], hit[1], line=attrs)
            elif kind == PRODUCT:
                prod = [pid, int(vs[i])]
                prod_init = prod[1]
            elif kind == CONFIG:
                cfg[k1[i]] = int(vs[i])
                cfg_init[k1[i]] = int(vs[i])
            elif carry:
                packed[k1[i]] = all_ids[i], all_stocks[i]
            else:
                ids, stocks = raw_batches.setdefault(k1[i], ([], []))
                ids.append(k3[i])
                stocks.append(int(vs[i]))
            if held >= STOCK_BATCHES:
                yield _stock_frame(stock)
                stock, held = [], 0
        if len(out["rtype"]) >= 10000:
            yield flush()
    close_product()
    yield flush()
    if stock:
        yield _stock_frame(stock)


def _row(pid, kind, k1, k2, k3, v, pre, k4=None):
    # Unused fields are 0, so every column reaches pandas as int64.
    def z(c):
        return F.coalesce(c.cast("long"), F.lit(0).cast("long"))
    return [F.col(pid).cast("long").alias("pid"), F.lit(kind).alias("kind"),
            z(k1).alias("k1"), z(k2).alias("k2"), z(k3).alias("k3"),
            z(k4 if k4 is not None else F.lit(None)).alias("k4"), z(v).alias("v"),
            z(pre).cast("int").alias("pre")]


def state_rows(products: DataFrame, configs: DataFrame, batches: DataFrame) -> DataFrame:
    """Stock of products, configurations and batches in the fold's layout (stock in ``v``)."""
    null = F.lit(None)
    p = products.select(*_row("id", PRODUCT, F.col("id"), null, null, F.col("stock"), null))
    c = configs.select(*_row("product_id", CONFIG, F.col("id"), null, null, F.col("stock"), null))
    b = (batches.join(configs.select(F.col("id").alias("configuration_id"), "product_id"),
                      "configuration_id", "inner")
         .select(*_row("product_id", BATCH, F.col("configuration_id"),
                       F.unix_micros("created_at"), F.col("id"), F.col("stock"), null)))
    return p.unionByName(c).unionByName(b)


def packed_stock(state: DataFrame) -> DataFrame:
    """``state_rows`` as ``STOCK``: the batches of a configuration in one row, oldest first."""
    batch = F.col("kind") == BATCH
    none = F.lit(None).cast("array<long>")
    own = state.where(~batch).select("pid", "kind", "k1", "v", none.alias("ids"), none.alias("stocks"))
    aged = F.sort_array(F.collect_list(F.struct("k2", "k3", "v")))
    packed = state.where(batch).groupBy("pid", "kind", "k1").agg(aged.alias("aged")).select(
        "pid", "kind", "k1", F.lit(0).cast("long").alias("v"), F.col("aged.k3").alias("ids"), F.col("aged.v").alias("stocks"))
    return own.unionByName(packed)


def stock_levels(stock: DataFrame) -> DataFrame:
    """``STOCK`` rows as one row for each product, configuration and batch: rtype, id, stock."""
    kind = F.col("kind")
    own = stock.where(kind != BATCH).select(
        F.when(kind == PRODUCT, OUT_PRODUCT).otherwise(OUT_CONFIG).alias("rtype"), F.col("k1").alias("id"),
        F.col("v").alias("stock"))
    batches = stock.where(kind == BATCH).select(F.explode(F.arrays_zip("ids", "stocks")).alias("b"))
    return own.unionByName(batches.select(
        F.lit(OUT_BATCH).alias("rtype"), F.col("b.ids").alias("id"), F.col("b.stocks").alias("stock")))


def line_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines in the fold's layout, with the columns ``keep`` besides."""
    return lines.select(*_row("product_id", LINE, F.col("seq"), F.col("configuration_id"),
                              F.col("quantity"), F.col("price_cents"), F.col("pre"),
                              F.col("order_id")), *keep)


def fold_input(products: DataFrame, configs: DataFrame, batches: DataFrame,
               lines: DataFrame, only_touched: bool = False) -> DataFrame:
    """State and line rows in the fold's common layout.

    ``lines`` carries seq, order_id, configuration_id, product_id (the
    partition key: a line whose configuration is absent may carry any key no
    product uses), quantity, price_cents (the filled unit price in cents) and
    pre (a ``PRE_*`` code).  ``batches`` may be empty when only admission is
    wanted.  With ``only_touched`` the state rows are limited to the products
    the lines name, so a small run (a micro-batch) shuffles the state it needs
    rather than every batch in the catalog.
    """
    ln = line_rows(lines)
    state = state_rows(products, configs, batches)
    if only_touched:
        touched = ln.select("pid").distinct()
        state = state.join(touched, "pid", "left_semi")
    return state.unionByName(ln)


def run_fold(rows: DataFrame, allocate: bool = True, partitions: int | None = None,
             adaptive: bool = False) -> DataFrame:
    """Run the ordered fold over ``fold_input`` rows.

    With ``allocate`` False only admission is decided and batches are ignored.
    The fold is Python work per row, so the shuffle keeps an explicit
    partition count (the session's, by default) instead of letting adaptive
    execution merge partitions by byte size into a few long tasks.  Small
    incremental runs pass ``adaptive`` so that a run of a few thousand lines
    is not spread over hundreds of near-empty Python tasks.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def fold(batches):
        return _fold_partition(batches, allocate)

    shuffled = rows.repartition("pid") if adaptive else rows.repartition(n, "pid")
    return (shuffled
            .sortWithinPartitions("pid", "kind", "k1", "k2", "k3")
            .mapInPandas(fold, FOLD_OUTPUT))


def carry_stock(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Run the ordered fold over ``lines`` (as ``line_rows``) from ``stock`` (``STOCK`` rows).

    Besides the outcomes, the result has all stock afterwards: rows of rtype
    ``OUT_STOCK`` with the columns of ``STOCK``.
    """
    def fold(batches):
        return _fold_partition(batches, carry=True)

    out = T.StructType([*FOLD_OUTPUT.fields, *STOCK.fields])
    rows = lines.unionByName(stock, allowMissingColumns=True)
    zeros = {c: 0 for c in FOLD_INPUT.names}  # so that these columns reach pandas as whole numbers
    return (rows.fillna(zeros).repartition("pid").sortWithinPartitions("pid", "kind", "k1", "k2", "k3")
            .mapInPandas(fold, out))
