"""First-fit allocation: give each line the oldest batch that still holds its whole quantity.

Lines take stock in order, so a batch found too small for one line may serve a
later, smaller one.  The batches of a configuration are kept in a max-segment
tree over compact arrays, which finds the oldest fitting batch in logarithmic
time; lines stream past it in Arrow batches and are never collected.  A
configuration is one sequence of work, but only lines that its stock admits
come here, so their number is bounded by the units in stock.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH, _LINE = 0, 1
_NONE = -(1 << 62)


class FirstFit:
    """Batches of one configuration, oldest first, with their current stocks."""

    def __init__(self, ids: np.ndarray, stocks: np.ndarray) -> None:
        self.ids, self.before = ids, stocks
        self.size = 1 << max(0, len(stocks) - 1).bit_length()
        level = np.full(self.size, _NONE, dtype=np.int64)
        level[:len(stocks)] = stocks
        levels = [level]
        while len(level) > 1:
            level = np.maximum(level[::2], level[1::2])
            levels.append(level)
        # Node 1 is the root, nodes 2k and 2k + 1 are the halves of node k.
        self.tree = array("q", np.concatenate([[_NONE], *levels[::-1]]).astype(np.int64).tobytes())

    def take(self, quantity: int) -> tuple[int, int] | None:
        """Id and new stock of the oldest batch with at least ``quantity``, or None."""
        tree, node = self.tree, 1
        if tree[1] < quantity:
            return None
        while node < self.size:
            node *= 2
            if tree[node] < quantity:
                node += 1
        batch = node - self.size
        tree[node] = left = tree[node] - quantity
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return int(self.ids[batch]), left

    def stocks(self) -> np.ndarray:
        """Current stocks of all batches."""
        return np.frombuffer(self.tree, dtype=np.int64)[self.size:self.size + len(self.ids)]

    def changed(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids and stocks of the batches whose stock is another than at first."""
        now = self.stocks()
        moved = now != self.before
        return self.ids[moved], now[moved]


def first_fit(lines: DataFrame, batches: DataFrame, path: str,
              within: Sequence[str] = ("configuration_id",)) -> tuple[DataFrame, DataFrame]:
    """Allocate ``lines`` in ascending ``seq`` to ``batches`` with the same values of ``within``.

    ``lines`` has seq, quantity and the columns ``within``; other columns pass through.
    ``batches`` has id, created_at, stock and the same columns; the earliest
    created_at comes first, then the lowest id.  Writes to ``path`` and returns the
    lines with batch_id and batch_stock_after (NULL where no batch fits), and
    (id, stock) of the changed batches.
    """
    rows = lines.withColumns({"kind": F.lit(_LINE), "age": F.lit(0).cast("long"), "key": F.col("seq"),
                              "amount": F.col("quantity").cast("long")}).unionByName(
        batches.select(*within, F.lit(_BATCH).alias("kind"), F.unix_micros("created_at").alias("age"),
                       F.col("id").alias("key"), F.col("stock").cast("long").alias("amount")),
        allowMissingColumns=True)
    out = T.StructType([T.StructField(f.name, f.dataType) for f in lines.schema.fields])
    out = out.add("batch_id", "long").add("batch_stock_after", "long")
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(n, *within).sortWithinPartitions(*within, "kind", "age", "key")
     .mapInArrow(_allocator(within), out).write.parquet(path))
    done = rows.sparkSession.read.schema(out).parquet(path)
    return done.where("seq is not null"), done.where("seq is null").select(
        F.col("batch_id").alias("id"), F.col("batch_stock_after").alias("stock"))


def _allocator(within: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches come first within each group; their final stocks leave as rows without seq."""

    def allocate(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, stored, fit, schema = None, [], None, None
        for part in parts:
            rows = part.select([n for n in part.schema.names if n not in ("kind", "age", "key", "amount")])
            schema = rows.schema.append(pa.field("batch_id", pa.int64())).append(pa.field("batch_stock_after", pa.int64()))
            groups = [part[c].to_numpy(zero_copy_only=False) for c in within]
            kind, key, amount = (part[c].to_numpy(zero_copy_only=False) for c in ("kind", "key", "amount"))
            edges = np.flatnonzero(np.any([x[1:] != x[:-1] for x in (*groups, kind)], axis=0)) + 1
            chosen, left, keep = [], [], []
            for a, b in zip([0, *edges], [*edges, len(kind)]):
                if a == b:
                    continue
                group = [x[a] for x in groups]
                if group != now:
                    if fit is not None:
                        yield _changes(fit, schema)
                    now, stored, fit = group, [], None
                if kind[a] == _BATCH:
                    stored.append((key[a:b].copy(), amount[a:b].copy()))
                    continue
                if fit is None:
                    ids, stocks = zip(*stored) if stored else ([np.zeros(0, np.int64)],) * 2
                    fit, stored = FirstFit(np.concatenate(ids), np.concatenate(stocks)), []
                keep.append(np.arange(a, b))
                for quantity in amount[a:b].tolist():
                    batch, after = fit.take(quantity) or (None, None)
                    chosen.append(batch)
                    left.append(after)
            if keep:
                lines = rows.take(pa.array(np.concatenate(keep)))
                yield pa.RecordBatch.from_arrays([*lines.columns, pa.array(chosen, pa.int64()), pa.array(left, pa.int64())],
                                                 schema=schema)
        if fit is not None:
            yield _changes(fit, schema)

    return allocate


def _changes(fit: FirstFit, schema: pa.Schema) -> pa.RecordBatch:
    ids, stocks = fit.changed()
    filled = {"batch_id": pa.array(ids), "batch_stock_after": pa.array(stocks)}
    return pa.RecordBatch.from_arrays([filled.get(f.name, pa.nulls(len(ids), f.type)) for f in schema], schema=schema)
