"""Ordered reservations: grant or refuse requests in order against limited stocks.

A request needs amounts of one or more resources.  It is granted if every
stock, as left by the requests granted before it, covers its amount; then all
its amounts leave the stocks.  A refused request takes nothing, so a later,
smaller one may still be granted.  No running sum gives this result, and no
key separates the work once requests share resources.

Requests that can affect each other form a *chain*.  A long chain is cut into
blocks of consecutive requests, and all blocks are walked at the same time,
each from an assumed stock.  While it walks, a block notes by how much less or
more stock it could have started without changing any decision.  If the stock
that its predecessors really leave lies within these bounds, the block is
settled.  Only the others are walked again, from a better assumption.  Every
round settles at least the first open block of each chain, so the result is
always that of the walk in order.  Usually a few rounds settle all blocks:
where stock is plentiful nearly any start gives the same decisions, and where
it is used up the walks soon meet at the same level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import materialize

#: Requests of a chain that one task walks; a block holds less than twice as many.
BLOCK_REQUESTS = 100_000

NEEDS = "array<struct<resource: bigint, amount: bigint>>"
STOCK, REQUEST = 0, 1
#: Block number of a chain that is not cut.
WHOLE = -1
_FAR = 1 << 62

# What a block did to one resource: the stock it started and ended with, by how much less (``down``)
# or more (``up``) it could have started, and the amounts refused for want of this resource alone.
_USE = T.StructType([T.StructField(n, T.LongType()) for n in
                     ("resource", "start", "end", "down", "up", "denied")])
_SETTLED = "chain long, block int, resource long, round int, walked long, start long, again boolean, end long"


@dataclass
class Reservations:
    """What became of the requests.

    ``decisions`` has the requests, each once, with ``refused_by`` (the position in ``needs`` of the first need
    that its stock does not cover; NULL if granted or not judged) and ``left`` (the stock of each need afterwards).
    ``stocks`` has chain, resource and final stock, at least for all chains with requests.  ``rounds`` tells how
    often blocks were walked.
    """

    decisions: DataFrame
    stocks: DataFrame
    rounds: int


def reserve(requests: DataFrame, stocks: DataFrame, folder: str, most: int | None = None,
            block_requests: int = BLOCK_REQUESTS) -> Reservations:
    """Decide ``requests`` in ascending ``position`` within each ``chain``.

    ``requests`` has chain and position (long), needs (``NEEDS``, each resource
    once) and judged; a request that is not judged takes nothing, it only learns the
    stocks.  Other columns pass through.  Rows of a chain with equal position
    are copies, of which one stays.  ``stocks`` has chain, resource and stock; a
    needed resource without a row refuses the request.  Work is kept in
    ``folder``, which the result reads.  Where the caller knows an upper bound of
    the number of requests, ``most`` saves the search for long chains.
    """
    if most is not None and most <= block_requests:
        starts = stocks.select("chain", F.lit(WHOLE).alias("block"), "resource", F.col("stock").alias("start"))
        walked = _walk(requests.withColumn("block", F.lit(WHOLE)), starts, f"{folder}/walks")
        final = walked.where("use is not null").select("chain", "use.resource", F.col("use.end").alias("stock"))
        return Reservations(walked.where("use is null").drop("use", "block"), final, 1)

    requests = _in_blocks(materialize(requests, f"{folder}/requests"), block_requests)
    stocks = materialize(stocks, f"{folder}/stocks")
    starts = requests.select("chain", "block").distinct().join(stocks.withColumnRenamed("stock", "start"), "chain")
    wanted, rounds = requests, 0
    while True:
        _walk(wanted, starts, f"{folder}/walks/round={rounds}")
        walked = requests.sparkSession.read.parquet(f"{folder}/walks")
        whole, long = _newest_uses(walked)
        stocked = stocks.join(long.select("chain").distinct(), "chain", "left_semi")
        settled = materialize(long.groupBy("chain").cogroup(stocked.groupBy("chain")).applyInPandas(_settle, _SETTLED),
                              f"{folder}/settled/after={rounds}")
        rounds += 1
        starts = settled.where("again")
        if starts.isEmpty():
            break
        wanted = requests.join(starts.select("chain", "block").distinct(), ["chain", "block"], "left_semi")
    final = settled.groupBy("chain", "resource").agg(F.max_by("end", "block").alias("stock")).unionByName(
        whole.select("chain", "resource", F.col("end").alias("stock")))
    return Reservations(_shifted(walked, settled), final, rounds)


def _newest_uses(walked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the last walk of each block did to its stocks: for chains in one piece, and for those in blocks.

    A chain in one piece starts from its true stock, so one walk settles it.
    """
    uses = walked.where("use is not null").select("chain", "block", "round", "use.*")
    newest = F.rank().over(Window.partitionBy("chain", "block").orderBy(F.desc("round")))
    in_blocks = uses.where(F.col("block") != WHOLE).withColumn("_newest", newest).where("_newest = 1").drop("_newest")
    return uses.where(F.col("block") == WHOLE), in_blocks


def _in_blocks(requests: DataFrame, size: int) -> DataFrame:
    """Adds ``block``: consecutive requests of a chain, less than twice ``size`` of them (copies aside).

    A chain of at most ``size`` requests stays ``WHOLE``.  Others are few, no more
    than one for every ``size`` requests.  Positions are whole numbers that no two requests of a
    chain share, so a range of ``size`` positions holds no more requests than
    that.  Blocks are made of whole ranges.
    """
    long = F.broadcast(requests.groupBy("chain").count().where(F.col("count") > size).select("chain"))
    whole = requests.join(long, "chain", "left_anti").withColumn("block", F.lit(WHOLE))
    requests = requests.join(long, "chain", "left_semi").withColumn("_range", F.floor(F.col("position") / size))
    ranges = requests.groupBy("chain", "_range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("chain").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    block = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / size).cast("int")
    return whole.unionByName(
        requests.join(ranges.select("chain", "_range", block.alias("block")), ["chain", "_range"]).drop("_range"))


def _walk(requests: DataFrame, starts: DataFrame, path: str) -> DataFrame:
    """Walk every block from its start; returns the written decisions and uses."""
    other = [c for c in requests.columns if c not in ("chain", "block", "position", "needs", "judged")]
    requests = requests.select("chain", "block", "position", "judged", F.col("needs").cast(NEEDS), *other,
                               F.lit(REQUEST).alias("kind"))
    need = F.struct(F.col("resource").cast("long").alias("resource"), F.col("start").cast("long").alias("amount"))
    rows = requests.unionByName(
        starts.select("chain", "block", F.array(need).cast(NEEDS).alias("needs"), F.lit(STOCK).alias("kind"),
                      F.lit(0).cast("long").alias("position"), F.lit(False).alias("judged")),
        allowMissingColumns=True)
    out = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields if f.name != "kind"])
    out = out.add("refused_by", T.IntegerType()).add("left", T.ArrayType(T.LongType())).add("use", _USE)

    # A fixed number of partitions: the work is Python per row, which sizes in bytes would underrate.
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(n, "chain", "block").sortWithinPartitions("chain", "block", "kind", "position")
     .mapInArrow(_walk_partition, out).write.parquet(path))
    return rows.sparkSession.read.schema(out).parquet(path)


class _Block:
    """Stocks of the block being walked."""

    def __init__(self, chain: int, block: int) -> None:
        self.key = chain, block
        self.start: dict[int, int] = {}
        self.level: dict[int, int] = {}
        self.down: dict[int, int] = {}
        self.up: dict[int, int] = {}
        self.denied: dict[int, int] = {}

    def note(self, needs: list[tuple[int, int]], refused: int | None) -> None:
        """Keep the bounds within which a decision stays as it is; call it before amounts are taken."""
        level = self.level
        for resource, amount in needs[:refused]:  # these were covered
            spare = level[resource] - amount
            if spare < self.down.get(resource, _FAR):
                self.down[resource] = spare
        if refused is None:
            return
        short = [(r, a) for r, a in needs[refused:] if level.get(r, -_FAR) < a]
        resource, amount = short[0]
        if resource in level:
            self.up[resource] = min(self.up.get(resource, _FAR), amount - level[resource] - 1)
            if len(short) == 1:
                self.denied[resource] = self.denied.get(resource, 0) + max(amount, 0)

    def uses(self) -> list[dict[str, int]]:
        return [{"resource": r, "start": s, "end": self.level[r], "down": self.down.get(r, _FAR),
                 "up": self.up.get(r, _FAR), "denied": self.denied.get(r, 0)} for r, s in self.start.items()]


def _values(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, last, schema = None, None, None
    for batch in batches:
        passed = batch.select([n for n in batch.schema.names if n != "kind"])
        if schema is None:
            schema = passed.schema.append(pa.field("refused_by", pa.int32())) \
                .append(pa.field("left", pa.list_(pa.int64()))) \
                .append(pa.field("use", pa.struct([(f.name, pa.int64()) for f in _USE.fields])))
        chains, blocks, kinds, positions, judged = (
            _values(batch[c]) for c in ("chain", "block", "kind", "position", "judged"))
        needs = batch["needs"]
        at, resources, amounts = map(_values, (needs.offsets, *needs.values.flatten()))
        keep, refusals, left, ends = [], [], [], [0]
        done: list[_Block] = []
        for i, kind in enumerate(kinds):
            if now is None or now.key != (chains[i], blocks[i]):
                if now is not None:
                    done.append(now)
                now, last = _Block(chains[i], blocks[i]), None
                level = now.level
            a, b = at[i], at[i + 1]
            if kind == STOCK:
                level[resources[a]] = now.start[resources[a]] = amounts[a]
                continue
            if positions[i] == last:  # a copy
                continue
            last, refused = positions[i], None
            if judged[i]:
                for k in range(a, b):
                    have = level.get(resources[k])
                    if have is None or have < amounts[k]:
                        refused = k - a
                        break
                if blocks[i] != WHOLE:  # only these may start from another stock
                    now.note(list(zip(resources[a:b], amounts[a:b])), refused)
                if refused is None:
                    for k in range(a, b):
                        level[resources[k]] -= amounts[k]
            keep.append(i)
            refusals.append(refused)
            for k in range(a, b):
                left.append(level.get(resources[k]))
            ends.append(len(left))
        if keep:
            rows = passed.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(refusals, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(left, pa.int64())),
                 pa.nulls(len(keep), schema.field("use").type)], schema=schema)
        if done:
            yield _uses(done, schema)
    if now is not None:
        yield _uses([now], schema)


def _uses(blocks: list[_Block], schema: pa.Schema) -> pa.RecordBatch:
    uses = [(block.key, use) for block in blocks for use in block.uses()]
    filled = {"chain": pa.array([key[0] for key, _ in uses], pa.int64()),
              "block": pa.array([key[1] for key, _ in uses], pa.int32()),
              "use": pa.array([use for _, use in uses], schema.field("use").type)}
    return pa.RecordBatch.from_arrays(
        [filled.get(f.name, pa.nulls(len(uses), f.type)) for f in schema], schema=schema)


def _settle(uses: pd.DataFrame, stocks: pd.DataFrame) -> pd.DataFrame:
    """Follow the stock of one chain through its blocks.

    Returns the start of every block, and ``again`` where it has to be walked
    (again) from there.  Behind the first such block the starts are estimates:
    stock missing or left over at a start is carried on as far as the block's refused
    amounts would not have used it up.
    """
    level = dict(zip(stocks["resource"], stocks["stock"]))
    parts = []
    for _, part in uses.sort_values(["block", "resource"]).groupby("block", sort=True):
        start = np.array([level[r] for r in part["resource"]], dtype=np.int64)
        walked, end = part["start"].to_numpy(), part["end"].to_numpy()
        more = start - walked
        inside = (more <= part["up"].to_numpy()) & (-more <= part["down"].to_numpy())
        denied = part["denied"].to_numpy()
        carried = np.where(more > 0, np.maximum(more - denied, 0),
                           np.where(denied > 0, 0, np.maximum(more, np.minimum(0, -end))))
        end = end + np.where(inside, more, carried)
        level.update(zip(part["resource"], end.tolist()))
        parts.append(part[["chain", "block", "resource", "round"]].assign(
            walked=walked, start=start, again=not inside.all(), end=end))
    return pd.concat(parts) if parts else pd.DataFrame(columns=[f.split()[0] for f in _SETTLED.split(", ")])


def _shifted(walked: DataFrame, settled: DataFrame) -> DataFrame:
    """Decisions of each block's last walk, with the stocks that its true start leaves."""
    more = F.col("start") - F.col("walked")
    last = (settled.groupBy("chain", "block").agg(
        F.first("round").alias("_last"),
        F.map_from_entries(F.collect_list(F.when(more != 0, F.struct("resource", more)))).alias("_more")))
    left = F.zip_with("needs", "left", lambda need, stock:
                      stock + F.coalesce(F.try_element_at("_more", need["resource"]), F.lit(0)))
    # Chains in one piece are walked once.
    return (walked.where("use is null").drop("use").join(last, ["chain", "block"], "left")
            .where(F.col("round") == F.coalesce("_last", F.lit(0)))
            .withColumn("left", F.when(F.size("_more") > 0, left).otherwise(F.col("left")))
            .drop("_last", "_more", "block", "round"))
