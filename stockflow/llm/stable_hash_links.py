"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

A normalized vector falls into one bucket of each table: its projections on
``PROJECTIONS`` random directions, shifted and cut into steps of ``WIDTH``.
Vectors of one bucket and label are compared exactly.  At a cosine of 0.93 a
pair shares no bucket with a chance of about one in ten thousand, and less
above.

Links are counted where they are found, in the first table that a pair shares,
and reported as one row for each vector and bucket, so a dense group never
becomes a list of pairs.  A bucket of more than ``BLOCK`` vectors is dealt into
blocks, and each two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.session import materialize, run_folder

TABLES, PROJECTIONS, WIDTH = 24, 8, 2.5
BLOCK = 2048
#: Rows of a block that are compared at a time.
STRIP = 256


def bucket_keys(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """(vector, table) keys of normalized vectors; equal keys mean one bucket."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((vectors @ directions + shifts) / WIDTH).astype(np.int64)
    keys = np.zeros((len(vectors), TABLES), dtype=np.int64)
    for column in cells.reshape(len(vectors), TABLES, PROJECTIONS).transpose(2, 0, 1):
        keys = keys * 1_000_003 + column
    return (keys ^ (keys >> 32)).astype(np.int32)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalized vectors with their keys; those that can have no cosine are left out."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(lengths[lengths > 0]):  # a cosine needs vectors of one length
            part = batch.filter(pa.array(lengths == size))
            flat = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows = flat.reshape(-1, int(size))
            rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
            norm = np.linalg.norm(rows, axis=1)
            good = np.isfinite(norm) & (norm > 0)
            if not good.any():
                continue
            rows = rows[good] / norm[good, None]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").filter(pa.array(good)), part.column("label").filter(pa.array(good)),
                 pa.array([r.tobytes() for r in rows], pa.binary()),
                 pa.array([k.tobytes() for k in bucket_keys(rows)], pa.binary())],
                ["id", "label", "vector", "keys"])


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """All rows of each value of ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
            if start == stop:
                continue
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "task"):
            table, one = rows["at"][0].as_py(), rows["one"][0].as_py()
            ids = rows["id"].to_numpy()
            vectors = [np.frombuffer(v, dtype=np.float64) for v in rows["vector"].to_pylist()]
            keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), dtype=np.int32).reshape(-1, TABLES)
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                yield from _block(ids[at], np.stack([vectors[k] for k in at]), keys[at],
                                  rows["block"].to_numpy()[at], table, one, cosine)

    return run


def _block(ids: np.ndarray, vectors: np.ndarray, keys: np.ndarray, blocks: np.ndarray,
           table: int, one: bool, cosine: float) -> Iterator[pa.RecordBatch]:
    """One row (id, n, root) for each linked vector: links first found here, and a vector it reaches."""
    n = len(ids)
    linked = np.zeros((n, n), dtype=bool)
    counts = np.zeros(n, dtype=np.int64)
    for start in range(0, n, STRIP):
        part = slice(start, start + STRIP)
        near = vectors[part] @ vectors.T >= cosine
        near[np.arange(len(near)), np.arange(start, start + len(near))] = False
        if not one:
            near &= blocks[part, None] != blocks
        linked[part] = near
        a, b = np.nonzero(near)
        first = np.ones(len(a), dtype=bool)
        for earlier in range(table):
            first &= keys[a + start, earlier] != keys[b, earlier]
        counts[part] += np.bincount(a[first], minlength=len(near))
    some = linked.any(axis=1)
    if not some.any():
        return
    ids, counts, linked = ids[some], counts[some], linked[np.ix_(some, some)]
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(root)], ["id", "n", "root"])


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """Links of every vector to others of its label: (id, n_links, component_id, kept).

    Two vectors are linked when their cosine, in double precision, is
    ``cosine`` or more.  ``component_id`` is the smallest id reachable by links
    and ``kept`` marks the row that holds it.  Vectors that are null, empty or
    zero or hold a null or non-finite component link with nothing, nor does a
    row without a label or id.  Ids should be unique; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    folder = run_folder(vectors.sparkSession, "linked-vectors")
    kind = rows.schema["label"].dataType.simpleString()
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    hashed = materialize(usable.mapInArrow(_hashed, f"id long, label {kind}, vector binary, keys binary"),
                         f"{folder}/hashed")
    keys = F.transform(F.sequence(F.lit(0), F.lit(TABLES - 1)), lambda t: F.struct(
        t.alias("at"), F.xxhash64(t, "label", F.substring("keys", 4 * t + 1, 4)).alias("bucket")))
    where = hashed.select("id", F.inline(keys))
    shared = where.groupBy("bucket").agg(F.count("*").alias("many")).where("many > 1")
    blocks = F.ceil(F.col("many") / BLOCK).cast("int")
    placed = (where.join(shared, "bucket").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "at", "block", (F.col("block") == F.col("other")).alias("one"),
                      F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    dealt = (placed.join(hashed.select("id", "vector", "keys"), "id")
             .repartition("task").sortWithinPartitions("task"))
    found = materialize(dealt.mapInArrow(_compare(cosine), "id long, n long, root long"), f"{folder}/found")
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    component = connected_components(found.select("id", "root"), f"{folder}/components")
    smallest = F.coalesce("component_id", "id")
    return (rows.select("id").join(counts, "id", "left").join(component, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    smallest.alias("component_id"), F.coalesce(F.col("id") == smallest, F.lit(True)).alias("kept")))
