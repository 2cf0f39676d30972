"""Near-duplicate texts: banded MinHash with sequential Bayesian verification.

1. Every text becomes its set of hashed word shingles, and that set a
   signature of ``ROWS * BANDS`` minima.  Texts with equal sets form one class.
2. Texts that agree on a band are candidates.  No group of candidates is
   expanded into pairs: each bucket compares its members with one hub, the
   member that shares the most buckets with others.
3. Candidates are compared signature batch by signature batch.  A pair goes as
   soon as the posterior chance that it is similar enough drops below
   ``MISS``.  Survivors are confirmed on their full sets.
4. A member that its hub rejected may still link to another member.  How many
   of its shingles any other member has bounds every such similarity from
   above, which proves most of them alone.
5. What the bound allows, and members of a bucket that are far from its hub, is
   compared in blocks, first by signature and then in full, so that a large
   bucket is shared among tasks.  Only components that a link joins leave them.
6. Confirmed links form components.

Two texts of similarity 0.8 share no band with a chance of 3 in a million.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.stable_hash_links import runs
from stockflow.llm.words import Block, blocks, mix
from stockflow.session import materialize, run_folder

ROWS, BANDS = 5, 32
SIZE = ROWS * BANDS
BATCH = 32
MISS = 1e-6
#: A larger bucket of members that its hub rejected is dealt into blocks of about as many.
BLOCK = 1024
#: Likewise, shingles of a block's members together.
BLOCK_SHINGLES = 1 << 22
#: Rows of a block that are compared at a time.
STRIP = 128
#: Places of the bitmap that spares texts a shuffle; 2 MB.
PLACES = 1 << 24

_RANDOM = np.random.default_rng(20)
_FACTORS = (_RANDOM.integers(0, 2**31, SIZE) * 2 + 1).astype(np.uint32)[:, None]
_TERMS = _RANDOM.integers(0, 2**32, SIZE).astype(np.uint32)[:, None]
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Shingles hashed at a time, which bounds the memory of a very long text.
_PART = 1 << 16


def shingle_sets(block: Block, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle."""
    hashes = block.word_hashes(fold_case=True)
    for start, end in zip(block.first[:-1], block.first[1:]):
        own = hashes[start:end]
        size = min(words, len(own))
        if not size:
            yield own
            continue
        joined = np.full(len(own) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            joined = joined * _STEP + own[k:len(own) - size + 1 + k]
        yield np.unique(mix(joined))


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = shingles.astype(np.uint32)
    least = np.full(SIZE, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), _PART):
        values = _FACTORS * low[at:at + _PART]
        values += _TERMS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, digest, bands, signature) from (id, text).

    ``digest`` stands for the whole set. It, the bands and the signature are
    null for a text without words.
    """
    schema = "id long, n_shingles long, digest binary, bands array<long>, signature binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands, short = [], [], [], []
            for block in blocks(batch.column("text")):
                for own in shingle_sets(block, words):
                    counts.append(len(own))
                    if not len(own):
                        digests.append(None)
                        bands.append(None)
                        short.append(None)
                        continue
                    least = _signature(own)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for column in least.reshape(BANDS, ROWS).T:
                        key = mix(key * _STEP + column)
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    bands.append(key.view(np.int64))
                    short.append((least >> np.uint32(7)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(short, pa.binary())],
                ["id", "n_shingles", "digest", "bands", "signature"])

    return docs.mapInArrow(run, schema)


def least_matches(similarity: float, miss: float = MISS) -> list[int]:
    """For 0, BATCH, 2 * BATCH ... compared minima: the fewest equal ones with
    which the similarity may still be reached.

    Under a uniform prior, the chance of a similarity of s or more after m of n
    equal minima is that of at most m successes in n + 1 draws of chance s.
    """
    out = []
    for n in range(0, SIZE + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += math.comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        out.append(m)
    return out


def _matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(-1, SIZE)


def _alive(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Positions k for which left[a[k]] and right[b[k]] may be similar enough."""
    alive, equal = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for k in range(1, SIZE // BATCH + 1):
        part = slice((k - 1) * BATCH, k * BATCH)
        equal[alive] += (left[a[alive], part] == right[b[alive], part]).sum(axis=1)
        alive = alive[equal[alive] >= least[k]]
    return alive


def plausible(similarity: float):
    """A column function of two signatures: false once the posterior rules the pair out."""
    least = least_matches(similarity)

    @F.pandas_udf("boolean")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        every = np.arange(len(a))
        keep = np.zeros(len(a), dtype=bool)
        keep[_alive(_matrix(a), _matrix(b), every, every, least)] = True
        return pd.Series(keep)

    return compare


def _sets(docs: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """(id, shingles) from (id, text), for the ids ``wanted`` and a few others.

    Tasks tell wanted texts by a bitmap of hashed ids, of fixed size, so that no text is
    shuffled.  The more ids are wanted, the more others stay.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(PLACES))
    marks = (wanted.select(F.floor(place / 32).alias("word"), F.pow(F.lit(2), place % 32).cast("long").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bitmap = np.zeros(PLACES // 32, dtype=np.uint32)
    bitmap[marks["word"]] = marks["bits"].astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            batch = batch.filter(pa.array((bitmap[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1))
            at = 0
            for block in blocks(batch.column("text")):
                own = [x.view(np.int64) for x in shingle_sets(block, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(own)), pa.array(own, pa.list_(pa.int64()))],
                    ["id", "shingles"])
                at += len(own)

    return (docs.where("id IS NOT NULL").select("id", "text", place.alias("place"))
            .mapInArrow(run, "id long, shingles array<long>"))


def _named(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of ``df`` as name, name_column ..."""
    return df.select(F.col("id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))


def _hubs(classes: DataFrame, folder: str) -> DataFrame:
    """(bucket, x, hub): every class in a bucket with others, and that bucket's hub."""
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = materialize(rows.join(shared, "bucket"), f"{folder}/buckets")
    weight = rows.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = (rows.join(weight, "id").groupBy("bucket")
            .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
            .select("bucket", (-F.col("top.id")).alias("hub")))
    return rows.join(hubs, "bucket").where("id != hub").select("bucket", F.col("id").alias("x"), "hub")


def _near_rows(stars: DataFrame, labels: DataFrame, ratio: Fraction) -> DataFrame:
    """(bucket, x, n, most, label): members near one hub that may yet be similar to others near it.

    For a similarity of s, x and y must share s / (1 + s) of their summed
    sizes, and x shares at most ``common`` shingles with anything but itself.
    That bounds the size of y by ``most``.  The hub's id stands for the bucket.
    """
    alone = (stars.select("hub", "x", F.explode("extra").alias("shingle"))
             .groupBy("hub", "shingle").agg(F.count("*").alias("n"), F.min("x").alias("x"))
             .where("n = 1").groupBy("hub", "x").agg(F.count("*").alias("own")))
    top, bottom = (ratio + 1).numerator, ratio.numerator
    common = F.col("x_n") - F.coalesce("own", F.lit(0))
    return (stars.join(alone, ["hub", "x"], "left").join(labels, "x", "left")
            .select(F.col("hub").alias("bucket"), "x", F.col("x_n").cast("long").alias("n"),
                    (F.floor(common * top / bottom + 1e-6) - F.col("x_n")).cast("long").alias("most"),
                    F.coalesce("label", "x").alias("label")))


def _far_rows(members: DataFrame, stars: DataFrame, labels: DataFrame) -> DataFrame:
    """The same columns for members that are far from their bucket's hub, and those near it but not linked.

    A member linked to the hub is too far from all that are far from it.  The
    sizes are such that two members near the hub, which ``_near_rows`` covers,
    rule each other out, and all other pairs do not.
    """
    far = F.col("linked").isNull()
    return (members.join(stars.select("x", "hub", "linked"), ["x", "hub"], "left")
            .where("linked IS NULL OR NOT linked").join(labels, "x", "left")
            .select("bucket", "x", F.when(far, 0).otherwise(1).cast("long").alias("n"),
                    F.when(far, 2**62).otherwise(0).cast("long").alias("most"),
                    F.coalesce("label", "x").alias("label")))


def _dealt(rows: DataFrame, light: DataFrame) -> DataFrame:
    """Members of each bucket that is not settled, once for every pair of blocks (a ``task``) they take part in."""
    rows = rows.join(_named(light, "x", "n_shingles"), "x")
    open_ = (rows.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("x_n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.min("n").alias("small"), F.max("most").alias("large"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("small <= large AND low != high").select("bucket", "blocks", "small"))
    return (rows.join(open_, "bucket").where("most >= small")
            .withColumn("block", F.pmod(F.xxhash64("x"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("x", "n", "most", "label", "block", (F.col("block") == F.col("other")).alias("one"),
                    F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
            .join(_named(light, "x", "signature"), "x"))


def _meetings(rows: pa.Table, least: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (a, b) of a task's plausible pairs: other labels, and neither larger than the other's ``most``."""
    n, most, label, block = (rows[c].to_numpy() for c in ("n", "most", "label", "block"))
    own = _matrix(rows["x_signature"].to_pylist())
    heads = np.ascontiguousarray(own[:, :BATCH].T)
    for start in range(0, len(n), STRIP):
        part = slice(start, start + STRIP)
        meet = label[part, None] != label[start:]
        meet &= (n[part, None] <= most[start:]) & (n[start:] <= most[part, None])
        if not rows["one"][0].as_py():
            meet &= block[part, None] != block[start:]
        if not meet.any():
            continue
        equal = np.zeros(meet.shape, dtype=np.uint8)
        for column in heads:
            equal += column[part, None] == column[start:]
        a, b = np.nonzero(np.triu(meet & (equal >= least[1])))
        alive = _alive(own[start:], own[start:], a, b, least)
        yield a[alive] + start, b[alive] + start


def _plausible_rows(dealt: DataFrame, similarity: float) -> DataFrame:
    """The rows that are in a plausible pair of their task."""
    least = least_matches(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "task"):
            some = np.zeros(len(rows), dtype=bool)
            for a, b in _meetings(rows, least):
                some[a] = some[b] = True
            yield from pa.table(rows).filter(pa.array(some)).to_batches()

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(run, dealt.schema)


def _joined_labels(rows: DataFrame, similarity: float, percent: int) -> DataFrame:
    """(x, hub): pairs of labels with a link between their members, from rows with their ``x_shingles``.

    Pairs are compared in full inside the tasks, and each leaves one row for two labels it joins.
    """
    least = least_matches(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "task"):
            label, sets = rows["label"].to_numpy(), [x.values.to_numpy().view(np.uint64) for x in rows["x_shingles"]]
            size = np.array([len(x) for x in sets])
            joined = set()
            for a, b in _meetings(rows, least):
                for one, others in zip(*_grouped(a, b)):
                    own = sets[one]
                    at = np.concatenate([sets[k] for k in others])
                    place = np.minimum(np.searchsorted(own, at), len(own) - 1)
                    shared = np.add.reduceat(own[place] == at, np.cumsum(size[others]) - size[others], dtype=np.int64)
                    linked = 100 * shared >= percent * (size[one] + size[others] - shared)
                    joined.update((int(label[one]), k) for k in label[others[linked]].tolist())
            pairs = list(joined)
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["x", "hub"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "x long, hub long").distinct()


def _grouped(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Distinct values of the ascending ``a``, and for each its part of ``b``."""
    values, first = np.unique(a, return_index=True)
    return values.tolist(), np.split(b, first[1:]) if len(a) else []


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every text: (id, n_shingles, component_id, kept).

    Two texts are linked when the Jaccard similarity of their sets of
    ``words``-word shingles, in lower case for A-Z, is ``percent`` / 100 or
    more.  ``component_id`` is the smallest id reachable by links and ``kept``
    marks the row that holds it.

    A text of fewer words is one shingle; an empty or null one, or one without
    words, has none and links with nothing.  Rows that repeat an id are one
    document and each get its result; a null id links with nothing and is
    kept.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = run_folder(docs.sparkSession, "near-duplicates")
    every = materialize(signatures(docs, words), f"{folder}/signatures")
    known = every.where("digest IS NOT NULL AND id IS NOT NULL")
    first = known.groupBy("digest").agg(F.min("id").alias("first"))
    classes = known.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    light = classes.select("id", "n_shingles", "signature")

    def likely(pairs: DataFrame, similarity: float) -> DataFrame:
        return (pairs.join(_named(light, "x", "signature"), "x")
                .join(_named(light, "hub", "signature"), "hub")
                .where(plausible(similarity)("x_signature", "hub_signature")).select("x", "hub"))

    members = materialize(_hubs(classes, folder), f"{folder}/members")
    # What is linked to a member that is linked to the hub is at most two links away from the hub.
    near_hub = max(0.0, 2 * percent / 100 - 1)
    near = materialize(likely(members.select("x", "hub").distinct(), near_hub), f"{folder}/near")
    wanted = near.select(F.col("x").alias("id")).union(near.select("hub")).distinct()
    sets = materialize(_sets(docs, words, wanted), f"{folder}/sets")

    def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        both = (pairs.join(_named(sets, "x", "shingles"), "x")
                .join(_named(sets, "hub", "shingles"), "hub"))
        shared = F.size(F.array_intersect("x_shingles", "hub_shingles"))
        x_n, hub_n = F.size("x_shingles"), F.size("hub_shingles")
        return both.select("x", "hub", x_n.alias("x_n"),
                           (100 * shared >= percent * (x_n + hub_n - shared)).alias("linked"),
                           F.array_except("x_shingles", "hub_shingles").alias("extra"))

    stars = materialize(measured(near, sets), f"{folder}/stars")
    links = stars.where("linked").select("x", "hub")
    component = materialize(connected_components(links, f"{folder}/first"), f"{folder}/component")
    labels = component.select(F.col("id").alias("x"), F.col("component_id").alias("label"))
    rows = _near_rows(stars, labels, Fraction(percent, 100)).unionByName(_far_rows(members, stars, labels))
    rejected = materialize(_plausible_rows(_dealt(materialize(rows, f"{folder}/rejected"), light), percent / 100),
                           f"{folder}/plausible")
    if not rejected.isEmpty():
        rest = materialize(_sets(docs, words, rejected.select(F.col("x").alias("id")).distinct()),
                           f"{folder}/plausible-sets")
        more = materialize(_joined_labels(rejected.join(_named(rest, "x", "shingles"), "x"), percent / 100, percent),
                           f"{folder}/more")
        component = connected_components(
            more.union(component.select("id", "component_id")), f"{folder}/second")
    classes = (first.join(component.withColumnRenamed("id", "first"), "first", "left")
               .select("digest", F.coalesce("component_id", "first").alias("component_id")))
    found = F.coalesce("component_id", "id")
    return (every.select("id", "n_shingles", "digest").join(classes, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", found.alias("component_id"),
                    F.coalesce(F.col("id") == found, F.lit(True)).alias("kept")))
