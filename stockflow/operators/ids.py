"""Dense, ordered ids without a single-task window.

``row_number()`` over a window without ``partitionBy`` runs on one task, and
``monotonically_increasing_id`` alone leaves gaps.  Here rows are
range-partitioned by the ordering, so partition ``p`` holds a contiguous run
of the order; each row's position inside its partition comes from
``monotonically_increasing_id`` after a sort (its low 33 bits count rows
within the partition), the positions are checkpointed to the cluster's
checkpoint folder, and a tiny table of per-partition counts, one row per
partition, gives each partition's offset.  One shuffle, no gaps, and the same
ids whatever the partition count, because the ordering columns are unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, order_by: Sequence[str], start: int | Column = 0,
              name: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ascending ``order_by``.

    ``order_by`` must identify rows uniquely; ``start`` may be a literal or a
    scalar Column (for example the current maximum id as a scalar subquery).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The positions are stored by a reliable checkpoint, so the counts below and
    # the numbering read the same rows even if the range sample would differ
    # on a second evaluation.
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    ranged = (ranged.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33)))
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    start_c = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: a size bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, (start_c + F.col("_offset") + F.col("_pos") + 1).cast("long")) \
        .drop("_mid", "_part", "_pos", "_offset")
