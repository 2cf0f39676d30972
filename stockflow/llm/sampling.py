"""Repeatable splits and bounded samples of keyed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
_PARTS = 1 << 30


def held_out(key: str) -> Column:
    """True for about one row in ``FOLDS``: those no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def about(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of ``key``.

    The choice depends on the keys alone, so it survives a retried task.
    """
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_PARTS)) < int(share * _PARTS))
