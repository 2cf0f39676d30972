"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schema import MONEY, MONEY_SUM

# Text keys that ignore case, accents and trailing spaces (unique keys), and
# keys that ignore case, accents and surrounding white space (duplicate search).
UNIQUE_COLLATION = "UNICODE_CI_AI_RTRIM"
MATCH_COLLATION = "UNICODE_CI_AI"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_status(c: str | Column) -> Column:
    """Status as compared by the rules: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def status_group(c: str | Column, allowed: Sequence[str]) -> Column:
    """The allowed status a value equals ignoring case and trailing spaces, else ``invalid``."""
    n = norm_status(c)
    return F.when(n.isin(*allowed), n).otherwise(F.lit("invalid"))


def has_status(c: str | Column, *statuses: str) -> Column:
    """True when the status equals one of ``statuses`` ignoring case and trailing spaces.

    NULL compares as false, never NULL.
    """
    return F.coalesce(norm_status(c).isin(*statuses), F.lit(False))


def not_cancelled(c: str | Column = "status") -> Column:
    """Orders that count for sales: anything not cancelled, NULL and unknown included."""
    return ~has_status(c, "cancelled")


def month_start(c: str | Column) -> Column:
    """First instant of the UTC calendar month."""
    return F.date_trunc("month", col(c))


def unique_text_key(c: str | Column) -> Column:
    """Text as a unique key compares it: ignoring case, accents and trailing spaces."""
    return F.collate(col(c), UNIQUE_COLLATION)


#: White space that people type or paste around a value.
WHITE_SPACE = " \t\n\x0b\x0c\r\u00a0\u2007\u202f\u3000"


def match_text_key(c: str | Column) -> Column:
    """Text as duplicate search compares it: trimmed, ignoring case and accents."""
    return F.collate(F.btrim(col(c), F.lit(WHITE_SPACE)), MATCH_COLLATION)


def line_value(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity as exact money."""
    return (col(price) * col(quantity)).cast(MONEY_SUM)


def money_sum(c: str | Column) -> Column:
    return F.sum(col(c)).cast(MONEY_SUM)


def uniform(seed: int, table: str, column: str, *key: str | Column) -> Column:
    """A reproducible uniform draw in [0, 1) for each row.

    It depends only on the seed, the table and column it is drawn for and the
    row's key, never on partitioning or execution order: the first eight hex
    digits of an MD5 digest read as an integer and divided by 2^32.
    """
    parts = [F.lit(str(seed)), F.lit(table), F.lit(column)] + [col(k).cast("string") for k in key]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def uniform_int(lo: int | Column, hi: int | Column, u: Column) -> Column:
    """Whole number uniform in [lo, hi] from a uniform draw ``u``."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + F.lit(1)))).cast("long")


def uniform_cents(lo_cents: int, hi_cents: int, u: Column) -> Column:
    """Money in whole cents uniform in [lo, hi] (bounds given in cents)."""
    return (uniform_int(lo_cents, hi_cents, u).cast("decimal(14,0)") / F.lit(100)).cast(MONEY)


def whole_days(start: str | Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    secs = F.unix_seconds(end) - F.unix_seconds(col(start))
    return F.floor(secs / F.lit(86400)).cast("int")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (microsecond precision)."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return micros.cast("double") / F.lit(3600e6)
