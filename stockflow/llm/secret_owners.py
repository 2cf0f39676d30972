"""Secrets in texts, judged by who else has them.

A credential copied from documentation turns up in many repositories of many
owners; one that works belongs to a single owner.  Patterns find candidates in
every text.  Their hashed values are counted over the whole corpus by distinct
repository and owner, and each candidate becomes an example or a live secret.
A live secret's value is then also reported where it stands bare, without the
assignment that gave it away elsewhere.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize, run_folder

#: Pattern kinds, and "copy" for a bare value of a live secret.
KINDS = ("assign", "access", "hex", "copy")
#: Owners from which on a value is a widely copied example.
EXAMPLE_OWNERS = 3

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Values that may be a bare copy: long, with a letter and a digit.
_BARE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{12,}")
_MAYBE = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_.=-]{12}"

Candidate = tuple[int, int, int, str]  # number of the kind, start, end, value


def pattern_secrets(text: str) -> Iterator[Candidate]:
    """Assigned values of 6 characters or more, access keys of 20, hexadecimal runs of 24."""
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield 0, *m.span(), m[1]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for m in pattern.finditer(text):
            yield kind, *m.span(), m[0]


def candidates(text: str) -> list[Candidate]:
    """Pattern secrets by start and kind, then bare values that overlap none of them."""
    found = sorted(pattern_secrets(text), key=lambda c: (c[1], c[0]))
    at, bare = 0, []
    reach = 0
    for m in _BARE.finditer(text):
        while at < len(found) and found[at][1] < m.end():
            reach = max(reach, found[at][2])
            at += 1
        if reach <= m.start():
            bare.append((3, *m.span(), m[0]))
    return found + bare


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        some = batch.filter(pc.match_substring_regex(batch.column("text"), _MAYBE))
        row, kind, start, end, value = [], [], [], [], []
        for k, text in enumerate(some.column("text")):
            for c in candidates(text.as_py()):
                row.append(k)
                for column, x in zip((kind, start, end), c):
                    column.append(x)
                value.append(int.from_bytes(hashlib.blake2b(c[3].encode(), digest_size=8).digest(), signed=True))
        yield pa.RecordBatch.from_arrays(
            [some.column(c).take(pa.array(row, pa.int64())) for c in ("id", "repository", "owner")]
            + [pa.array(kind, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, end, value))],
            ["id", "repository", "owner", "kind", "start", "end", "value"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets of every text: (id, secrets).

    ``secrets`` is an array of structs by start and kind: ``kind`` as a
    position in ``KINDS``, ``start`` and exclusive ``end`` in code points,
    ``repositories`` and ``owners`` that have the value, and ``live``, which is
    false from ``example_owners`` owners on.

    A null or empty text has none.  Rows without an owner count as one owner
    together.  Rows that repeat an id share their secrets.  Other columns are
    ignored; values leave the tasks only as hashes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(repository_col).cast("string").alias("repository"),
                       F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
    kind = rows.schema["id"].dataType.simpleString()
    folder = run_folder(docs.sparkSession, "secret-owners")
    found = materialize(rows.where("text IS NOT NULL").mapInArrow(
        _scan, f"id {kind}, repository string, owner string, kind int, start long, end long, value long"),
        f"{folder}/candidates")
    # Bare values matter only where a pattern has found the same value.
    known = found.where("kind < 3").select("value").distinct()
    secrets = found.join(known, "value", "left_semi")
    owners = (secrets.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    judged = (secrets.join(owners, "value").withColumn("live", F.col("owners") < example_owners)
              .where("kind < 3 OR live"))
    lists = judged.groupBy("id").agg(F.array_sort(F.collect_set(
        F.struct("start", "kind", "end", "repositories", "owners", "live"))).alias("secrets"))
    return (rows.select("id").join(lists, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("secrets", F.array()).alias("secrets")))
