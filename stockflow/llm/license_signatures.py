"""Licences named or quoted in texts, by ordered signature rules.

A rule is a regular expression over the words of a text.  Rules are grouped by a
keyword without which they cannot match, so most texts meet no expression at all.
Where the intervals of two matches lie in one another, the inner one goes unless
its rule ranks higher: "GNU General Public License, version 3" is one
licence, not two.

Everything is a Spark expression or a window over the few matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.license_rules import Rule, rules
from stockflow.session import materialize, run_folder

#: How sure a match of each rank is.
SURE = {1: 0.3, 2: 0.7, 3: 1.0}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: str | Column) -> Column:
    """The words of a text, each after one space, and a space at the end; words are runs of ASCII letters, digits
    and all characters beyond ASCII, and only A-Z are lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_replace(F.concat(F.lit(" "), plain, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(text: Column, known: Sequence[Rule]) -> Column:
    """An array of (rule, before, inside): for each match its words, and the words between it and the one before."""
    def number(rule: tuple[int, Rule]) -> str:
        return rule[1].keyword

    groups = [F.struct(F.lit(keyword).alias("keyword"), F.array(*[
        F.struct(F.lit(k).alias("rule"), F.lit(f"(?<= ){rule.pattern}(?= )").alias("pattern"))
        for k, rule in own]).alias("rules"))
        for keyword, own in groupby(sorted(enumerate(known), key=number), key=number)]

    def found(rule: Column) -> Column:
        # The text between matches has one part more than there are matches.
        return F.filter(F.zip_with(
            F.split(text, rule["pattern"]), F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
            lambda between, match: F.struct(rule["rule"].alias("rule"), _spaces(between).cast("long").alias("before"),
                                            _spaces(match).cast("long").alias("inside"))),
            lambda match: match["inside"].isNotNull())

    near = F.filter(F.array(*groups), lambda group: F.contains(text, group["keyword"]))
    return F.flatten(F.transform(near, lambda group: F.flatten(F.transform(group["rules"], found))))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Sequence[tuple[str, str]] = (), own: Sequence[Rule] | None = None) -> DataFrame:
    """Licences of every text: (id, n_words, found, sure).

    ``found`` is an array of structs by place: ``start`` and exclusive ``end`` count words
    from 0, ``label``, and ``phrase``, which is true for the given ``phrases``
    (pairs of words and label).  Phrases are reported wherever they stand, whatever
    else matches there.  ``sure`` is that of the surest match, 0 without any.

    ``own`` replaces the built-in rules.  A null text counts as an empty one and has no
    words.  Rows that repeat an id are texts of their own.  Other columns are ignored.
    """
    known = [Rule(label, phrase, phrase, 4) for phrase, label in phrases] + list(rules() if own is None else own)
    rows = docs.select(F.col(id_col).alias("id"), words(text_col).alias("words"))
    rows = materialize(rows.select("id", (_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
                                   _matches(F.col("words"), known).alias("matches"))
                       .withColumn("row", F.monotonically_increasing_id()),
                       f"{run_folder(docs.sparkSession, 'licenses')}/matches")
    table = docs.sparkSession.createDataFrame([(k, r.label, r.rank) for k, r in enumerate(known)],
                                              "rule int, label string, rank int")
    matches = (rows.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("place", "match"))
               .select("row", "place", "match.*").join(F.broadcast(table), "rule"))
    # Each text part and match before a match adds its spaces; the first space stands before word 0.
    so_far = Window.partitionBy("row", "rule").orderBy("place")
    end = F.sum(F.col("before") + F.col("inside")).over(so_far)
    matches = matches.select("row", "rule", "label", "rank", (end - F.col("inside") - 1).alias("start"), end.alias("end"))
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("rank"), "rule") \
        .rowsBetween(Window.unboundedPreceding, -1)
    reach = F.create_map(*[x for rank in SURE for x in (
        F.lit(rank), F.max(F.when(F.col("rank").between(rank, max(SURE)), F.col("end"))).over(earlier))])
    inner = F.coalesce(F.try_element_at(reach, F.col("rank")) >= F.col("end"), F.lit(False))
    sure = F.coalesce(*[F.when(F.col("rank") >= rank, sure) for rank, sure in sorted(SURE.items(), reverse=True)])
    found = matches.withColumn("inner", inner).where("not inner").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "label", (F.col("rank") > max(SURE)).alias("phrase")))).alias("found"),
        F.max(sure).alias("sure"))
    none = F.array().cast("array<struct<start: bigint, end: bigint, label: string, phrase: boolean>>")
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("found", none).alias("found"),
        F.coalesce("sure", F.lit(0.0)).alias("sure"))
