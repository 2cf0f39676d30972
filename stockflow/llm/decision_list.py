"""Quality rules learned as an ordered decision list, in Spark expressions only.

Statistics of whole texts are computed by Spark functions.  Labelled rows are
counted in a grid of binned rates, whose size does not depend on the number of
rows.  Sequential covering then grows one rule at a time on that grid: it adds
the threshold with the best gain until no good text is left in the rule, drops
the thresholds that do not help on rows set aside for pruning, removes what the
rule covers and goes on.  The list becomes one CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Thresholds for each rate, at equal shares of the labelled rows.
CUTS = 9
_SPACES = r"[ \t-\r]+"
_SYMBOLS = "#*$%&|<>"

#: Rates that rules test, from the columns of ``text_counts``.
RATES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "100 * n_dup_lines / greatest(n_words, 1)",
}


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of whole texts.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in their text.  Windows are told apart by the bits of a
    64-bit hash that their position leaves free, 50 of them for 16,000 words.
    All counts are 0 for a null or empty text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select(
        "id", F.array_remove(F.split("text", _SPACES), "").alias("words"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0).alias("lines"))
    rows = rows.select(
        "id", "words", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("words"))).alias("bits"))
    # Sorted, equal windows are neighbours; the low bits keep each window's place.
    rows = rows.withColumn("windows", F.expr("""sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> shiftleft(shiftright(
            xxhash64(w, get(words, i + 1), get(words, i + 2)), bits), bits) | cast(i AS bigint)))"""))
    rows = rows.withColumn("places", F.expr("""sort_array(transform(filter(windows, (w, i) ->
        shiftright(w, bits) = shiftright(get(windows, i - 1), bits)
        OR shiftright(w, bits) = shiftright(get(windows, i + 1), bits)),
        w -> w & (shiftleft(1L, bits) - 1)))"""))
    return rows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr("""aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))),
            0L, (a, b) -> a + b)""").alias("n_repeat_words"))


def rates(counts: DataFrame) -> list[Column]:
    return [F.expr(e).cast("double").alias(name) for name, e in RATES.items()]


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.expr(RATES[self.rate])
        return value > self.limit if self.above else value <= self.limit


#: A cell of the grid: bin of each rate, then bad and good rows to grow and to prune on.
Cell = tuple[tuple[int, ...], tuple[int, int, int, int]]
Test = tuple[int, bool, int]  # rate number, above, cut number


def _holds(bins: tuple[int, ...], rule: list[Test]) -> bool:
    return all((bins[r] > cut) == above for r, above, cut in rule)


def _total(cells: list[Cell], rule: list[Test], first: int) -> tuple[int, int]:
    held = [n for bins, n in cells if _holds(bins, rule)]
    return sum(n[first] for n in held), sum(n[first + 1] for n in held)


def _grow(cells: list[Cell], tests: list[Test]) -> list[Test]:
    """Add the test with the highest information gain until only bad rows are left."""
    rule: list[Test] = []
    bad, good = _total(cells, rule, 0)
    while good and bad:
        before = math.log2(bad / (bad + good))
        options = []
        for test in tests:
            b, g = _total(cells, [test], 0)
            if b:
                options.append((b * (math.log2(b / (b + g)) - before), test, b, g))
        gain, test, b, g = max(options, default=(0, None, 0, 0))
        if gain <= 1e-9:
            break
        rule.append(test)
        cells = [c for c in cells if _holds(c[0], [test])]
        bad, good = b, g
    return rule


def _worth(cells: list[Cell], rule: list[Test]) -> float:
    bad, good = _total(cells, rule, 2)
    return (bad - good) / (bad + good) if bad + good else -1.0


def _prune(cells: list[Cell], rule: list[Test]) -> list[Test]:
    """Drop tests while that does not hurt on the rows set aside."""
    while len(rule) > 1:
        shorter = max(([t for t in rule if t != drop] for drop in rule), key=lambda r: _worth(cells, r))
        if _worth(cells, shorter) < _worth(cells, rule):
            break
        rule = shorter
    return rule


def cover(cells: list[Cell], cuts: list[int], precision: float = 0.8) -> list[list[Test]]:
    """Rules for bad rows in the order in which they apply.

    ``cuts`` has the number of thresholds of each rate.  Stops when a new rule covers no bad row, or when fewer than ``precision``
    of the rows that it covers are bad.
    """
    tests = [(r, above, cut) for r, n in enumerate(cuts) for cut in range(n) for above in (True, False)]
    rules = []
    while True:
        rule = _prune(cells, _grow(cells, tests)) if cells else []
        bad, good = map(sum, zip(_total(cells, rule, 0), _total(cells, rule, 2)))
        if not rule or not bad or bad < precision * (bad + good):
            return rules
        rules.append(rule)
        cells = [c for c in cells if not _holds(c[0], rule)]


def learn_rules(labelled: DataFrame, id_col: str, label_col: str) -> list[list[Condition]]:
    """A decision list for rows of ``text_counts`` with a label of 0 (bad) or 1 (good).

    Other rows are left out; without bad rows the list is empty.  A third of
    the rows, chosen by id, prunes.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        (F.col(label_col) == 0).alias("bad"), (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("prune"),
        *rates(labelled))
    shares = F.array(*(F.lit((k + 1) / (CUTS + 1)) for k in range(CUTS)))
    # Bad rows are few, so the cuts follow both classes.
    cuts = rows.groupBy("bad").agg(*(F.percentile_approx(r, shares).alias(r) for r in RATES)).collect()
    if len(cuts) < 2:
        return []
    # Halfway to the next value, so that a row just beyond one is not yet apart from it.
    limits = {r: [(a + b) / 2 for a, b in pairwise(sorted({x for row in cuts for x in row[r]}))] or [0.0] for r in RATES}
    bins = [reduce(Column.__add__, ((F.col(r) > x).cast("int") for x in limits[r])).alias(r) for r in RATES]

    def number(bad: str, prune: str) -> Column:
        return F.count_if(F.expr(f"{bad} AND {prune}"))

    grid = rows.select("bad", "prune", *bins).groupBy(*RATES).agg(
        number("bad", "NOT prune"), number("NOT bad", "NOT prune"), number("bad", "prune"), number("NOT bad", "prune"))
    cells = [(tuple(r[:len(RATES)]), tuple(r[len(RATES):])) for r in grid.collect()]
    names = list(RATES)
    found = cover(cells, [len(limits[r]) for r in names])
    return [[Condition(names[r], above, limits[names[r]][cut]) for r, above, cut in rule] for rule in found]


def verdict(rules: list[list[Condition]]) -> Column:
    """True for a row of ``text_counts`` that no rule of the list rejects."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(False))
    return out.otherwise(F.lit(True))
