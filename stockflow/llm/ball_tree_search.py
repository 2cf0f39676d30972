"""Ranked search over all texts through ball trees of sparse term vectors.

A text's score for a query is an inner product: the query's term weights with what
each term is worth in the text.  Tasks keep their texts in blocks and build a
ball tree over each.  A ball holds the texts under a node: no text's score
exceeds that of the centre by more than the radius times the length of the query.
Terms that the same queries ask for form a group, and a ball has a radius for each
group, so that terms outside a query do not widen it.  A search takes the most promising ball first and stops when no other one can
reach the best texts found so far.  Bounds are rounded up by more than the error of
their arithmetic, and texts in reached leaves are scored in whole numbers, so the
ranking is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import materialize, run_folder

#: Texts under a tree, and at most under a leaf.
BLOCK_TEXTS, LEAF_TEXTS = 2048, 32
#: Query texts that are searched for in one pass, in characters on average; centres have one place for each of their terms.
QUERY_CHARS = 250_000
_PART = 1 << 20

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists that stay small for long texts."""
    data, at = (text or "").encode().translate(_TERMS), 0
    while at < len(data):
        end = data.find(b" ", at + _PART)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _counter(vocabulary: dict[bytes, int]):
    """Number of terms of each text, and its terms within ``vocabulary`` with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, times = [], [], []
            for text in batch["text"]:
                found, n = Counter(), 0
                for part in terms(text.as_py()):
                    n += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                sizes.append(n)
                numbers.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["id", "n", "terms", "times"])

    return run


class BallTree:
    """A balanced tree over sparse vectors: row ``row[k]`` has ``value[k]`` at ``term[k]``; rows are in order.

    ``group`` numbers the group of each term.
    ``order`` lists the rows by leaf; node 1 is the root, nodes 2k and 2k + 1 are the
    halves of node k, and ``span`` has the part of ``order`` under each node.
    """

    def __init__(self, rows: int, row: np.ndarray, term: np.ndarray, value: np.ndarray, group: np.ndarray) -> None:
        terms, groups = len(group), int(group.max(initial=0)) + 1
        self.group = group
        depth = max(0, math.ceil(math.log2(max(1, rows) / LEAF_TEXTS)))
        self.leaves = 1 << depth
        self.order = np.arange(rows)
        self.span = np.zeros((2 * self.leaves, 2), dtype=np.int64)
        self.centre = np.zeros((2 * self.leaves, terms))
        self.radius = np.zeros((2 * self.leaves, groups))
        place = row * groups + group[term]

        def grouped(values: np.ndarray) -> np.ndarray:
            """Sum of the values of each row and group."""
            return np.bincount(place, values, minlength=rows * groups).reshape(rows, groups)

        def product(vectors: np.ndarray, of: np.ndarray) -> np.ndarray:
            """Inner product of each row with its vector ``of[row]``."""
            return np.bincount(row, value * vectors[of[row], term], minlength=rows)

        square = grouped(value * value)

        for level in range(depth + 1):
            nodes = 1 << level
            cuts = np.arange(nodes + 1) * rows // nodes
            node = np.empty(rows, dtype=np.int64)
            node[self.order] = np.repeat(np.arange(nodes), np.diff(cuts))
            size = np.maximum(1, np.diff(cuts))
            centre = np.bincount(node[row] * terms + term, value, minlength=nodes * terms).reshape(nodes, terms) / size[:, None]
            length = np.bincount((np.arange(nodes)[:, None] * groups + group).ravel(), (centre * centre).ravel(),
                                 minlength=nodes * groups).reshape(nodes, groups)
            away = square - 2 * grouped(value * centre[node[row], term]) + length[node]
            # Far more than the rounding errors of these sums.
            away = np.maximum(away, 0) + 1e-9 * (square + length[node])
            self.span[nodes:2 * nodes] = np.stack([cuts[:-1], cuts[1:]], axis=1)
            self.centre[nodes:2 * nodes] = centre
            filled = np.flatnonzero(np.diff(cuts))
            self.radius[nodes + filled] = np.sqrt(np.maximum.reduceat(away[self.order], cuts[filled])) if rows else 0
            if level == depth:
                break
            # Split along the line between the row farthest from the centre and the one farthest from that.
            one = self._farthest(node, away.sum(axis=1), cuts)
            first = self._dense(one, row, term, value, terms)
            to_first = product(first, node)
            other = self._farthest(node, square.sum(axis=1) - 2 * to_first, cuts)
            along = to_first - product(self._dense(other, row, term, value, terms), node)
            self.order = np.lexsort((along, node))

    def bounds(self, query: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """For every node, a score that none of its rows exceeds; the query has ``weight`` at the terms ``query``."""
        lengths = np.sqrt(np.bincount(self.group[query], weight * weight, minlength=self.radius.shape[1]))
        return (self.centre[:, query] @ weight + self.radius @ lengths) * (1 + 1e-9) + 1

    def _farthest(self, node: np.ndarray, distance: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.lexsort((distance, node))[np.maximum(cuts[1:], 1) - 1]

    @staticmethod
    def _dense(rows: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray, terms: int) -> np.ndarray:
        out = np.zeros((len(rows), terms))
        first, last = np.searchsorted(row, rows), np.searchsorted(row, rows, side="right")
        for k, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
            out[k, term[a:b]] = value[a:b]
        return out


class Searcher:
    """The best texts of every query among all blocks given so far."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, most: int) -> None:
        self.queries, self.weights, self.most = queries, weights, most
        self.root = np.sqrt(weights.astype(np.float64))
        askers: list[list[int]] = [[] for _ in weights]
        for k, query in enumerate(queries):
            for t in query.tolist():
                askers[t].append(k)
        number: dict[tuple, int] = {}
        self.group = np.array([number.setdefault(tuple(x), len(number)) for x in askers], dtype=np.int64)
        self.best: list[list[tuple]] = [[] for _ in queries]  # (-score, id is null, id), best first

    def add(self, ids: list, sizes: np.ndarray, term: np.ndarray, worth: np.ndarray) -> None:
        """Search a block: text k has the next ``sizes[k]`` terms, ``worth`` is a term's part of a score for weight 1."""
        row = np.repeat(np.arange(len(ids)), sizes)
        tree = BallTree(len(ids), row, term, self.root[term] * worth, self.group)
        # Entries by leaf, so that a leaf is one slice.
        moved = sizes[tree.order]
        starts = np.append(0, np.cumsum(moved))
        entry = np.repeat(np.append(0, np.cumsum(sizes))[tree.order] - starts[:-1], moved) + np.arange(len(term))
        term, score = term[entry], (self.weights[term] * worth)[entry]
        asked = np.zeros(len(self.weights), dtype=bool)
        for k, query in enumerate(self.queries):
            if not len(query):
                continue
            asked[query] = True
            bound = tree.bounds(query, self.root[query])
            best = self.best[k]
            open_nodes = [(-bound[1], 1)]
            while open_nodes:
                reach, node = heapq.heappop(open_nodes)
                if len(best) == self.most and -reach < -best[-1][0]:
                    break
                if node < tree.leaves:
                    for child in (2 * node, 2 * node + 1):
                        heapq.heappush(open_nodes, (-bound[child], child))
                    continue
                a, b = tree.span[node]
                i, j = starts[a], starts[b]
                if i == j:
                    continue
                sums = np.append(0, np.cumsum(np.where(asked[term[i:j]], score[i:j], 0)))
                scores = sums[starts[a + 1:b + 1] - i] - sums[starts[a:b] - i]
                least = max(1, -best[-1][0]) if len(best) == self.most else 1
                new = np.flatnonzero(scores >= least)
                if len(new):
                    found = [ids[r] for r in tree.order[a + new]]
                    best = sorted(best + [(-s, x is None, x) for s, x in zip(scores[new].tolist(), found)])[:self.most]
            self.best[k] = best
            asked[query] = False


def _finder(queries: list[np.ndarray], weights: np.ndarray, texts: int, length: int, most: int):
    """The best texts of each task for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, kind = Searcher(queries, weights, most), None
        for batch in batches:
            kind = batch["id"].type
            for at in range(0, len(batch), BLOCK_TEXTS):
                part = batch.slice(at, BLOCK_TEXTS)
                sizes = np.diff(part["terms"].offsets.to_numpy())
                term, times = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                spread = 10 + 90 * part["n"].to_numpy() * texts // length
                worth = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(spread, sizes))
                searcher.add(part["id"].to_pylist(), sizes, term, worth)
        if kind is not None:
            rows = [(k, x, -s) for k, best in enumerate(searcher.best) for s, _, x in best]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], kind),
                                              pa.array([r[2] for r in rows], pa.int64())], ["query", "id", "score"])

    return run


def search(docs: DataFrame, queries: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``most`` best texts for every query: (query id, rank, id, score).

    Score: the sum, over the distinct terms of the query, of a weight that falls with
    the number of texts holding the term, times a share that rises with its
    occurrences in the text and falls with the text's length.  All of it is in
    whole numbers.  Texts that score 0 are left out; equal scores rank by id.

    Null and empty texts have no terms; a query without terms finds nothing.  Rows
    that repeat an id are texts, or queries, of their own.  Other columns are
    ignored.  Queries are searched for in portions of bounded size.
    """
    asked = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("text"))
    chars = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    portions = max(1, math.ceil(chars / QUERY_CHARS))
    dealt = asked.withColumn("portion", F.pmod(F.xxhash64("item", "text"), F.lit(portions)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [_search(rows, dealt.where(F.col("portion") == k), most) for k in range(portions)]
    return reduce(DataFrame.unionByName, found).select(F.col("item").alias(query_id_col), "rank",
                                                       F.col("id").alias(id_col), "score")


def _search(rows: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    spark, kind = rows.sparkSession, rows.schema["id"].dataType.simpleString()
    items = asked.select("item", "text").collect()
    words = [sorted({t for part in terms(x.text) for t in part}) for x in items]
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*words)))}
    counted = materialize(rows.mapInArrow(_counter(vocabulary), f"id {kind}, n long, terms array<int>, times array<long>"),
                          f"{run_folder(spark, 'ball-tree-search')}/terms").where("n > 0")
    texts, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for x in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term
        holding[x["term"]] = x["count"]
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    numbers = [np.array([vocabulary[t] for t in own], dtype=np.int64) for own in words]
    best = counted.where(F.size("terms") > 0).mapInArrow(
        _finder(numbers, weights, texts, max(1, length), most), f"query int, id {kind}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    names = spark.createDataFrame([(k, x["item"]) for k, x in enumerate(items)],
                                  f"query int, item {asked.schema['item'].dataType.simpleString()}")
    return best.withColumn("rank", place).where(F.col("rank") <= most).join(names, "query").drop("query")
