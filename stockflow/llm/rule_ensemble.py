"""A quality score from a sparse ensemble of rules.

A forest of shallow trees is grown on text statistics, and every path from a
root becomes a rule: a conjunction of thresholds.  A logistic regression with a
lasso penalty over the rules, as 0/1 columns, keeps few of them.  The score is
then one column expression over the statistics, which anyone can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.sampling import about

#: About as many labelled rows are learned from; a larger table is sampled by its key.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, above, threshold) does: above is > , else <= ."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: str) -> Column:
        return reduce(Column.__and__, (
            F.col(f"{statistics}.{name}") > limit if above else F.col(f"{statistics}.{name}") <= limit
            for name, above, limit in self.terms))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weighted: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str) -> Column:
        """Chance of label 1 from the struct column ``statistics``; never null."""
        total = reduce(Column.__add__, (
            F.when(rule.column(statistics), weight).otherwise(0.0) for rule, weight in self.weighted),
            F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], terms: tuple = ()) -> list[Rule]:
    """One rule for each node below ``node``, tightest threshold of each side only."""
    tight: dict[tuple[str, bool], float] = {}
    for name, above, limit in terms:
        pick = max if above else min
        tight[name, above] = pick(limit, tight.get((name, above), limit))
    own = [Rule(tuple(sorted((n, a, t) for (n, a), t in tight.items())))] if terms else []
    if node.subtreeDepth() == 0:
        return own
    split = node.split()
    name, limit = names[split.featureIndex()], split.threshold()
    return (own + _paths(node.leftChild(), names, (*terms, (name, False, limit)))
            + _paths(node.rightChild(), names, (*terms, (name, True, limit))))


def learn_rules(labelled: DataFrame, folder: str, key: str, statistics: str, label: str,
                trees: int = 12, depth: int = 3, penalty: float = 0.002,
                rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Grow the trees and fit the weights on about ``rows`` rows with a label of 0 or 1.

    Rows with another or no label are left out.  With no row left the score is
    0.5, and with a single label that label's rate, without rules.
    """
    names = labelled.schema[statistics].dataType.names
    sample = about(labelled.where(F.col(label).isin(0, 1)), key, rows)
    sample = sample.select(F.col(label).cast("double").alias("label"), f"{statistics}.*")
    sample.write.mode("overwrite").parquet(folder)
    sample = sample.sparkSession.read.parquet(folder)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble(0.0 if not counts else 20.0 if 1.0 in counts else -20.0, ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10,
                                    featureSubsetStrategy="0.5", seed=11).fit(vectors)
    roots = (tree._call_java("rootNode") for tree in forest.trees)
    rules = sorted({rule for root in roots for rule in _paths(root, names)}, key=lambda r: r.terms)
    if not rules:
        share = counts[1.0] / sum(counts.values())
        return RuleEnsemble(math.log(share / (1 - share)), ())
    row = F.struct(*names)
    table = sample.select("label", row.alias("s")).select("label", array_to_vector(F.array(
        *(rule.column("s").cast("double") for rule in rules))).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60,
                                standardization=False).fit(table)
    weights = fitted.coefficients.toArray()
    return RuleEnsemble(float(fitted.intercept), tuple(
        (rule, float(w)) for rule, w in zip(rules, weights) if abs(w) > 1e-6))
