"""Gradient-boosted trees as plain column expressions.

Spark ML fits the trees on a table of labelled rows; the fitted trees
are then written out as nested conditions, so scoring runs inside generated
code wherever a column can stand, also inside array functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scorer = Callable[[Mapping[str, Column]], Column]


def _write_out(node, features: list[str], value: Mapping[str, Column]) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(value[features[split.featureIndex()]] <= float(split.threshold()),
                  _write_out(node.leftChild(), features, value)) \
        .otherwise(_write_out(node.rightChild(), features, value))


def fit(rows: DataFrame, features: list[str], label: str = "label", weight: str | None = None, rounds: int = 10, depth: int = 3) -> Scorer:
    """Fit on ``rows`` and return a function from feature columns to the probability of label 1.

    A row counts as often as its ``weight`` says, once without one.

    With fewer than two classes there is nothing to learn: the probability is
    the share of label 1 (0 without rows).
    """
    times = F.col(weight) if weight else F.lit(1)
    share, low, high = rows.agg(F.try_divide(F.sum(F.col(label) * times), F.sum(times)), F.min(label), F.max(label)).first()
    if low is None or low == high:
        return lambda value: F.lit(float(share or 0))
    table = VectorAssembler(inputCols=features, outputCol="features").transform(
        rows.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("label"), times.cast("double").alias("weight")))
    learner = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, maxBins=64, seed=7)
    model = (learner.setWeightCol("weight") if weight else learner).fit(table)
    trees = [(t._java_obj.rootNode(), w) for t, w in zip(model.trees, model.treeWeights)]

    def score(value: Mapping[str, Column]) -> Column:
        margin = F.lit(0.0)
        for root, weight in trees:
            margin = margin + F.lit(float(weight)) * _write_out(root, features, value)
        return 1 / (1 + F.exp(-2 * margin))

    return score
