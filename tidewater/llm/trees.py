"""Tree ensembles fitted on a bounded sample and applied as column expressions.

An expression scores array elements inside a row, so finding spans needs no
join back to the documents and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted and calibrated on, at most.
TRAINING_ROWS = 20_000

SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")
VALUE = re.compile(r"Predict: (\S+)")
TREE = re.compile(r"Tree \d+ \(weight (\S+)\)")


@dataclass(frozen=True)
class TreeScore:
    """Weighted trees over named features, and the score from which on a candidate is selected."""

    trees: tuple[tuple[float, tuple | float], ...]
    features: tuple[str, ...]
    threshold: float = 0.0

    def score(self, row: Callable[[str], Column]) -> Column:
        def node(tree: tuple | float) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, limit, low, high = tree
            return F.when(row(self.features[feature]) <= limit, node(low)).otherwise(node(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + F.lit(weight) * node(tree)
        return total

    def selects(self, row: Callable[[str], Column]) -> Column:
        return self.score(row) >= self.threshold


def _read_tree(lines: Iterator[str]) -> tuple | float:
    line = next(lines)
    if value := VALUE.search(line):
        return float(value[1])
    feature, limit = SPLIT.search(line).groups()
    low = _read_tree(lines)
    next(lines)  # the matching "Else"
    return int(feature), float(limit), low, _read_tree(lines)


def read_trees(description: str) -> tuple[tuple[float, tuple | float], ...]:
    """The trees of a fitted ensemble, from its ``toDebugString``."""
    lines, trees = iter(description.splitlines()), []
    for line in lines:
        if weight := TREE.search(line):
            trees.append((float(weight[1]), _read_tree(lines)))
    return tuple(trees)


def fit_trees(
    labelled: DataFrame, features: tuple[str, ...], estimator: GBTClassifier | RandomForestClassifier, precision: float
) -> TreeScore | None:
    """Fit an ensemble on rows with ``features`` and ``label`` (0.0 or 1.0).

    At most ``TRAINING_ROWS`` rows are used. Four fifths train the trees; on the
    rest the threshold is set to the lowest score from which on at least
    ``precision`` of the rows are positive, each counted by its ``weight`` if there
    is such a column. Without both labels, or where no score reaches that
    precision, there is no model.
    """
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0).alias("weight")
    rows = labelled.select(*[F.col(f).cast("double") for f in features], "label", weight).limit(TRAINING_ROWS).collect()
    held = [r for i, r in enumerate(rows) if i % 5 == 4]
    train = [r for i, r in enumerate(rows) if i % 5 != 4]
    if len({r["label"] for r in train}) < 2 or not held:
        return None
    spark = labelled.sparkSession
    frame = lambda part: spark.createDataFrame(part, labelled.sparkSession.createDataFrame(rows[:1]).schema).coalesce(1)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(frame(train))
    model = TreeScore(read_trees(estimator.fit(vectors).toDebugString), features)
    scored = frame(held).select(model.score(F.col).alias("score"), "label", "weight").collect()
    scored.sort(key=lambda r: -r["score"])
    threshold, right, total = None, 0.0, 0.0
    for row, after in zip(scored, [*scored[1:], None], strict=True):
        right += row["weight"] * row["label"]
        total += row["weight"]
        if right >= precision * total and (after is None or after["score"] < row["score"]):
            threshold = row["score"]
    return None if threshold is None else TreeScore(model.trees, features, threshold)
