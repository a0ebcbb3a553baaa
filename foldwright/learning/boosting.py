"""Gradient-boosted trees for all task types, with patience-based early stopping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import DEFAULT_SEED
from foldwright.learning.binned_boosting import fit_boosting
from foldwright.learning.dataset import (
    LABEL,
    TASK_OVERHEAD_ROWS,
    IS_VALIDATION_COL,
    TrainingSet,
)
from foldwright.learning.learners import Learner
from foldwright.learning.mllib_trees import BoostedModel, wrap_java_model
from foldwright.learning.predictors import MLlibPredictor, OneVersusRest, Predictor
from foldwright.learning.task import MULTICLASS, Task
from foldwright.runtime import map_concurrently

_MLLIB_LOSSES = {"l2": "squared", "l1": "absolute", "binary_logloss": "logistic"}
# Target ratio of trees to patience, so that early stopping has enough rounds to trigger.
TREES_PER_PATIENCE_ROUND = 4
MAX_TREES_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class EarlyStoppingResult:
    """Validation loss per round up to the stop, and the model truncated to ``kept`` trees."""

    losses: list[float]
    kept: int
    predictor: MLlibPredictor


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient boosting with up to ``trees`` trees. Multiclass tasks use one-vs-rest.

    If ``patience`` is less than ``trees``, 10% of the training rows are held out for validation,
    and boosting stops after ``patience`` rounds without improvement. Rows used for scoring never
    affect early stopping, which avoids leakage into cross-validation scores. ``likely_trees`` is
    an estimate of the final tree count; it is a performance hint and doesn't affect the model.
    """

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    bins: int = 32
    patience: int | None = None
    likely_trees: int | None = None
    seed: int = DEFAULT_SEED

    @property
    def can_stop(self) -> bool:
        return self.patience is not None and self.patience < self.trees

    @property
    def gains_from_pilot(self) -> bool:
        return self.can_stop and TREES_PER_PATIENCE_ROUND * self.patience < self.trees

    def after_pilot(self, pilot: Predictor) -> Self:
        return replace(self, likely_trees=pilot.tree_count)

    def limited_to(self, trees: int) -> Self:
        if self.trees <= trees:
            return self
        patience = self.patience and min(
            self.patience, math.ceil(trees / TREES_PER_PATIENCE_ROUND)
        )
        return replace(self, trees=trees, patience=patience)

    def fit_until_stop(
        self, data: TrainingSet, validation_df: DataFrame
    ) -> EarlyStoppingResult:
        """Fit with early stopping on ``validation_df`` and truncate to the best iteration.

        MLlib supports neither patience nor adding trees to an existing model. However, with a fixed
        seed, a smaller model is a prefix of a larger one. So train past the expected stopping
        point, and refit with twice as many trees only if early stopping hasn't triggered.
        """
        patience = self.patience or self.trees
        initial_trees = max(
            TREES_PER_PATIENCE_ROUND * patience,
            3 * (self.likely_trees or 0) // 2 + patience,
        )
        num_trees = min(self.trees, initial_trees)
        while True:
            fitted = self._boost(data, num_trees)
            losses = _compute_staged_losses(fitted.model, validation_df, data.task)
            best_iter, stop_iter = find_stopping_point(losses, patience)
            if stop_iter is not None or num_trees == self.trees:
                model = _truncate_and_scale_model(
                    validation_df.sparkSession, fitted.model, best_iter
                )
                return EarlyStoppingResult(
                    losses[:stop_iter], best_iter, replace(fitted, model=model)
                )
            num_trees = min(self.trees, 2 * num_trees)

    def _fit(self, data: TrainingSet) -> Predictor:
        if data.task.objective == MULTICLASS:
            spark = data.rows.sparkSession
            return OneVersusRest(
                map_concurrently(spark, self.fit, data.one_versus_rest())
            )
        if not (self.can_stop and 0 < data.summary.watched < data.summary.rows):
            return self._boost(data, self.trees)
        return self.fit_until_stop(
            data.unwatched(), data.rows.where(IS_VALIDATION_COL)
        ).predictor

    def _boost(self, data: TrainingSet, trees: int) -> MLlibPredictor:
        estimator_cls = GBTClassifier if data.task.has_classes else GBTRegressor
        estimator = estimator_cls(
            maxIter=trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share >= 1 else str(self.feature_share)
            ),
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            maxBins=data.layout.bins_for(self.bins),
            lossType=_MLLIB_LOSSES[data.task.loss],
            checkpointInterval=self._trees_per_checkpoint(data),
            seed=self.seed,
        )
        if data.task.loss != "l1":
            return fit_boosting(estimator, data)
        # With L1 loss, each tree changes a prediction by at most the learning rate, in label
        # units. Train on labels normalized by their spread, then rescale the tree weights.
        label_scale = _compute_label_scale(data)
        scaled_data = replace(
            data, rows=data.rows.withColumn(LABEL, F.col(LABEL) / label_scale)
        )
        fitted = fit_boosting(estimator, scaled_data)
        model = _truncate_and_scale_model(
            data.rows.sparkSession, fitted.model, trees, label_scale
        )
        return replace(fitted, model=model)

    def _trees_per_checkpoint(self, data: TrainingSet) -> int:
        """Choose the checkpoint interval for running predictions; it doesn't affect the model.

        At each tree level, every task deserializes all trees since the last checkpoint.
        Deserializing a node costs about as much as writing a row; the square root balances the two.
        """
        num_rows = data.summary.rows
        num_tasks = data.partitions
        num_nodes = 2 * min(2**self.max_depth, num_rows // self.min_leaf_rows)
        write_cost = num_rows + num_tasks * TASK_OVERHEAD_ROWS
        deserialize_cost = num_tasks * self.max_depth * num_nodes
        interval = round(math.sqrt(2 * write_cost / max(deserialize_cost, 1)))
        return min(max(interval, 1), MAX_TREES_PER_CHECKPOINT)


def find_stopping_point(
    losses: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best tree count and the count at which early stopping triggered (or None)."""
    best_idx = 0
    for idx, loss in enumerate(losses):
        if loss < losses[best_idx]:
            best_idx = idx
        elif idx - best_idx >= patience:
            return best_idx + 1, idx + 1
    return best_idx + 1, None


def _compute_label_scale(data: TrainingSet) -> float:
    """Return half the labels' interquartile range, or if zero, their standard deviation or 1."""
    quartiles_sql = f"approx_percentile({LABEL}, array(0.25, 0.75))"
    (q1, q3), stddev = data.rows.selectExpr(
        quartiles_sql, f"stddev_pop({LABEL})"
    ).first()
    return (q3 - q1) / 2 or stddev or 1.0


def _compute_staged_losses(
    model: BoostedModel, df: DataFrame, task: Task
) -> list[float]:
    """Compute the mean loss after each boosting iteration in a single pass."""
    if task.has_classes:
        return list(model.evaluateEachIteration(df))
    return list(model.evaluateEachIteration(df, _MLLIB_LOSSES[task.loss]))


def _truncate_and_scale_model(
    spark: SparkSession, model: BoostedModel, num_trees: int, scale: float = 1.0
) -> BoostedModel:
    """Keep the first ``num_trees`` trees and scale their weights, using a JVM-only constructor."""
    if num_trees == model.getNumTrees and scale == 1:
        return model
    java_model = model._java_obj
    trees = java_model.trees()[:num_trees]
    weights = java_model.treeWeights()[:num_trees]
    for idx, weight in enumerate(list(weights)):
        weights[idx] = weight * scale
    java_cls = getattr(spark._jvm, java_model.getClass().getName())
    return wrap_java_model(type(model), java_cls(model.uid, trees, weights), model)
