"""Cross-validation: train one model per split, then predict and score them all in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright import DEFAULT_SEED
from foldwright.learning.dataset import LABEL, TrainingSet
from foldwright.learning.learners import Learner
from foldwright.learning.predictors import FoldMean, Predictor, predict_each
from foldwright.learning.scoring import Metric
from foldwright.learning.task import MULTICLASS, Task
from foldwright.operators import splits as splitting
from foldwright.operators.splits import FOLD, Split

MODES = ("kfold", "stratified", "purged")

Scores = list[float | None]


@dataclass(frozen=True)
class FoldModels:
    """The per-fold models of one learner, each trained with its own fold held out."""

    task: Task
    fold: Column
    numbers: Sequence[int]
    predictors: Sequence[Predictor]

    def __add__(self, other: Self) -> Self:
        predictors = [*self.predictors, *other.predictors]
        return replace(
            self, numbers=[*self.numbers, *other.numbers], predictors=predictors
        )

    def predict_held_out(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return the validation rows with their fold number and out-of-fold prediction.

        Each model has its own CASE branch, so it is evaluated only on the rows of its fold.
        """
        validation_df = df.withColumn(FOLD, self.fold).where(
            F.col(FOLD).isin(*self.numbers)
        )
        scored_df, pred_cols = predict_each(self.predictors, validation_df, "_fold")
        cases = " ".join(
            f"WHEN {fold} THEN {pred_col}"
            for fold, pred_col in zip(self.numbers, pred_cols)
        )
        return scored_df.withColumn(
            output_col, F.expr(f"CASE {FOLD} {cases} END")
        ).drop(*pred_cols)

    @property
    def tree_counts(self) -> list[int]:
        """The number of trees in each model, which shows whether boosting stopped early."""
        return [predictor.tree_count for predictor in self.predictors]

    @property
    def mean(self) -> FoldMean:
        """A single predictor that averages the fold models, for inference or saving."""
        is_multiclass = self.task.objective == MULTICLASS
        return FoldMean(
            self.predictors, len(self.task.classes) if is_multiclass else None
        )


@dataclass(frozen=True)
class CrossValidation:
    """A training set and its splits. ``fold`` gives each row's validation split number."""

    data: TrainingSet
    fold: Column
    splits: Sequence[Split]
    fit_sets: Sequence[TrainingSet]

    @classmethod
    def over(
        cls, data: TrainingSet, splits: Sequence[Split], fold: Column | None = None
    ) -> Self:
        """Build from arbitrary splits, whose validation rows must not overlap."""
        if fold is None:
            fold = F.coalesce(
                *[F.when(split.is_val, split.number) for split in splits], F.lit(0)
            )
        return cls(data, fold, splits, data.subsets([split.is_fit for split in splits]))

    @classmethod
    def folds(
        cls,
        data: TrainingSet,
        num_folds: int = 5,
        mode: str | None = None,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Create folds using one of ``MODES`` (default: k-fold, stratified for classification)."""
        mode = mode or ("stratified" if data.task.has_classes else "kfold")
        if mode not in MODES:
            raise ValueError(
                f"Unknown cross-validation mode {mode!r}; choose from {MODES}."
            )
        df, id_col = data.rows, data.id_column
        if mode == "purged":
            return cls.over(
                data, splitting.purged_time_splits(df, num_folds, order_by=id_col)
            )
        stratify = LABEL if mode == "stratified" else None
        fold = splitting.assign_folds(
            df, num_folds, stratify=stratify, id_column=id_col, seed=seed
        )
        return cls.over(data, splitting.fold_splits(fold, num_folds), fold)

    @classmethod
    def holdout(
        cls, data: TrainingSet, fraction: float, seed: int = DEFAULT_SEED
    ) -> Self:
        """Create a single random train/validation split."""
        is_holdout = splitting.assign_holdout(
            data.rows, fraction, id_column=data.id_column, seed=seed
        )
        return cls.over(data, splitting.holdout_splits(is_holdout))

    def __getitem__(self, part: slice) -> Self:
        return replace(self, splits=self.splits[part], fit_sets=self.fit_sets[part])

    @property
    def numbers(self) -> list[int]:
        return [split.number for split in self.splits]

    def fit(self, learner: Learner, pilot: Predictor | None = None) -> FoldModels:
        """Fit the learner on every split, running the distributed fits concurrently.

        If the learner benefits from a ``pilot`` model and none is given, the first split is fitted
        before the others and used as the pilot.
        """
        pilot_models = []
        if pilot is None and learner.gains_from_pilot and len(self.fit_sets) > 1:
            pilot_models.append(pilot := learner.fit(self.fit_sets[0]))
        learner = learner if pilot is None else learner.after_pilot(pilot)
        remaining_cv = self[len(pilot_models) :]
        conditions = [split.is_fit for split in remaining_cv.splits]
        remaining_models = learner.fit_subsets(
            self.data, conditions, remaining_cv.fit_sets
        )
        return FoldModels(
            self.data.task, self.fold, self.numbers, pilot_models + remaining_models
        )

    def score_each(
        self, candidates: Sequence[FoldModels], metric: Metric
    ) -> list[Scores]:
        """Score every candidate on every split in a single scan. Undefined scores are None."""
        if not candidates or not self.splits:
            return [[] for _ in candidates]
        df = self.data.rows
        pred_cols = [f"_candidate_{idx}" for idx in range(len(candidates))]
        for models, pred_col in zip(candidates, pred_cols):
            df = models.predict_held_out(df, pred_col)
        explode_sql = (
            f"posexplode(array({', '.join(pred_cols)})) AS (candidate, _prediction)"
        )
        predictions_df = df.selectExpr(FOLD, LABEL, explode_sql)
        group_cols = ["candidate", FOLD]
        scores_df = metric.table(
            predictions_df, self.data.task, LABEL, "_prediction", group_cols
        )
        # A model trained on a single class can't rank rows, so omit its uninformative AUC of 0.5.
        constant_folds = [
            n
            for n, train_set in zip(self.numbers, self.fit_sets)
            if not train_set.summary.varies
        ]
        scores = {
            (idx, fold): score
            for idx, fold, score in scores_df.collect()
            if not (metric.ranks and fold in constant_folds)
        }
        return [
            [scores.get((idx, n)) for n in self.numbers]
            for idx in range(len(candidates))
        ]


def mean_score(scores: Scores) -> float | None:
    """Return the unweighted mean of the defined scores, or None if there are none."""
    valid_scores = [score for score in scores if score is not None]
    return fmean(valid_scores) if valid_scores else None
