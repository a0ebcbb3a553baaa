import time
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from foldwright.learning.boosting import BoostedTrees
from foldwright.learning.cross_validation import CrossValidation
from foldwright.learning.dataset import LABEL, TrainingSet
from foldwright.learning.learners import Learner, Logistic, Standardized
from foldwright.learning.predictors import Constant, Predictor
from foldwright.learning.scoring import APPROX_AUC, AUC, MSE, RMSE
from tests.helpers import to_sorted_pandas, rmse


@dataclass(frozen=True)
class MeanLabelLearner(Learner):
    """Predicts the mean training label, so tests can verify which rows it was trained on."""

    def _fit(self, data: TrainingSet) -> Predictor:
        return Constant(data.rows.agg(F.avg(LABEL)).first()[0])


@dataclass(frozen=True)
class ConstantLearner(Learner):
    """Always predicts ``value``, so the optimal parameter is known in advance."""

    value: float = 0.0

    def _fit(self, data: TrainingSet) -> Predictor:
        return Constant(self.value)


@pytest.fixture(scope="module")
def folds(amounts):
    return CrossValidation.folds(amounts, 3)


def test_held_out_predictions_are_out_of_fold(amounts, folds):
    models = folds.fit(MeanLabelLearner())
    held_out_df = models.predict_held_out(amounts.rows, "p")
    pdf = to_sorted_pandas(held_out_df.select("id", "fold", LABEL, "p"), "id")
    assert len(pdf) == 1_200
    means, errors = [], []
    for fold, fold_pdf in pdf.groupby("fold"):
        means.append(pdf.loc[pdf["fold"] != fold, LABEL].mean())
        errors.append(rmse(fold_pdf[LABEL], fold_pdf["p"]))
        assert fold_pdf["p"].to_numpy() == pytest.approx(means[-1])
    assert folds.score_each([models], RMSE) == [pytest.approx(errors)]
    assert folds.score_each([models], MSE) == [
        pytest.approx([error**2 for error in errors])
    ]
    assert models.mean.predict(amounts.rows, "p").first()["p"] == pytest.approx(
        sum(means) / 3
    )


def test_averaged_fold_models_save_and_load(spark, folds, tmp_path):
    ensemble = folds.fit(MeanLabelLearner()).mean
    ensemble.save(spark, str(tmp_path))
    assert Predictor.load(spark, str(tmp_path)) == ensemble


@pytest.mark.training
def test_approx_auc_matches_exact_auc_per_fold(flags):
    cv = CrossValidation.folds(flags, 2)
    models = cv.fit(Logistic(iterations=3))
    (exact_auc,), (approx_auc,) = (
        cv.score_each([models], metric) for metric in (AUC, APPROX_AUC)
    )
    assert approx_auc == pytest.approx(exact_auc, abs=0.002)


def test_purged_folds_train_only_on_earlier_rows(amounts):
    cv = CrossValidation.folds(amounts, 3, mode="purged")
    assert [train.summary.rows for train in cv.fit_sets] == [299, 599, 899]
    assert cv.fit(ConstantLearner()).predict_held_out(amounts.rows, "p").count() == 900


def test_all_trials_share_one_scaler_per_fold(folds):
    first, second = (
        folds.fit(Standardized(ConstantLearner(value))).predictors
        for value in (1.0, 2.0)
    )
    assert all(a.scaler is b.scaler for a, b in zip(first, second))
    assert len({predictor.scaler.uid for predictor in first}) == 3


@pytest.mark.training
def test_pilot_model_avoids_refits_without_changing_result(amounts, monkeypatch):
    tree_counts = []
    original_boost = BoostedTrees._boost

    def boost_spy(self, data, trees):
        tree_counts.append(trees)
        return original_boost(self, data, trees)

    monkeypatch.setattr(BoostedTrees, "_boost", boost_spy)
    learner = BoostedTrees(trees=10_000, max_depth=1, learning_rate=0.2, patience=1)
    split = CrossValidation.holdout(amounts, 0.2)
    baseline = split.fit(learner)
    baseline_fit_count = len(tree_counts)
    with_pilot = split.fit(learner, pilot=baseline.predictors[0])
    assert baseline_fit_count > 1 and len(tree_counts) == baseline_fit_count + 1
    baseline_rmse, with_pilot_rmse = split.score_each([baseline, with_pilot], RMSE)
    assert (baseline.tree_counts, baseline_rmse) == (
        with_pilot.tree_counts,
        pytest.approx(with_pilot_rmse),
    )
