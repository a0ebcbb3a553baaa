"""Tests for the Newton solver, which minimises penalised logistic loss on large datasets in few scans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.learning.cross_validation import CrossValidation
from foldwright.learning.dataset import FeatureLayout, TrainingSet
from foldwright.learning.learners import MIN_NEWTON_ROWS, Logistic
from foldwright.learning.predictors import Constant, Predictor
from foldwright.learning.task import BINARY, Task
from foldwright.operators.schema import TableSpec
from tests.helpers import to_sorted_pandas

pytestmark = pytest.mark.training

PRECISE_LOGISTIC = Logistic(penalty=5, tolerance=1e-12)
ILL_CONDITIONED_FEATURES = {
    "x": "x",
    "copy": "x",
    "far": "1e9 + noise",
    "product": "(1000 + noise) * (20 + x)",
    "difference": "x - noise",
    "constant": "constant",
}


def build_training_set(examples, feature_exprs):
    df = examples.selectExpr(
        "id", "flag", *[f"{expr} AS {name}" for name, expr in feature_exprs.items()]
    )
    layout = FeatureLayout(list(feature_exprs))
    task = Task.of(BINARY, ["no", "yes"])
    return TrainingSet.build(
        df, TableSpec("flag"), layout, task, ["flag", *feature_exprs]
    )


def predict_probabilities(predictor, data):
    return to_sorted_pandas(predictor.predict(data.rows, "p").select("id", "p"), "id")[
        "p"
    ].to_numpy()


def test_newton_fold_models_match_mllib(spark, flags, configure, tmp_path):
    cv = CrossValidation.folds(flags, 2)
    expected_by_fold = [
        predict_probabilities(model, flags)
        for model in cv.fit(PRECISE_LOGISTIC).predictors
    ]
    configure(MIN_NEWTON_ROWS.key, 0)
    first, second = cv.fit(PRECISE_LOGISTIC).predictors
    second.save(spark, str(tmp_path))
    for model, expected in zip(
        [first, Predictor.load(spark, str(tmp_path))], expected_by_fold
    ):
        assert predict_probabilities(model, flags) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "start", [(), (-3, 0, 0, 0, 0, 0, 2)], ids=["from zero", "from afar"]
)
def test_converges_on_collinear_and_unscaled_features(examples, configure, start):
    configure(MIN_NEWTON_ROWS.key, 0)
    data = build_training_set(examples, ILL_CONDITIONED_FEATURES)
    predictor = PRECISE_LOGISTIC.with_params(likely_weights=start).fit(data)
    pdf = to_sorted_pandas(
        data.rows.select("id", "flag", *ILL_CONDITIONED_FEATURES), "id"
    )
    residuals = (
        predict_probabilities(predictor, data) - (pdf.pop("flag") == "yes").to_numpy()
    )
    gradient = (
        residuals @ (pdf - pdf.mean())
        + PRECISE_LOGISTIC.penalty * predictor.model.coefficients.toArray()
    )
    assert np.abs(gradient / np.maximum(pdf.std(), 1)).max() < 1e-3


def test_single_class_or_empty_subsets_yield_constant_predictors(flags, configure):
    configure(MIN_NEWTON_ROWS.key, 0)
    conditions = [F.col("flag") == "yes", F.when(F.col("id") < 600, True), F.lit(False)]
    subsets = flags.subsets(conditions)
    single_class_model, two_class_model, empty_model = PRECISE_LOGISTIC.fit_subsets(
        flags, conditions, subsets
    )
    assert (single_class_model, empty_model) == (Constant(1.0), Constant(0.5))
    assert predict_probabilities(two_class_model, flags) == pytest.approx(
        predict_probabilities(PRECISE_LOGISTIC.fit(subsets[1]), flags)
    )


def test_rejects_non_finite_features(examples, configure):
    configure(MIN_NEWTON_ROWS.key, 0)
    with pytest.raises(ValueError, match="finite"):
        Logistic().fit(
            build_training_set(examples, {"gaps": "if(id = 7, double('NaN'), x)"})
        )
