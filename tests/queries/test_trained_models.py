"""Check that training queries score every row and predict held-out rows accurately."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from foldwright.learning.boosting import BoostedTrees
from foldwright.learning.trained_model import TrainedModel
from foldwright.operators.splits import assign_holdout
from foldwright.queries import jobs, price_models, rain_models, weather
from foldwright.queries.catalog import table
from foldwright.sources.runs import Run
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import to_sorted_pandas, pairwise_auc, rmse, stored, write_tables

pytestmark = pytest.mark.training

MIN_AUC = 0.78
# Maximum acceptable RMSE for a price model, as a fraction of the price standard deviation.
MAX_RELATIVE_RMSE = 0.72


@pytest.fixture(scope="module")
def listings(data_dir) -> pd.DataFrame:
    return stored(data_dir, "price_train")


@pytest.fixture(scope="module")
def readings(data_dir) -> pd.DataFrame:
    return stored(data_dir, "weather_train")


@pytest.fixture
def train_and_test(spark, data_dir):
    """Return a helper that runs a query and checks that its train and test IDs match the inputs."""

    def run_query(query, table_prefix: str, *args) -> tuple[pd.DataFrame, pd.DataFrame]:
        result = to_sorted_pandas(query(spark, data_dir, *args), "dataset", "id")
        for dataset in ("train", "test"):
            assert result.loc[dataset].index.equals(
                stored(data_dir, f"{table_prefix}_{dataset}").index
            )
        assert result.drop(columns="fold", errors="ignore").notna().all(axis=None)
        return result.loc["train"], result.loc["test"]

    return run_query


def assert_accurate_prices(listings: pd.DataFrame, predictions: pd.Series) -> None:
    prices = listings["price"]
    assert (
        rmse(prices[predictions.index], predictions) < MAX_RELATIVE_RMSE * prices.std()
    )


def assert_balanced_folds(folds: pd.Series, labels: pd.Series | None = None) -> None:
    counts = pd.crosstab(folds * 0 if labels is None else labels, folds)
    assert counts.columns.tolist() == [1, 2, 3, 4, 5]
    assert np.ptp(counts, axis=1).max() <= 1


def assert_correlates_with_weather(data_dir: str, probabilities: pd.Series) -> None:
    assert probabilities.between(0, 1).all()
    weather_features = stored(data_dir, "weather_test")[["humidity", "cloud"]]
    assert weather_features.corrwith(probabilities).min() > 0.5


def assert_standardised(values: pd.Series) -> None:
    assert (values.mean(), values.std(ddof=0)) == pytest.approx((0, 1), abs=1e-9)


def test_out_of_fold_predictions_are_accurate_and_match_saved_models(
    spark, data_dir, listings, tmp_path
):
    output_dir = str(tmp_path)
    result = to_sorted_pandas(
        price_models.price_oof_regression(spark, data_dir, output=output_dir), "id"
    )
    assert result["price"].equals(listings["price"])
    assert_balanced_folds(result["fold"])
    assert_accurate_prices(listings, result["prediction"])
    rmse_by_fold = {
        k: rmse(rows["price"], rows["prediction"]) for k, rows in result.groupby("fold")
    }
    np.testing.assert_allclose(result["fold_rmse"], result["fold"].map(rmse_by_fold))
    np.testing.assert_allclose(
        result["mean_rmse"], np.mean(list(rmse_by_fold.values()))
    )

    saved_model = TrainedModel.load(
        spark, Run.require(spark, output_dir).location("model")
    )
    for (_, rows), fold_model in zip(
        result.groupby("fold"), saved_model.predictor.members, strict=True
    ):
        scored_df = replace(saved_model, predictor=fold_model).score(
            table(spark, data_dir, "price_train")
        )
        assert to_sorted_pandas(scored_df, "id")["prediction"][rows.index].equals(
            rows["prediction"]
        )


def test_out_of_fold_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path):
    (row_id, *features, _, grade), *other_rows = generate_edge_case_rows()[
        "price_train"
    ]
    outlier_row = (row_id, *features, 1e6, grade)
    modified_dir = write_tables(
        spark, tmp_path, {"price_train": [outlier_row, *other_rows]}
    )
    before, after = (
        to_sorted_pandas(price_models.price_oof_regression(spark, input_dir), "id")
        for input_dir in (awkward_dir, modified_dir)
    )
    prediction_changed = before["prediction"] != after["prediction"]
    assert prediction_changed.any()
    assert not prediction_changed[before["fold"] == before["fold"][row_id]].any()


@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize(
    "query",
    [
        jobs.price_train_eval_job,
        jobs.price_absolute_error_job,
        jobs.rain_binary_classifier_job,
    ],
)
def test_jobs_handle_empty_and_single_row_inputs(spark, tmp_path, query, rows):
    tables = {
        name: records[:rows] for name, records in generate_edge_case_rows().items()
    }
    assert query(spark, write_tables(spark, tmp_path, tables)).count() == 2 * rows


def test_regression_learns_from_native_categorical_features(train_and_test, listings):
    train, _ = train_and_test(price_models.price_native_category_regression, "price")
    assert_accurate_prices(listings, train.query("split == 'val'")["prediction"])
    mean_by_material = train["prediction"].groupby(listings["material"]).mean()
    assert mean_by_material["walnut"] > mean_by_material["chipboard"] + 20


def test_early_stopping_saves_model_at_best_round(spark, data_dir, listings, tmp_path):
    high_lr_learner = BoostedTrees(max_depth=2, learning_rate=0.8, patience=50)
    history_df = price_models.price_early_stopping(
        spark, data_dir, 100, high_lr_learner, str(tmp_path)
    )
    result = to_sorted_pandas(history_df, "round_no")
    assert result.index.tolist() == list(range(1, result["val_rmse"].idxmin() + 51))
    assert len(result) < result["round_limit"].iloc[0]
    assert (result["val_rows"] == math.ceil(len(listings) / 5)).all()
    assert (result["kept"] == (result.index <= result["val_rmse"].idxmin())).all()
    assert result["val_rmse"].min() < result["val_rmse"][1]
    assert result["val_rmse"].min() < MAX_RELATIVE_RMSE * listings["price"].std()
    train_df = table(spark, data_dir, "price_train")
    holdout_df = train_df.where(assign_holdout(train_df) == "val")
    scored = to_sorted_pandas(TrainedModel.load(spark, str(tmp_path)).score(holdout_df))
    assert rmse(scored["price"], scored["prediction"]) == pytest.approx(
        result["val_rmse"].min()
    )


def test_feature_importance(spark, data_dir):
    ranked = to_sorted_pandas(
        price_models.price_feature_importance(spark, data_dir), "rank_no"
    )
    assert ranked["feature"][1] == "weight_kg"
    assert ranked["importance"].is_monotonic_decreasing
    assert 0.95 < ranked["importance"].sum() <= 1 + 1e-9
    assert not {"id", "price", "grade", "tax_rate"} & set(ranked["feature"])


def test_saved_model_reproduces_predictions(spark, data_dir, listings):
    result = to_sorted_pandas(
        price_models.price_score_with_saved_model(spark, data_dir), "id"
    )
    test = stored(data_dir, "price_test")
    assert result.index.equals(test.index)
    assert (result["prediction"] == result["prediction_before_save"]).all()
    assert result["prediction"].corr(test["weight_kg"]) > 0.7
    assert result["prediction"].mean() == pytest.approx(
        listings["price"].mean(), rel=0.1
    )


def test_grade_kfold_classification(train_and_test, listings):
    train, test = train_and_test(price_models.grade_kfold_predict, "price")
    assert_balanced_folds(train["fold"], listings["grade"])
    assert (train["predicted_grade"] == listings["grade"]).mean() > 0.47
    for dataset in (train, test):
        probabilities = np.stack(dataset["probabilities"])
        np.testing.assert_allclose(probabilities.sum(axis=1), 1)
        assert (dataset["predicted_grade"] == probabilities.argmax(axis=1)).all()


def test_rain_kfold_classification(train_and_test, data_dir, readings):
    train, test = train_and_test(rain_models.rain_kfold_predict, "weather")
    assert_balanced_folds(train["fold"], readings["rainfall"])
    assert pairwise_auc(readings["rainfall"], train["probability"]) > MIN_AUC
    assert (test["predicted_label"] == (test["probability"] > 0.5)).all()
    assert_correlates_with_weather(data_dir, test["probability"])


@pytest.mark.parametrize(
    "query", [rain_models.rain_random_forest, rain_models.rain_neural_network]
)
def test_rain_models_using_all_features_exceed_min_auc(
    train_and_test, data_dir, readings, query
):
    train, test = train_and_test(query, "weather")
    holdout_probs = train.query("split == 'val'")["probability"]
    assert len(holdout_probs) == math.ceil(len(readings) / 5)
    assert (
        pairwise_auc(readings["rainfall"][holdout_probs.index], holdout_probs) > MIN_AUC
    )
    assert_correlates_with_weather(data_dir, test["probability"])


def test_purged_cross_validation(spark, data_dir, readings):
    result = to_sorted_pandas(
        rain_models.rain_purged_cross_validation(spark, data_dir), "split_no"
    )
    val_size = len(readings) // 6
    assert result["fit_rows"].tolist() == [
        len(readings) - k * val_size - 1 for k in (5, 4, 3, 2, 1)
    ]
    assert (result["val_rows"] == val_size).all()
    np.testing.assert_allclose(result["mean_auc"], result["auc"].mean())
    assert result["auc"].min() > MIN_AUC


def test_absolute_error_job(spark, data_dir, listings):
    result = to_sorted_pandas(
        jobs.price_absolute_error_job(spark, data_dir, 15), "dataset", "id"
    )
    train = result.loc["train"]
    prices = listings["price"]
    assert result.loc["test"].index.equals(stored(data_dir, "price_test").index)
    fold_columns = ["fold", "fold_mae", "best_round", "rounds_run"]
    assert result.loc["test", fold_columns].isna().all(axis=None)
    assert_balanced_folds(train["fold"])
    abs_errors = (train["prediction"] - prices).abs()
    np.testing.assert_allclose(
        train["fold_mae"], abs_errors.groupby(train["fold"]).transform("mean")
    )
    assert abs_errors.mean() < 0.7 * (prices - prices.median()).abs().mean()
    assert (
        train["best_round"].between(2, 15).all() and (train["rounds_run"] == 15).all()
    )
