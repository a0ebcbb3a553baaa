"""Check estimates and optimisation results against pandas and NumPy reference implementations."""

import re

import numpy as np
import pandas as pd
import pytest

from foldwright.operators.weather import MEASUREMENTS
from foldwright.queries import (
    blending,
    evaluation,
    jobs,
    profiling,
    rain_models,
    streams,
)
from foldwright.queries.catalog import PRICE_MODELS, location
from foldwright.sources.runs import Run
from tests.helpers import best_rmse_on_grid, to_sorted_pandas, rmse, stored


def test_approx_level_counts_are_close_to_exact(spark, any_dir):
    listings = stored(any_dir, "price_train")
    for column, cardinality, num_bits in profiling.approx_level_counts(
        spark, any_dir
    ).collect():
        assert cardinality == pytest.approx(listings[column].nunique(), rel=0.05)
        assert num_bits == cardinality.bit_length()


def test_approx_auc_is_close_to_exact(spark, any_dir):
    exact = to_sorted_pandas(evaluation.roc_auc(spark, any_dir), "model")
    estimated = to_sorted_pandas(evaluation.approx_roc_auc(spark, any_dir), "model")
    pd.testing.assert_frame_equal(estimated, exact, rtol=0, atol=0.002)


def test_blend_weights_minimise_rmse(spark, any_dir):
    aligned = to_sorted_pandas(
        blending.align_predictions_with_truth(spark, any_dir)
    ).query("is_complete")
    y_true = aligned["price"].to_numpy()
    predictions = aligned.filter(like="pred_").to_numpy()
    result = to_sorted_pandas(blending.blend_weights(spark, any_dir), "model")
    assert (result["row_count"] == len(aligned)).all()
    assert result["model_rmse"].tolist() == pytest.approx(
        [rmse(y_true, p) for p in predictions.T]
    )
    assert_best_blend(
        y_true, predictions, result["weight"].to_numpy(), result["blend_rmse"].iloc[0]
    )


def test_ensemble_job_aligns_files_without_ids_by_position(spark, any_dir):
    lines = pd.read_parquet(location(any_dir, "csv_lines")).query("line_no > 0")
    lines = lines.sort_values(["file_name", "line_no"])
    number_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )

    def parse_predictions(dataset: str) -> pd.DataFrame:
        raw_lines = {
            m: lines["line"][lines["folder"] == f"{dataset}_{m}"] for m in PRICE_MODELS
        }
        parsed = {
            m: [
                float(s) if number_pattern.fullmatch(s) else np.nan
                for s in raw_lines[m]
            ]
            for m in raw_lines
        }
        return pd.DataFrame(
            {model: pd.Series(values) for model, values in parsed.items()}
        )

    result = to_sorted_pandas(jobs.price_ensemble_job(spark, any_dir), "id")
    weights, oof_rmse = result[["weights", "oof_rmse"]].iloc[0]
    prices = stored(any_dir, "price_train")["price"].reset_index(drop=True)
    labelled_oof = parse_predictions("oof").assign(price=prices).dropna()
    assert_best_blend(
        labelled_oof.pop("price").to_numpy(), labelled_oof.to_numpy(), weights, oof_rmse
    )
    test_predictions = parse_predictions("test")
    assert result.index.tolist() == list(
        range(300_000, 300_000 + len(test_predictions))
    )
    np.testing.assert_allclose(
        result["price"], (test_predictions.to_numpy() * weights).sum(axis=1)
    )


def test_reblend_job_blends_stored_predictions(spark, any_dir):
    aligned = to_sorted_pandas(
        blending.align_predictions_with_truth(spark, any_dir)
    ).query("is_complete")
    result = to_sorted_pandas(jobs.price_reblend_job(spark, any_dir), "id")
    weights, oof_rmse = result[["weights", "oof_rmse"]].iloc[0]
    assert_best_blend(
        aligned["price"], aligned.filter(like="pred_").to_numpy(), weights, oof_rmse
    )
    fold_predictions = (
        stored(any_dir, "price_fold_preds").reset_index().drop_duplicates()
    )
    fold_predictions = fold_predictions[fold_predictions["model"].isin(PRICE_MODELS)]
    mean_predictions = (
        fold_predictions.groupby(["id", "model"])["prediction"].mean().unstack()
    )
    assert result.index.equals(mean_predictions.index)
    np.testing.assert_allclose(
        result["price"], (mean_predictions.to_numpy() * weights).sum(axis=1)
    )


@pytest.mark.training
def test_logistic_regression_matches_reference_in_batch_and_streaming(spark, any_dir):
    train = stored(any_dir, "weather_train")
    test = stored(any_dir, "weather_test")
    imputed = train[list(MEASUREMENTS)].fillna(0)

    def build_design_matrix(readings: pd.DataFrame) -> np.ndarray:
        scaled = (readings[imputed.columns].fillna(0) - imputed.mean()) / imputed.std(
            ddof=0
        )
        return scaled.assign(intercept=1).to_numpy()

    x = build_design_matrix(train)
    penalty = np.diag([1.0] * 10 + [0.0])
    coefficients = np.zeros(11)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (probs - train["rainfall"].to_numpy()) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x + penalty, gradient
        )
    expected = 1 / (
        1 + np.exp(-build_design_matrix(pd.concat([test, train])) @ coefficients)
    )

    batch_result = to_sorted_pandas(
        rain_models.rain_logistic_regression(spark, any_dir), "dataset", "id"
    )
    np.testing.assert_allclose(batch_result["probability"], expected, rtol=0, atol=2e-5)
    stream_result = to_sorted_pandas(streams.stream_score_rain(spark, any_dir), "id")
    np.testing.assert_allclose(
        stream_result["probability"], expected[: len(test)], rtol=0, atol=2e-5
    )
    assert (
        stream_result["predicted_label"] == (stream_result["probability"] >= 0.5)
    ).all()


def assert_best_blend(y_true, predictions, weights, reported_rmse) -> None:
    assert weights.min() >= 0
    assert weights.sum() == pytest.approx(1)
    assert reported_rmse == pytest.approx(rmse(y_true, predictions @ weights))
    assert reported_rmse <= best_rmse_on_grid(y_true, predictions) * (1 + 1e-12)


def test_missing_value_report_covers_every_stacking_stage(spark, any_dir):
    report = to_sorted_pandas(
        jobs.rain_missing_value_report(spark, any_dir), "stage", "column_name"
    )
    readings = stored(any_dir, "weather_train")
    missing_counts = report["missing_count"]
    for column in ("humidity", "cloud", "windspeed"):
        assert missing_counts["own_source", column] == readings[column].isna().sum()
        assert (
            missing_counts["own_source", column]
            == missing_counts["candidate_own", column]
            + missing_counts["holdout", column]
        )
        assert (
            missing_counts["candidate_both", column]
            == missing_counts["candidate_own", column]
        )
        assert missing_counts["test", column] == 0
    assert not missing_counts["second_source"].any()
    assert set(missing_counts["holdout"].index) == set(missing_counts["test"].index)
    assert set(missing_counts["candidate_own"].index) ^ set(
        missing_counts["test"].index
    ) == {"rainfall"}
    expected_percent = 100 * missing_counts / report["row_count"]
    np.testing.assert_allclose(
        report["missing_percent"], expected_percent, atol=0.00501
    )


@pytest.mark.parametrize(
    "query", [profiling.narrow_types_signed, profiling.narrow_types_unsigned]
)
def test_downcasting_preserves_written_values(spark, data_dir, tmp_path, query):
    query(spark, data_dir, str(tmp_path))
    written_df = Run.require(spark, str(tmp_path)).read("price_train")
    dtypes = dict(written_df.dtypes)
    assert dtypes["drawers"] in ("tinyint", "smallint") and dtypes["price"] == "float"
    actual = to_sorted_pandas(written_df, "id")
    expected = stored(data_dir, "price_train")
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_index_type=False
    )
