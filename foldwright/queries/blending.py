"""Queries that align, average, store, blend and submit predictions from external models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import argmax, weighted_sum
from foldwright.operators import metrics, predictions
from foldwright.operators.blending import fit_blend
from foldwright.operators.missing import drop_incomplete
from foldwright.operators.predictions import PREDICTION, PROBABILITIES
from foldwright.operators.schema import union_tagged
from foldwright.queries.catalog import GRADES, PRICE_MODEL_WEIGHTS, PRICE_MODELS, table
from foldwright.runtime import materialize, new_scratch_path, create_small_df
from foldwright.sources import submissions
from foldwright.sources.prediction_store import KIND, OUT_OF_FOLD, TEST, PredictionStore
from foldwright.sources.submissions import SUBMISSIONS, SubmissionFolder

PREDICTION_COLUMNS = predictions.prediction_columns(len(PRICE_MODELS))
MAIN_SUBMISSIONS = "main/submissions"


def align_predictions_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join actual prices with the three models' out-of-fold predictions."""
    oof_df = predictions.pivot_by_model(
        table(spark, data_dir, "price_oof"), PRICE_MODELS
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in PREDICTION_COLUMNS)
    prices_df = table(spark, data_dir, "price_train").select("id", "price")
    return prices_df.join(oof_df, "id", "left").selectExpr(
        "*", f"{is_complete} AS is_complete"
    )


def fold_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's test predictions across its folds."""
    return predictions.fold_means(table(spark, data_dir, "price_fold_preds"))


def fold_mean_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average grade probabilities across fold models and add the most probable grade."""
    means_df = predictions.fold_mean_probabilities(
        table(spark, data_dir, "grade_scores"), len(GRADES)
    )
    return means_df.withColumn("predicted_grade", argmax(F.col(PROBABILITIES)))


def standardize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise predictions as meta-features, using both per-dataset and training statistics."""
    train_df = predictions.get_valid_predictions(
        table(spark, data_dir, "price_oof"), ["model", "id"]
    )
    test_df = drop_incomplete(fold_mean_predictions(spark, data_dir), [PREDICTION])
    return predictions.standardize_by_model(train_df, test_df)


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blend weights that minimise out-of-fold RMSE, along with each model's RMSE."""
    blend = fit_blend(
        _load_oof_predictions(spark, data_dir), "price", PREDICTION_COLUMNS
    )
    return create_small_df(
        spark,
        [
            (model, blend.row_count, weight, rmse, blend.rmse)
            for model, weight, rmse in zip(
                PRICE_MODELS, blend.weights, blend.model_rmse
            )
        ],
        "model string, row_count bigint, weight double, model_rmse double, blend_rmse double",
    )


def blend_fold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard blend's per-fold and mean RMSE, using the first model's folds."""
    fold = F.max(F.when(F.col("model") == PRICE_MODELS[0], F.col("fold"))).alias("fold")
    complete_df = drop_incomplete(
        _load_oof_predictions(spark, data_dir, fold), PREDICTION_COLUMNS
    )
    blended_df = complete_df.withColumn("blend", _standard_blend())
    scores_df = metrics.regression_scores(blended_df, "price", "blend", ["fold"])
    fold_scores_df = scores_df.selectExpr(
        "fold", "row_count", "mean_prediction AS mean_blend", "rmse"
    )
    return metrics.with_mean_over_folds(fold_scores_df, "rmse", "mean_rmse")


def store_predictions_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all models' predictions, rewrite those of model 'birch' and read the store back."""
    predictions_df = delivered_predictions(spark, data_dir)
    store = PredictionStore(spark, new_scratch_path(spark, "predictions"))
    store.store(predictions_df)
    store.store(predictions_df.where("model = 'birch'"))
    return store.read()


def submission_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest submission and the next available numbers for each output folder."""
    return submissions.submission_numbers(table(spark, data_dir, "output_files"))


def write_numbered_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard blend for every test listing under the next submission number."""
    files_df = table(spark, data_dir, "output_files").where(
        F.col("folder") == MAIN_SUBMISSIONS
    )
    (next_number,) = files_df.agg(SUBMISSIONS.next_number(F.col("file_name"))).first()
    fold_predictions_df = table(spark, data_dir, "price_fold_preds")
    means_df = predictions.pivot_fold_means(fold_predictions_df, PRICE_MODELS)
    listings_df = table(spark, data_dir, "price_test").join(means_df, "id", "left")
    prices_df = materialize(listings_df.select("id", _standard_blend().alias("price")))
    SubmissionFolder(spark, new_scratch_path(spark, "submissions")).write(
        prices_df, next_number
    )
    return prices_df.withColumn("file_name", F.lit(SUBMISSIONS.file_name(next_number)))


def delivered_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union out-of-fold and fold-averaged test predictions in the prediction store's schema."""
    oof_df = predictions.deduplicate(
        table(spark, data_dir, "price_oof"), ["model", "id"]
    )
    test_df = fold_mean_predictions(spark, data_dir).drop("fold_count")
    return union_tagged({OUT_OF_FOLD: oof_df, TEST: test_df}, KIND)


def _load_oof_predictions(
    spark: SparkSession, data_dir: str, *extra_aggs: Column
) -> DataFrame:
    oof_df = predictions.pivot_by_model(
        table(spark, data_dir, "price_oof"), PRICE_MODELS, *extra_aggs
    )
    return predictions.join_ground_truth(
        oof_df, table(spark, data_dir, "price_train"), "price"
    )


def _standard_blend() -> Column:
    return weighted_sum(PREDICTION_COLUMNS, list(PRICE_MODEL_WEIGHTS.values()))
