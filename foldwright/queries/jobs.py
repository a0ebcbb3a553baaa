"""Queries that run a ``foldwright.plans`` job end to end and return its output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import weighted_sum
from foldwright.functions.sql import double
from foldwright.learning.cross_validation import mean_score
from foldwright.learning.search import Budget
from foldwright.operators.predictions import ANSWER, PREDICTION, prediction_columns
from foldwright.operators.splits import FOLD, SPLIT, TEST
from foldwright.plans import (
    ensemble,
    meta_feature,
    preprocess,
    rain_stacking,
    rain_tuning,
    second_source,
    single_model,
    source_choice,
    stopped_folds,
    train_blend,
    train_eval,
)
from foldwright.plans.fill_encode_scale import fill_encode_scale
from foldwright.plans.raw_to_submission import raw_to_submission
from foldwright.queries.blending import delivered_predictions
from foldwright.queries.budgets import SEARCH_BUDGET
from foldwright.queries.catalog import (
    GRADE,
    PRICE,
    PRICE_MODELS,
    RAIN,
    RAIN_SOURCE_FOLDER,
    union_train_test,
    listing_feature_exprs,
    location,
    table,
)
from foldwright.queries.preparation import save_listing_preprocessor
from foldwright.queries.weather import union_weather_sources
from foldwright.runtime import new_scratch_path, create_small_df
from foldwright.sources.prediction_store import PredictionStore
from foldwright.sources.runs import Run
from foldwright.sources.weather_source import as_own_source

_DATASET_FROM_SPLIT = f"if({SPLIT} = '{TEST}', 'test', 'train') AS dataset"


def price_fill_encode_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all listings with constants, then binary-encode and scale them, including the bits."""
    run = fill_encode_scale(spark, *_make_job_paths(spark, data_dir, "price"), PRICE)
    features = listing_feature_exprs(run.report["columns"], "code", "double")
    listings = union_train_test(run.read("train"), run.read("test"))
    return listings.selectExpr("dataset", "id", *features, "price")


def price_preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all listings with imputers, encoder and scaler fitted on an 80% training split."""
    run = preprocess.preprocess(
        spark, *_make_job_paths(spark, data_dir, "price"), PRICE
    )
    prices = run.read(preprocess.TRAIN_TARGETS).drop(SPLIT)
    train = run.read(preprocess.TRAIN_FEATURES).join(prices, "id")
    test = run.read(preprocess.TEST_FEATURES).withColumn(SPLIT, F.lit(TEST))
    features = listing_feature_exprs(run.report["columns"])
    return union_train_test(train, test).selectExpr(
        "dataset", "id", SPLIT, *features, "price"
    )


def underlying_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to second-source listings with a price and apply the training preprocessor."""
    preprocessor_path = save_listing_preprocessor(spark, data_dir)
    run = _prepare_second_source(
        spark, data_dir, new_scratch_path(spark, "price"), preprocessor_path
    )
    listings = run.read(second_source.FEATURES).join(
        run.read(second_source.TARGETS), "id"
    )
    return listings.selectExpr(
        "id", "line_no", *listing_feature_exprs(run.report["columns"]), "price"
    )


def price_meta_feature_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Return the second-source model's raw and standardised predictions for every listing."""
    train_path, test_path, workspace = _make_job_paths(spark, data_dir, "price")
    preprocess.preprocess(spark, train_path, test_path, workspace, PRICE)
    _prepare_second_source(spark, data_dir, workspace)
    run = meta_feature.add_meta_feature(spark, workspace, budget=budget)
    return run.read(meta_feature.SCORES).selectExpr(_DATASET_FROM_SPLIT, "*")


def price_train_eval_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Tune boosted trees on preprocessed listings; predict out-of-fold and fold-averaged prices."""
    train_path, test_path, workspace = _make_job_paths(spark, data_dir, "price")
    preprocess.preprocess(spark, train_path, test_path, workspace, PRICE)
    run = train_eval.train_and_submit(spark, workspace, budget=budget)
    objective = F.lit(run.report["objective"]).alias("objective")
    return _read_fold_predictions(run).select(
        "dataset", "id", objective, FOLD, PREDICTION
    )


def price_absolute_error_job(
    spark: SparkSession, data_dir: str, round_limit: int = 200
) -> DataFrame:
    """Predict prices with five boosted models that minimise MAE; report each fold's best round."""
    paths = _make_job_paths(spark, data_dir, "price")
    run = stopped_folds.train_stopped_folds(
        spark, *paths, PRICE, round_limit=round_limit
    )

    def get_fold_metric(name: str, data_type: str) -> Column:
        return F.element_at(
            F.lit(run.report[name]).cast(f"array<{data_type}>"), F.col(FOLD)
        )

    return _read_fold_predictions(run).select(
        "dataset",
        "id",
        FOLD,
        PREDICTION,
        get_fold_metric("fold_mae", "double").alias("fold_mae"),
        get_fold_metric("best_rounds", "int").alias("best_round"),
        get_fold_metric("rounds_run", "int").alias("rounds_run"),
        F.lit(round_limit).alias("round_limit"),
    )


def price_raw_to_submission_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Preprocess, add the second-source meta-feature, train and predict prices in one job."""
    train_path, test_path, workspace = _make_job_paths(spark, data_dir, "price")
    run = raw_to_submission(
        spark,
        train_path,
        test_path,
        workspace,
        PRICE,
        second_source=location(data_dir, "price_underlying"),
        second_source_order="line_no",
        budget=budget,
    )
    scores = Run.require(spark, f"{workspace}/{meta_feature.STAGE}").read(
        meta_feature.SCORES
    )
    meta_feature_df = scores.selectExpr(
        _DATASET_FROM_SPLIT, "id", meta_feature.META_FEATURE
    )
    listings = _read_fold_predictions(run).join(meta_feature_df, ["dataset", "id"])
    return listings.select("dataset", "id", FOLD, meta_feature.META_FEATURE, PREDICTION)


def price_train_blend_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Return price predictions from three tuned regressors and their best blend."""
    paths = _make_job_paths(spark, data_dir, "price")
    run = train_blend.train_and_blend(spark, *paths, PRICE, budget=budget)
    predictions = PredictionStore(spark, run.location(train_blend.PREDICTIONS)).read()
    models = list(train_blend.MODELS)
    train, test = ensemble.kinds_side_by_side(
        predictions, models, F.max(FOLD).alias(FOLD)
    )
    weights = run.report["blend"]["weights"]
    blend = weighted_sum(prediction_columns(len(models)), weights)
    return union_train_test(train, test).withColumns(
        {"weights": F.lit(weights), PREDICTION: blend}
    )


def price_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with the best blend of three directories of predictions without IDs."""
    input_paths = location(data_dir, "csv_lines"), location(data_dir, "price_train")
    paths = *input_paths, new_scratch_path(spark, "ensemble")
    run = ensemble.blend_prediction_files(
        spark, *paths, PRICE, PRICE_MODELS, bare_numbers=True
    )
    return blended_prices(run)


def price_reblend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with the best blend of supplied predictions keyed by ID."""
    predictions = delivered_predictions(spark, data_dir)
    paths = location(data_dir, "price_train"), new_scratch_path(spark, "ensemble")
    return blended_prices(
        ensemble.blend_predictions(predictions, *paths, PRICE, PRICE_MODELS)
    )


def grade_classifier_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Predict grades with boosted trees tuned for accuracy and report metrics on a 25% holdout."""
    paths = _make_job_paths(spark, data_dir, "price")
    run = single_model.train_single_model(
        spark, *paths, GRADE, "multiclass", budget=budget
    )
    return _read_classification_results(
        run, "probabilities", "predicted_grade", ["accuracy", "mean_loss"]
    )


def rain_stacking_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Predict rain probabilities for the test readings with five stacked classifiers."""
    train_path, test_path, output = _make_job_paths(spark, data_dir, "weather")
    second_source_args = location(data_dir, "csv_lines"), RAIN_SOURCE_FOLDER
    run = rain_stacking.stack_rain_models(
        spark, train_path, test_path, *second_source_args, output, budget=budget
    )
    return run.read(rain_stacking.PREDICTIONS).selectExpr(
        "*",
        f"{run.report['training_set'] == source_choice.BOTH} AS used_second_source",
        *[
            f"{double(auc)} AS auc_{name}"
            for name, auc in run.report["holdout_auc"].items()
        ],
    )


def rain_missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stacking job's missing-value report for each table, without training."""
    candidates = source_choice.Candidates.of(union_weather_sources(spark, data_dir))
    test = rain_stacking.model_features(
        as_own_source(table(spark, data_dir, "weather_test"))
    )
    return rain_stacking.gap_report(candidates, test)


def rain_cv_mode_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Evaluate the same rain classifier trials on shuffled, stratified and time-series splits."""
    train_path, _, output = _make_job_paths(spark, data_dir, "weather")
    run = rain_tuning.tune_rain_classifier(spark, train_path, output, budget=budget)
    rows = []
    for mode, study in run.report["modes"].items():
        for trial in study["trials"]:
            trial_no = trial["number"]
            scores = trial["scores"]
            params = trial["params"]["max_depth"], trial["params"]["learning_rate"]
            trial_summary = mean_score(scores), trial_no == study["best_trial"]
            for split_no, (row_counts, auc) in enumerate(
                zip(study["splits"], scores), 1
            ):
                rows.append(
                    (
                        mode,
                        trial_no,
                        split_no,
                        *params,
                        *row_counts.values(),
                        auc,
                        *trial_summary,
                    )
                )
    return create_small_df(
        spark,
        rows,
        "cv_mode string, trial int, split_no int, max_depth int, learning_rate double,"
        " fit_rows bigint, val_rows bigint, val_rain_rows bigint, auc double, mean_auc double,"
        " is_best boolean",
    )


def rain_binary_classifier_job(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Predict rain for all readings with a tuned classifier and report metrics on a 25% holdout."""
    paths = _make_job_paths(spark, data_dir, "weather")
    run = single_model.train_single_model(spark, *paths, RAIN, "binary", budget=budget)
    return _read_classification_results(
        run, "probability", "predicted_label", ["accuracy", "auc"]
    )


def blended_prices(run: Run) -> DataFrame:
    """Read an ensemble run's predictions, adding blend weights and out-of-fold RMSE to each row."""
    blend = run.report["blend"]
    summary_columns = {
        "weights": F.lit(blend["weights"]),
        "oof_rmse": F.expr(double(blend["rmse"])),
    }
    return run.read(ensemble.BLENDED).withColumns(summary_columns)


def _make_job_paths(
    spark: SparkSession, data_dir: str, table_prefix: str
) -> tuple[str, str, str]:
    """Return the train and test paths and a new scratch path for the job's output."""
    train_path, test_path = (
        location(data_dir, f"{table_prefix}_{split}") for split in ("train", "test")
    )
    return train_path, test_path, new_scratch_path(spark, table_prefix)


def _prepare_second_source(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    preprocessor_path: str | None = None,
) -> Run:
    source_path = location(data_dir, "price_underlying")
    run = second_source.prepare_second_source(
        spark,
        source_path,
        workspace,
        preprocessor=preprocessor_path,
        order_by="line_no",
    )
    if run is None:
        raise FileNotFoundError(source_path)
    return run


def _read_fold_predictions(run: Run) -> DataFrame:
    return union_train_test(
        run.read(train_eval.OUT_OF_FOLD), run.read(train_eval.TEST_PREDICTIONS)
    )


def _read_classification_results(
    run: Run, probability_col: str, label_col: str, metrics: Sequence[str]
) -> DataFrame:
    return run.read(single_model.PREDICTIONS).selectExpr(
        _DATASET_FROM_SPLIT,
        "id",
        SPLIT,
        f"{PREDICTION} AS {probability_col}",
        f"{ANSWER} AS {label_col}",
        *[
            f"{double(run.report['validation'][name])} AS val_{name}"
            for name in metrics
        ],
    )
