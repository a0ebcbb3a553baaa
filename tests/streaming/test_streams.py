"""Check that streaming queries match their batch equivalents when restarted between appends."""

import random
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from foldwright.functions.numeric import weighted_sum
from foldwright.learning.learners import Logistic
from foldwright.learning.task import BINARY, Task
from foldwright.learning.trained_model import TrainedModel
from foldwright.operators import metrics, predictions
from foldwright.operators.missing import missing_summary
from foldwright.operators.preprocessing import Recipe
from foldwright.queries.catalog import PRICE, RAIN, SCHEMAS
from foldwright.runtime import materialize_with_count, create_small_df
from foldwright.sources.runs import Run
from foldwright.streaming import monitors, scoring
from foldwright.streaming.batch_table import LiveTable
from foldwright.streaming.runner import STATE_SETTINGS, read_stream
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import assert_same_rows, collect_sorted_rows

ROWS = generate_edge_case_rows()
READING = "id bigint, station string, x double"


class StreamHarness:
    """Appends files to a source directory and runs a streaming query over all available data."""

    def __init__(
        self, spark, root, schema: str, start: Callable[[DataFrame, str], LiveTable]
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.start = start

    def deliver(self, rows: list[tuple]) -> DataFrame:
        create_small_df(self.spark, rows, self.schema).write.mode("append").parquet(
            f"{self.root}/in"
        )
        return self.catch_up()

    def catch_up(self) -> DataFrame:
        stream_df = read_stream(self.spark, f"{self.root}/in", self.schema)
        self.live = self.start(stream_df, f"{self.root}/out")
        return self.live.result()

    @property
    def so_far(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/in")

    def check(
        self, rows: list[tuple], batch_query: Callable[[DataFrame], DataFrame], parts=3
    ) -> None:
        for part in range(parts):
            actual_df = self.deliver(rows[part::parts])
            expected_df = batch_query(self.so_far)
            assert_same_rows(
                collect_sorted_rows(actual_df.select(*expected_df.columns)),
                collect_sorted_rows(expected_df),
            )


def table(spark, name: str) -> DataFrame:
    return create_small_df(spark, ROWS[name], SCHEMAS[name])


def test_missing_value_monitor_matches_batch_summary(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, SCHEMAS["weather_test"], monitors.track_missing_values
    )
    harness.check(ROWS["weather_test"], missing_summary)


def test_output_is_readable_between_size_limited_micro_batches(spark, tmp_path):
    input_dir = str(tmp_path / "in box")
    spark.range(0, 6, 1, 3).write.parquet(input_dir)
    stream_df = read_stream(spark, input_dir, "id bigint", max_batch_bytes=1)
    live_table = monitors.track_missing_values(
        stream_df, str(tmp_path / "out"), "1 second"
    )
    try:
        for expected_count in (6, 7):
            live_table.query.processAllAvailable()
            assert collect_sorted_rows(live_table.table.read()) == [
                ("id", expected_count, 0, 0.0)
            ]
            spark.range(0, 1, 1, 1).write.mode("append").parquet(input_dir)
    finally:
        live_table.query.stop()
    assert collect_sorted_rows(
        live_table.table.changes(batches=[0, 1]).select("row_count")
    ) == [(2,), (4,)]
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_regression_error_monitor_ignores_late_duplicates(spark, tmp_path):
    prices_df = table(spark, "price_train")

    def start_stream(stream_df, output_dir):
        return monitors.track_regression_errors(
            stream_df, prices_df, "price", output_dir
        )

    def run_batch(df):
        labelled_df = predictions.join_ground_truth(
            predictions.get_valid_predictions(df, ["model", "id"]), prices_df, "price"
        )
        return metrics.regression_scores(labelled_df, "price", "prediction", ["model"])

    StreamHarness(spark, tmp_path, SCHEMAS["price_oof"], start_stream).check(
        ROWS["price_oof"], run_batch
    )


def test_blend_upserts_only_changed_ids(spark, tmp_path):
    weights = {"alder": 0.75, "birch": 0.25}

    def run_batch(df):
        fold_means_df = predictions.pivot_fold_means(df, list(weights))
        return fold_means_df.withColumn(
            "price", weighted_sum(["pred_0", "pred_1"], [0.75, 0.25])
        )

    def start_stream(stream_df, output_dir):
        return monitors.track_blend(stream_df, weights, "price", output_dir)

    harness = StreamHarness(spark, tmp_path, SCHEMAS["price_fold_preds"], start_stream)
    harness.check(ROWS["price_fold_preds"], run_batch)
    harness.deliver([*ROWS["price_fold_preds"], (-1, "alder", 1, 2.0, None)])
    assert collect_sorted_rows(
        harness.live.table.changes(batches=[3]).select("id")
    ) == [(-1,)]


@pytest.mark.usefixtures("as_if_large")
def test_preprocess_stream_applies_saved_preprocessor(spark, tmp_path):
    preprocessor = Recipe(PRICE).fit(table(spark, "price_train"))
    preprocessor_path = str(tmp_path / "saved")
    preprocessor.save(spark, preprocessor_path)

    def start_stream(stream_df, output_dir):
        return scoring.preprocess_stream(stream_df, preprocessor_path, output_dir)

    harness = StreamHarness(spark, tmp_path, SCHEMAS["price_test"], start_stream)
    harness.check(ROWS["price_test"], preprocessor.transform, parts=2)


def test_score_stream_applies_saved_model(spark, tmp_path):
    train_df = table(spark, "weather_train")
    model_path = str(tmp_path / "saved")
    model = TrainedModel.fit(train_df, Recipe(RAIN), Logistic(), Task.of(BINARY))
    model.save(spark, model_path)

    def start_stream(stream_df, output_dir):
        return scoring.score_stream(stream_df, model_path, output_dir)

    harness = StreamHarness(spark, tmp_path, SCHEMAS["weather_test"], start_stream)
    harness.check(ROWS["weather_test"], model.score, parts=2)


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    "start, in_batch",
    [(monitors.track_missing_values, missing_summary)],
)
def test_recovery_from_micro_batch_failure_is_exactly_once(
    spark, tmp_path, monkeypatch, start, in_batch, after_publishing
):
    harness = StreamHarness(spark, tmp_path, READING, start)
    original_finish = Run.finish
    harness.deliver([(key, "a", 1.0) for key in range(0, 20, 2)])

    def fail_on_finish(run):
        if after_publishing:
            original_finish(run)
        raise OSError("a made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "finish", fail_on_finish)
        harness.deliver([(5, "a", None), (21, None, 3.0)])
    assert_same_rows(
        collect_sorted_rows(harness.catch_up()),
        collect_sorted_rows(in_batch(harness.so_far)),
    )
    assert_same_rows(
        collect_sorted_rows(harness.deliver([(7, "a", 2.0)])),
        collect_sorted_rows(in_batch(harness.so_far)),
    )
