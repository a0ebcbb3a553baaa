import numpy as np
import pytest

from foldwright.operators import metrics
from foldwright.runtime import create_small_df
from tests.helpers import assert_same_rows, pairwise_auc, collect_sorted_rows

# Transforms that map an approximately normal signal to different model score distributions.
SCORE_DISTRIBUTIONS = {
    "distinct": lambda signal: signal,
    "three_values": lambda signal: np.sign(signal.round()),
    "crowded": lambda signal: 0.5 + signal * 1e-12,
    "mostly_zero": lambda signal: np.maximum(signal - 1.5, 0),
    "constant": np.zeros_like,
}


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(12_000) < 0.2).astype(int)
    signal = labels + rng.normal(size=len(labels))
    scores = {
        name: transform(signal) for name, transform in SCORE_DISTRIBUTIONS.items()
    }
    rows = [
        (name, *row)
        for name in scores
        for row in zip(labels.tolist(), scores[name].tolist())
    ]
    scores_df = create_small_df(
        spark, [*rows, ("one_class", 1, 0.5)], "model string, y int, p double"
    )
    expected = {name: pairwise_auc(labels, values) for name, values in scores.items()}
    return scores_df.checkpoint(), expected | {"one_class": None}


@pytest.mark.parametrize(
    "auc, error", [(metrics.roc_auc, 1e-12), (metrics.approx_roc_auc, 0.002)]
)
def test_auc_matches_pairwise_reference(scored, auc, error):
    scores_df, expected = scored
    actual = dict(auc(scores_df, "y", "p", ["model"]).select("model", "auc").collect())
    assert actual == pytest.approx(expected, abs=error)


@pytest.mark.parametrize("auc", [metrics.roc_auc, metrics.approx_roc_auc])
def test_auc_is_null_for_empty_input(spark, auc):
    assert collect_sorted_rows(
        auc(create_small_df(spark, [], "y int, p double"), "y", "p")
    ) == [(0, 0, None)]


def test_multiclass_confusion_counts_and_report_with_string_labels(spark):
    predictions_df = create_small_df(
        spark, ["aa", "aa", "ab", "ba"], "y string, guess string"
    )
    assert collect_sorted_rows(
        metrics.confusion_counts(predictions_df, "y", "guess", "abc")
    ) == [
        ("a", 2, 1, 0),
        ("b", 1, 0, 0),
        ("c", 0, 0, 0),
    ]
    assert_same_rows(
        collect_sorted_rows(metrics.class_report(predictions_df, "y", "guess", "abc")),
        [
            ("a", 2 / 3, 2 / 3, 2 / 3, 3),
            ("b", 0.0, 0.0, 0.0, 1),
            ("c", 0.0, 0.0, 0.0, 0),
            ("accuracy", None, None, 0.5, 4),
            ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted avg", 0.5, 0.5, 0.5, 4),
        ],
    )
