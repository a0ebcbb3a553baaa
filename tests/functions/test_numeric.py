import math
from fractions import Fraction

import pytest

from foldwright.functions import numeric
from foldwright.functions.sql import double
from foldwright.runtime import create_small_df
from tests.helpers import apply_column_function


def test_percentages_round_half_to_even(spark):
    large_total = 8 * 10**14
    counts = [(part, 4000) for part in range(200)] + [
        (large_total // 800 + d, large_total) for d in (-1, 0, 1)
    ]
    df = create_small_df(spark, [*counts, (0, 0)], "part bigint, whole bigint")
    percents = [
        p for (p,) in df.select(numeric.rounded_percent("part", "whole")).collect()
    ]
    assert percents == [float(round(Fraction(100 * p, w), 2)) for p, w in counts] + [
        None
    ]


def test_threshold_and_rounding_differ_only_at_one_half(spark):
    probabilities = [0.0, 0.49, 0.5, 0.51, math.nan, None]
    assert apply_column_function(
        spark, numeric.threshold_label, probabilities, "double"
    ) == [0, 0, 1, 1, None, None]
    assert apply_column_function(
        spark, numeric.rounded_label, probabilities, "double"
    ) == [0, 0, 0, 1, None, None]


def test_log_loss_stays_finite(spark):
    losses = apply_column_function(spark, numeric.log_loss, [0.0, 0.5, 1.0], "double")
    assert losses == pytest.approx(
        [52 * math.log(2), math.log(2), 2**-52], rel=1e-9, abs=0
    )


def test_detects_empty_arrays_and_missing_values(spark):
    arrays = [[1.0, 0.0], [], None, [1.0, None], [math.nan, 1.0]]
    assert (
        apply_column_function(spark, numeric.has_no_gaps, arrays, "array<double>")
        == [True] + [False] * 4
    )


def test_double_literals_are_exact(spark):
    values = [0.1, -1e-300, 1e39, 5e-324, math.inf, -math.inf, None]
    assert list(spark.range(1).selectExpr(*map(double, values)).first()) == values
