"""Arithmetic on counts, predictions and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.sql import double, quoted

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep their logarithm finite.
PROBABILITY_EPSILON = 2.0**-52


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(value), value)


def rounded_percent(count_col: str, total_col: str) -> Column:
    """Return 100 * count / total, rounded half to even to two decimals, or null for 0/0.

    Decimal division has enough precision to distinguish exact rounding ties from near ties.
    """
    percent_sql = (
        f"try_divide(CAST({quoted(count_col)} * 100 AS DECIMAL(18)),"
        f" CAST({quoted(total_col)} AS DECIMAL(19)))"
    )
    return F.expr(f"CAST(bround({percent_sql}, 2) AS DOUBLE)")


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the columns, or null if any of them is null."""
    terms = (
        f"{double(w)} * {quoted(name)}"
        for name, w in zip(columns, weights, strict=True)
    )
    return F.expr(" + ".join(terms))


def threshold_label(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 at or above the threshold and 0 below it; null and NaN yield null."""
    return (nan_to_null(probability) >= threshold).cast("int")


def rounded_label(probability: Column) -> Column:
    """Round the probability to the nearest integer, half to even; null and NaN yield null."""
    return F.rint(nan_to_null(probability)).cast("int")


def argmax(probabilities: Column) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def log_loss(chance_of_truth: Column) -> Column:
    """Return the negative natural log of the clipped probability predicted for the true class."""
    low = PROBABILITY_EPSILON
    high = 1 - PROBABILITY_EPSILON
    clipped = F.when(chance_of_truth < low, low).when(chance_of_truth > high, high)
    return -F.ln(clipped.otherwise(chance_of_truth))


def has_no_gaps(values: Column) -> Column:
    """Return whether the array is non-empty and contains no null or NaN values."""
    # Nulls sort first and NaNs last, so only the ends of the sorted array need checking.
    sorted_values = F.sort_array(values)
    return F.get(sorted_values, 0).isNotNull() & ~F.isnan(
        F.try_element_at(sorted_values, F.lit(-1))
    )
