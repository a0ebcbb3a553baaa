"""Small training sets with a known signal."""

import pytest

from tests.learning.helpers import training_set


@pytest.fixture(scope="session")
def examples(spark):
    """Synthetic data with regression, binary and multiclass targets derived from ``x``."""
    return (
        spark.range(0, 1_200, 1, 2)
        .selectExpr("id", "randn(1) AS x", "randn(20) AS noise", "1D AS constant")
        .selectExpr("*", "x + randn(300) * 0.4D AS amount")
        .selectExpr(
            "*",
            "if(amount > 0, 'yes', 'no') AS flag",
            "CASE WHEN amount < -0.5 THEN 10 WHEN amount < 0.5 THEN 20 ELSE 30 END AS grade",
        )
        .checkpoint()
    )


@pytest.fixture(scope="session")
def amounts(examples):
    return training_set(examples, "amount")


@pytest.fixture(scope="session")
def flags(examples):
    return training_set(examples, "flag")


@pytest.fixture(scope="session")
def grades(examples):
    return training_set(examples, "grade")
