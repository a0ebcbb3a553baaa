import math
import random

import pandas as pd
import pytest

from foldwright.operators.numbering import renumber
from foldwright.operators.ordering import (
    OrderSpec,
    with_row_number,
    with_exclusive_prefix_sum,
)
from foldwright.runtime import ROWS_PER_TASK, create_small_df
from tests.helpers import to_sorted_pandas, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def readings(spark):
    """Skewed data with half the rows in one group, plus a null group and many small groups."""
    rng = random.Random(1)
    rows = [
        (
            key - 2**62,
            rng.choice(
                ["hot", "hot", "hot", None, "warm", f"tiny-{rng.randrange(900)}"]
            ),
            rng.choice([None, math.nan]) if rng.random() < 0.01 else rng.random(),
            rng.randrange(4),
        )
        for key in rng.sample(range(100_000), 20_000)
    ]
    return create_small_df(
        spark, rows, "id bigint, grp string, x double, amount int"
    ).checkpoint()


def group_sequences(pdf: pd.DataFrame, group_cols: list[str]):
    return pdf.groupby(pdf["grp"].fillna("null") if group_cols else lambda _: 0)


@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_row_numbers_and_prefix_sums_match_pandas(readings, configure, groups):
    configure(ROWS_PER_TASK.key, 600)
    order = OrderSpec(["id"], groups)
    numbered_pdf = to_sorted_pandas(
        with_row_number(readings, "n", order, start=5), "id"
    )
    assert (
        numbered_pdf["n"] == group_sequences(numbered_pdf, groups).cumcount() + 5
    ).all()
    totals_pdf = to_sorted_pandas(
        with_exclusive_prefix_sum(readings, "before", "amount", order), "id"
    )
    inclusive_sums = group_sequences(totals_pdf, groups)["amount"].cumsum()
    assert (totals_pdf["before"] == inclusive_sums - totals_pdf["amount"]).all()


@pytest.mark.parametrize("step, is_shuffled", [(1, False), (3, True)])
def test_renumber_shuffles_only_when_line_numbers_have_gaps(spark, step, is_shuffled):
    lines_df = spark.range(5_000).selectExpr(
        "id",
        "id DIV 3000 AS folder",
        "least(id DIV 7, 500) AS file",
        f"id * {step} - 9 AS line",
    )
    numbered_df = renumber(
        lines_df, "n", OrderSpec(["file", "line"], ["folder"]), start=1
    )
    assert all(row.n == row.id % 3000 + 1 for row in numbered_df.collect())
    assert ("Window" in get_physical_plan(numbered_df)) == is_shuffled


def test_row_numbers_are_stable_when_recomputed_with_different_partitioning(
    spark, readings, configure, tmp_path
):
    readings.write.option("parquet.block.size", 10_000).parquet(str(tmp_path / "rows"))
    order = OrderSpec(["id"], ["grp"])
    numbered_df = with_row_number(
        spark.read.parquet(str(tmp_path / "rows")), "n", order
    )
    expected = collect_sorted_rows(numbered_df.select("id", "n"))
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    assert collect_sorted_rows(numbered_df.select("id", "n")) == expected
