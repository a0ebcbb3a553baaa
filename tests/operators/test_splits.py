import math
import random

import pandas as pd
import pytest

from foldwright.operators import ranks, splits
from foldwright.operators.ranks import RankFinder
from foldwright.runtime import create_small_df
from tests.helpers import to_sorted_pandas, get_physical_plan, collect_sorted_rows


def create_imbalanced_df(spark, num_rows: int):
    """Create a DataFrame with three highly imbalanced classes: 'a', 'b' and null."""
    label_expr = "CASE WHEN id < 3 THEN 'a' WHEN id < 44 THEN 'b' END AS c"
    return spark.range(num_rows).selectExpr("id", label_expr)


def test_keys_at_ranks_are_exact_after_multiple_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(ranks, "LISTED_CELL_ROWS", 4)
    rng = random.Random(3)
    keys = sorted(
        {-(2**63), 2**63 - 1, *range(-50, 3000), *rng.sample(range(2**40), 500)}
    )
    finder = RankFinder(create_small_df(spark, zip(keys), "id bigint"), "id")
    target_ranks = [0, 1, 51, 1777, len(keys) - 2, len(keys) - 1]
    assert finder.sizes == {0: len(keys)}
    assert finder.keys_at({0: [*target_ranks, len(keys)]}) == {
        0: [*(keys[r] for r in target_ranks), None]
    }


@pytest.mark.parametrize(
    "rows, share, held", [(0, 0.2, 0), (1, 0.2, 1), (10, 0.1, 1), (1001, 0.3, 301)]
)
def test_holdout_has_exact_size(spark, rows, share, held):
    df = spark.range(rows)
    assert df.where(splits.assign_holdout(df, share) == splits.VAL).count() == held


def test_stratified_holdout_preserves_class_proportions_and_total_size(spark):
    df = create_imbalanced_df(spark, 1003)
    split = to_sorted_pandas(
        df.withColumn("held", splits.assign_holdout(df, stratify="c") == splits.VAL)
    )
    assert split["held"].sum() == 201
    for _, is_holdout in split.groupby("c", dropna=False)["held"]:
        assert is_holdout.sum() in (
            math.floor(len(is_holdout) / 5),
            math.ceil(len(is_holdout) / 5),
        )


@pytest.mark.parametrize(
    "rows, sizes", [(3, [1, 1, 1]), (1002, [201, 201, 200, 200, 200])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, rows, sizes):
    df = spark.range(rows)
    assert collect_sorted_rows(df.groupBy(splits.assign_folds(df)).count()) == list(
        enumerate(sizes, 1)
    )


def test_stratified_folds_are_balanced_per_class_and_overall(spark):
    df = create_imbalanced_df(spark, 1003)
    folds = to_sorted_pandas(
        df.withColumn("fold", splits.assign_folds(df, stratify="c"))
    )
    counts = pd.crosstab(folds["c"].fillna("null"), folds["fold"])
    assert ((counts.max(axis=1) - counts.min(axis=1)) <= 1).all()
    assert counts.sum().tolist() == [201, 201, 201, 200, 200]


@pytest.mark.parametrize(
    "classes, cells_per_pass", [(500, 2**18), (500, 3_000), (10_000, 2**18)]
)
def test_stratified_folds_are_balanced_with_many_classes(
    spark, monkeypatch, classes, cells_per_pass
):
    monkeypatch.setattr(ranks, "CELLS_PER_PASS", cells_per_pass)
    df = spark.range(30_003).selectExpr("id", f"if(id < 9000, 0, id % {classes}) AS c")
    folds = to_sorted_pandas(
        df.withColumn("fold", splits.assign_folds(df, stratify="c"))
    )
    counts = pd.crosstab(folds["c"], folds["fold"])
    assert len(counts) == classes
    assert ((counts.max(axis=1) - counts.min(axis=1)) <= 1).all()
    assert counts.sum().tolist() == [6001, 6001, 6001, 6000, 6000]


def test_folds_depend_on_ids_and_seed_but_not_id_width_or_partitioning(spark):
    def get_folds(input_df, seed=42):
        return to_sorted_pandas(
            input_df.withColumn("fold", splits.assign_folds(input_df, seed=seed)), "id"
        )["fold"]

    df = spark.range(5_000)
    folds = get_folds(df)
    assert (
        folds == get_folds(df.selectExpr("CAST(id AS SMALLINT) AS id").repartition(3))
    ).all()
    assert (folds == get_folds(df, seed=43)).mean() == pytest.approx(0.2, abs=0.03)
    assert (folds == folds.shift()).mean() == pytest.approx(0.2, abs=0.03)


def test_holdout_supports_string_ids(spark):
    df = spark.range(100).selectExpr("concat('row-', id) AS key")
    assert (
        df.where(splits.assign_holdout(df, id_column="key") == splits.VAL).count() == 20
    )


def test_applying_split_does_not_shuffle(spark):
    df = create_imbalanced_df(spark, 100)
    assert "Exchange" not in get_physical_plan(
        df.withColumn("fold", splits.assign_folds(df, stratify="c"))
    )


def test_time_splits_purge_rows_before_validation(spark):
    df = spark.range(10).selectExpr("id * id AS id")
    roles = to_sorted_pandas(
        splits.with_split_roles(df, splits.purged_time_splits(df, 2, purge=2))
    )
    assert roles.groupby(["split_no", "split_role"])["id"].agg(sorted).to_dict() == {
        (1, "fit"): [0, 1],
        (1, "val"): [16, 25, 36],
        (2, "fit"): [0, 1, 4, 9, 16],
        (2, "val"): [49, 64, 81],
    }


def test_time_splits_are_empty_with_too_few_rows(spark):
    assert splits.purged_time_splits(spark.range(5)) == []


def test_splits_reject_invalid_arguments(spark):
    df = spark.range(ranks.MAX_GROUPS + 1)
    with pytest.raises(ValueError, match="share"):
        splits.assign_holdout(df, 1.5)
    with pytest.raises(ValueError, match="two folds"):
        splits.assign_folds(df, 1)
    with pytest.raises(ValueError, match="classes"):
        splits.assign_folds(df, stratify="id")
