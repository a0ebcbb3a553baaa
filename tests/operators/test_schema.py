import pytest

from foldwright.operators import schema
from foldwright.operators.profile import approx_level_counts
from foldwright.operators.schema import Roles, SchemaError, TableSpec
from foldwright.runtime import create_small_df
from tests.helpers import collect_sorted_rows


def test_feature_roles_are_inferred_from_column_types(spark):
    df = create_small_df(
        spark, [], "id bigint, a tinyint, b string, c decimal(5, 2), d date"
    )
    assert schema.feature_roles(df, exclude=["id"]) == Roles(("a", "c"), ("b",))


def test_clean_names_sanitises_columns_and_rejects_collisions(spark):
    df = create_small_df(spark, [], "` a b` int, `c%.d ` int")
    assert schema.clean_names(df).columns == ["_a_b", "cd_"]
    with pytest.raises(SchemaError, match="low_5"):
        schema.clean_names(create_small_df(spark, [], "`low (5%)` int, `low 5` int"))


def test_split_target_keeps_id_in_both_outputs(spark):
    df = create_small_df(spark, [], "id int, pred_0 int, pred_1 int, y int")
    features_df, target_df = schema.split_target(df, TableSpec("y"))
    assert (features_df.columns, target_df.columns) == (
        ["id", "pred_0", "pred_1"],
        ["id", "y"],
    )
    assert schema.columns_with_prefix(df, "pred_") == ["pred_0", "pred_1"]
    with pytest.raises(SchemaError, match="'y'"):
        schema.split_target(features_df, TableSpec("y"))


def test_union_requires_matching_column_names(spark):
    df = create_small_df(spark, [(1, 2)], "a int, b int")
    assert (
        collect_sorted_rows(schema.union_same_columns(df, df.select("b", "a")))
        == [(1, 2)] * 2
    )
    with pytest.raises(SchemaError, match="'b'"):
        schema.union_same_columns(df, df.drop("b"))


def test_approx_level_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) many", "'' AS empty", "string(NULL) none"
    )
    counts = collect_sorted_rows(approx_level_counts(df, df.columns))
    approx_row_count = pytest.approx(200_000, rel=0.03)
    assert counts == [("empty", 1, 1), ("many", approx_row_count, 18), ("none", 0, 0)]
    assert (
        collect_sorted_rows(approx_level_counts(df.union(df).coalesce(1), df.columns))
        == counts
    )
