import pytest
from pyspark.sql import functions as F

from foldwright.operators.lookup import HOT_KEY_ENTRIES, Lookup
from foldwright.runtime import BROADCAST_BYTES, ROWS_PER_KEY
from tests.helpers import to_sorted_pandas, get_physical_plan, collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Rows split evenly across one matching hot key, null keys and partly matching unique keys."""
    key_expr = "CASE id DIV 3000 WHEN 0 THEN id WHEN 1 THEN 7 END AS key"
    return spark.range(9_000).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(2_000).selectExpr("id AS key", "-id AS value")


def test_small_table_is_broadcast(rows, table):
    plan = get_physical_plan(Lookup.measure(table, ["key"]).attach(rows, ["id"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_avoids_skew(rows, table, configure, how):
    configure(BROADCAST_BYTES.key, 1_000)
    configure(ROWS_PER_KEY.key, 50)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = Lookup.measure(table, ["key"]).attach(rows, ["id"], how=how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(table, "key", how)
    )
    partition_ids = to_sorted_pandas(
        joined_df.select("value", F.spark_partition_id().alias("task"))
    )["task"]
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_salts_all_hot_keys_when_entry_limit_is_exceeded(spark, table, configure):
    configure(BROADCAST_BYTES.key, 0)
    configure(ROWS_PER_KEY.key, 10)
    configure(HOT_KEY_ENTRIES.key, 3)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(3_000).selectExpr("id", "if(id < 1500, id % 10, id) AS key")
    joined_df = Lookup.measure(table, ["key"]).attach(skewed_df, ["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(table, "key", "left")
    )
    partitions_pdf = to_sorted_pandas(
        joined_df.select("key", "value", F.spark_partition_id().alias("task"))
    )
    assert (
        partitions_pdf[partitions_pdf["key"] < 10]
        .groupby("key")["task"]
        .nunique()
        .min()
        > 2
    )


def test_small_input_prunes_large_table_with_semi_join(rows, table, configure):
    configure(BROADCAST_BYTES.key, 1_000)
    joined_df = Lookup.measure(table, ["key"]).attach(
        rows.where("id IN (5, 2500, 8000)"), ["id"]
    )
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (2500, 2500, None),
        (5, 5, -5),
        (None, 8000, None),
    ]
