import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from foldwright.operators.encoding import BinaryEncoder, CategoryIndexer, OneHotEncoder
from foldwright.operators.imputing import (
    OUT_OF_RANGE_FILL,
    MISSING_MARKER_FILL,
    fill_constant,
)
from foldwright.operators.preprocessing import Recipe
from foldwright.operators.scaling import Scaler, scale_out_of_fold
from foldwright.operators.schema import SchemaError, TableSpec
from foldwright.runtime import create_small_df
from tests.helpers import assert_same_rows, to_sorted_pandas, collect_sorted_rows

SPEC = TableSpec("price")


@pytest.fixture
def train(spark):
    rows = [
        (4, "Ann Lee", 1.0, True, 10.0),
        (1, None, math.nan, False, 20.0),
        (3, "Bo", 3.0, None, 30.0),
        (2, "Cy Lee", None, True, 40.0),
        (5, "Ann Lee", 2.0, False, 50.0),
    ]
    schema = "id bigint, Name string, `Weight (kg.)` double, sold boolean, price double"
    return create_small_df(spark, rows, schema)


def texts(spark, *values):
    return create_small_df(spark, enumerate(values), "id bigint, c string")


def test_default_recipe_imputes_encodes_and_scales(train):
    preprocessor = Recipe(SPEC).fit(train)
    result = to_sorted_pandas(preprocessor.transform(train), "id")
    assert preprocessor.features == ["Name_0", "Name_1", "Weight_kg", "sold"]
    # The null name in the first row is imputed with the mode, which therefore gets index 1.
    assert (2 * result["Name_0"] + result["Name_1"]).tolist() == [1, 2, 3, 1, 1]
    imputed = np.array([2, 2, 3, 1, 2])
    assert result["Weight_kg"].tolist() == pytest.approx((imputed - 2) / imputed.std())
    assert result["price"].tolist() == [20, 40, 30, 10, 50]


def test_encoding_and_scaling_can_be_disabled(train):
    recipe = Recipe(SPEC, MISSING_MARKER_FILL, text="keep", scale="none")
    assert collect_sorted_rows(recipe.fit(train).transform(train))[0] == (
        1,
        "missing",
        -1.0,
        0,
        20.0,
    )


def test_encoded_bits_are_scaled_after_imputation_with_string_ids(train):
    string_id_df = train.withColumn("id", train.id.cast("string"))
    scaled_bits = to_sorted_pandas(
        Recipe(SPEC, scale="all").fit(string_id_df).transform(string_id_df), "id"
    )["Name_0"]
    raw_bits = np.array([0, 1, 1, 0, 0])
    assert scaled_bits.tolist() == pytest.approx(
        (raw_bits - raw_bits.mean()) / raw_bits.std()
    )


def test_missing_as_category_still_imputes_numeric_columns_with_mean(train):
    recipe = Recipe(SPEC, text="keep", scale="none", missing_as_category=True)
    assert collect_sorted_rows(recipe.fit(train).transform(train))[0] == (
        1,
        "missing",
        2.0,
        0.0,
        20.0,
    )


def test_recipe_fitted_on_empty_input_still_imputes_missing_values(train):
    assert collect_sorted_rows(Recipe(SPEC).fit(train.limit(0)).transform(train))[
        0
    ] == (1, 0.0, 0.0, 20.0)


def test_recipe_works_as_spark_ml_pipeline_stage(train):
    assembler = VectorAssembler(inputCols=["Weight_kg", "sold"], outputCol="features")
    model = Pipeline(stages=[Recipe(SPEC), assembler]).fit(train)
    assert [len(row.features) for row in model.transform(train).collect()] == [2] * 5


def test_transform_raises_on_missing_feature_column(train):
    with pytest.raises(SchemaError, match="Name"):
        Recipe(SPEC).fit(train).transform(train.drop("Name"))


def test_recipe_rejects_unknown_options():
    with pytest.raises(ValueError, match="hashed"):
        Recipe(text="hashed")


def test_binary_encoder_indexes_null_last_and_unseen_categories_as_zero(spark):
    encoder = BinaryEncoder.fit(texts(spark, None, "z", "", "z", "a"), ["c"])
    encoded_df = encoder.transform(texts(spark, "z", "", "a", None, "Z"))
    bits = [row[1:] for row in collect_sorted_rows(encoded_df)]
    assert bits == [(0, 0, 1), (0, 1, 0), (0, 1, 1), (1, 0, 0), (0, 0, 0)]


@pytest.mark.usefixtures("as_if_large")
def test_binary_encoder_assigns_distinct_codes_at_high_cardinality(spark):
    df = spark.range(3_000).selectExpr(
        "id", "if(id < 2000, md5(string(id)), 'hot') AS c"
    )
    bits = to_sorted_pandas(BinaryEncoder.fit(df, ["c"]).transform(df), "id")
    codes = bits.to_numpy() @ 2 ** np.arange(11)[::-1]
    assert codes.tolist() == [*range(1, 2001), *[2001] * 1000]


def test_binary_encoder_raises_on_output_column_collision(spark):
    df = texts(spark, "a", "b").selectExpr("*", "1 AS c_0")
    with pytest.raises(SchemaError, match="c_0"):
        BinaryEncoder.fit(df, ["c"]).transform(df)


def test_one_hot_encoder_enforces_max_levels_and_handles_single_category(spark):
    with pytest.raises(ValueError, match="BinaryEncoder"):
        OneHotEncoder.fit(texts(spark, "a", "b", "c"), ["c"], max_levels=2)
    df = texts(spark, "a", None)
    assert collect_sorted_rows(OneHotEncoder.fit(df, ["c"]).transform(df)) == [
        (0, []),
        (1, []),
    ]


def test_rare_and_unseen_categories_share_an_index(spark):
    indexer = CategoryIndexer.fit(
        texts(spark, *"bbbaaccd"), ["c"], min_share=0.25, min_rows=1
    )
    indexed_df = indexer.transform(texts(spark, "b", "a", "c", "d", "e", None))
    assert [index for _, index in collect_sorted_rows(indexed_df)] == [1, 2, 3, 0, 0, 0]


def test_fill_constant_preserves_column_types(spark):
    df = create_small_df(
        spark, [(None, math.nan, None)], "a int, `b.c` float, d string"
    )
    filled_df = fill_constant(df, OUT_OF_RANGE_FILL)
    assert (filled_df.dtypes, collect_sorted_rows(filled_df)) == (
        df.dtypes,
        [(-99, -99.0, "-99")],
    )


def test_constant_column_scales_to_exactly_zero(spark):
    df = spark.range(1_000).selectExpr("0.1D AS x", "CAST(id DIV 300 AS INT) AS fold")
    assert collect_sorted_rows(
        Scaler.fit(df, ["x"]).transform(df).select("x").distinct()
    ) == [(0.0,)]
    assert collect_sorted_rows(
        scale_out_of_fold(df, ["x"], "fold").select("x").distinct()
    ) == [(0.0,)]


def test_scaling_is_numerically_stable_for_large_values(spark):
    df = create_small_df(
        spark, [(1, 1e9 + 1), (2, 1e9 + 3), (3, 1e9 + 7)], "fold int, x double"
    )
    scaled_rows = collect_sorted_rows(scale_out_of_fold(df, ["x"], "fold"))
    assert_same_rows(scaled_rows, [(1, -2.0), (2, -1 / 3), (3, 5.0)])


def test_out_of_fold_scaling_returns_null_for_single_fold(spark):
    df = create_small_df(spark, [(1, 2.0)], "fold int, x double")
    assert collect_sorted_rows(scale_out_of_fold(df, ["x"], "fold")) == [(1, None)]
