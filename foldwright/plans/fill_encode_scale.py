"""Preprocess raw train and test tables for model training."""

from pyspark.sql import SparkSession

from foldwright.operators.imputing import MISSING_MARKER_FILL, fill_constant
from foldwright.operators.preprocessing import Recipe
from foldwright.operators.profile import table_shape
from foldwright.operators.schema import TableSpec, feature_roles
from foldwright.runtime import run_concurrently
from foldwright.sources.runs import Run
from foldwright.sources.tables import read_train_and_test


def fill_encode_scale(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    spec: TableSpec,
    *,
    encode: bool = True,
    scale: bool = True,
) -> Run:
    """Impute with -1 or 'missing', binary-encode strings and standardise all numeric features.

    The preprocessor is fitted on train only; id and target pass through unchanged. The run writes
    the ``train`` and ``test`` tables, with one column per binary digit.
    """
    run = Run.start(spark, output)
    train_df, test_df = read_train_and_test(spark, train, test, spec, run)
    # Impute test using its own schema: a CSV column that is empty in train may hold text in test.
    test_df = fill_constant(test_df, MISSING_MARKER_FILL, spec.reserved)
    text_encoding = "digits" if encode else "keep"
    recipe = Recipe(
        spec, MISSING_MARKER_FILL, text_encoding, scale="all" if scale else "none"
    )
    preprocessor, train_shape, test_shape = run_concurrently(
        spark,
        lambda: recipe.fit(train_df),
        lambda: table_shape(train_df),
        lambda: table_shape(test_df),
    )
    run.write_all(
        {
            "train": preprocessor.transform(train_df),
            "test": preprocessor.transform(test_df),
        }
    )
    return run.finish(
        {
            "shapes": {"train": train_shape, "test": test_shape},
            "roles": vars(feature_roles(train_df, spec.reserved)),
            "columns": preprocessor.columns,
        }
    )
