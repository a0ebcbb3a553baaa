"""Categorical encoders: binary encoding, one-hot encoding and category indexing."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.sql import quoted
from foldwright.operators.fitted import FittedStep, replace_columns
from foldwright.operators.levels import Levels, LevelSummary, frequent_levels
from foldwright.operators.lookup import ROW_OVERHEAD_BYTES, Lookup
from foldwright.operators.moments import Moments
from foldwright.operators.ordering import OrderSpec, with_row_number
from foldwright.operators.schema import require_columns
from foldwright.runtime import ROWS_PER_KEY, materialize, new_scratch_path
from foldwright.sources import files

MIN_CATEGORY_SHARE = 0.001

_CODES_SCHEMA = "level string, row_count bigint, code bigint, feature int"


@dataclass(frozen=True)
class DigitLayout:
    """Binary encoding metadata for one column: digit count, null code and code table size."""

    digits: int
    null_code: int
    size_bytes: int

    @classmethod
    def of(cls, summary: LevelSummary, drop_constant: bool) -> Self:
        has_null = summary.null_rows > 0
        num_codes = summary.levels + has_null
        # No digit is constant across the codes 1..n unless there is only one code.
        num_digits = 0 if drop_constant and num_codes < 2 else num_codes.bit_length()
        size_bytes = summary.text_bytes + summary.levels * ROW_OVERHEAD_BYTES
        return cls(num_digits, num_codes if has_null else 0, size_bytes)


@dataclass(frozen=True)
class BinaryEncoder(FittedStep):
    """Replaces a categorical column X with the binary digits X_0, X_1, ... of its level code.

    Levels are numbered from 1 in order of first appearance, with null last; unseen levels map to
    0. The code table stays distributed, so a column's cardinality can be as high as the row count.
    """

    layouts: Mapping[str, DigitLayout]
    codes: DataFrame
    id_column: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        order_by: str = "id",
        drop_constant: bool = False,
    ) -> Self:
        """Fit the encoder, using the unique column ``order_by`` to determine first appearance."""
        return cls.from_levels(Levels.count(df, columns, order_by), drop_constant)

    @classmethod
    def from_levels(cls, levels: Levels, drop_constant: bool = False) -> Self:
        layouts = {
            name: DigitLayout.of(s, drop_constant)
            for name, s in levels.summaries.items()
        }
        return cls(layouts, _assign_level_codes(levels), levels.order_by)

    def output_columns(self, column: str) -> list[str]:
        if column not in self.layouts:
            return [column]
        return [f"{column}_{i}" for i in range(self.layouts[column].digits)]

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.layouts, "The table to encode")
        encoded_df = df
        replacements = {name: {} for name in self.layouts}
        salt_columns = [self.id_column] if self.id_column in df.columns else df.columns
        for feature, (name, layout) in enumerate(self.layouts.items()):
            if layout.digits == 0:
                continue
            level_col = f"_level_{feature}"
            code_col = f"_code_{feature}"
            level_sql = f"CAST({quoted(name)} AS STRING) AS {level_col}"
            lookup_df = self.codes.where(f"feature = {feature}")
            lookup_df = lookup_df.selectExpr(
                f"level AS {level_col}", f"code AS {code_col}"
            )
            encoded_df = Lookup(lookup_df, [level_col], layout.size_bytes).attach(
                encoded_df.selectExpr("*", level_sql),
                salt_columns,
                row_keys=df.selectExpr(level_sql),
            )
            code_sql = f"coalesce({code_col}, if({level_col} IS NULL, {layout.null_code}L, 0L))"
            digit_exprs = {
                digit_col: f"CAST(getbit({code_sql}, {layout.digits - 1 - i}) AS INT)"
                for i, digit_col in enumerate(self.output_columns(name))
            }
            replacements |= {name: digit_exprs, level_col: {}, code_col: {}}
        return replace_columns(encoded_df, replacements)

    def digit_moments(self) -> dict[str, Moments]:
        """Compute each digit's moments over non-null training rows, using only the code table."""
        max_digits = max((layout.digits for layout in self.layouts.values()), default=0)
        counts_df = (
            self.codes.withColumn(
                "bit", F.explode(F.lit(list(range(max_digits))).cast("array<int>"))
            )
            .groupBy("feature", "bit")
            .agg(F.expr("sum(row_count)"), F.expr("sum(row_count * getbit(code, bit))"))
        )
        moments = {
            (feature, bit): Moments(
                count, 0, ones / count, ones * (count - ones) / count
            )
            for feature, bit, count, ones in counts_df.collect()
        }
        return {
            digit_col: moments[feature, bit]
            for feature, name in enumerate(self.layouts)
            for bit, digit_col in enumerate(reversed(self.output_columns(name)))
        }

    def save(self, spark: SparkSession, path: str) -> None:
        self.codes.write.partitionBy("feature").parquet(path)
        layouts = {name: asdict(layout) for name, layout in self.layouts.items()}
        files.write_json(
            spark, f"{path}.json", {"layouts": layouts, "id_column": self.id_column}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = files.read_json(spark, f"{path}.json")
        layouts = {
            name: DigitLayout(**layout) for name, layout in metadata["layouts"].items()
        }
        return cls(
            layouts,
            spark.read.schema(_CODES_SCHEMA).parquet(path),
            metadata["id_column"],
        )


@dataclass(frozen=True)
class OneHotEncoder(FittedStep):
    """Replaces a categorical column X with one-hot ``X_flags``, dropping the first sorted level.

    The flags are stored in an array because levels that differ only in case would collide as Spark
    column names. The first level, nulls and unseen levels encode to all zeros.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], max_levels: int = 4096) -> Self:
        """Fit the encoder. To bound row width, raise if a column exceeds ``max_levels`` levels."""
        column_levels = frequent_levels(df, columns, max_levels + 1)
        high_cardinality = [
            name for name, levels in column_levels.items() if len(levels) > max_levels
        ]
        if high_cardinality:
            raise ValueError(
                f"{high_cardinality} have over {max_levels} levels; use the BinaryEncoder."
            )
        return cls({name: sorted(levels) for name, levels in column_levels.items()})

    def output_columns(self, column: str) -> list[str]:
        return [f"{column}_flags" if column in self.levels else column]

    def transform(self, df: DataFrame) -> DataFrame:
        def build_one_hot_sql(name: str) -> str:
            index_col = quoted(name)
            width = len(self.levels[name][1:])
            one_hot_sql = f"array_insert(array_repeat(0, {width - 1}), {index_col}, 1)"
            return f"if({index_col} = 0, array_repeat(0, {width}), {one_hot_sql})"

        indexer = CategoryIndexer(
            {name: levels[1:] for name, levels in self.levels.items()}
        )
        replacements = {
            name: {f"{name}_flags": build_one_hot_sql(name)} for name in self.levels
        }
        return replace_columns(indexer.transform(df), replacements)


@dataclass(frozen=True)
class CategoryIndexer(FittedStep):
    """Replaces strings with category indices, for tree models that support categorical splits.

    Frequent levels are indexed from 1; rare, unseen and missing values share index 0.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        min_share: float = MIN_CATEGORY_SHARE,
        min_rows: int = 10,
    ) -> Self:
        """Fit the indexer, treating levels below ``min_share`` of rows or ``min_rows`` as rare.

        Each remaining level gets its own index, so there are at most 1 / ``min_share`` of them.
        """
        if not 0 < min_share <= 1:
            raise ValueError(
                f"The share of a category must be in (0, 1], not {min_share}."
            )
        min_count = max(min_rows, math.ceil(min_share * df.count()))
        return cls(frequent_levels(df, columns, math.ceil(1 / min_share), min_count))

    @property
    def category_counts(self) -> dict[str, int]:
        return {name: len(levels) + 1 for name, levels in self.levels.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.levels, "The table to encode")
        return df.withColumns({name: self._category(name) for name in self.levels})

    def _category(self, name: str) -> Column:
        levels = F.lit(list(self.levels[name])).cast("array<string>")
        index = F.array_position(levels, F.expr(f"CAST({quoted(name)} AS STRING)"))
        return F.coalesce(index, F.lit(0)).cast("int")


def _assign_level_codes(levels: Levels) -> DataFrame:
    """Assign a code to each non-null level and materialize the table for later joins."""
    spark = levels.counts.sparkSession
    non_null_df = levels.counts.where("level IS NOT NULL")
    total_levels = sum(summary.levels for summary in levels.summaries.values())
    if total_levels <= ROWS_PER_KEY.get(spark):
        code_sql = "CAST(row_number() OVER (PARTITION BY feature ORDER BY first_seen) AS BIGINT)"
        return materialize(
            non_null_df.selectExpr(
                "level", "row_count", f"{code_sql} AS code", "feature"
            )
        )
    order = OrderSpec(["first_seen"], groups=["feature"])
    codes_df = with_row_number(
        non_null_df, "code", order, start=1, row_count=total_levels
    )
    # Partition by feature so reading a low-cardinality column's codes doesn't scan larger ones.
    path = new_scratch_path(spark, "codes")
    codes_df.drop("first_seen").write.partitionBy("feature").parquet(path)
    return spark.read.schema(_CODES_SCHEMA).parquet(path)
