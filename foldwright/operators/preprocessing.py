"""End-to-end feature preprocessing as a Spark ML estimator and its fitted model."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal, Self

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from foldwright.functions.sql import named
from foldwright.operators.encoding import (
    MIN_CATEGORY_SHARE,
    BinaryEncoder,
    CategoryIndexer,
)
from foldwright.operators.fitted import FittedStep
from foldwright.operators.imputing import MISSING_MARKER_FILL, Imputer, Placeholder
from foldwright.operators.levels import Levels
from foldwright.operators.moments import column_moments
from foldwright.operators.scaling import Scaler
from foldwright.operators.schema import Roles, TableSpec, clean_names, feature_roles
from foldwright.runtime import map_concurrently, run_concurrently
from foldwright.sources import files

FeatureHook = Callable[[DataFrame], DataFrame]

_STEP_TYPES = {
    step.__name__: step for step in (Imputer, BinaryEncoder, CategoryIndexer, Scaler)
}


@dataclass(eq=False)
class Preprocessor(Model):
    """A fitted ``Recipe`` that transforms rows independently, without the training data.

    ``inputs`` lists the input feature columns after name cleaning and the feature hook.
    ``raw_text`` lists the raw table's string columns, which must be read as strings in new data.
    """

    spec: TableSpec
    inputs: Sequence[str]
    raw_text: Sequence[str]
    steps: Sequence[FittedStep]
    hook: FeatureHook | None = None

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def columns(self) -> dict[str, list[str]]:
        """The mapping from each input column to its output columns."""
        columns = {name: [name] for name in self.inputs}
        for step in self.steps:
            for name, current in columns.items():
                columns[name] = [
                    out for column in current for out in step.output_columns(column)
                ]
        return columns

    @property
    def features(self) -> list[str]:
        """All output feature columns."""
        return [name for names in self.columns.values() for name in names]

    @property
    def category_counts(self) -> dict[str, int]:
        """The cardinality of each indexed categorical feature."""
        indexers = [step for step in self.steps if isinstance(step, CategoryIndexer)]
        return {
            name: count
            for step in indexers
            for name, count in step.category_counts.items()
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the steps and metadata. The hook is not serialized; pass it to ``load`` again."""
        names = [f"{i}-{type(step).__name__}" for i, step in enumerate(self.steps)]
        steps = dict(zip(names, self.steps))
        map_concurrently(
            spark, lambda name: steps[name].save(spark, f"{path}/{name}"), names
        )
        metadata = {
            "spec": asdict(self.spec),
            "inputs": list(self.inputs),
            "raw_text": list(self.raw_text),
            "steps": names,
            "has_hook": self.hook is not None,
        }
        files.write_json(spark, f"{path}/preprocessor.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, hook: FeatureHook | None = None
    ) -> Self:
        metadata = files.read_json(spark, f"{path}/preprocessor.json")
        if metadata["has_hook"] != (hook is not None):
            raise ValueError(
                f"Load {path} with the feature hook it was fitted with, and no other."
            )
        steps = [
            _STEP_TYPES[name.partition("-")[2]].load(spark, f"{path}/{name}")
            for name in metadata["steps"]
        ]
        spec = TableSpec.from_json(metadata["spec"])
        return cls(spec, metadata["inputs"], metadata["raw_text"], steps, hook)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = _build_feature_table(dataset, self.spec, self.hook)
        for step in self.steps:
            df = step.transform(df)
        return df


@dataclass(eq=False)
class Recipe(Estimator):
    """Preprocessing estimator: clean column names, apply the hook, impute, encode and scale.

    ``placeholder`` imputes missing values with constants. Without it, numeric columns use the mean
    and string columns the mode, unless ``missing_as_category`` gives missing strings their own
    category. ``text`` selects binary encoding, category indexing or passthrough; levels with a
    frequency below ``min_category_share`` are merged into one category. ``scale`` applies to the
    original numeric columns, those plus the binary-encoded columns, or none. Feature roles are
    inferred from the schema after ``hook`` runs, so they reflect any columns it adds or removes.
    """

    spec: TableSpec = TableSpec()
    placeholder: Placeholder | None = None
    text: Literal["digits", "categories", "keep"] = "digits"
    scale: Literal["numeric", "all", "none"] = "numeric"
    hook: FeatureHook | None = None
    missing_as_category: bool = False
    min_category_share: float = MIN_CATEGORY_SHARE

    def __post_init__(self) -> None:
        super().__init__()
        if self.text not in ("digits", "categories", "keep"):
            raise ValueError(f"Unknown treatment of text: {self.text!r}.")
        if self.scale not in ("numeric", "all", "none"):
            raise ValueError(f"Unknown choice of columns to scale: {self.scale!r}.")

    def _fit(self, dataset: DataFrame) -> Preprocessor:
        """Fit the numeric and categorical steps concurrently, scanning each set of columns once."""
        df = _build_feature_table(dataset, self.spec, self.hook)
        roles = feature_roles(df, self.spec.reserved)
        numeric_steps, categorical_steps = run_concurrently(
            df.sparkSession,
            lambda: self._fit_numbers(df, roles.numeric) if roles.numeric else [],
            lambda: self._fit_text(df, roles.categorical) if roles.categorical else [],
        )
        inputs = [
            name for name in df.columns if name in roles.numeric + roles.categorical
        ]
        raw_text = feature_roles(dataset).categorical
        return Preprocessor(
            self.spec, inputs, raw_text, [*numeric_steps, *categorical_steps], self.hook
        )

    def _fit_numbers(self, df: DataFrame, columns: tuple[str, ...]) -> list[FittedStep]:
        if self.placeholder:
            imputer = Imputer.constant(Roles(columns, ()), self.placeholder)
            if self.scale == "none":
                return [imputer]
            return [
                imputer,
                Scaler.fit(imputer.transform(df), columns, after_imputer=True),
            ]
        moments = column_moments(df, columns)
        imputer = Imputer.from_moments(moments)
        imputed_moments = {
            name: stats.filled_with_mean() for name, stats in moments.items()
        }
        scaler = Scaler.from_moments(imputed_moments, after_imputer=True)
        return [imputer] if self.scale == "none" else [imputer, scaler]

    def _fit_text(self, df: DataFrame, columns: tuple[str, ...]) -> list[FittedStep]:
        levels = None
        if self.placeholder or self.missing_as_category:
            imputer = Imputer.constant(
                Roles((), columns), self.placeholder or MISSING_MARKER_FILL
            )
        else:
            levels = Levels.count(
                df, columns, self.spec.id_column
            ).filled_with_most_frequent()
            imputer = Imputer.from_levels(levels.summaries)
        if self.text == "keep":
            return [imputer]
        if self.text == "categories":
            imputed_df = imputer.transform(df)
            return [
                imputer,
                CategoryIndexer.fit(imputed_df, columns, self.min_category_share),
            ]
        levels = levels or Levels.count(
            imputer.transform(df), columns, self.spec.id_column
        )
        encoder = BinaryEncoder.from_levels(levels, drop_constant=True)
        if self.scale != "all":
            return [imputer, encoder]
        return [
            imputer,
            encoder,
            Scaler.from_moments(encoder.digit_moments(), after_imputer=True),
        ]


def _build_feature_table(
    df: DataFrame, spec: TableSpec, hook: FeatureHook | None
) -> DataFrame:
    """Clean column names, apply the feature hook and cast boolean features to integers."""
    df = clean_names(df, keep=spec.reserved)
    if hook:
        df = df.transform(hook)
    bool_cols = [f.name for f in df.schema if f.dataType == BooleanType()]
    int_casts = {
        name: named(name).cast("int") for name in bool_cols if name not in spec.reserved
    }
    return df.withColumns(int_casts) if int_casts else df
