"""Compute moving averages and lags per sequence over a stream with out-of-order rows.

A late row affects the rows after it, so the full history must remain available. Keeping it in
streaming state would put the longest sequence in a single task, so it is kept in the output table
instead. Each batch also stores its *spans* (the id range it added to each sequence), the *tails*
(the last ``lookback`` rows of every sequence so far) and the high-water mark (the max id so far).

A new batch searches backwards for its base batch: the latest one whose high-water mark is below
all the new ids. The base batch's tails cover all the history needed up to that point, so with
monotonically increasing ids nothing older is ever listed or read. Of the batches after the base,
only those whose spans overlap or are adjacent to the new spans are read, and only rows with a new
row in their lookback window are rewritten.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from foldwright.functions.sql import quoted
from foldwright.operators.lookup import Lookup
from foldwright.operators.ordering import OrderSpec
from foldwright.operators.schema import union_tagged
from foldwright.operators.sequences import SequenceFeature, with_sequence_features
from foldwright.runtime import materialize_with_count, run_concurrently
from foldwright.streaming.batch_table import (
    BATCH_COLUMN,
    ROWS_DIR,
    BatchTable,
    LiveTable,
)
from foldwright.streaming.runner import start_foreach_batch

_SPANS, _TAILS = "spans", "tails"
# The sequence key wrapped in a struct, which makes joins on it null-safe.
_SEQUENCE = "_sequence"
# True in the batch that inserted the row, false in later batches that update it.
_IS_NEW = "_is_new"
_BELOW_ALL_IDS = -(2**63) - 1


@dataclass(frozen=True)
class _NewRowInLookback:
    lookback: int

    def sql(self, window: str) -> str:
        return f"max({_IS_NEW}) OVER ({window} ROWS {self.lookback} PRECEDING)"


def track_sequence_features(
    stream: DataFrame,
    features: Mapping[str, SequenceFeature],
    sequence_column: str,
    output: str,
    interval: str | None = None,
    id_column: str = "id",
) -> LiveTable:
    """Maintain a table of the stream's rows and their features, upserted by integer id.

    Rows with the same ``sequence_column`` value, including null, form one sequence ordered by id.
    """
    feature_exprs = [f"CAST(NULL AS DOUBLE) AS {quoted(name)}" for name in features]
    schema = stream.selectExpr("*", *feature_exprs).schema
    table = BatchTable(stream.sparkSession, f"{output}/table", schema, [id_column])
    updater = SequenceUpdater(table, features, sequence_column, id_column)
    return LiveTable(
        start_foreach_batch(stream, updater.add_batch, output, interval), table
    )


@dataclass(frozen=True)
class SequenceUpdater:
    """Incrementally updates the stored features with each micro-batch."""

    table: BatchTable
    features: Mapping[str, SequenceFeature]
    sequence: str
    id_column: str

    @property
    def lookback(self) -> int:
        return max(feature.lookback for feature in self.features.values())

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        run = self.table.start_batch(batch_id)
        spans_df = run.write(_SPANS, self._spans_of(batch_df))
        agg_exprs = "min(first_id)", "max(last_id)", "coalesce(sum(row_count), 0)"
        min_id, max_id, row_count = spans_df.selectExpr(*agg_exprs).first()
        base_batch_id = batch_id - 1
        while row_count and self._highest_id(base_batch_id) >= min_id:
            base_batch_id -= 1

        def write_rows() -> None:
            recent_batches = range(base_batch_id + 1, batch_id)
            old_df, old_count = materialize_with_count(
                self._neighbours(batch_df, spans_df, base_batch_id, recent_batches)
            )
            df = union_tagged({True: batch_df, False: old_df}, _IS_NEW)
            features = {**self.features, "_changed": _NewRowInLookback(self.lookback)}
            order = OrderSpec([self.id_column], groups=[self.sequence])
            df = with_sequence_features(
                df, features, order, row_count=row_count + old_count
            )
            run.write(ROWS_DIR, df.where("_changed").drop("_changed"))

        def write_tails() -> None:
            df = batch_df.union(self._tails(batch_df, batch_id - 1))
            run.write(_TAILS, self._nearest(df, "DESC"))

        run_concurrently(batch_df.sparkSession, write_rows, write_tails)
        previous_max_id = self._highest_id(batch_id - 1)
        run.finish(
            {
                "highest_id": (
                    max(previous_max_id, max_id) if row_count else previous_max_id
                )
            }
        )

    def _highest_id(self, batch_id: int) -> int:
        return (
            self.table.report(batch_id)["highest_id"]
            if batch_id >= 0
            else _BELOW_ALL_IDS
        )

    def _tails(self, template_df: DataFrame, batch_id: int) -> DataFrame:
        return self.table.changes(_TAILS, template_df.schema, batches=[batch_id]).drop(
            BATCH_COLUMN
        )

    def _nearest(self, df: DataFrame, direction: str) -> DataFrame:
        """Return the first or last ``lookback`` rows of each sequence.

        Spark applies the rank limit before the shuffle.
        """
        window = (
            f"PARTITION BY {quoted(self.sequence)} ORDER BY {quoted(self.id_column)}"
        )
        ranked_df = df.selectExpr(
            "*", f"row_number() OVER ({window} {direction}) AS _rank"
        )
        return ranked_df.where(f"_rank <= {self.lookback}").drop("_rank")

    def _with_sequence(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"struct({quoted(self.sequence)}) AS {_SEQUENCE}")

    def _spans_of(self, batch_df: DataFrame) -> DataFrame:
        id_expr = f"CAST({quoted(self.id_column)} AS BIGINT)"
        agg_exprs = (
            f"min({id_expr}) AS first_id",
            f"max({id_expr}) AS last_id",
            "count(*) AS row_count",
        )
        return (
            self._with_sequence(batch_df)
            .groupBy(_SEQUENCE)
            .agg(*map(F.expr, agg_exprs))
        )

    def _neighbours(
        self,
        batch_df: DataFrame,
        spans_df: DataFrame,
        base_batch_id: int,
        recent_batches: range,
    ) -> DataFrame:
        """Return the stored rows within the new spans, plus ``lookback`` rows on either side."""
        columns = list(map(quoted, batch_df.columns))
        id_expr = quoted(self.id_column)
        bounds_lookup = Lookup.measure(
            spans_df.toDF(_SEQUENCE, "_low", "_high", "_rows"), [_SEQUENCE]
        )
        df = self._tails(batch_df, base_batch_id)
        if recent_batches:
            df = df.union(self._recent_rows(spans_df, recent_batches).select(columns))
        df = bounds_lookup.attach(
            self._with_sequence(df), [self.id_column], how="inner"
        )
        if recent_batches:
            before_df = df.where(f"{id_expr} < _low")
            after_df = df.where(f"{id_expr} > _high")
            within_df = df.where(f"{id_expr} BETWEEN _low AND _high")
            df = within_df.union(self._nearest(before_df, "DESC")).union(
                self._nearest(after_df, "ASC")
            )
        return df.select(columns)

    def _recent_rows(self, spans_df: DataFrame, recent_batches: range) -> DataFrame:
        """Read the rows of the required spans, pushing their id range down to the scan."""
        span_lookup = Lookup.measure(
            self._needed_spans(spans_df, recent_batches), [_SEQUENCE, BATCH_COLUMN]
        )
        agg_exprs = f"collect_set({BATCH_COLUMN})", "min(_first_id)", "max(_last_id)"
        batch_ids, min_id, max_id = span_lookup.table.selectExpr(*agg_exprs).first()
        schema = StructType([*self.table.schema, StructField(_IS_NEW, BooleanType())])
        inserted_df = self.table.changes(schema=schema, batches=batch_ids).where(
            _IS_NEW
        )
        inserted_df = inserted_df.where(
            F.col(quoted(self.id_column)).between(F.lit(min_id), F.lit(max_id))
        )
        return span_lookup.attach(
            self._with_sequence(inserted_df), [self.id_column], how="inner"
        )

    def _needed_spans(self, spans_df: DataFrame, recent_batches: range) -> DataFrame:
        """Return the stored spans that overlap a new span or may contain its nearest rows.

        On each side, keep the ``lookback`` nearest spans, excluding any entirely beyond a span with
        at least ``lookback`` rows. Ids on the preceding side are bitwise inverted so that smaller
        always means nearer.
        """
        window = f"PARTITION BY {_SEQUENCE}, side"
        cutoff_expr = (
            f"min(if(row_count >= {self.lookback}, far, NULL)) OVER ({window})"
        )
        return (
            self.table.changes(_SPANS, spans_df.schema, batches=recent_batches)
            .join(
                spans_df.selectExpr(_SEQUENCE, "first_id AS low", "last_id AS high"),
                _SEQUENCE,
            )
            .selectExpr(
                "*",
                "CASE WHEN last_id < low THEN -1 WHEN first_id > high THEN 1 END side",
            )
            .selectExpr(
                "*",
                "if(side < 0, ~last_id, first_id) near",
                "if(side < 0, ~first_id, last_id) far",
            )
            .selectExpr(
                "*",
                f"row_number() OVER ({window} ORDER BY near) rank",
                f"{cutoff_expr} reach",
            )
            .where(
                f"side IS NULL OR rank <= {self.lookback} AND near <= coalesce(reach, near)"
            )
            .selectExpr(
                _SEQUENCE, BATCH_COLUMN, "first_id AS _first_id", "last_id AS _last_id"
            )
        )
