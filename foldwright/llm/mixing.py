"""Interleave sources to match target weights, deviating by less than one block at any point.

The texts of each source are shuffled, concatenated and split into fixed-length blocks. The blocks
are then interleaved by a proportionate-fair schedule (``pfair``). Weights are never rounded, so
even the smallest source gets its share, regardless of corpus size.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright import DEFAULT_SEED
from foldwright.llm.documents import DOC_ID_EXPR, ROW_KEY_EXPR, TEXT_EXPR
from foldwright.llm.pfair import SourceShares, SlotAssignment, build_schedule
from foldwright.llm.tasks import stage_table
from foldwright.operators.lookup import Lookup
from foldwright.operators.ordering import OrderSpec, with_exclusive_prefix_sum
from foldwright.runtime import ROWS_PER_KEY, materialize_with_metrics, create_small_df

# Weights by source, or a function that computes them from the source sizes in characters.
Weights = Mapping[str, float] | Callable[[Mapping[str, int]], Mapping[str, float]]

SOURCE_EXPR = "coalesce(CAST(source AS STRING), '')"
# Limits the size of the source metadata table, which is broadcast.
MAX_SOURCES = 10_000

_SOURCE_METADATA_SCHEMA = "source string, target_weight double, stock long, salts long"


def damped_sizes(sizes: Mapping[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Weight sources by size, applying power-law damping to those larger than the mean."""
    mean_size = sum(sizes.values()) / max(1, len(sizes)) or 1
    return {
        name: min(size, mean_size * (size / mean_size) ** exponent)
        for name, size in sizes.items()
    }


def schedule(
    docs: DataFrame,
    weights: Weights = damped_sizes,
    *,
    block_chars: int = 4096,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per document segment, split at the block boundaries of its ``source``.

    A segment spans ``n_chars`` characters from ``doc_offset`` and starts at ``block_offset`` in the
    source's ``block``. Data is never repeated, so the mixture ends when any source is exhausted.
    Segments before that point are ``selected``, and their block has a ``release``, a ``deadline``
    and a ``slot``. The remaining segments are returned with nulls in those three columns.

    Weights need not sum to 1 and are ignored for sources without any text. A source with no weight
    has ``target_weight`` 0 and null slots. A null source is treated as "". A null or empty text
    yields one zero-length segment. Duplicate rows and ids are scheduled like any others.
    """
    return _schedule_segments(docs, weights, block_chars, seed).drop("draw")


def mix(
    docs: DataFrame,
    weights: Weights = damped_sizes,
    *,
    block_chars: int = 4096,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the full rows whose first segment is selected by ``schedule``, in mixture order.

    Rows with the same id, source and text are kept or dropped together.
    """
    positions = (
        _schedule_segments(docs, weights, block_chars, seed)
        .where("selected AND doc_offset = 0")
        .groupBy(F.expr("struct(doc_id, draw) AS key"))
        .agg(F.expr(f"min(slot * {block_chars} + block_offset) AS place"))
    )
    key_expr = f"struct({DOC_ID_EXPR} AS doc_id, {_draw(seed)} AS draw) AS key"
    rows = docs.selectExpr("struct(*) AS row", key_expr)
    selected_rows = Lookup.measure(positions, ["key"]).attach(
        rows, ["key"], how="inner"
    )
    return selected_rows.orderBy("place", "key").select("row.*")


def _draw(seed: int) -> str:
    return f"xxhash64({ROW_KEY_EXPR}, {SOURCE_EXPR}, {seed}L)"


def _schedule_segments(
    docs: DataFrame, weights: Weights, block_chars: int, seed: int
) -> DataFrame:
    if block_chars < 1:
        raise ValueError("block_chars must be positive.")
    columns = {
        "doc_id": DOC_ID_EXPR,
        "source": SOURCE_EXPR,
        "size": f"length({TEXT_EXPR})",
        "draw": _draw(seed),
    }
    rows = stage_table(
        docs.selectExpr(*[f"{sql} AS {name}" for name, sql in columns.items()]), "sizes"
    )
    agg_exprs = "sum(size) AS chars", "count(*) AS rows", "count_if(size > 0) AS texts"
    source_stats = (
        rows.groupBy("source").agg(*map(F.expr, agg_exprs)).take(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    sizes = {stats.source: stats.chars for stats in source_stats}
    target_weights = weights(sizes) if callable(weights) else weights
    shares = SourceShares.of(
        {name: weight for name, weight in target_weights.items() if sizes.get(name)}
    )
    block_counts = {name: -(-chars // block_chars) for name, chars in sizes.items()}

    spark, metadata_rows = docs.sparkSession, []
    for name, _, row_count, nonempty_count in source_stats:
        # A block can hold any number of empty texts, so salt mostly empty sources to avoid skew.
        num_salts = -(
            -row_count
            // (
                ROWS_PER_KEY.get(spark)
                * max(1, min(block_counts[name], nonempty_count))
            )
        )
        share = shares.parts[name] / shares.total if name in shares.parts else 0.0
        metadata_rows.append((name, share, block_counts[name], num_salts))
    source_metadata = F.broadcast(
        create_small_df(spark, metadata_rows, _SOURCE_METADATA_SCHEMA)
    )

    order = OrderSpec(["draw", "doc_id"], ["source"])
    blocks_expr = f"sequence(start DIV {block_chars}, (start + greatest(size - 1, 0)) DIV {block_chars})"
    assignments = _schedule_until_exhausted(shares, block_counts, source_metadata)
    return (
        with_exclusive_prefix_sum(
            rows, "start", "size", order, row_count=sum(s.rows for s in source_stats)
        )
        .join(source_metadata, "source", "left")
        .selectExpr(
            "*", f"explode({blocks_expr}) AS block", "pmod(draw, salts) AS salt"
        )
        .join(assignments.hint("merge"), ["source", "block", "salt"], "left")
        .selectExpr("*", f"greatest(start, block * {block_chars}) AS cut")
        .selectExpr(
            "doc_id",
            "source",
            "target_weight",
            "cut - start AS doc_offset",
            f"least(start + size, (block + 1) * {block_chars}) - cut AS n_chars",
            "block",
            f"cut % {block_chars} AS block_offset",
            "release",
            "deadline",
            "slot",
            "slot IS NOT NULL AS selected",
            "draw",
        )
    )


def _schedule_until_exhausted(
    shares: SourceShares, block_counts: Mapping[str, int], source_metadata: DataFrame
) -> DataFrame:
    """Return slot assignments, replicated per ``salt``, until any source runs out of blocks."""
    # A source runs out before any missing block's deadline, so the work is linear in corpus size.
    slot_count = min(
        (shares.deadline(name, block_counts[name]) for name in shares.parts), default=0
    )
    assignments, metrics = materialize_with_metrics(
        build_schedule(source_metadata.sparkSession, shares, slot_count).join(
            source_metadata, "source", "left"
        ),
        first_empty="coalesce(min(if(block >= stock, slot, NULL)), 0)",
    )
    filled_slots = assignments.where(f"slot < {metrics['first_empty']}")
    return filled_slots.selectExpr(
        *SlotAssignment._fields, "explode(sequence(0, salts - 1)) AS salt"
    )
