"""Kneser-Ney models that are too large to broadcast, estimated with Spark and stored as a table.

Each block of texts looks up its distinct n-grams and contexts and receives the matching entries
from every model. For those texts, the partial models give the same probabilities as the full ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm import arrays
from foldwright.llm.blocks import Block, PartitionedCorpus
from foldwright.llm.kneser_ney import (
    NGRAM_ORDER,
    SYMBOL_BITS,
    CharacterModel,
    NGrams,
    SortedHashMap,
    get_lookup_keys,
)
from foldwright.llm.tasks import Columns, arrow_schema, iter_chunks, stage_table


@dataclass(frozen=True, eq=False)
class StoredModels:
    """A lookup table of ``entries`` from ``count`` models, keyed by ``part`` and ``key``.

    A model's parts are its discounted probabilities followed by its backoff weights, each by
    ascending n-gram order. A row has entries only for the models that contain its key.
    """

    table: DataFrame
    count: int

    @classmethod
    def from_counts(cls, counts: DataFrame, num_models: int) -> Self:
        """Estimate each numbered ``model`` from the count ``n`` of each distinct ``gram``."""
        counts_by_order = [
            counts.selectExpr("model", f"{NGRAM_ORDER} AS size", "gram", "n")
        ]
        for order in range(NGRAM_ORDER - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            suffix_expr = f"gram & {2 ** (int(SYMBOL_BITS) * order) - 1} AS gram"
            suffixes = counts_by_order[-1].selectExpr(
                "model", f"{order} AS size", suffix_expr
            )
            counts_by_order.append(
                suffixes.groupBy(suffixes.columns).agg(F.expr("count(*) AS n"))
            )
        ngrams = stage_table(reduce(DataFrame.union, counts_by_order), "ngrams")

        discount_expr = "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2) AS discount"
        discounts = ngrams.groupBy("model", "size").agg(F.expr(discount_expr))
        ngrams = ngrams.join(F.broadcast(discounts), ["model", "size"]).selectExpr(
            "*", f"shiftrightunsigned(gram, {SYMBOL_BITS}) AS context"
        )
        # A context has at most one row per symbol, which bounds the window partition size.
        probability_expr = (
            "(n - discount) / sum(n) OVER (PARTITION BY model, size, context) AS value"
        )
        probabilities = ngrams.selectExpr(
            "size - 1 AS part", "gram AS key", "model", probability_expr
        )
        backoff_weights = (
            ngrams.groupBy("model", "size", "context")
            .agg(F.expr("max(discount) * count(*) / sum(n) AS value"))
            .selectExpr(
                f"{NGRAM_ORDER} + size - 1 AS part", "context AS key", "model", "value"
            )
        )
        entries = F.expr(
            "collect_list(struct(model, float(value) AS value)) AS entries"
        )
        table = probabilities.union(backoff_weights).groupBy("part", "key").agg(entries)
        return cls(stage_table(table, "character-models"), num_models)

    def map_chunks(
        self,
        docs: DataFrame,
        func: Callable[[Sequence[CharacterModel], pa.RecordBatch], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each chunk of ids and texts, with partial models covering its n-grams."""
        corpus = PartitionedCorpus.deal(docs)
        output_schema = arrow_schema(schema)
        num_models = self.count

        def process_block(rows: pa.Table, matches: pa.Table) -> pa.Table:
            models = _build_partial_models(matches, num_models)
            results = (func(models, chunk) for chunk in iter_chunks(rows.to_batches()))
            batches = [
                pa.RecordBatch.from_pydict(columns, output_schema)
                for columns in results
            ]
            return pa.Table.from_batches(batches, output_schema)

        requests = corpus.map(_build_request_columns, "asker int, part int, key long")
        matches = requests.join(self.table.hint("merge"), ["part", "key"])
        matches_by_block = matches.repartitionById(corpus.tasks, "asker").groupBy(
            "asker"
        )
        return (
            corpus.rows.groupBy("block")
            .cogroup(matches_by_block)
            .applyInArrow(process_block, schema)
        )


def _build_request_columns(block: Block) -> Columns:
    keys = get_lookup_keys(NGrams.of(block.texts).values)
    parts = arrays.lengths_to_parent_indices(np.array([len(part) for part in keys]))
    block_ids = np.full(len(parts), block.number)
    return {
        "asker": block_ids,
        "part": parts,
        "key": np.concatenate(keys).view(np.int64),
    }


def _build_partial_models(matches: pa.Table, num_models: int) -> list[CharacterModel]:
    rows = arrays.lengths_to_parent_indices(
        pc.list_value_length(matches["entries"]).to_numpy()
    )
    model_ids, values = (
        field.to_numpy() for field in pc.list_flatten(matches["entries"]).flatten()
    )
    parts = matches["part"].to_numpy()
    keys = matches["key"].to_numpy().view(np.uint64)
    ends = np.cumsum(np.bincount(model_ids, minlength=num_models))
    models = []
    for entry_idx in np.split(np.argsort(model_ids, kind="stable"), ends[:-1]):
        entry_parts = parts[rows[entry_idx]]
        by_part = (entry_idx[entry_parts == part] for part in range(2 * NGRAM_ORDER))
        maps = [
            SortedHashMap.of(keys[rows[entries]], values[entries])
            for entries in by_part
        ]
        models.append(CharacterModel(maps[:NGRAM_ORDER], maps[NGRAM_ORDER:]))
    return models
