"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm.tasks import Columns, map_partitions
from foldwright.operators.lookup import Lookup
from foldwright.runtime import (
    ROWS_PER_KEY,
    materialize_with_count,
    release_driver_memory,
)

EDGE_SCHEMA = pa.schema([("high", pa.int64()), ("low", pa.int64())])


def connected_components(input_edges: DataFrame) -> Lookup:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``, labelled by minimum node id.

    The minimum node itself is omitted from the result. The number of iterations is roughly
    logarithmic in the component size. Each iteration costs the driver about a dozen stages and two
    broadcasts regardless of the edge count, so graphs with up to ``ROWS_PER_KEY`` edges are solved
    in a single task. Above that threshold, even a single high-degree node's edges stay distributed.
    """
    spark = input_edges.sparkSession
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges, edge_count = materialize_with_count(edges.distinct())
        release_driver_memory(spark)
        if edge_count <= ROWS_PER_KEY.get(spark):
            components = map_partitions(
                edges.repartition(1), _contract_to_stars, "node long, component long"
            )
            return Lookup.measure(components, ["node"])
        if _is_star_forest(edges):
            return Lookup.measure(
                edges.selectExpr("high AS node", "low AS component"), ["node"]
            )
        # Link each node's larger neighbours to its minimum neighbour (large-star), then do the
        # same for its smaller neighbours (small-star).
        edges = _with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(smallest, low) AS low"
        )
        edges = _with_min_neighbour(edges, "high").selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Run union-find in memory, merging each root into its smallest adjacent root until stable."""
    edges = pa.Table.from_batches(batches, EDGE_SCHEMA)
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, len(edges))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    yield {"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]}


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``smallest``, the minimum lower-id neighbour of each edge's ``node_col`` endpoint."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
    return Lookup.measure(min_neighbours, [node_col]).attach(edges, ["high", "low"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").count() == 0
