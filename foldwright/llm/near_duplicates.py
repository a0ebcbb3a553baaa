"""Exact and near-duplicate clustering by weighted MinHash over TF-IDF shingles.

Identical texts map to one node. Nodes that match on a band of consistent weighted samples share an
LSH bucket. Two nodes in a bucket get an edge if their exact weighted Jaccard similarity reaches the
threshold under either the full or the levelled weights described in ``SimilarityConfig``. Clusters
are the connected components of this graph. Candidate pairs are never materialized:

1. Each node is compared with the centre (most typical node) of each of its buckets. This connects
   a cluster of duplicates in time linear in its size.
2. Nodes in a bucket that are still disconnected, and not pruned by their weight bounds, are
   compared in tiles of bounded size, which emit only the edges that merge components.

Bucket sizes are not capped, so the result equals an all-pairs comparison within every bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm import arrays
from foldwright.llm.components import connected_components
from foldwright.llm.documents import ROW_KEY_EXPR
from foldwright.llm.shingle_vectors import (
    NUM_WEIGHTINGS,
    SimilarityConfig,
    build_shingle_vectors,
)
from foldwright.llm.tasks import stage_table
from foldwright.operators.lookup import Lookup
from foldwright.runtime import (
    IntSetting,
    materialize,
    materialize_with_count,
    release_driver_memory,
)

TILE_SHINGLES = IntSetting("spark.foldwright.tileShingles", 500_000)
# Fixed per-node overhead, measured in shingles, which also limits the number of nodes per tile.
NODE_SHINGLES = 8_000
LINK_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``cluster_id``, ``cluster_size`` and a ``kept`` flag for each input row.

    The cluster id is its smallest ``doc_id``, and exactly one row with that id is kept. Null and
    empty texts are duplicates of each other; other texts without words match only when identical.
    Rows are clustered by text, so repeated rows are duplicates but a repeated id has no effect. A
    row with a null id is kept only if all ids in its cluster are null; the cluster id is then null.
    """
    return _assign_clusters(docs, similarity).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_duplicate_clusters`` marks as kept, with all their columns."""
    decisions = Lookup.measure(
        _assign_clusters(docs, similarity)
        .where("cluster_size > 1")
        .groupBy(F.expr("struct(doc_id, row_hash) AS key"))
        .agg(F.expr("bool_or(kept) AS one_stays"), F.expr("bool_and(kept) AS all_stay"))
        .where("NOT all_stay")
        .drop("all_stay"),
        ["key"],
    )
    rows = decisions.attach(
        docs.selectExpr("struct(*) AS row", f"{ROW_KEY_EXPR} AS key"), ["key"]
    )
    deduplicated = rows.where("one_stays IS NULL")
    # Rows with the same id and text share a join key, so they are deduplicated separately.
    if not decisions.table.where("one_stays").isEmpty():
        deduplicated = deduplicated.union(
            rows.where("one_stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    release_driver_memory(docs.sparkSession)
    vectors = stage_table(build_shingle_vectors(docs, similarity), "shingle-vectors")
    components = _find_similarity_components(
        vectors.where("size > 0"), similarity.cutoff
    )
    rows = _with_component(
        vectors.select("row_id", "doc_id", "row_hash", "node"), components
    )
    clusters = rows.groupBy("component").agg(
        F.expr(
            "min(struct(doc_id IS NULL AS unnamed, doc_id, row_hash, row_id)) AS first"
        ),
        F.expr("count(*) AS members"),
    )
    duplicate_clusters = Lookup.measure(clusters.where("members > 1"), ["component"])
    return duplicate_clusters.attach(rows, ["row_id"]).selectExpr(
        "doc_id",
        "row_hash",
        "coalesce(first.doc_id, doc_id) AS cluster_id",
        "coalesce(members, 1) AS cluster_size",
        "members IS NULL OR row_id = first.row_id AS kept",
    )


def _find_similarity_components(vectors: DataFrame, cutoff: float) -> Lookup:
    members = vectors.selectExpr(
        "explode(buckets) AS bucket", "node", "shared", "own", "size"
    )
    # The text with the most common shingles is likely the original, so use it as the centre.
    rarity_expr = "(shared[0] + own[0]) / size"
    centres = members.groupBy("bucket").agg(
        F.expr(
            f"min(struct({rarity_expr} AS rarity, node, shared, own, size)) AS centre"
        ),
        F.expr("count(*) AS members"),
    )
    non_centres = (
        Lookup.measure(centres.where("members > 1").drop("members"), ["bucket"])
        .attach(members, ["node"], how="inner")
        .where("node != centre.node")
    )
    edges = materialize(
        _compare_candidates(_group_by_centre(non_centres, cutoff), vectors, cutoff)
    )
    components = connected_components(edges)
    unmerged = _group_unmerged_buckets(
        _with_component(non_centres.drop("centre"), components), cutoff
    )
    new_edges, new_edge_count = materialize_with_count(
        _compare_candidates(unmerged, vectors, cutoff)
    )
    if new_edge_count == 0:
        return components
    return connected_components(components.table.toDF("a", "b").union(new_edges))


def _with_component(rows: DataFrame, components: Lookup) -> DataFrame:
    joined = components.attach(rows, rows.columns)
    return joined.withColumn("component", F.coalesce("component", "node"))


def _build_any_weighting_sql(condition: str) -> str:
    """Build SQL that ORs ``condition`` over all weightings, substituting each index for ``[k]``."""
    return " OR ".join(
        f"({condition.replace('[k]', f'[{k}]')})" for k in range(NUM_WEIGHTINGS)
    )


def _build_min_per_weighting_sql(column: str) -> str:
    return f"array({', '.join(f'min({column}[{k}])' for k in range(NUM_WEIGHTINGS))})"


def _group_by_centre(non_centres: DataFrame, cutoff: float) -> DataFrame:
    """Build one candidate group per centre, with the centre as its only probe."""
    max_overlap_expr = "least(shared[k], centre.shared[k])"
    min_union_expr = "greatest(shared[k], centre.shared[k]) + own[k] + centre.own[k]"
    stack_expr = "stack(2, node, size, false, centre.node, centre.size, true) AS (node, size, is_probe)"
    return (
        non_centres.where(
            _build_any_weighting_sql(
                f"{max_overlap_expr} >= {cutoff} * ({min_union_expr})"
            )
        )
        .selectExpr("centre.node AS group_id", stack_expr)
        .distinct()
        .withColumn("component", F.col("node"))
    )


def _group_unmerged_buckets(members: DataFrame, cutoff: float) -> DataFrame:
    """Build a group per multi-component bucket; nodes outside its largest component are probes."""
    total = F.zip_with("shared", "own", lambda shared, exclusive: shared + exclusive)
    bounds = {"least_own": F.col("own"), "least_total": total}
    min_aggs = [
        F.expr(f"{_build_min_per_weighting_sql(name)} AS {name}") for name in bounds
    ]
    component_stats = (
        members.withColumns(bounds)
        .groupBy("bucket", "component")
        .agg(F.expr("count(*) AS nodes"), *min_aggs)
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.expr("max(struct(nodes, component)).component AS largest"),
        F.expr("count(*) AS parts"),
        *min_aggs,
    )
    # A union contains all of one text plus the shingles exclusive to the other. Without this bound,
    # variants of a large cluster that just miss the threshold would be compared with every member.
    min_union_expr = "own[k] + greatest(shared[k] + least_own[k], least_total[k])"
    return (
        Lookup.measure(buckets.where("parts > 1"), ["bucket"])
        .attach(members, ["node"], how="inner")
        .where(_build_any_weighting_sql(f"shared[k] >= {cutoff} * ({min_union_expr})"))
        .withColumn("is_probe", F.expr("component != largest"))
        .selectExpr("bucket AS group_id", "node", "size", "is_probe", "component")
    )


def _compare_candidates(
    groups: DataFrame, vectors: DataFrame, cutoff: float
) -> DataFrame:
    """Compare the probes of each group with all of its nodes, and return edges ``(a, b)``.

    Each group is split into partitions of bounded size, with probe partitions first. A tile is a
    pair of partitions, at least one of which holds probes; a small enough group is a single tile.
    """
    groups, max_shingles = materialize(groups), TILE_SHINGLES.get(groups.sparkSession)
    load_expr = f"(size + {NODE_SHINGLES}) / {max_shingles}"
    partition_counts = groups.groupBy("group_id").agg(
        F.expr(f"ceil(sum(if(is_probe, {load_expr}, 0))) AS probe_parts"),
        F.expr(
            f"if(sum({load_expr}) <= 1, 0, ceil(sum(if(is_probe, 0, {load_expr})))) AS other_parts"
        ),
        F.expr("count(*) AS nodes"),
    )
    probe_part_expr = "pmod(xxhash64(node), probe_parts)"
    other_part_expr = "probe_parts + pmod(xxhash64(node), other_parts)"
    paired_parts_expr = "sequence(0, probe_parts - 1 + if(is_probe, other_parts, 0))"
    tiles = (
        Lookup.measure(
            partition_counts.where("probe_parts > 0 AND nodes > 1"), ["group_id"]
        )
        .attach(groups, ["node"], how="inner")
        .selectExpr(
            "*",
            f"if(is_probe OR other_parts = 0, {probe_part_expr}, {other_part_expr}) AS part",
        )
        .selectExpr(*groups.columns, "part", f"explode({paired_parts_expr}) AS partner")
        .selectExpr(
            "*", "least(part, partner) AS low", "greatest(part, partner) AS high"
        )
    )
    return (
        tiles.join(
            vectors.select("node", "shared", "own", "shingles", "weights"), "node"
        )
        .groupBy("group_id", "low", "high")
        .applyInArrow(lambda tile: _find_spanning_edges(tile, cutoff), "a long, b long")
    )


def _find_spanning_edges(tile: pa.Table, cutoff: float) -> pa.Table:
    """Return the edges that merge components in a tile; there are always fewer edges than nodes."""
    columns = "node", "is_probe", "part", "low", "high"
    nodes, is_probe, part, low, high = (tile[name].to_numpy() for name in columns)
    shared, exclusive = (
        np.stack(tile[name].to_numpy(), axis=1) for name in ("shared", "own")
    )
    shingles, offsets = arrays.lists_of(tile["shingles"], np.uint64)
    weights = (
        arrays.lists_of(tile["weights"], np.float64)[0].reshape(-1, NUM_WEIGHTINGS).T
    )
    codes, unique_shingles = arrays.factorize(shingles)
    sizes = np.diff(offsets)
    totals = shared + exclusive
    probe_weights = np.zeros(len(unique_shingles))
    components = tile["component"].to_numpy().copy()
    is_pending = part == high
    edges = []

    for probe in np.flatnonzero(is_probe & (part == low)):
        is_pending[probe] = False
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        for k in range(NUM_WEIGHTINGS):
            # Minimum overlap for overlap / (sum of both totals - overlap) to reach the cutoff.
            min_overlap = (totals[k] + totals[k, probe]) * cutoff / (1 + cutoff)
            can_match = np.minimum(shared[k], shared[k, probe]) >= min_overlap
            candidates = np.flatnonzero(
                is_pending & can_match & (components != components[probe])
            )
            if len(candidates) == 0:
                continue
            shingle_indices = arrays.concat_ranges(
                offsets[candidates], sizes[candidates]
            )
            probe_weights[codes[probe_slice]] = weights[k, probe_slice]
            min_weights = np.minimum(
                weights[k][shingle_indices], probe_weights[codes[shingle_indices]]
            )
            probe_weights[codes[probe_slice]] = 0
            overlaps = arrays.list_sums(
                min_weights, arrays.lengths_to_offsets(sizes[candidates]), np.float64
            )
            matches = candidates[overlaps >= min_overlap[candidates]]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges += [
                {"a": nodes[probe], "b": node} for node in nodes[matches[first_indices]]
            ]
            components[np.isin(components, matched_components)] = components[probe]
    return pa.Table.from_pylist(edges, LINK_SCHEMA)
