"""Tests that the small- and large-graph paths find the same components, and small graphs need few Spark jobs."""

import random
from itertools import pairwise

import pytest

from foldwright.llm.components import connected_components
from foldwright.runtime import ROWS_PER_KEY, create_small_df


def collect_components(spark, edges):
    components = connected_components(create_small_df(spark, edges, "a long, b long"))
    return sorted(map(tuple, components.table.collect()))


def random_path_edges(nodes):
    return list(pairwise(random.Random(1).sample(nodes, len(nodes))))


@pytest.mark.parametrize("limit", [10, 1_000])
def test_handles_paths_stars_and_duplicate_edges(spark, configure, limit):
    configure(ROWS_PER_KEY.key, limit)
    star_edges = [(2**63 - 1, leaf) for leaf in range(100, 120)]
    edges = [
        *random_path_edges(range(12)),
        *star_edges,
        (-5, -(2**63)),
        (-(2**63), -5),
        (50, 50),
    ]
    star_component = [(node, 100) for node in [*range(101, 120), 2**63 - 1]]
    expected = [(-5, -(2**63)), *[(node, 0) for node in range(1, 12)], *star_component]
    assert collect_components(spark, edges) == expected


def test_empty_edge_list_returns_no_rows(spark):
    assert collect_components(spark, []) == []


def test_long_path_in_small_graph_runs_few_jobs(spark):
    sc, tag = spark.sparkContext, "long-chain"
    sc.addJobTag(tag)
    try:
        assert collect_components(spark, random_path_edges(range(2_000))) == [
            (n, 0) for n in range(1, 2_000)
        ]
    finally:
        sc.removeJobTag(tag)
    assert 0 < len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag)) <= 10
