"""Tests for near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from foldwright.llm import queries
from foldwright.llm.arrays import mix64
from foldwright.llm.blocks import BLOCK_BYTES
from foldwright.llm.components import connected_components
from foldwright.llm.near_duplicates import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from foldwright.llm.shingle_vectors import SimilarityConfig
from foldwright.llm.weighted_sampling import weighted_minhashes
from foldwright.runtime import create_small_df
from tests.llm.corpus import (
    awkward_documents,
    sorted_tuples,
    documents,
    replace_words,
    generate_text,
)


def tf_idf(texts, min_doc_fraction):
    term_freqs = {}
    for text in texts:
        words = text.lower().encode().split()
        starts = range(max(len(words) - 4, bool(words)))
        term_freqs[text] = Counter(tuple(words[start : start + 5]) for start in starts)
    doc_freqs = Counter(
        shingle for shingles in term_freqs.values() for shingle in shingles
    )
    doc_freqs = {
        shingle: max(freq, min_doc_fraction * len(term_freqs))
        for shingle, freq in doc_freqs.items()
    }
    return {
        text: {
            s: n * (1 + math.log((1 + len(term_freqs)) / (1 + doc_freqs[s])))
            for s, n in tf.items()
        }
        for text, tf in term_freqs.items()
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def similar_pairs(vectors, threshold):
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}

    def is_similar(a, b):
        overlap = sum(
            min(vectors[a][s], vectors[b][s]) for s in vectors[a].keys() & vectors[b]
        )
        return (
            overlap > 0
            and overlap >= threshold * (totals[a] + totals[b] - overlap) - 1e-9
        )

    return [pair for pair in combinations(vectors, 2) if is_similar(*pair)]


def brute_force_clusters(rows, threshold=0.8):
    texts = {text or "" for _, text in rows}
    full_idf_pairs, capped_idf_pairs = (
        similar_pairs(tf_idf(texts, fraction), threshold) for fraction in (0, 0.25)
    )
    components = find_connected_components(texts, full_idf_pairs + capped_idf_pairs)
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in components[text or ""]
        ]
        yield doc_id, min((n for n in member_ids if n is not None), default=None), len(
            member_ids
        )


def assert_clusters(clusters_df, rows, threshold=0.8):
    actual = clusters_df.collect()
    assert sorted_tuples(row[:3] for row in actual) == sorted_tuples(
        brute_force_clusters(rows, threshold)
    )
    assert all(row.doc_id == row.cluster_id for row in actual if row.kept)
    assert sum(row.cluster_size for row in actual if row.kept) == len(rows)
    return {row.doc_id: row.cluster_id for row in actual}


@pytest.mark.parametrize("scale", [1.0, 1.25, 3.0])
def test_minhash_collision_rate_matches_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    elements = mix64(np.arange(60, dtype=np.uint64))
    a = np.append(rng.uniform(0.5, 20, 55), np.zeros(5))
    b = np.concatenate([np.zeros(3), a[3:30] * scale, a[30:55], np.ones(5)])
    signatures = weighted_minhashes(
        np.append(elements[a > 0], elements[b > 0]),
        np.append(a[a > 0], b[b > 0]),
        np.array([0, 55, 112]),
        4000,
    )
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.025)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(60)] + [(500, n) for n in range(400, 600)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).table.collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    )


def test_clusters_duplicates_but_not_pages_sharing_only_boilerplate(spark):
    text = generate_text(1, 300)
    boilerplate = generate_text(2, 200)
    rows = [(5, text), (3, replace_words(text, [100])), (8, text.upper()), (9, text)]
    rows += [(10, replace_words(text, range(0, 300, 20)))]
    rows += [
        (100 + n, f"{boilerplate} {generate_text(100 + n, 15)}") for n in range(40)
    ]
    clusters = assert_clusters(find_duplicate_clusters(documents(spark, rows)), rows)
    assert {n: cluster for n, cluster in clusters.items() if n != cluster} == {
        5: 3,
        8: 3,
        9: 3,
    }


def test_skewed_lsh_buckets_preserve_connectivity(spark, configure, as_if_large):
    # Each variant shares 87% of its shingles with the base text, so they all form one cluster.
    configure(BLOCK_BYTES.key, 20_000)
    configure(TILE_SHINGLES.key, 8_000)
    base_text = generate_text(1, 500)
    rows = [(0, base_text)] + [
        (1000 + n, generate_text(1000 + n, 5)) for n in range(400)
    ]
    for n in range(1, 41):
        variant = f"{base_text} {generate_text(n + 1, 75)}"
        rows += [(2 * n, variant), (2 * n + 1, f"{variant} again")]
    config = SimilarityConfig(bands=4, rows_per_band=1)
    clusters = assert_clusters(
        find_duplicate_clusters(documents(spark, rows), config), rows
    )
    assert all(clusters[2 * n + 1] == clusters[2 * n] == 0 for n in range(1, 41))


def test_finds_duplicate_pairs_among_lsh_false_positives(spark, configure, as_if_large):
    # Only texts in the same pair meet the threshold, but they share buckets with all other pairs.
    configure(BLOCK_BYTES.key, 20_000)
    configure(TILE_SHINGLES.key, 8_000)
    base_text = generate_text(1, 500)
    rows = [(0, base_text)] + [
        (1000 + n, generate_text(1000 + n, 5)) for n in range(400)
    ]
    for n in range(1, 41):
        variant = f"{base_text} {generate_text(n + 1, 150)}"
        rows += [(2 * n, variant), (2 * n + 1, f"{variant} again")]
    config = SimilarityConfig(bands=4, rows_per_band=1)
    clusters = assert_clusters(
        find_duplicate_clusters(documents(spark, rows), config), rows
    )
    assert all(clusters[2 * n + 1] == 2 * n for n in range(1, 41))


def test_finds_near_duplicates_in_large_cluster_and_with_boilerplate_prefix(spark):
    text = generate_text(1, 300)
    article = generate_text(2, 100)
    boilerplate = generate_text(3, 30)
    rows = [
        (n, replace_words(text, random.Random(n).sample(range(300), 6), n))
        for n in range(1, 101)
    ]
    rows += [(0, text), (200, article), (201, f"{boilerplate} {article}")]
    rows += [
        (1000 + n, f"{boilerplate} {generate_text(1000 + n, 30)}") for n in range(100)
    ]
    rows += [(2000 + n, generate_text(2000 + n, 5)) for n in range(300)]
    clusters = assert_clusters(find_duplicate_clusters(documents(spark, rows)), rows)
    duplicates = {n: cluster for n, cluster in clusters.items() if n != cluster}
    assert duplicates == {**dict.fromkeys(range(1, 101), 0), 201: 200}


def test_clusters_successive_edits_transitively(spark):
    rows = [(0, generate_text(1, 400))]
    for n in range(1, 25):
        rows.append(
            (n, replace_words(rows[-1][1], random.Random(n).sample(range(400), 4), n))
        )
    assert set(
        assert_clusters(find_duplicate_clusters(documents(spark, rows)), rows).values()
    ) == {0}


def test_handles_edge_case_rows(spark):
    rows = [*awkward_documents(), (9500, generate_text(9011, 199_000)), (9501, "X")]
    clusters = assert_clusters(find_duplicate_clusters(documents(spark, rows)), rows)
    assert [clusters[n] for n in (9002, 9003, 9500, 9501)] == [9001, 9003, 9011, 9004]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    c = generate_text(3, 200)
    docs_df = documents(
        spark,
        [(2, a), (1, replace_words(a, [9])), (3, b), (3, b), (None, b), (None, c)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted_tuples(row[:2] for row in deduped_df.collect()) == [
        (1, replace_words(a, [9])),
        (3, b),
        (None, c),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_clusters(find_duplicate_clusters(documents(spark, rows)), rows)


def test_query_clusters_every_document(spark, data_dir):
    rows = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_clusters(queries.near_duplicate_clusters(spark, data_dir), rows)
