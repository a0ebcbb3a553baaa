"""Tests that every prefix of a mixture deviates from the target weights by less than one block."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm import queries
from foldwright.llm.mixing import damped_sizes, mix, schedule
from foldwright.llm.pfair import SLOTS_PER_TASK, SourceShares, build_schedule
from foldwright.runtime import create_small_df
from tests.llm.corpus import (
    awkward_documents,
    sorted_tuples,
    generate_text,
    with_clashing_columns,
)

NAMES = st.text("abc", max_size=3)
WEIGHTS = {"web": 0.5, "books": 0.3, "code": 0.2}
ROWS = [
    (n, generate_text(n, n % 40), ["web", "web", "web", "books", "code"][n % 5])
    for n in range(600)
]


def create_source_df(spark, rows):
    schema = "doc_id long, text string, source string"
    return with_clashing_columns(create_small_df(spark, rows, schema))


def assert_proportional_schedule(sources, weights):
    block_counts = Counter()
    for elapsed, source in enumerate(sources, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * elapsed) < 1
            for name, weight in weights.items()
        )


def assert_valid_slots(chunks, block_chars):
    """Assert selected slots are contiguous, one block each, and only final blocks are partial."""
    selected = [chunk for chunk in chunks if chunk.selected]
    slots = sorted({(chunk.slot, chunk.source, chunk.block) for chunk in selected})
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    assert_proportional_schedule(
        [source for _, source, _ in slots], {c.source: c.target_weight for c in chunks}
    )
    assert all(chunk.release <= chunk.slot < chunk.deadline for chunk in selected)
    assert all(chunk.slot is None for chunk in chunks if not chunk.selected)
    spans_by_source = defaultdict(list)
    for chunk in chunks:
        assert chunk.block_offset + chunk.n_chars <= block_chars
        spans_by_source[chunk.source].append(
            (chunk.block * block_chars + chunk.block_offset, chunk.n_chars)
        )
    for starts, lengths in (zip(*sorted(spans)) for spans in spans_by_source.values()):
        assert list(starts) == [0, *accumulate(lengths[:-1])]


def brute_force_schedule(weights, slot_count):
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    periods = {
        name: sum(exact_weights.values()) / weight
        for name, weight in exact_weights.items()
    }
    block_counts, assignments = Counter(), []
    for slot in range(slot_count):
        deadline, name, release = min(
            (
                math.ceil((block_counts[name] + 1) * period),
                name,
                math.floor(block_counts[name] * period),
            )
            for name, period in periods.items()
            if math.floor(block_counts[name] * period) <= slot
        )
        assignments.append((name, block_counts[name], release, deadline, slot))
        block_counts[name] += 1
    return assignments


@settings(deadline=None)
@given(st.dictionaries(NAMES, st.integers(1, 40), min_size=1))
def test_schedule_stays_within_one_block_of_target_weights(raw_weights):
    assignments = list(
        SourceShares.of(raw_weights).turns(0, 2 * sum(raw_weights.values()))
    )
    assert [assignment.slot for assignment in assignments] == list(
        range(2 * sum(raw_weights.values()))
    )
    weights = {
        name: Fraction(weight, sum(raw_weights.values()))
        for name, weight in raw_weights.items()
    }
    assert_proportional_schedule(
        [assignment.source for assignment in assignments], weights
    )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(NAMES, st.floats(1e-3, 9) | st.integers(1, 40), min_size=1))
def test_schedule_resumes_from_any_slot(weights):
    shares = SourceShares.of(weights)
    expected = brute_force_schedule(weights, 130)
    for start in range(100):
        assignments = shares.turns(start, start + 30, shares.lows(0, start))
        assert list(assignments) == expected[start : start + 30]


def test_parallel_schedule_matches_sequential_schedule(spark, configure):
    configure(SLOTS_PER_TASK.key, 97)
    weights = {f"s{n}": 0.7**n for n in range(25)}
    schedule_df = build_schedule(spark, SourceShares.of(weights), 2000)
    assert schedule_df.rdd.getNumPartitions() == 21
    assert sorted_tuples(schedule_df.collect()) == sorted_tuples(
        brute_force_schedule(weights, 2000)
    )


def test_shares_preserve_exact_ratios_and_reject_invalid_weights():
    shares = SourceShares.of({"a": 2**0.5, "b": 1, "tiny": 1e-9, "none": 0})
    assert set(shares.parts) == {"a", "b", "tiny"}
    assert shares.parts["a"] / shares.parts["b"] == 2**0.5
    assert shares.parts["b"] == shares.parts["tiny"] * 10**9
    for weight in (-1, float("nan")):
        with pytest.raises(ValueError):
            SourceShares.of({"a": weight})


def test_schedules_source_with_tiny_weight(spark):
    rows = [(1, "x" * 300_000, "large"), (2, "yyy", "tiny")]
    chunks_df = schedule(
        create_source_df(spark, rows), {"large": 100_000, "tiny": 1}, block_chars=1
    )
    selected_counts = dict(
        chunks_df.where("selected").groupBy("source").count().collect()
    )
    assert selected_counts == {"large": 300_000, "tiny": 3}


def test_only_large_sources_are_damped():
    sizes = {"a": 400, "b": 50, "c": 50, "d": 0, "e": 0}
    assert damped_sizes(sizes) == sizes | {"a": 200}


def test_schedule_matches_weights_regardless_of_partitioning(spark, request):
    chunks = schedule(
        create_source_df(spark, ROWS), {**WEIGHTS, "absent": 9}, block_chars=100
    ).collect()
    assert_valid_slots(chunks, 100)
    assert {chunk.source: chunk.target_weight for chunk in chunks} == WEIGHTS
    assert {c.source for c in chunks if c.n_chars and not c.selected} == {"web", "code"}
    rebuilt_texts = defaultdict(str)
    for chunk in sorted(
        chunks, key=lambda c: (c.slot if c.selected else math.inf, c.block)
    ):
        rebuilt_texts[chunk.doc_id] += ROWS[chunk.doc_id][1][chunk.doc_offset :][
            : chunk.n_chars
        ]
    assert rebuilt_texts == {doc_id: text for doc_id, text, _ in ROWS}

    request.getfixturevalue("as_if_large")
    repartitioned_chunks = schedule(
        create_source_df(spark, ROWS[::-1]), WEIGHTS, block_chars=100
    ).collect()
    assert sorted_tuples(repartitioned_chunks) == sorted_tuples(chunks)


def test_mix_returns_full_rows_in_slot_order(spark):
    docs_df = create_source_df(spark, ROWS)
    first_chunks_df = schedule(docs_df, WEIGHTS, block_chars=100).where(
        "selected AND doc_offset = 0"
    )
    mixed_df = mix(docs_df, WEIGHTS, block_chars=100)
    assert mixed_df.dtypes == docs_df.dtypes
    assert [row[:3] for row in mixed_df.collect() if row.text] == [
        ROWS[chunk.doc_id]
        for chunk in first_chunks_df.where("n_chars > 0")
        .orderBy("slot", "block_offset")
        .collect()
    ]


def test_handles_edge_case_rows(spark):
    sources = [None, "a", "unwanted"]
    rows = [(*row, sources[n // 2 % 3]) for n, row in enumerate(awkward_documents())]
    chunks = schedule(
        create_source_df(spark, rows), {"": 1, "a": 3}, block_chars=512
    ).collect()
    assert_valid_slots(chunks, 512)
    assert sorted_tuples(
        [c.doc_id] for c in chunks if c.doc_offset == 0
    ) == sorted_tuples(r[:1] for r in rows)
    excluded = {
        (c.target_weight, c.slot, c.selected) for c in chunks if c.source == "unwanted"
    }
    assert excluded == {(0, None, False)}


def test_block_with_many_null_texts_preserves_all_rows(spark, as_if_large):
    rows = [(n, None, "a" if n % 3 else "blank") for n in range(300)] + [
        (300, "text", "a")
    ]
    chunks = schedule(create_source_df(spark, rows)).select("doc_id", "slot").collect()
    assert sorted_tuples(chunks) == sorted_tuples(
        (n, 0 if source == "a" else None) for n, _, source in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_nothing_is_selected_without_text(spark, rows):
    assert schedule(create_source_df(spark, rows)).count() == len(rows)
    assert mix(create_source_df(spark, rows)).collect() == []


def test_query_schedules_every_character(spark, data_dir):
    chunks = queries.source_mixture(spark, data_dir).collect()
    assert_valid_slots(chunks, 4096)
    total_chars = (
        queries.table(spark, data_dir, "documents")
        .selectExpr("sum(length(text))")
        .first()[0]
    )
    assert sum(chunk.n_chars for chunk in chunks) == total_chars
    assert sum(chunk.n_chars for chunk in chunks if chunk.selected) > 0.9 * total_chars
