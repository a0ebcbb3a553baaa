"""Tests that recomputing lost shuffle output, as after executor loss, gives the same results."""

import pytest

from foldwright.llm.blocks import BLOCK_BYTES, MAX_DIRECT_SHUFFLE_BLOCKS
from foldwright.llm.licenses import scan_licenses
from foldwright.llm.mixing import schedule
from foldwright.llm.repeated_spans import remove_repeated_spans
from foldwright.llm.shingle_vectors import SimilarityConfig, build_shingle_vectors
from tests.llm.corpus import sorted_tuples, documents, replace_words, generate_text

OPERATORS = {
    "repeated spans": remove_repeated_spans,
    "shingle vectors": lambda docs_df: build_shingle_vectors(
        docs_df, SimilarityConfig()
    ),
    "mixture": lambda docs_df: schedule(
        docs_df.selectExpr("*", "doc_id % 3 AS source")
    ),
    "licenses": scan_licenses,
}


class ShuffleTracker:
    """Track the map outputs of shuffles registered after this object is created."""

    def __init__(self, spark):
        self.context = spark.sparkContext._jsc.sc()
        self.tracker, self.first = (
            self.context.env().mapOutputTracker(),
            self.context.newShuffleId(),
        )

    def outputs(self):
        for shuffle_id in range(self.first, self.context.newShuffleId()):
            shuffle = self.tracker.shuffleStatuses().get(shuffle_id)
            statuses = list(shuffle.get().mapStatuses()) if shuffle.isDefined() else []
            yield from (
                (shuffle_id, map_index, s.location())
                for map_index, s in enumerate(statuses)
                if s
            )

    def lose_half(self):
        for shuffle_id, map_index, location in list(self.outputs()):
            if map_index % 2 == 0:
                self.tracker.unregisterMapOutput(shuffle_id, map_index, location)


def assert_recovers(spark, operator):
    rows = [
        (n % 140, f"{replace_words(generate_text(n % 50, 80), [n % 7])} MIT License")
        for n in range(150)
    ]
    tracker = ShuffleTracker(spark)
    result_df = operator(documents(spark, [*rows, *rows[:5], (None, None)]))
    expected = sorted_tuples(result_df.collect())
    tracker.lose_half()
    remaining_outputs = {output[:2] for output in tracker.outputs()}
    assert sorted_tuples(result_df.collect()) == expected
    assert {output[:2] for output in tracker.outputs()} - remaining_outputs


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operators_recover_from_partial_shuffle_loss(spark, configure, operator):
    configure(BLOCK_BYTES.key, 20_000)
    assert_recovers(spark, operator)


def test_multi_stage_shuffle_recovers_from_partial_loss(spark, configure):
    configure(BLOCK_BYTES.key, 20_000)
    configure(MAX_DIRECT_SHUFFLE_BLOCKS.key, 1)
    assert_recovers(spark, remove_repeated_spans)
