"""Tests that blocks stay small under skew and that direct and relayed shuffles give the same results."""

from collections import Counter

import numpy as np
import pytest

from foldwright.llm.blocks import (
    BLOCK_BYTES,
    MAX_DIRECT_SHUFFLE_BLOCKS,
    PartitionedCorpus,
    LookupExchange,
)
from foldwright.llm.words import TextSegments
from tests.helpers import get_physical_plan
from tests.llm.corpus import sorted_tuples, documents, generate_text


@pytest.mark.parametrize("without_relays", [1_000, 1])
def test_lookup_exchange_returns_global_word_counts(spark, configure, without_relays):
    configure(BLOCK_BYTES.key, 2_000)
    configure(MAX_DIRECT_SHUFFLE_BLOCKS.key, without_relays)

    def count_block_words(block):
        hashes, counts = np.unique(
            TextSegments.words(block.texts).hashes(), return_counts=True
        )
        return hashes, hashes, counts

    def sum_counts_by_hash(hashes, counts):
        codes = np.unique(hashes, return_inverse=True)[1]
        return np.bincount(codes, counts)[codes]

    def sum_counts_by_document(block):
        words = TextSegments.words(block.texts)
        counts = block.answers[0][np.unique(words.hashes(), return_inverse=True)[1]]
        return {"doc_id": block.doc_ids, "total": words.total(counts)}

    rows = [(n, generate_text(n, n % 50)) for n in range(200)]
    blocks = PartitionedCorpus.deal(documents(spark, rows))
    exchange = LookupExchange(
        count_block_words, (np.uint64, np.int32), sum_counts_by_hash, np.int64
    )
    totals_df = blocks.after(exchange).map(
        sum_counts_by_document, "doc_id long, total long"
    )
    counts = Counter(word for _, text in rows for word in text.split())
    assert dict(totals_df.collect()) == {
        n: sum(map(counts.get, text.split())) for n, text in rows
    }
    assert blocks.count > 20 and ("relay" in get_physical_plan(totals_df)) == (
        without_relays == 1
    )


def test_duplicate_rows_are_distributed_across_blocks(spark, configure):
    configure(BLOCK_BYTES.key, 10_000)
    rows = (
        [(n, generate_text(n, 5)) for n in range(500)]
        + [(7, generate_text(7, 5))] * 2_000
        + [(None, "")] * 999
    )

    def add_block_id(block):
        block_ids = [block.number] * len(block.texts)
        return {"doc_id": block.doc_ids, "text": block.texts, "n": block_ids}

    partitioned_df = PartitionedCorpus.deal(documents(spark, rows)).map(
        add_block_id, "doc_id long, text string, n int"
    )
    assert sorted_tuples(partitioned_df.drop("n").collect()) == sorted_tuples(rows)
    assert max(size for _, size in partitioned_df.groupBy("n").count().collect()) < 400
