"""Tests that token IDs round-trip losslessly through the rANS-encoded token store."""

import math
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwright.llm import queries, rans
from foldwright.llm.documents import get_storage_sort_keys
from foldwright.llm.token_store import TokenStore
from foldwright.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpus import awkward_documents, sorted_tuples, documents, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.1é日😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.TOKENIZER_FILE, end_id=0)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def both_ways(request):
    vocabulary = Vocabulary.from_file(request.param, end_id=0)
    return Encoder(vocabulary.definition, vocabulary.id_type), reference_encoder(
        vocabulary
    )


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    encoder, encode_full_text = both_ways
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(encode_full_text, texts)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 9000),
    st.sampled_from([1, 2, 300, 200_000]),
    st.integers(1, 9),
    st.data(),
)
def test_decodes_any_slice_of_block(n_tokens, vocab_size, segment_steps, data):
    tokens = np.random.default_rng(n_tokens).zipf(1.2, n_tokens) % vocab_size
    freq_table = rans.FrequencyTable.from_counts(
        np.bincount(tokens, minlength=vocab_size)
    )
    block = rans.encode(tokens, freq_table, segment_steps)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, n_tokens)] * 2)))
    assert rans.decode(block, freq_table).tolist() == tokens.tolist()
    assert (
        rans.decode(block, freq_table, start, stop).tolist()
        == tokens[start:stop].tolist()
    )


def test_encoded_size_is_close_to_entropy_bound():
    tokens = np.random.default_rng(0).zipf(1.1, 1_500_000) % 50_000
    counts = np.bincount(tokens)
    entropy_bits = -sum(n * math.log2(n / len(tokens)) for n in counts if n)
    assert (
        len(rans.encode(tokens, rans.FrequencyTable.from_counts(counts)))
        < 1.02 * entropy_bits / 8
    )


def test_detects_corrupt_blocks_and_mismatched_frequency_tables():
    tokens = np.arange(5000) % 7
    freq_table = rans.FrequencyTable.from_counts(np.bincount(tokens, minlength=9))
    block = rans.encode(tokens, freq_table)
    # Flip a bit to simulate corruption; the second case masks it with a recomputed checksum.
    body = block[:500] + bytes([block[500] ^ 1]) + block[501:-4]
    for corrupt_block in (
        body + block[-4:],
        body + rans.TRAILER.pack(zlib.crc32(body)),
        block[:9],
    ):
        with pytest.raises(ValueError):
            rans.decode(corrupt_block, freq_table)
    with pytest.raises(rans.CorruptBlockError, match="frequency table"):
        rans.decode(block, rans.FrequencyTable.from_counts(np.arange(9)))
    with pytest.raises(ValueError, match="no slot"):
        rans.encode(np.array([8]), freq_table)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, vocabulary, tmp_path):
    rows = awkward_documents() + [
        (n * 7 % 300, generate_text(n, n)) for n in range(300)
    ]
    options = {"block_tokens": 9000, "shard_tokens": 150_000}
    TokenStore.write(documents(spark, rows), str(tmp_path), vocabulary, **options)
    store = TokenStore.open(spark, str(tmp_path))
    encode = reference_encoder(vocabulary)
    stored_rows = sorted(store.read().collect(), key=lambda row: row.start)

    assert store.blocks().count() > len(store.shard_sizes) > 2
    assert sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == sorted_tuples((doc_id, [*encode(text), 0]) for doc_id, text in rows)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        n for n, _ in rows if n is not None
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    for low, high in [(100, 140), (-(2**63), 0), (5000, 6000)]:
        expected = [row for row in stored_rows[3:] if low <= row.doc_id <= high]
        assert sorted_tuples(
            store.read(between=(low, high)).collect()
        ) == sorted_tuples(expected)


def test_store_can_preserve_parquet_row_order(spark, vocabulary, tmp_path):
    rows = [(n * 37 % 90, generate_text(n, n)) for n in range(90)] + [
        (None, None),
        (5, ""),
        (5, ""),
    ]
    (tmp_path / "docs").mkdir()
    for part, part_rows in {
        "00002": rows[:10],
        "99999": rows[10:80],
        "100000": rows[80:],
    }.items():
        doc_ids, texts = zip(*part_rows)
        table = pa.table(
            {"doc_id": doc_ids, "text": texts, "_metadata": texts, "key_0": texts}
        )
        pq.write_table(table, tmp_path / f"docs/part-{part}.parquet", row_group_size=7)
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    options = {
        "order_by": get_storage_sort_keys(docs_df),
        "block_tokens": 900,
        "shard_tokens": 4000,
    }
    store = TokenStore.write(docs_df, f"{tmp_path}/tokens", vocabulary, **options)
    stored_rows = store.read().orderBy("start").collect()
    encode = reference_encoder(vocabulary)

    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    for low, high in [(5, 5), (20, 60), (9, 2)]:
        expected = [row for row in stored_rows if row.doc_id in range(low, high + 1)]
        assert sorted_tuples(
            store.read(between=(low, high)).collect()
        ) == sorted_tuples(expected)


def test_non_parquet_sources_have_no_storage_sort_keys(spark, tmp_path):
    docs_df = documents(spark, [(1, "a")])
    docs_df.write.json(f"{tmp_path}/docs")
    assert (
        get_storage_sort_keys(docs_df)
        == get_storage_sort_keys(spark.read.json(f"{tmp_path}/docs"))
        == []
    )


def test_shard_decodes_without_spark_and_missing_shard_raises(
    spark, vocabulary, tmp_path
):
    store = TokenStore.write(
        documents(spark, [(2, "b"), (1, "a")]), str(tmp_path), vocabulary
    )
    (path,) = Path(tmp_path, "blocks").glob("part-*.parquet")
    shard = pq.read_table(path)
    encode = reference_encoder(vocabulary)
    decoded = rans.decode(shard["block"][0].as_py(), store.table)
    assert decoded.tolist() == [*encode("a"), 0, *encode("b"), 0]
    path.unlink()
    with pytest.raises(ValueError, match="manifest"):
        TokenStore.open(spark, str(tmp_path))


def test_empty_table_produces_empty_store(spark):
    assert queries.write_and_list_tokens(documents(spark, [])).collect() == []


def test_query_lists_every_document(spark, data_dir, vocabulary):
    encode = reference_encoder(vocabulary)
    start = 0
    expected = []
    for row in queries.table(spark, data_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*encode(row.text), 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_tuples(
        queries.stored_token_index(spark, data_dir).collect()
    ) == sorted_tuples(expected)
