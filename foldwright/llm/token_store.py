"""Store a corpus as entropy-coded token ids, sorted by ``doc_id`` or by custom sort keys.

    FOLDER/blocks/part-*.parquet   one shard per file and one rANS block per row, with the ids
                                   and lengths of the complete documents in the block
    FOLDER/manifest.json           the frequency table shared by all blocks, and the shard sizes

Parquet is only a container format. It lets Spark commit shards on any file system, rewrite a shard
after executor loss, and distribute blocks across readers. The manifest is written last, so a store
that can be opened is complete.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm import arrays, rans
from foldwright.llm.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    stage_table,
    write_table,
)
from foldwright.llm.tokenizing import Vocabulary, tokenize
from foldwright.sources import files

FORMAT = "foldwright-rans-1"
BLOCK_SCHEMA = (
    "shard int, offset long, n_tokens long, first_id long, last_id long, doc_ids array<long>,"
    " lengths array<long>, block binary"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Encoded blocks don't compress further, and a reader holds a whole row group in memory.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenStore:
    """A finished store: where it is, its frequency table, and the tokens in each shard."""

    spark: SparkSession = field(repr=False)
    path: str
    table: rans.FrequencyTable = field(repr=False)
    shard_sizes: list[int] = field(repr=False)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        vocabulary: Vocabulary,
        *,
        order_by: Sequence[Column] = (),
        block_tokens: int = 2**21,
        shard_tokens: int = 2**24,
    ) -> Self:
        """Tokenize each text once, count token frequencies, and write the store to a new directory.

        Every row is written; a null or empty text is stored as just the end id. Rows are sorted
        ascending by ``order_by`` and then by id, nulls first, with ties broken deterministically by
        a hash of the tokens. ``block_tokens`` and ``shard_tokens`` are target sizes: documents are
        never split, so a very long one produces an oversized block.
        """
        spark = docs.sparkSession
        id_type = vocabulary.id_type
        sort_keys = {f"key_{i}": key for i, key in enumerate(order_by)}
        tokens = stage_table(tokenize(docs, vocabulary, **sort_keys), "token-ids")
        counts = _count_tokens(tokens, vocabulary.size, id_type)
        freq_table = rans.FrequencyTable.from_counts(counts)
        total_tokens = int(counts.sum())
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_tokens / block_tokens),
        )
        shard_count = max(1, parallelism, math.ceil(total_tokens / shard_tokens))

        sort_cols = [*sort_keys, "doc_id", F.xxhash64("ids")]
        sorted_tokens = tokens.repartitionByRange(
            shard_count, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        blocks = map_partitions(
            sorted_tokens.select(
                "doc_id", "ids", F.spark_partition_id().alias("shard")
            ),
            lambda batches: _encode_shard(batches, freq_table, id_type, block_tokens),
            BLOCK_SCHEMA,
        )
        written_blocks = write_table(blocks, f"{path}/blocks", **PARQUET_WRITE_OPTIONS)
        sizes = _shard_sizes(written_blocks)
        manifest = {
            "format": FORMAT,
            "tokenizer_sha256": vocabulary.digest,
            "end_id": vocabulary.end_id,
            "shard_sizes": sizes,
            "slots": freq_table.slots.tolist(),
        }
        files.write_json(spark, f"{path}/manifest.json", manifest)
        return cls(spark, path, freq_table, sizes)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open a store and validate its shard sizes against the manifest."""
        manifest = files.read_json(spark, f"{path}/manifest.json")
        if manifest["format"] != FORMAT:
            raise ValueError(f"{path} has the unknown format {manifest['format']}.")
        freq_table = rans.FrequencyTable(np.array(manifest["slots"], np.uint64))
        store = cls(spark, path, freq_table, manifest["shard_sizes"])
        if _shard_sizes(store.blocks()) != store.shard_sizes:
            raise ValueError(f"The shards in {path} aren't those of its manifest.")
        return store

    def blocks(self) -> DataFrame:
        """Read the encoded blocks. ``offset`` is a block's token offset within its shard."""
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(f"{self.path}/blocks")

    def read(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Decode all documents, or only those in the inclusive id range ``between``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` including the end id,
        and ``ids`` as little-endian uint32 values. A range query reads only blocks whose id range
        overlaps it, which are few if the store is sorted by id, and decodes each from the nearest
        checkpoint. A corrupt block fails the job.
        """
        blocks = self.blocks()
        freq_table = self.table
        shard_starts = arrays.lengths_to_offsets(self.shard_sizes)
        if between:
            min_id, max_id = between
            blocks = blocks.where(
                (blocks.last_id >= min_id) & (blocks.first_id <= max_id)
            )

        def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_chunks(batches, "block"):
                for row in chunk.to_pylist():
                    yield _decode_block(
                        row, freq_table, shard_starts[row["shard"]], between
                    )

        return map_partitions(blocks, decode_partition, DOCUMENT_SCHEMA)


def _count_tokens(tokens: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts += np.bincount(
                arrays.lists_of(chunk["ids"], id_type)[0], minlength=vocab_size
            )
        yield {"token": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition_tokens, "token long, n long"
    )
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _shard_sizes(blocks: DataFrame) -> list[int]:
    sizes = dict(blocks.groupBy("shard").sum("n_tokens").collect())
    return [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    freq_table: rans.FrequencyTable,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[Columns]:
    offset = 0
    for rows in _rebatch(batches, block_tokens * id_type.itemsize):
        ids, offsets = arrays.lists_of(rows["ids"], id_type)
        yield {
            "shard": [rows["shard"][0]],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "first_id": [pc.min(rows["doc_id"])],
            "last_id": [pc.max(rows["doc_id"])],
            "doc_ids": [rows["doc_id"].to_pylist()],
            "lengths": [np.diff(offsets)],
            "block": [rans.encode(ids, freq_table)],
        }
        offset += len(ids)


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup consecutive rows into tables of about ``target_bytes``, across batch boundaries."""
    buffer = []
    for chunk in iter_chunks(batches, "ids", math.ceil(target_bytes / 8)):
        buffer.append(chunk)
        if sum(rows["ids"].nbytes for rows in buffer) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _decode_block(
    row: Columns,
    freq_table: rans.FrequencyTable,
    shard_start: int,
    between: tuple[int, int] | None,
) -> Columns:
    doc_ids = pa.array(row["doc_ids"], pa.int64())
    selected_idx = np.arange(len(doc_ids))
    if between:
        in_range = pc.and_(
            pc.greater_equal(doc_ids, between[0]), pc.less_equal(doc_ids, between[1])
        )
        selected_idx = np.flatnonzero(
            in_range.fill_null(False).to_numpy(zero_copy_only=False)
        )
    start, stop = (
        (selected_idx[0], selected_idx[-1] + 1) if len(selected_idx) else (0, 0)
    )
    offsets = arrays.lengths_to_offsets(row["lengths"])[start : stop + 1]
    ids = rans.decode(row["block"], freq_table, offsets[0], offsets[-1])
    columns = {
        "doc_id": doc_ids[start:stop],
        "start": shard_start + row["offset"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": arrays.to_binary_array(ids, offsets - offsets[0]),
    }
    if len(selected_idx) == stop - start:
        return columns
    return {name: column.take(selected_idx - start) for name, column in columns.items()}
