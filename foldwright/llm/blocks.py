"""Batched corpus-wide lookups over documents partitioned into blocks.

Some operators need a corpus-wide value for every shingle or window of every text. One row per key
would be many times larger than the corpus, and hot keys would cause skew. Instead, documents are
partitioned into blocks of a few megabytes. Each block sends one request per distinct key, requests
are shuffled to buckets as packed arrays, and responses return in request order without their keys.
A bucket therefore receives a key at most once per block, however frequent the key is.

There are as many buckets as blocks, so in a very large corpus a block would average less than one
request per bucket. In that case the shuffle takes two hops, through relays that combine the arrays
of many blocks.

All lookups form one lazy plan that shuffles the texts once. Block assignment and ordering depend
only on the row contents, so a retried task sends the same requests.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foldwright.llm.arrays import to_binary_array, lists_of, mark_run_starts
from foldwright.llm.documents import select_id_and_text
from foldwright.llm.tasks import (
    ROW_BYTES,
    Columns,
    arrow_schema,
    prepare_workers,
    release_worker_memory,
)
from foldwright.operators.lookup import Lookup
from foldwright.runtime import IntSetting, materialize_with_metrics

BLOCK_BYTES = IntSetting("spark.foldwright.textBlockBytes", 4 * 2**20)
MAX_DIRECT_SHUFFLE_BLOCKS = IntSetting("spark.foldwright.blocksWithoutRelays", 50_000)
MAX_BLOCKS_PER_TASK = 64
# Minimum amount of text that justifies using an additional core.
MIN_BLOCK_BYTES = 2**18

RESPONSE_SCHEMA = "asker int, bucket int, answers binary"


@dataclass(frozen=True)
class Block:
    """A block's rows, sorted by id with nulls last, and the responses to its previous lookups."""

    number: int
    doc_ids: pa.Array
    row_hashes: pa.Array
    texts: pa.Array
    answers: Sequence[np.ndarray]


@dataclass(frozen=True)
class LookupExchange:
    """One round of lookup requests and responses.

    ``ask`` returns ascending 64-bit hashes, then an array of that length for each of ``fields``.
    Requests with the same hash are routed to the same ``answer`` call, which receives the fields
    and returns one ``answer_type`` value per request.
    """

    ask: Callable[[Block], Sequence[np.ndarray]]
    fields: Sequence[DTypeLike]
    answer: Callable[..., np.ndarray]
    answer_type: DTypeLike


@dataclass(frozen=True)
class PartitionedCorpus:
    """Documents partitioned into blocks, with their accumulated lookup responses."""

    rows: DataFrame
    count: int
    tasks: int
    answers: Sequence[tuple[DataFrame, DTypeLike]] = ()

    @classmethod
    def deal(cls, docs: DataFrame) -> Self:
        """Measure the corpus and partition it into blocks of roughly equal size."""
        spark = docs.sparkSession
        block_bytes = BLOCK_BYTES.get(docs.sparkSession)
        prepare_workers(spark)
        df = select_id_and_text(docs).withColumn(
            "row_hash", F.xxhash64("doc_id", "text")
        )
        size = F.sum(F.octet_length("text") + ROW_BYTES)
        is_skewed = (F.count("*") > 1) & (size > block_bytes)
        sizes_df, metrics = materialize_with_metrics(
            df.groupBy("row_hash").agg(size.alias("size"), is_skewed.alias("is_heap")),
            size="coalesce(sum(size), 1)",
            heaps="count_if(is_heap)",
        )
        num_cores = spark.sparkContext.defaultParallelism
        num_cores = min(num_cores, math.ceil(metrics["size"] / MIN_BLOCK_BYTES))
        num_blocks = max(num_cores, math.ceil(metrics["size"] / block_bytes))
        target_tasks = max(
            num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        num_tasks = max(
            min(num_blocks, target_tasks), math.ceil(num_blocks / MAX_BLOCKS_PER_TASK)
        )

        df = (
            _salt_identical_rows(df, sizes_df, block_bytes)
            if metrics["heaps"]
            else df.withColumn("lot", F.lit(0))
        )
        block_id = F.expr(f"int((pmod(row_hash, {num_blocks}) + lot) % {num_blocks})")
        blocks_df = (
            df.withColumn("block", block_id)
            .drop("lot")
            .repartitionById(num_tasks, "block")
        )
        return cls(blocks_df, num_blocks, num_tasks)

    def after(self, exchange: LookupExchange) -> Self:
        """Return a copy of the corpus with the responses to ``exchange`` appended."""
        use_relays = self.count > MAX_DIRECT_SHUFFLE_BLOCKS.get(self.rows.sparkSession)
        responses_df = (
            self._ask_by_relay(exchange) if use_relays else self._ask_directly(exchange)
        )
        return replace(
            self, answers=(*self.answers, (responses_df, exchange.answer_type))
        )

    def map(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return a DataFrame with the given ``schema``."""
        output_schema = arrow_schema(schema)
        dtypes = [dtype for _, dtype in self.answers]

        def process_block(rows: pa.Table, replies: pa.Table | None) -> pa.Table:
            rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            columns = [
                rows[name].combine_chunks() for name in ("doc_id", "row_hash", "text")
            ]
            parts = (
                replies.filter(pc.field("inquiry") == n) for n in range(len(dtypes))
            )
            block = Block(
                rows["block"][0].as_py(),
                *columns,
                list(map(_unpack_responses, parts, dtypes)),
            )
            result = pa.Table.from_pydict(func(block), output_schema)
            release_worker_memory()
            return result

        grouped = self.rows.groupBy("block")
        if not self.answers:
            return grouped.applyInArrow(lambda rows: process_block(rows, None), schema)
        parts = [
            df.withColumn("inquiry", F.lit(n)) for n, (df, _) in enumerate(self.answers)
        ]
        replies = self._by(reduce(DataFrame.union, parts), "asker")
        return grouped.cogroup(replies).applyInArrow(process_block, schema)

    def _by(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self.tasks, partition_col).groupBy(partition_col)

    def _ask_directly(self, exchange: LookupExchange) -> DataFrame:
        codec = _PackedRequests(exchange.fields)
        num_buckets = self.count

        def build_requests(block: Block) -> Columns:
            hashes, *fields = exchange.ask(block)
            return codec.pack(block.number, _buckets(hashes, num_buckets), fields)

        return self._answer(self.map(build_requests, codec.schema), exchange)

    def _ask_by_relay(self, exchange: LookupExchange) -> DataFrame:
        """Route requests through one relay per (block group, bucket group) pair."""
        num_buckets = self.count
        group_size = math.isqrt(self.count - 1) + 1
        in_codec = _PackedRequests((np.uint16, *exchange.fields))
        out_codec = _PackedRequests(exchange.fields)
        out_schema = arrow_schema(out_codec.schema)

        def build_requests(block: Block) -> Columns:
            hashes, *fields = exchange.ask(block)
            bucket_groups, local_buckets = np.divmod(
                _buckets(hashes, num_buckets), group_size
            )
            return in_codec.pack(block.number, bucket_groups, [local_buckets, *fields])

        def forward_requests(requests: pa.Table) -> pa.Table:
            (local_buckets, *fields), _ = in_codec.unpack(requests.sort_by("asker"))
            order = np.argsort(local_buckets, kind="stable")
            buckets = requests["bucket"][0].as_py() * group_size + local_buckets[
                order
            ].astype(np.int64)
            packed = out_codec.pack(
                requests["relay"][0].as_py(), buckets, [f[order] for f in fields]
            )
            return pa.Table.from_pydict(packed, out_schema)

        def route_responses(requests: pa.Table, replies: pa.Table) -> pa.Table:
            requests = requests.sort_by("asker")
            responses = _unpack_responses(replies, exchange.answer_type)
            (local_buckets, *_), offsets = in_codec.unpack(requests)
            ordered_responses = np.empty_like(responses)
            ordered_responses[np.argsort(local_buckets, kind="stable")] = responses
            return _pack_responses(requests, ordered_responses, offsets)

        relay_id = F.expr(f"int(asker DIV {group_size} * {group_size} + bucket)")
        relays = self._by(
            self.map(build_requests, in_codec.schema).withColumn("relay", relay_id),
            "relay",
        )
        responses_df = self._answer(
            relays.applyInArrow(forward_requests, out_codec.schema), exchange
        )
        return relays.cogroup(self._by(responses_df, "asker")).applyInArrow(
            route_responses, RESPONSE_SCHEMA
        )

    def _answer(self, requests_df: DataFrame, exchange: LookupExchange) -> DataFrame:
        def handle_requests(requests: pa.Table) -> pa.Table:
            fields, offsets = _PackedRequests(exchange.fields).unpack(requests)
            responses = np.asarray(exchange.answer(*fields), exchange.answer_type)
            return _pack_responses(requests, responses, offsets)

        return self._by(requests_df, "bucket").applyInArrow(
            handle_requests, RESPONSE_SCHEMA
        )


@dataclass(frozen=True)
class _PackedRequests:
    """Encodes requests as one row per sender and bucket, with one packed array per field."""

    types: Sequence[DTypeLike]

    @property
    def names(self) -> list[str]:
        return [f"field_{i}" for i in range(len(self.types))]

    @property
    def schema(self) -> str:
        return "asker int, bucket int, " + ", ".join(
            f"{name} binary" for name in self.names
        )

    def pack(
        self, sender_id: int, buckets: np.ndarray, fields: Sequence[np.ndarray]
    ) -> Columns:
        starts = np.flatnonzero(mark_run_starts(buckets))
        packed = {
            name: to_binary_array(
                np.asarray(values, dtype), np.append(starts, len(buckets))
            )
            for name, values, dtype in zip(self.names, fields, self.types, strict=True)
        }
        return {
            "asker": np.full(len(starts), sender_id),
            "bucket": buckets[starts],
            **packed,
        }

    def unpack(self, requests: pa.Table) -> tuple[Sequence[np.ndarray], np.ndarray]:
        """Return each field concatenated across rows, and the offsets of each row's requests."""
        fields, offsets = zip(
            *map(lists_of, requests.select(self.names).columns, self.types)
        )
        return fields, offsets[0]


def _salt_identical_rows(
    df: DataFrame, sizes_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Add a salt column, ``lot``, to split large groups of duplicate rows that share a hash."""
    skewed_keys = Lookup.measure(
        sizes_df.where("is_heap").drop("is_heap"), ["row_hash"]
    )
    joined_df = skewed_keys.attach(df, ["row_hash"])
    salted_df = (
        joined_df.where("size IS NOT NULL")
        .groupBy(df.columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"ceil(max(size) / {block_bytes}) AS lots"),
        )
        .selectExpr("*", "explode(sequence(0, least(lots, copies) - 1)) AS lot")
        .repartition("row_hash", "lot")
        .selectExpr("*", "explode(sequence(lot, copies - 1, lots))")
    )
    unskewed_df = joined_df.where("size IS NULL").selectExpr(*df.columns, "0L AS lot")
    return unskewed_df.union(salted_df.select(unskewed_df.columns))


def _buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, preserving their sort order."""
    return (hashes >> np.uint64(32)).astype(np.int64) * num_buckets >> 32


def _pack_responses(
    requests: pa.Table, responses: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    routing_keys = requests.select(["asker", "bucket"])
    return routing_keys.append_column("answers", to_binary_array(responses, offsets))


def _unpack_responses(replies: pa.Table, dtype: DTypeLike) -> np.ndarray:
    return lists_of(replies.sort_by("bucket")["answers"], dtype)[0]
