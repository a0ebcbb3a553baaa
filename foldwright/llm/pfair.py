"""Proportionate-fair scheduling (Baruah et al., 1996) for exact weights and any number of slots.

For a source of weight w, block j (from 0) is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Each slot goes to the released block with the earliest deadline. No deadline is
missed, so after any number of slots every source is less than one block away from its share.

Slots are partitioned into ranges that are scheduled in parallel, with the same result as a
sequential run from slot 0. This works because the backlog (the number of released but unscheduled
blocks) depends only on the weights, and its earlier minima identify the pending blocks.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm.tasks import Columns, map_partitions
from foldwright.runtime import IntSetting

SLOTS_PER_TASK = IntSetting("spark.foldwright.slotsPerTask", 250_000)
SCHEDULE_SCHEMA = "source string, block long, release long, deadline long, slot long"


class SlotAssignment(NamedTuple):
    """A source's block, its scheduling window, and its assigned slot."""

    source: str
    block: int
    release: int
    deadline: int
    slot: int


@dataclass(frozen=True)
class SourceShares:
    """Source weights as exact fractions: arbitrary-precision integer ``parts`` of a ``total``."""

    parts: Mapping[str, int]
    total: int

    @classmethod
    def of(cls, weights: Mapping[str, float]) -> Self:
        """Parse weights as exact decimals (0.3 is 3/10). Only zero weights are dropped."""
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative.")
        exact_weights = {
            name: Fraction(str(weight)) for name, weight in weights.items() if weight
        }
        denominator = math.lcm(
            *(weight.denominator for weight in exact_weights.values())
        )
        parts = {
            name: int(weight * denominator) for name, weight in exact_weights.items()
        }
        return cls(parts, sum(parts.values()))

    def release(self, source: str, block: int) -> int:
        return block * self.total // self.parts[source]

    def deadline(self, source: str, block: int) -> int:
        return -(-(block + 1) * self.total // self.parts[source])

    def released_before(self, source: str, slot: int) -> int:
        return -(-slot * self.parts[source] // self.total)

    def lows(self, start: int, stop: int) -> list[tuple[int, int]]:
        """Return ``(slot, backlog before it)`` for each strict suffix minimum in the slot range."""
        backlog, releases = -start, []
        for source in self.parts:
            first, last = (self.released_before(source, slot) for slot in (start, stop))
            releases += [
                self.release(source, block) - start for block in range(first, last)
            ]
            backlog += first
        arrivals = np.bincount(np.array(releases, np.int64), minlength=stop - start)
        backlogs = np.cumsum(np.append(backlog, arrivals - 1))
        minima, offsets_from_end = np.unique(
            np.minimum.accumulate(backlogs[::-1]), return_index=True
        )
        return list(zip((stop - offsets_from_end).tolist(), minima.tolist()))

    def turns(
        self, start: int, stop: int, backlog_minima: Iterable[tuple[int, int]] = ()
    ) -> Iterator[SlotAssignment]:
        """Assign slots earliest deadline first, breaking ties by source name.

        ``backlog_minima`` must include the suffix minima for slots 0 to ``start`` (see ``lows``).
        """
        next_blocks = self._served_before(start, backlog_minima)
        ready_heap = []
        release_heap = sorted(
            (self.release(source, block), source)
            for source, block in next_blocks.items()
        )
        for slot in range(start, stop):
            while release_heap and release_heap[0][0] <= slot:
                release, source = heapq.heappop(release_heap)
                heapq.heappush(
                    ready_heap,
                    (self.deadline(source, next_blocks[source]), source, release),
                )
            deadline, source, release = heapq.heappop(ready_heap)
            yield SlotAssignment(source, next_blocks[source], release, deadline, slot)
            next_blocks[source] += 1
            heapq.heappush(
                release_heap, (self.release(source, next_blocks[source]), source)
            )

    def _served_before(
        self, slot: int, backlog_minima: Iterable[tuple[int, int]]
    ) -> dict[str, int]:
        """Return the number of slots assigned to each source before ``slot``.

        Only a block whose window spans ``slot`` can still be pending. Whenever the number of such
        released blocks exceeded the backlog, those with the earliest deadlines had been scheduled.
        """
        released_counts = {
            source: self.released_before(source, slot) for source in self.parts
        }
        spanning_blocks = sorted(
            (self.release(source, count - 1), self.deadline(source, count - 1), source)
            for source, count in released_counts.items()
            if self.deadline(source, count - 1) > slot
        )
        pending: list[tuple[int, str]] = []
        for minimum_slot, backlog in sorted(backlog_minima):
            while spanning_blocks and spanning_blocks[0][0] < minimum_slot:
                heapq.heappush(pending, heapq.heappop(spanning_blocks)[1:])
            while len(pending) > backlog:
                heapq.heappop(pending)
        return released_counts | {
            source: released_counts[source] - 1 for _, source in pending
        }


def build_schedule(
    spark: SparkSession, shares: SourceShares, slot_count: int
) -> DataFrame:
    """Return one ``SlotAssignment`` row per slot. Deadlines are capped at the maximum long."""
    slots_per_task = SLOTS_PER_TASK.get(spark)
    num_ranges = -(-slot_count // slots_per_task)

    def find_backlog_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_rows(batches):
            start = row["id"] * slots_per_task
            slots, backlogs = zip(*shares.lows(max(0, start - slots_per_task), start))
            yield {
                "stretch": [row["id"]] * len(slots),
                "moment": slots,
                "backlog": backlogs,
            }

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_rows(batches):
            start = row["stretch"] * slots_per_task
            backlog_minima = [
                (minimum["moment"], minimum["backlog"]) for minimum in row["lows"]
            ]
            assignments = shares.turns(
                start, min(slot_count, start + slots_per_task), backlog_minima
            )
            columns = dict(zip(SlotAssignment._fields, zip(*assignments)))
            yield columns | {
                "deadline": [
                    min(deadline, 2**63 - 1) for deadline in columns["deadline"]
                ]
            }

    # A minimum is only needed until the same backlog recurs, so a range gets at most one per source.
    next_occurrence_expr = f"lead(stretch, 1, {num_ranges}) OVER (PARTITION BY backlog ORDER BY stretch) AS recurs"
    num_partitions = max(1, num_ranges)
    range_ids_df = spark.range(num_ranges, numPartitions=num_partitions)
    minima_df = (
        map_partitions(
            range_ids_df, find_backlog_minima, "stretch int, moment long, backlog long"
        )
        .selectExpr("*", next_occurrence_expr)
        .selectExpr(
            "explode(sequence(stretch, recurs - 1)) AS stretch", "moment", "backlog"
        )
        .groupBy("stretch")
        .agg(F.expr("collect_list(struct(moment, backlog)) AS lows"))
    )
    return map_partitions(
        minima_df.repartitionById(num_partitions, "stretch"),
        assign_slots,
        SCHEDULE_SCHEMA,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return (row for batch in batches for row in batch.to_pylist())
