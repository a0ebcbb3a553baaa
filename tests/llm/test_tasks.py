"""Tests that workers retain cached state only across tasks that request it."""

import os

from foldwright.llm.tasks import kept_by_worker, map_partitions


def collect_worker_state(spark, keep_state):
    """Return the cache sizes that tasks observe on workers populated by an earlier task."""

    def probe_cache(batches):
        list(batches)
        yield {"worker": [os.getpid()], "found": [kept_by_worker.cache_info().currsize]}
        kept_by_worker(list)

    input_df, worker_pids, cache_sizes = spark.range(0, 16, 1, 16), set(), set()
    while not cache_sizes:
        rows = map_partitions(
            input_df, probe_cache, "worker long, found long", keep_state
        ).collect()
        cache_sizes = {row.found for row in rows if row.worker in worker_pids}
        worker_pids |= {row.worker for row in rows}
        assert len(worker_pids) < 500
    return cache_sizes


def test_worker_cache_is_cleared_unless_keep_state_is_set(spark):
    assert collect_worker_state(spark, keep_state=True) == {1}
    assert collect_worker_state(spark, keep_state=False) == {0}
