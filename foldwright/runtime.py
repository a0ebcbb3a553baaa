"""Session utilities shared by all operators: configuration, checkpointing and concurrency."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from threading import Condition, Lock
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = IntSetting("spark.foldwright.broadcastBytes", 64 * 2**20)
ROWS_PER_TASK = IntSetting("spark.foldwright.rowsPerTask", 2_000_000)
ROWS_PER_KEY = IntSetting("spark.foldwright.rowsPerKey", 250_000)
CONCURRENT_JOBS = IntSetting("spark.foldwright.concurrentJobs", 10)


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set unless local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="foldwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/foldwright/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet, for wide tables whose readers benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate named SQL aggregates over it in the same pass."""
    # Observe by name: in Spark 4.1, using any Observation object makes the session
    # unserialisable, along with every MLlib model that has a training summary.
    observed = df.observe(
        "measures", *[F.expr(f"{sql} AS {n}") for n, sql in metrics.items()]
    )
    materialized = materialize(observed)
    values = observed._jdf.queryExecution().observedMetrics().apply("measures")
    return materialized, {name: values.get(index) for index, name in enumerate(metrics)}


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, row_count="count(*)")
    return materialized, metrics["row_count"]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS.get(spark)) as pool:
        # Wrap each call separately so that each thread gets its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the total storage memory across all executors, in bytes."""
    sc = spark.sparkContext._jsc.sc()
    status = sc.getExecutorMemoryStatus()
    memory = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(status)
    driver_addr = sc.env().blockManager().blockManagerId().hostPort()
    return sum(
        memory[addr]._1() for addr in memory if sc.isLocal() or addr != driver_addr
    )


def release_driver_memory(spark: SparkSession) -> None:
    """Free driver memory left over from finished jobs, ahead of a long series of new jobs.

    Spark cleans up broadcasts and shuffles only after a full GC, which the JVM defers while its
    heap can still grow. The JVM also retains freed native memory.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark._jvm.System.gc()
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Run the ``System.trim_native_heap`` diagnostic command (recent JVMs on Linux only)."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Use reflection: the method is public only on the interface, which py4j doesn't search.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    return next(m for m in methods if m.getName() == "invoke").invoke(
        mbean_server, arguments
    )


class WeightedSemaphore:
    """A semaphore with multi-permit requests. Requests above ``total`` take all the permits."""

    def __init__(self, total: int):
        self.total = total
        self._free = total
        self._changed = Condition()

    @contextmanager
    def claim(self, permits: int) -> Iterator[None]:
        """Block until ``permits`` are available and hold them throughout a ``with`` block."""
        permits = min(permits, self.total)
        with self._changed:
            self._changed.wait_for(lambda: permits <= self._free)
            self._free -= permits
        try:
            yield
        finally:
            with self._changed:
                self._free += permits
                self._changed.notify_all()


class ThreadSafeCache:
    """A cache with per-key locking. The first caller computes a value while the others block."""

    def __init__(self) -> None:
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, Lock] = {}

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the cached result for ``key``, calling ``compute`` on a cache miss.

        If ``compute`` fails or is cancelled, the next caller retries.
        """
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
