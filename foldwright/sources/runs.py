"""Versioned output directories, with a numbered subdirectory for each run of a job.

A run is committed once its marker file is written, and readers use the latest committed run. A
rerun therefore replaces all tables of the previous output atomically, an interrupted run replaces
nothing, and no job ever deletes a file. Cleanup of superseded runs is left to the storage
retention policy.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwright.functions.sql import quoted
from foldwright.runtime import map_concurrently
from foldwright.sources import files

log = logging.getLogger(__name__)

RUN_PATTERN = f"run-{'[0-9]' * 6}-*"
FINISHED_MARKER = "_FINISHED.json"

Report = dict[str, Any]


@dataclass
class Run:
    """The directory, table schemas and report of a single job run."""

    spark: SparkSession = field(repr=False)
    path: str
    schemas: dict[str, str] = field(default_factory=dict, repr=False)
    report: Report = field(default_factory=dict)

    @classmethod
    def start(cls, spark: SparkSession, output_dir: str) -> Self:
        """Start the next numbered run. A random suffix prevents concurrent runs from colliding."""
        run_numbers = [
            int(name.split("-")[1])
            for name in files.find(spark, output_dir, RUN_PATTERN)
        ]
        return cls(
            spark,
            f"{output_dir}/run-{max(run_numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}",
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open a finished run."""
        return cls(spark, path, **files.read_json(spark, f"{path}/{FINISHED_MARKER}"))

    @classmethod
    def latest(cls, spark: SparkSession, output_dir: str) -> "Run | None":
        """Return the latest finished run in ``output_dir``, or None if there is none."""
        paths = list_finished_runs(spark, output_dir)
        return cls.open(spark, paths[-1]) if paths else None

    @classmethod
    def require(cls, spark: SparkSession, output_dir: str) -> Self:
        """Return the latest finished run in ``output_dir``, or raise ``FileNotFoundError``."""
        run = cls.latest(spark, output_dir)
        if run is None:
            raise FileNotFoundError(f"{output_dir} holds no finished run.")
        return run

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return name in self.schemas

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self.schemas[name]))

    def declare(self, name: str, df: DataFrame) -> str:
        """Register a table's schema and return its output path."""
        self.schemas[name] = df.schema.json()
        return self.location(name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.declare(name, df))
        return self.read(name)

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write tables concurrently, partitioning each by the ``partition_by`` columns it has."""

        def write_table(name: str) -> None:
            self.write(
                name,
                tables[name],
                [c for c in partition_by if c in tables[name].columns],
            )

        map_concurrently(self.spark, write_table, tables)

    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        table = self.spark.read.schema(schema).parquet(self.location(name))
        return table.select(*map(quoted, schema.names))

    def finish(self, report: Mapping[str, Any] | None = None) -> Self:
        """Commit the run by writing its report and schemas to the marker file; log the report."""
        self.report |= report or {}
        metadata = {"report": self.report, "schemas": self.schemas}
        files.write_json(self.spark, self.location(FINISHED_MARKER), metadata)
        log.info("Finished %s", self.path)
        for name, value in self.report.items():
            log.info("  %s: %s", name, value)
        return self


def list_finished_runs(
    spark: SparkSession, output_dir: str, within: str = ""
) -> list[str]:
    """List the paths of finished runs, oldest first. ``within`` is a glob for subdirectories."""
    markers = files.find(
        spark, output_dir, f"{within}/{RUN_PATTERN}/{FINISHED_MARKER}".lstrip("/")
    )
    return [
        f"{output_dir}/{marker.removesuffix(f'/{FINISHED_MARKER}')}"
        for marker in markers
    ]


def find_reusable_run(
    spark: SparkSession, output_dir: str, inputs: Mapping[str, object]
) -> Run | None:
    """Return the latest finished run in ``output_dir`` if it used the same ``inputs``."""
    latest_run = Run.latest(spark, output_dir)
    if latest_run is None or latest_run.report.get("inputs") != _stringify_inputs(
        inputs
    ):
        return None
    log.info("Reusing %s", latest_run.path)
    return latest_run


def run_stage(
    spark: SparkSession,
    output_dir: str,
    stage_func: Callable[[Run], Report],
    *,
    inputs: Mapping[str, object],
    resume: bool = False,
) -> Run:
    """Execute ``stage_func`` in a new run and commit the run with the returned report.

    With ``resume``, skip the stage and return the existing run if ``find_reusable_run`` finds one.
    """
    if resume and (previous_run := find_reusable_run(spark, output_dir, inputs)):
        return previous_run
    run = Run.start(spark, output_dir)
    return run.finish({"inputs": _stringify_inputs(inputs), **stage_func(run)})


def _stringify_inputs(inputs: Mapping[str, object]) -> dict[str, str]:
    return {name: str(value) for name, value in inputs.items()}
