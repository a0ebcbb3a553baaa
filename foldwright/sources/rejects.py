"""Quarantine for rejected records, so that no data is silently dropped."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class ScanResult(NamedTuple):
    """The valid rows and rejected records returned by a reader."""

    rows: DataFrame
    rejects: DataFrame


def quarantine_rejects(rejects: DataFrame, path: str, description: str) -> int:
    """Write rejects to a new Parquet table, warn if there are any, and return the row count."""
    rejects.write.parquet(path)
    row_count = rejects.sparkSession.read.schema(rejects.schema).parquet(path).count()
    if row_count:
        log.warning("%s: %d, listed in %s", description, row_count, path)
    return row_count
