"""Helpers for rendering identifiers and numeric literals as SQL.

Operators that apply the same expression to every column build it as SQL. This takes one JVM call
per column, whereas the Column API takes one per arithmetic operation.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CASE_BRANCHES = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_identifiers(names: Iterable[str]) -> str:
    """Join column names into a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def named(name: str) -> Column:
    """Reference a column by its exact name, treating dots as literal characters."""
    return F.expr(quoted(name))


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def present_double(name: str) -> str:
    """Build SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def build_lookup_sql(key_sql: str, mapping: Mapping[int, int]) -> str:
    """Build SQL for a constant-time lookup of a hashed key's 64-bit value.

    The key must be present in ``mapping``. Small mappings use a CASE expression; larger ones use
    a hash table encoded as JSON, which Spark constant-folds.
    """
    if len(mapping) <= MAX_CASE_BRANCHES:
        *branches, (_, default) = mapping.items()
        cases = " ".join(f"WHEN {key}L THEN {value}L" for key, value in branches)
        return (
            f"CASE {key_sql} {cases} ELSE {default}L END" if branches else f"{default}L"
        )
    buckets = [[] for _ in mapping]
    for key in mapping:
        buckets[key % len(buckets)].append(key)
    bucket_keys, bucket_values = (
        f"from_json('{table}', 'array<array<bigint>>')[int(pmod({key_sql}, {len(buckets)}))]"
        for table in (buckets, [[mapping[key] for key in bucket] for bucket in buckets])
    )
    return f"get({bucket_values}, int(array_position({bucket_keys}, {key_sql})) - 1)"
