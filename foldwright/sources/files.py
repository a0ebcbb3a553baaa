"""Hadoop FileSystem helpers for listing paths and small-file I/O. None of them delete files."""

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
    file_system, glob = _locate(spark, f"{escape_glob(base_dir)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as a new JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write a new file via a temporary path so that readers never see a partial write."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def rename(spark: SparkSession, temp_path: str, final_path: str) -> None:
    """Rename a newly written file to its final path."""
    file_system, source = _locate(spark, temp_path)
    if not file_system.rename(source, _locate(spark, final_path)[1]):
        raise OSError(f"Could not publish {final_path}.")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
