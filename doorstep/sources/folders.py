"""Path and directory utilities for any file system Spark is configured to use."""

import json
import logging
from contextlib import closing

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def next_numbered_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Return an unused ``<parent>/<number>-<label>`` path that sorts after all existing ones."""
    existing_paths = matching(spark, f"{parent}/{'[0-9]' * 8}-*")
    last_number = (
        int(existing_paths[-1].rpartition("/")[2][:8]) if existing_paths else 0
    )
    return f"{parent}/{last_number + 1:08d}-{label}"


def write_report(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Log the metrics and write them to ``<folder>/report.json``, which must not already exist."""
    log.info("%s: %s", folder, metrics)
    write_json(spark, f"{folder}/report.json", metrics)


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Write a small JSON file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
