"""Test helpers for building small tables and comparing results regardless of row order."""

import csv
import io
import itertools
import json
import math
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem

from doorstep.jobs import all_jobs
from doorstep.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-12-24 23:00 UTC."""
    return datetime(2025, 12, 24, 23, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def append_rows(folder, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Missing columns default to null."""
    for name, rows in tables.items():
        columns = (column.split() for column in TABLES[name].split(", "))
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns}
        )
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).arrow().read_all().to_pylist()


def assert_same_rows(actual, expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)

    def sort_key(row: dict) -> str:
        values = (row[name] for name in sorted(row) if not isinstance(row[name], float))
        return repr(
            [
                value.timestamp() if isinstance(value, datetime) else value
                for value in values
            ]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and isinstance(expected_row.get(name), float)
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12)
        }
        assert actual_row | within_tolerance == expected_row
    assert len(actual) == len(expected)


@contextmanager
def options(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


# Disable automatic broadcast joins and partition coalescing so small inputs run like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def only(rows, columns) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def get_physical_plan(df) -> str:
    """Return the physical plan. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def broadcast_sizes(spark):
    """Yield a list that is populated on exit with the row count of each broadcast in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    first_execution_id = get_next_execution_id()
    yield row_counts
    for execution_id in range(first_execution_id, get_next_execution_id()):
        values = status_store.executionMetrics(execution_id).toList()
        metrics_by_id = {pair._1(): pair._2() for pair in as_java(values)}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in (
                as_java(node.metrics()) if node.name() == "BroadcastExchange" else ()
            ):
                if metric.name() == "number of output rows":
                    row_counts.append(
                        int(
                            metrics_by_id.get(metric.accumulatorId(), "0").replace(
                                ",", ""
                            )
                        )
                    )


def read_csv_files(folder) -> list[list[list[str]]]:
    """Return the records of each CSV file in ``folder``, including headers, in file name order."""
    texts = (path.read_bytes().decode() for path in sorted(Path(folder).glob("*.csv")))
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def read_report(folder) -> dict:
    """Load the single ``report.json`` in ``folder`` or its subdirectories."""
    (path,) = Path(folder).rglob("report.json")
    return json.loads(path.read_text())


_row_numbers = itertools.count(1)


def listing(property_id: str, **changes) -> dict:
    """Build a synthetic raw listing row that passes the default cleaning rules."""
    return {
        "property_id": property_id,
        "source_url": f"https://www.homes.example/for-sale/details/{property_id}/",
        "listing_name": "2 bed flat for sale",
        "postal_code_raw": "QX3 2JR",
        "price": "250000",
        "image_url_raw": "https://cdn.homes.example/u/6/4/a.jpg",
        "scrape_timestamp": "2025-03-01T10:00:00",
        "run_id": 1,
        "row_no": next(_row_numbers),
    } | changes


def run_jobs_for(
    test_func, request, spark, data_dir: str, jobs=None
) -> dict[str, Future]:
    """Run the job for each selected case of a parametrized test and return Arrow table futures.

    Query planning dominates runtime on small tables, so jobs run concurrently.
    """
    jobs = jobs or all_jobs()
    cases = [item for item in request.session.items if item.function is test_func]

    def run_job(name: str) -> pa.Table:
        return jobs[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        job_names = (case.callspec.params["name"] for case in cases)
        return {name: pool.submit(run_job, name) for name in job_names}


class CountingFileSystem:
    """Local file system test double that counts bytes read and directory listings."""

    type_name = "local"

    def __init__(self):
        self.bytes_read = self.folders_listed = 0

    def get_file_info(self, selector):
        self.folders_listed += 1
        return LocalFileSystem().get_file_info(selector)

    def open_input_file(self, path: str):
        counter = self

        class CountingFile(io.FileIO):
            def read(self, size=-1):
                data = super().read(size)
                counter.bytes_read += len(data)
                return data

        return pa.PythonFile(CountingFile(path), mode="r")
