"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import inspect
import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from feltlake import repeatable, schemas
from feltlake.cli import JOBS

INPUT_TABLES = (
    schemas.HISTORY_FILES,
    schemas.LAKE,
    *schemas.CORE_TABLES,
    schemas.TERMS_FEED,
    schemas.FINISHES_FEED,
    schemas.REBUYS_FEED,
    schemas.VALIDATION_LOG,
)

_MONEY = pa.decimal128(18, 2)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY: _MONEY,
    schemas.TERMS_FEED.columns["blind_levels"]: pa.list_(
        pa.struct(
            {
                "level_number": pa.int32(),
                "small_blind": _MONEY,
                "big_blind": _MONEY,
                "ante": _MONEY,
                "duration_min": pa.int32(),
            }
        )
    ),
}


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build records for :func:`write_tables` from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are empty; omitted columns are null."""
    for table in INPUT_TABLES:
        append_parquet_file(folder, table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def append_parquet_file(
    folder: Path | str, table: schemas.Table, rows: list[dict]
) -> None:
    """Append rows to a table as a new Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(os.listdir(table_dir))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)


def write_file_tree(root: Path, files: Iterable[dict]) -> str:
    """Write ``history_files`` rows as files in a directory tree under ``root``."""
    for file in files:
        path = root / file["rel_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        if mtime := file.get("last_write_time"):
            os.utime(path, (mtime.timestamp(), mtime.timestamp()))
    return str(root)


def stored(data_dir: str, table: schemas.Table) -> list[dict]:
    """Read the rows of an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_sql_path(job) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_duckdb_sql(job, data_dir: str) -> pa.Table:
    """Run a job's companion SQL file on DuckDB."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            db.register(table.name, pq.read_table(f"{data_dir}/{table.name}.parquet"))
        return db.sql(get_sql_path(job).read_text()).to_arrow_table()


def run_jobs_concurrently(
    spark, data_dir: str, job_names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run jobs concurrently, since each uses only one core on small tables.

    Jobs that depend on the current time use their deterministic variant from ``repeatable``.
    """

    def run_job(name: str) -> pa.Table:
        return getattr(repeatable, name, JOBS[name])(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match in any order: floats within a 1e-9 tolerance, other values exactly."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_spark_jobs(spark, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def losing_executors(spark, times: int = 15):
    """Simulate repeated executor loss by unregistering all shuffle output twice a second."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(0.5):
                tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: dict) -> list:
    def to_comparable(value):
        if value is None or isinstance(value, float | list | dict):
            return (0,)
        if isinstance(value, datetime) and value.tzinfo:
            return (1, value.astimezone(UTC))
        return (1, value)

    return [to_comparable(row[name]) for name in sorted(row)]
