"""Streaming readers for new files in feeds and new loads in warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.schemas import Table
from feltlake.sources.folders import Location, escape_glob
from feltlake.sources.task_files import read_parquet_folders
from feltlake.sources.warehouse import MANIFEST_SCHEMA, MANIFEST_DIR, Warehouse

# By default, a file stream skips files more than a week older than the newest one it has seen.
_NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

MAX_BATCH_BYTES = "spark.feltlake.maxBatchBytes"
_DEFAULT_MAX_BATCH_BYTES = str(256 << 30)
_LOADS_PER_BATCH = 64


def stream_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream ``<data_dir>/<table>.parquet`` with a byte limit per micro-batch."""
    max_bytes = spark.conf.get(MAX_BATCH_BYTES, _DEFAULT_MAX_BATCH_BYTES)
    path = f"{data_dir}/{table.name}.parquet"
    return stream_parquet(
        spark, path, table, **_batch_limit_options(path, maxBytesPerTrigger=max_bytes)
    )


def stream_parquet(
    spark: SparkSession, path: str, table: Table, **options: str
) -> DataFrame:
    """Stream a Parquet directory or single file using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .options(**_NO_MAX_FILE_AGE_OPTIONS, **options)
        .parquet(_to_glob_pattern(path))
    )


def stream_table(
    source: Warehouse, table: Table, columns: Sequence[str], state_dir: Location
) -> DataFrame:
    """Stream a table's initial snapshot, followed by the rows added by each later load.

    The stream reads the manifests, so it never sees uncommitted loads. It also skips loads that
    rewrite the table, such as compactions and repairs. The starting version is saved in
    ``state_dir``, which should be kept with the stream's checkpoint.
    """
    spark = source.spark
    state_file = state_dir / f"{table.name}.json"
    initial_data = source.location / f"{table.name}.parquet"
    if not state_file.exists():
        include_initial = initial_data.uri in [
            part.path for part in source.parts(table)
        ]
        include_initial = include_initial or not source.has(table)
        state_file.publish_text(json.dumps([source.base_version, include_initial]))
    start_version, include_initial = json.loads(state_file.read_text())

    manifest_dir = f"{source.location.uri}/{MANIFEST_DIR}"
    limit_options = _batch_limit_options(
        manifest_dir, maxFilesPerTrigger=str(_LOADS_PER_BATCH)
    )
    reader = spark.readStream.schema(MANIFEST_SCHEMA).options(
        **_NO_MAX_FILE_AGE_OPTIONS, **limit_options
    )
    manifests_df = reader.json(f"{escape_glob(manifest_dir)}/*.json", multiLine=True)
    is_new_part = f"version > {start_version:d} AND part.version = version AND part.mode != 'replace'"
    path = F.col("part.path")
    resolved_path = F.concat(F.lit(source.location.uri), F.substr(path, F.lit(2)))
    part_dirs_df = (
        manifests_df.select("version", F.explode("parts").alias("part"))
        .filter(F.col("part.table") == table.name)
        .filter(f"version = {start_version:d} OR {is_new_part}")
        .select(
            F.when(path.startswith("./"), resolved_path).otherwise(path).alias("path")
        )
    )
    stream_df = read_parquet_folders(
        part_dirs_df, ", ".join(f"{c} {table.columns[c]}" for c in columns)
    )
    if not include_initial:
        return stream_df
    return stream_df.union(
        stream_feed(spark, source.location.uri, table).select(*columns)
    )


def _batch_limit_options(path: str, **options: str) -> dict[str, str]:
    """Return ``options``, or a limit of one file per trigger if ``path`` has glob characters.

    For such paths, Spark reads each of a batch's n files n times.
    """
    return options if escape_glob(path) == path else {"maxFilesPerTrigger": "1"}


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, which can also match a single file or a path not yet created."""
    parent, _, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return f"{parent or '.'}/{{{name}}}"
