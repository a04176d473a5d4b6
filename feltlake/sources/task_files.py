"""Executor-side file listing, reading and writing for cases Spark's built-in sources do not cover.

Spark lists a directory tree on one machine and ignores names starting with ``_`` or ``.``. It
cannot read files from a column of paths or write one file per row. These functions use Arrow's
file systems, which support local disks, HDFS and the common object stores.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feltlake.plans.parallel import union_by_name
from feltlake.plans.scratch import checkpoint, spill
from feltlake.sources.folders import Location

_LISTING_SCHEMA = (
    "rel_path string, is_folder boolean, file_size bigint, last_write_time timestamp"
)
# Small-file reads are dominated by I/O latency, so each task issues them concurrently.
_MAX_CONCURRENT_READS = 16
_FILES_PER_CHUNK = 128
_ROWS_PER_BATCH = 1024


def list_tree(
    spark: SparkSession, root: str, include_dirs: list[str] | None = None
) -> DataFrame:
    """List the ``rel_path``, ``file_size`` and ``last_write_time`` of all files under ``root``.

    ``include_dirs`` restricts the listing to the given top-level directories; missing ones are
    skipped. Traversal is breadth-first, with each level's directories distributed across tasks.
    """
    uri = _to_arrow_uri(Location(spark, root).uri)
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
    if not Location(spark, root).exists():
        raise FileNotFoundError(f"[PATH_NOT_FOUND] Path does not exist: {root}")

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for rel_dir in (
            path for batch in batches for path in batch["rel_path"].to_pylist()
        ):
            entries = [
                (
                    f"{rel_dir}/{info.base_name}".lstrip("/"),
                    info.type == fs.FileType.Directory,
                    info.size,
                    ((info.mtime_ns or 0) + 500) // 1000,
                )
                for info in filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{rel_dir}".rstrip("/"))
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(schema)))

    parallelism = spark.sparkContext.defaultParallelism
    top_level_df = spark.sql("SELECT '' AS rel_path").mapInArrow(
        list_entries, _LISTING_SCHEMA
    )
    dir_filter = (
        F.lit(True) if include_dirs is None else F.col("rel_path").isin(include_dirs)
    )
    level_dfs = [spill(top_level_df.where(dir_filter))]
    while num_dirs := (subdirs_df := level_dfs[-1].where("is_folder")).count():
        repartitioned_df = subdirs_df.repartition(min(num_dirs, parallelism))
        level_dfs.append(
            spill(repartitioned_df.mapInArrow(list_entries, _LISTING_SCHEMA))
        )
    return (
        union_by_name(level_dfs)
        .where("NOT is_folder")
        .drop("is_folder")
        .repartition(parallelism, "rel_path")
    )


def with_content(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column read from ``rel_path``. A file is opened only if its content is used."""
    uri = _to_arrow_uri(Location(files_df.sparkSession, root).uri)

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def read_file(rel_path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{base_path}/{rel_path}", compression=None
            ) as stream:
                return stream.read()

        with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
            for paths in batches:
                for offset in range(0, len(paths), _FILES_PER_CHUNK):
                    chunk = paths.slice(offset, _FILES_PER_CHUNK).to_pylist()
                    yield pa.array(pool.map(read_file, chunk), pa.binary())

    return files_df.withColumn("content", read_contents("rel_path"))


def read_parquet_folders(dirs_df: DataFrame, schema: str) -> DataFrame:
    """Read the Parquet files under each ``path`` in a batch or streaming DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dir_uri in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            filesystem, base_path = fs.FileSystem.from_uri(_to_arrow_uri(dir_uri))
            entries = filesystem.get_file_info(
                fs.FileSelector(base_path, recursive=True)
            )
            paths = [
                dir_uri + f.path[len(base_path) :]
                for f in entries
                if f.path.endswith(".parquet")
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_uri in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            filesystem, path = fs.FileSystem.from_uri(_to_arrow_uri(file_uri))
            dataset = ds.dataset(path, arrow_schema, "parquet", filesystem)
            yield from dataset.to_batches(batch_size=_ROWS_PER_BATCH, use_threads=False)

    parallelism = dirs_df.sparkSession.sparkContext.defaultParallelism
    return (
        dirs_df.mapInArrow(list_files, "path string")
        .repartition(parallelism)
        .mapInArrow(read_files, schema)
    )


def write_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's binary ``content`` to its ``rel_path`` under ``output_dir``, on the executors.

    Returns the rows without ``content`` once all files are written. Each file is renamed into
    place only when complete, so task retries and reruns are idempotent.
    """
    location = Location(files_df.sparkSession, output_dir)
    location.make_folder()
    uri = _to_arrow_uri(location.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        created_dirs = set()
        for batch in batches:
            for rel_path, content in zip(
                batch["rel_path"].to_pylist(), batch["content"]
            ):
                if {"", ".", ".."} & set(rel_path.split("/")):
                    raise ValueError(f"{rel_path!r} is no path inside the folder")
                target_path = f"{base_path}/{rel_path}"
                parent_dir = target_path.rpartition("/")[0]
                if parent_dir not in created_dirs:
                    filesystem.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, target_path)
            yield batch.drop_columns(["content"])

    return checkpoint(
        files_df.mapInArrow(write_partition, files_df.drop("content").schema)
    )


def _to_arrow_uri(hadoop_path: str) -> str:
    """Convert a Hadoop path to an Arrow URI by mapping s3a to s3 and percent-encoding the path."""
    return quote(re.sub("^s3a:", "s3:", hadoop_path), safe=":/@")


# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
