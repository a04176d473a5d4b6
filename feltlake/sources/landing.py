"""Readers for the landing directory, where the poker client writes one XML file per session.

A history root is one of:

- a directory tree, ``<root>/<lake>/**/*.xml``;
- a pack built from that tree by :func:`sync_pack`, the best way to store billions of small files;
- an externally produced Parquet table, ``<name>.parquet``, with one row per file.

All are read with the same schema: ``rel_path``, ``lake``, ``file_name``, ``nested``, ``file_size``,
``content``, ``creation_time`` and ``last_write_time``. ``creation_time`` is null for a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.times import as_utc
from feltlake.plans.scratch import scratch_scope, spill
from feltlake.schemas import HISTORY_FILES, HISTORY_PACK
from feltlake.sources.folders import Location, escape_glob
from feltlake.sources.streams import stream_parquet, stream_table
from feltlake.sources.task_files import list_tree, with_content
from feltlake.sources.warehouse import MANIFEST_DIR, Warehouse, append, upsert

_LISTING_COLUMNS = [*HISTORY_FILES.columns, "file_size"]


def history_root(spark: SparkSession, data_dir: str) -> str:
    """Return the URI of the ``history_files`` directory if it exists, else of its Parquet table."""
    history_dir = Location(spark, data_dir) / HISTORY_FILES.name
    return history_dir.uri if history_dir.exists() else f"{history_dir.uri}.parquet"


def scan_history(
    spark: SparkSession,
    root: str,
    lakes: Sequence[str] | None = None,
    recursive: bool = True,
    since: datetime | None = None,
    with_empty: bool = False,
) -> DataFrame:
    """Return one row per ``.xml`` file in a lake directory, skipping empty ones unless ``with_empty``.

    ``lakes`` restricts the scan to the given directories; missing and empty ones are skipped. If
    ``recursive`` is false, a lake's subdirectories are ignored. If ``since`` is set, only files
    last modified strictly after it are read.
    """
    if _is_parquet_path(root):
        listing_df = _with_file_size(
            spark.read.schema(HISTORY_FILES.ddl).parquet(escape_glob(str(root)))
        )
    elif _is_pack(spark, root):
        listing_df = Warehouse(spark, root).read(HISTORY_PACK).select(_LISTING_COLUMNS)
    else:
        tree_df = with_content(
            list_tree(spark, root, None if lakes is None else list(lakes)), root
        )
        listing_df = tree_df.withColumn(
            "creation_time", F.lit(None).cast("timestamp")
        ).select(_LISTING_COLUMNS)
    files_df = _filter_history_files(listing_df, since, with_empty)
    if lakes is not None:
        files_df = files_df.filter(F.col("lake").isin(list(lakes)))
    return files_df if recursive else files_df.filter("NOT nested")


def sync_pack(
    pack: Warehouse,
    root: str,
    lakes: Sequence[str] | None = None,
    until: datetime | None = None,
) -> None:
    """Upsert new and changed history files into the pack, regardless of their age.

    Changes are detected by file size and last write time. If ``until`` is set, files modified
    after it are deferred to a later run. The root is never modified, and in a directory tree only
    the files being packed are opened. ``pack_run`` records the number of the run that packed a file.
    """
    join_keys = ["rel_path", "file_size", "last_write_time"]
    run_number = pack.notes.get(HISTORY_PACK.name, 0) + 1
    packed_df = pack.read(HISTORY_PACK)
    with scratch_scope():
        files_df = scan_history(pack.spark, root, lakes)
        if until is not None:
            files_df = files_df.filter(F.col("last_write_time") <= as_utc(until))
        updates_df = files_df.join(
            packed_df.select(join_keys), join_keys, "anti"
        ).select(_LISTING_COLUMNS)
        paths_df = spill(updates_df.select("rel_path"))
        write_op = (
            append if paths_df.join(packed_df, "rel_path", "semi").isEmpty() else upsert
        )
        change = write_op(
            HISTORY_PACK,
            updates_df.withColumn("pack_run", F.lit(run_number)).hint("rebalance"),
        )
        pack.load(
            "pack",
            [] if paths_df.isEmpty() else [change],
            {HISTORY_PACK.name: run_number},
        )


def stream_landing(
    spark: SparkSession, root: str, state_dir: Location, since: datetime | None = None
) -> DataFrame:
    """Stream the rows of :func:`scan_history`, with no ordering guarantee or file age limit.

    A directory tree is first synced to a pack in ``state_dir`` and streamed from there, so the
    stream only includes files that had arrived or changed by the time of this call.
    """
    if _is_parquet_path(root):
        return _filter_history_files(
            _with_file_size(stream_parquet(spark, root, HISTORY_FILES)), since
        )
    if _is_pack(spark, root):
        pack = Warehouse(spark, root)
    else:
        pack = Warehouse.at(spark, (state_dir / HISTORY_PACK.name).uri)
        sync_pack(pack, root)
    return _filter_history_files(
        stream_table(pack, HISTORY_PACK, _LISTING_COLUMNS, state_dir), since
    )


def _is_parquet_path(root: str) -> bool:
    return str(root).rstrip("/").endswith(".parquet")


def _is_pack(spark: SparkSession, root: str) -> bool:
    has_manifest_dir = (Location(spark, root) / MANIFEST_DIR).exists()
    return has_manifest_dir and HISTORY_PACK.name in Warehouse(spark, root).notes


def _filter_history_files(
    listing_df: DataFrame, since: datetime | None, with_empty: bool = False
) -> DataFrame:
    """Filter a listing to history files and derive columns from their paths."""
    files_df = listing_df.filter(
        "rel_path LIKE '%/%' AND lower(right(rel_path, 4)) = '.xml'"
    ).selectExpr(
        "*",
        "substring_index(rel_path, '/', 1) AS lake",
        "substring_index(rel_path, '/', -1) AS file_name",
        "rel_path LIKE '%/%/%' AS nested",
    )
    if since is not None:
        files_df = files_df.filter(F.col("last_write_time") > as_utc(since))
    return files_df if with_empty else files_df.filter("file_size > 0")


def _with_file_size(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("file_size", F.length("content").cast("bigint"))
