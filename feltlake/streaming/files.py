"""Streaming ingestion of hand-history files from the landing zone.

A duplicate may arrive years after the original, so deduplication cannot use a watermark. These
streams deduplicate against the lake itself, which also makes micro-batch replays idempotent.

Each trigger delivers everything that has landed since the previous one. Parquet files are
unordered, so limiting the files per trigger could process later versions of a session before
earlier ones. Each micro-batch is therefore sorted by write time and path, then split into batches
that are committed separately.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.audit.integrity import log_validation
from feltlake.functions.times import as_utc
from feltlake.jobs.ingest import ingest_lake
from feltlake.jobs.shred import shred_pending
from feltlake.operators.backlog import validate_batch_size
from feltlake.operators.ingest import ARRIVAL_ORDER
from feltlake.operators.keys import next_id
from feltlake.operators.totals import session_totals
from feltlake.plans.ordered import add_prefix_sums
from feltlake.plans.scratch import scratch_scope, spill
from feltlake.plans.skew import join_document_facts
from feltlake.schemas import LAKE, LEDGER
from feltlake.sources.lake import read_core
from feltlake.sources.landing import history_root, stream_landing
from feltlake.sources.warehouse import Warehouse
from feltlake.streaming.sink import BatchProgress, bookmarks, start_stream

FILES_PER_BATCH = 100_000

# Callback that writes a batch of files and commits the progress metadata with its final load.
StoreBatch = Callable[[DataFrame, Mapping[str, Any]], None]


def stream_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    batch_size: int = FILES_PER_BATCH,
    since: datetime | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build a warehouse from files in write order and return row counts per session.

    The warehouse in ``output_dir`` starts empty or resumes from a previous run. Files are ingested,
    shredded and validated in batches of ``batch_size``. The logged counts are cumulative for the
    whole warehouse, carried forward from the previous batch.
    """
    warehouse = Warehouse.at(spark, output_dir)

    def write_batch(files_df: DataFrame, progress: Mapping[str, Any]) -> None:
        now = as_utc()
        ingest_lake(files_df, warehouse, now=now, order=ARRIVAL_ORDER)
        shred_pending(warehouse, now=now, order=["doc_id"])
        log_validation(warehouse, now=now, only_new=True, notes=progress)

    root = root or history_root(spark, data_dir)
    consume_landing_stream(
        warehouse, "history", root, write_batch, batch_size, since, every
    )
    return session_totals(read_core(warehouse), warehouse.read(LEDGER)).select(
        "session_key", "n_documents", "n_players", "n_hands", "n_actions", "n_results"
    )


def stream_lake_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    batch_size: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append landing files to the lake as they arrive and return the newly ingested documents.

    Files are deduplicated by content against the lake, however late they arrive. Malformed files go
    to ``rejected_files``. Batches are bounded as in :func:`stream_history`.
    """
    first_new_id = next_id(Warehouse(spark, data_dir).read(LAKE), "doc_id")
    warehouse = Warehouse.branch(spark, data_dir, output_dir)

    def write_batch(files_df: DataFrame, progress: Mapping[str, Any]) -> None:
        ingest_lake(files_df, warehouse, order=ARRIVAL_ORDER, notes=progress)

    root = root or history_root(spark, data_dir)
    consume_landing_stream(
        warehouse, "lake_ingest", root, write_batch, batch_size, every=every
    )
    new_documents_df = warehouse.read(LAKE).filter(F.col("doc_id") >= first_new_id)
    return new_documents_df.selectExpr(
        "lake",
        "sha256_hash",
        "bigint(octet_length(xml_content)) AS text_bytes",
        "rel_path",
    )


def consume_landing_stream(
    warehouse: Warehouse,
    name: str,
    root: str,
    write_batch: StoreBatch,
    batch_size: int = FILES_PER_BATCH,
    since: datetime | None = None,
    every: str | None = None,
) -> None:
    """Call ``write_batch`` for each batch of landing files the named stream has not committed.

    Returns once all available files are processed, unless ``every`` sets a polling interval such as
    ``1 minute``.
    """
    validate_batch_size(batch_size)
    spark = warehouse.spark
    progress_key = f"stream {name} delivery"

    def process_micro_batch(micro_batch_df: DataFrame, progress: BatchProgress) -> None:
        saved_progress, offset = warehouse.notes.get(progress_key, (None, 0))
        with scratch_scope():
            for files_df, end_offset in _iter_batches(
                micro_batch_df, batch_size, offset if saved_progress == progress else 0
            ):
                with scratch_scope():
                    write_batch(files_df, {progress_key: (progress, end_offset)})

    while True:
        landing_df = stream_landing(spark, root, bookmarks(warehouse, name), since)
        start_stream(
            landing_df, warehouse, name, process_micro_batch
        ).awaitTermination()
        if not every:
            return
        time.sleep(spark.sql(f"SELECT INTERVAL {every!r}").first()[0].total_seconds())


def _iter_batches(
    df: DataFrame, batch_size: int, offset: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield batches of files in arrival order from ``offset``, each with its end offset."""
    files_df = spill(df.withColumn("file_id", F.monotonically_increasing_id()))
    sort_keys = [*ARRIVAL_ORDER, "file_size"]
    indexed_df, totals = add_prefix_sums(
        files_df.select("file_id", *sort_keys), [*sort_keys, "file_id"], place=F.lit(1)
    )
    batch_expr = f"(place - {offset:d}) div {batch_size:d} AS batch"
    batch_numbers_df = indexed_df.filter(F.col("place") >= offset).selectExpr(
        "file_id", batch_expr
    )
    batched_df = spill(
        join_document_facts(files_df, batch_numbers_df, "file_id", totals["place"]),
        by="batch",
    )
    for batch_number, start_offset in enumerate(
        range(offset, totals["place"], batch_size)
    ):
        yield batched_df.filter(
            F.col("batch") == batch_number
        ), start_offset + batch_size
