"""Jobs that shred lake documents into the core tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake import defaults, schemas
from feltlake.functions.times import as_utc
from feltlake.operators.backlog import (
    validate_batch_size,
    get_next_batch,
    assign_batch_numbers,
)
from feltlake.operators.documents import LAKE_ORDER
from feltlake.operators.extensions import migrate_extensions
from feltlake.operators.keys import first_unused_ids
from feltlake.operators.shred import (
    COUNTERS,
    ID_COLUMNS,
    ShredResult,
    parse_for_loading,
    shred,
)
from feltlake.operators.totals import session_totals
from feltlake.plans.parallel import repartition_evenly, run_in_parallel
from feltlake.plans.scratch import scratch_scope
from feltlake.schemas import LAKE, LEDGER, Table
from feltlake.sources.lake import (
    CORE_FIELDS,
    SHRED_LABEL,
    CoreTables,
    read_core,
    read_core_parts,
    read_documents,
    read_lake,
    read_pending,
)
from feltlake.sources.warehouse import (
    Change,
    Tables,
    Warehouse,
    append,
    create_empty_df,
    replace,
    upsert,
)

log = logging.getLogger(__name__)

# Called with the current batch number before each table is written.
StopPredicate = Callable[[int, Table], bool]


class ShredStopped(Exception):
    """Raised when a stop is requested. Completed batches are committed, and a rerun resumes."""


def shred_pending(
    warehouse: Warehouse,
    lakes: Sequence[str] | None = None,
    per_lake: int | None = None,
    batch_size: int | None = None,
    now: datetime | None = None,
    order: Sequence[str] = LAKE_ORDER,
    should_stop: StopPredicate | None = None,
) -> DataFrame:
    """Shred pending documents and return their ledger rows.

    ``lakes`` and ``per_lake`` limit which documents are claimed; the rest stay pending. Claimed
    documents are parsed and their load is planned once. Each batch of ``batch_size`` documents
    (default: all) is then committed together with its processed flags, so restarting after a
    failure never repeats a committed batch.
    """

    def check_stop(batch_number: int, table: Table) -> None:
        if should_stop and should_stop(batch_number, table):
            raise ShredStopped(
                f"stopped in batch {batch_number} before writing {table.name}"
            )

    if batch_size is not None:
        validate_batch_size(batch_size)
    now = as_utc(now)
    with scratch_scope():
        documents = claim_pending_documents(warehouse, lakes, per_lake)
        if documents.isEmpty():
            return warehouse.read_parts(LEDGER, [])
        # Batches are id ranges, so the remaining ones are skewed to some of the lake's splits.
        to_parse = repartition_evenly(documents, "doc_id") if batch_size else documents
        parsed, (core_tables, first_ids) = run_in_parallel(
            warehouse.spark,
            [
                partial(parse_for_loading, to_parse),
                partial(_load_initial_state, warehouse),
            ],
        )
        shred_result = shred(documents, parsed, core_tables, first_ids, now, order)
        batch_size = batch_size or shred_result.n_documents
        n_batches = math.ceil(shred_result.n_documents / batch_size)

        def build_commit_notes(batch_number: int) -> dict[str, dict]:
            progress = {
                "version": warehouse.version + 1,
                "next_ids": shred_result.next_ids,
                "drained": batch_number == n_batches
                and lakes is None
                and per_lake is None,
            }
            return {SHRED_LABEL: progress}

        changes = _changes(shred_result, now, batch_size)
        parts = warehouse.load_batches(
            SHRED_LABEL, changes, n_batches, build_commit_notes, check_stop
        )
    return warehouse.read_parts(LEDGER, parts)


def claim_pending_documents(
    warehouse: Warehouse,
    lakes: Sequence[str] | None = None,
    per_lake: int | None = None,
) -> DataFrame:
    """Return pending documents with their XML, optionally only each lake's oldest ``per_lake``."""
    lake_filter = F.lit(True) if lakes is None else F.col("lake").isin(list(lakes))
    if per_lake is None:
        return read_pending(warehouse).filter(lake_filter)
    next_batch = get_next_batch(read_lake(warehouse).filter(lake_filter), per_lake)
    return read_documents(warehouse, next_batch).filter(lake_filter)


def shred_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lakes: Sequence[str] | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Shred every pending document, and report how many rows each one added to each table.

    The result is equivalent to loading the documents sequentially in lake and id order. Each one
    inserts its session if the code is new, any players and hands missing from that session, the
    actions and results of those hands, and a global player for each unknown nickname. Elements that
    cannot be loaded are written to ``rejected_elements``. The job is idempotent.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    ledger = shred_pending(warehouse, lakes, batch_size=batch_size)
    return ledger.select("doc_id", "loaded", *COUNTERS)


def shred_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = defaults.BATCH_SIZE,
) -> DataFrame:
    """Test recovery by interrupting and restarting a batched shred, then count rows per session.

    The run is interrupted in the middle batch, after its sessions, players and hands are written
    but before its actions. The second run relies only on persisted state. The counts must match
    those of an uninterrupted run.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    n_pending = read_lake(warehouse).filter("NOT processed").count()
    middle_batch = math.ceil(n_pending / batch_size) // 2 + 1
    try:
        shred_pending(
            warehouse,
            batch_size=batch_size,
            should_stop=lambda batch_number, table: batch_number == middle_batch
            and table is schemas.ACTIONS,
        )
    except ShredStopped as exc:
        log.info("%s; starting again", exc)
        warehouse = Warehouse(spark, warehouse.location.uri)
        shred_pending(warehouse, batch_size=batch_size)
    return session_totals(read_core(warehouse)).select(
        "session_key", "n_sessions", "n_players", "n_hands", "n_actions", "n_results"
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all core tables from the lake for disaster recovery, and return per-session totals.

    All documents are loaded, processed or not. The old core tables stay visible until all the new
    ones are complete. Use ``unarchived_sessions`` to list the sessions that would be lost and
    ``archive_stored_sessions`` to preserve them. Existing tournament and cash rows are remapped by
    session code and nickname.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    with scratch_scope():
        rebuild(warehouse)
    return session_totals(read_core(warehouse), warehouse.read(LEDGER)).drop(
        "n_sessions"
    )


def rebuild(tables: Tables) -> None:
    """Rebuild the core tables from the lake and migrate tournament and cash rows to the new ids.

    To avoid id reuse, new ids start above every id referenced by those rows and their feeds.
    """
    now, lake = as_utc(), tables.read(LAKE)
    feeds = (schemas.TERMS_FEED, schemas.FINISHES_FEED, schemas.REBUYS_FEED)
    referencing_tables = [
        tables.read(table) for table in (*feeds, *schemas.EXTENSION_TABLES)
    ]
    first_ids = dict.fromkeys(ID_COLUMNS, 1)
    first_ids |= first_unused_ids(referencing_tables, ["session_id", "player_id"])
    empty_tables = CoreTables(
        **{field: create_empty_df(tables.spark, t) for field, t in CORE_FIELDS.items()}
    )
    shred_result = shred(lake, parse_for_loading(lake), empty_tables, first_ids, now)
    changes = [
        replace(c.table, c.rows)
        for c in _changes(shred_result, now, shred_result.n_documents or 1)
    ]
    if any(map(tables.has, schemas.EXTENSION_TABLES)):
        changes += migrate_extensions(tables, shred_result.added)
    tables.load("rebuild", changes)


def plan_pending_batches(
    spark: SparkSession, data_dir: str, batch_size: int = defaults.BATCH_SIZE
) -> DataFrame:
    """Split each lake's backlog into the batches that will be claimed, oldest first.

    Returns one row per lake and batch with its size, id range and oldest upload time. This shows
    how many scheduled runs are needed to drain the backlog and how long each batch has waited.
    """
    lake = read_lake(Warehouse(spark, data_dir)).select(
        "doc_id", "lake", "processed", "file_size", "upload_time"
    )
    return (
        assign_batch_numbers(lake, batch_size)
        .groupBy("lake", "batch_number")
        .agg(
            F.count("*").alias("n_documents"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("file_size").alias("total_bytes"),
            F.min("upload_time").alias("oldest_upload"),
        )
    )


def next_pending_batch(
    spark: SparkSession, data_dir: str, batch_size: int | None = defaults.BATCH_SIZE
) -> DataFrame:
    """List the documents that the next scheduled run will claim from each lake."""
    return get_next_batch(read_lake(Warehouse(spark, data_dir)), batch_size)


def _load_initial_state(warehouse: Warehouse) -> tuple[CoreTables, dict[str, int]]:
    """Return the core tables and the next available value for each id column.

    Only the first run needs a full table scan to find the ids. Later runs resume from the saved
    counters and scan only the parts that other jobs have loaded since.
    """
    core_tables = read_core(warehouse)
    last_shred = warehouse.notes.get(SHRED_LABEL)
    if last_shred is None:
        return core_tables, first_unused_ids(core_tables, ID_COLUMNS)
    first_ids = last_shred["next_ids"]
    if new_parts := warehouse.parts_after(last_shred["version"], schemas.CORE_TABLES):
        unused_ids = first_unused_ids(read_core_parts(warehouse, new_parts), ID_COLUMNS)
        first_ids = {
            name: max(first_ids[name], unused_ids[name]) for name in ID_COLUMNS
        }
    return core_tables, first_ids


def _changes(shred_result: ShredResult, now: datetime, batch_size: int) -> list[Change]:
    """Build the appends and upserts to write, adding a 1-based ``batch_number`` to each row."""
    new_rows = shred_result.added
    ledger = shred_result.report.withColumns(
        {"processed": F.lit(True), "change_time": F.lit(now)}
    )
    changes = [
        append(schemas.SESSIONS, new_rows.sessions),
        append(schemas.PLAYERS, new_rows.players),
        append(schemas.HANDS, new_rows.hands),
        append(schemas.ACTIONS, new_rows.actions),
        append(schemas.RESULTS, new_rows.results),
        upsert(schemas.GLOBAL_PLAYERS, new_rows.global_players),
        upsert(schemas.REJECTED_ELEMENTS, shred_result.rejected),
        upsert(LEDGER, ledger),
    ]
    batch_number = F.expr(f"doc_order div {batch_size:d} + 1")
    return [
        c._replace(rows=c.rows.withColumn("batch_number", batch_number))
        for c in changes
    ]
