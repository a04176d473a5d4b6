"""Integrity reports, the validation log and the health panel."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.times import as_utc
from feltlake.operators import backlog, checks
from feltlake.operators.keys import next_id
from feltlake.plans.parallel import union_by_name
from feltlake.schemas import (
    ACTIONS,
    CORE_TABLES,
    GLOBAL_PLAYERS,
    HANDS,
    LAKE,
    PLAYERS,
    RESULTS,
    SESSIONS,
    VALIDATION_LOG,
)
from feltlake.sources.lake import (
    SHRED_LABEL,
    CoreTables,
    read_core,
    read_core_parts,
    read_lake,
)
from feltlake.sources.warehouse import COMPACT_LABEL, Warehouse, append, read_tables

# Load label for validation runs, and the key of the note that records what a run covered.
_VALIDATE_OPERATION = "validate"

# Maps each check's output columns, by position, to columns of the combined report.
_REPORT_COLUMNS = {
    "SessionsWithNoHands": ("row_id", "label"),
    "HandsWithNoActions": ("row_id", "detail"),
    "HandsWithNoResults": ("row_id", "detail"),
    "MultipleWinners": ("row_id", "detail"),
    "ActionsMissingPlayer": ("row_id", "detail"),
    "ResultsMissingPlayer": ("row_id", "detail"),
    "PlayersWithoutGlobal": ("row_id", "label"),
    "DuplicateSessionCodes": ("label", "detail"),
    "DuplicateFileHashes": ("lake", "label", "detail"),
}


def log_validation(
    warehouse: Warehouse,
    run_id: str | None = None,
    now: datetime | None = None,
    samples: int = 0,
    only_new: bool = False,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run the seven core checks, log one row per check under one run id, and return those rows.

    Up to ``samples`` violating ids per check are stored in ``sample_data``. With ``only_new``, the
    counts still cover the whole warehouse but are updated incrementally where possible.
    ``notes`` are stored together with the rows.
    """
    core = read_core(warehouse)
    log = warehouse.read(VALIDATION_LOG)
    summary = (
        _carry_forward_summary(warehouse, core, log)
        if only_new
        else checks.anomaly_summary(core)
    )
    if samples:
        summary = summary.join(checks.sample_violations(core, samples), "metric")
    first_id = next_id(log, "log_id")
    entries = summary.withColumns(
        {
            "log_id": F.col("position").cast("bigint") + (first_id - 1),
            "run_id": F.lit(run_id or str(uuid.uuid4())),
            "check_name": F.col("metric"),
            "anomaly_count": F.col("value"),
            "log_time": F.lit(as_utc(now)),
        }
    )
    notes = {
        **(notes or {}),
        _VALIDATE_OPERATION: {"version": warehouse.version, "first_id": first_id},
    }
    parts = warehouse.load(
        _VALIDATE_OPERATION, [append(VALIDATION_LOG, entries)], notes
    )
    return warehouse.read_parts(VALIDATION_LOG, parts)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all violations of the nine integrity checks in one table.

    ``row_id`` identifies the violating row, ``label`` is its code, name or hash, and ``detail`` its
    hand or the count that exceeds the limit. Each check is also a separate job with named columns.
    """
    warehouse = Warehouse(spark, data_dir)
    violations = checks.find_violations(read_core(warehouse), warehouse.read(LAKE))
    return union_by_name(
        df.toDF(*_REPORT_COLUMNS[name]).withColumn("check_name", F.lit(name))
        for name, df in violations.items()
    ).select("check_name", "row_id", "lake", "label", "detail")


def validation_log_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    now: datetime | None = None,
    n: int = 20,
) -> DataFrame:
    """Log the violation count of each integrity check and return the ``n`` latest log entries.

    A passing check is logged with a count of 0, so the log also records that it ran.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    log_validation(warehouse, run_id, now)
    return checks.recent_validation_log(warehouse.read(VALIDATION_LOG), n).drop(
        "log_id"
    )


def log_with_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    now: datetime | None = None,
    samples: int = 10,
) -> DataFrame:
    """Log each integrity check's violation count with sample ids, and return the new entries.

    The ids provide a starting point for debugging, even after the rows have been repaired.
    """
    return log_validation(
        Warehouse.branch(spark, data_dir, output_dir), run_id, now, samples
    )


def health_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, the staging backlog, anomaly counts and the last ten log entries.

    ``section`` and ``position`` define the row order. Only id and flag columns are read.
    """
    warehouse = Warehouse(spark, data_dir)
    core = read_core(warehouse)
    recent_log = checks.recent_validation_log(warehouse.read(VALIDATION_LOG))
    sections = {
        "counts": checks.table_counts(core),
        "backlog": backlog.staging_backlog(read_lake(warehouse)).withColumn(
            "position", F.lit(1)
        ),
        "checks": checks.anomaly_summary(core),
        "log": recent_log.withColumnsRenamed(
            {"check_name": "metric", "anomaly_count": "value"}
        ),
    }
    panel = union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return panel.selectExpr(
        "section", "position", "metric AS name", "value", "run_id", "log_time"
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the six core tables."""
    return checks.table_counts(read_core(Warehouse(spark, data_dir))).drop("position")


def staging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents waiting to be shredded across all lakes."""
    return backlog.staging_backlog(read_lake(Warehouse(spark, data_dir)))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of the seven core checks without logging them."""
    summary = checks.anomaly_summary(read_core(Warehouse(spark, data_dir)))
    return summary.selectExpr("metric AS check_name", "value AS anomaly_count")


def recent_validation_log(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` latest entries of the validation log."""
    return checks.recent_validation_log(
        *read_tables(spark, data_dir, VALIDATION_LOG), n
    )


def sessions_without_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions with no hands."""
    return checks.sessions_without_hands(*read_tables(spark, data_dir, SESSIONS, HANDS))


def hands_without_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hands with no actions."""
    return checks.hands_without_actions(*read_tables(spark, data_dir, HANDS, ACTIONS))


def hands_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hands with no results."""
    return checks.hands_without_results(*read_tables(spark, data_dir, HANDS, RESULTS))


def multiple_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored hands with more than one winning result."""
    return checks.multiple_winners(*read_tables(spark, data_dir, HANDS, RESULTS))


def actions_missing_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actions that reference an unknown player id."""
    return checks.actions_missing_player(
        *read_tables(spark, data_dir, ACTIONS, PLAYERS)
    )


def results_missing_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """List results that reference an unknown player id."""
    return checks.results_missing_player(
        *read_tables(spark, data_dir, RESULTS, PLAYERS)
    )


def players_without_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """List player rows whose global player reference is null or dangling."""
    return checks.players_without_global(
        *read_tables(spark, data_dir, PLAYERS, GLOBAL_PLAYERS)
    )


def duplicate_session_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List session codes used by more than one session."""
    return checks.duplicate_session_codes(*read_tables(spark, data_dir, SESSIONS))


def duplicate_file_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List file hashes that are duplicated within a lake."""
    return checks.duplicate_file_hashes(*read_tables(spark, data_dir, LAKE))


def _carry_forward_summary(
    warehouse: Warehouse, core: CoreTables, log: DataFrame
) -> DataFrame:
    """Update the last run's anomaly counts incrementally, falling back to a full recompute.

    An incremental update requires that only the shredder has written to the core tables since.
    Compaction of the global players, which its upserts occasionally trigger, is also allowed.
    """
    last_run = warehouse.notes.get(_VALIDATE_OPERATION)
    parts = warehouse.parts_after(last_run["version"], CORE_TABLES) if last_run else []
    parts = [
        part
        for part in parts
        if (part.table, part.label) != (GLOBAL_PLAYERS.name, COMPACT_LABEL)
    ]
    if not last_run or any(part.label != SHRED_LABEL for part in parts):
        return checks.anomaly_summary(core)
    previous_summary = log.filter(F.col("log_id") >= last_run["first_id"]).selectExpr(
        "check_name AS metric", "anomaly_count AS value"
    )
    return checks.update_anomaly_summary(
        previous_summary, core, read_core_parts(warehouse, parts)
    )
