"""Jobs that ingest files from the landing folder into the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feltlake.functions.times import as_utc
from feltlake.operators.ingest import PATH_ORDER, IngestPlan, plan_ingest
from feltlake.schemas import LAKE, REJECTED_FILES
from feltlake.sources.landing import history_root, scan_history
from feltlake.sources.warehouse import Warehouse, append


def ingest_lake(
    files: DataFrame,
    warehouse: Warehouse,
    hash_mode: str = "text",
    unique_session: bool = False,
    now: datetime | None = None,
    order: Sequence[str] = PATH_ORDER,
    notes: Mapping[str, Any] | None = None,
) -> IngestPlan:
    """Append new documents to their lakes as unprocessed, and quarantine malformed files.

    ``hash_mode`` selects deduplication by ``text`` or by ``bytes``; use only one mode per
    warehouse. With ``unique_session``, each lake also accepts only one document per session code,
    which excludes later versions of a file that has grown. Ingestion is idempotent.
    ``notes`` is metadata committed together with the rows.
    """
    plan = plan_ingest(
        files, warehouse.read(LAKE), as_utc(now), hash_mode, unique_session, order
    )
    newly_rejected = plan.rejected.join(
        warehouse.read(REJECTED_FILES), list(REJECTED_FILES.key), "anti"
    )
    changes = [append(LAKE, plan.added), append(REJECTED_FILES, newly_rejected)]
    written_parts = warehouse.load("ingest", changes, notes)
    return plan._replace(added=warehouse.read_parts(LAKE, written_parts))


def create_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    lakes: Sequence[str] | None = None,
) -> DataFrame:
    """Create a warehouse from the landing files, deduplicated by text, and list its documents.

    Unlike the other ingest jobs, this does not inherit any tables from ``data_dir``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    ingest_lake(
        scan_history(spark, root or history_root(spark, data_dir), lakes), warehouse
    )
    return warehouse.read(LAKE).select(
        "doc_id", "lake", "rel_path", "sha256_hash", "session_code"
    )


def ingest_lake_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    lakes: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest the top-level files of each lake folder, deduplicating by text within each lake.

    Returns each file's outcome: ``added``, ``duplicate`` or ``rejected``. Deduplication ignores the
    encoding and XML declaration. A file that has grown counts as new text and is added.
    """
    files = scan_history(
        spark, root or history_root(spark, data_dir), lakes, recursive=False
    )
    plan = ingest_lake(files, Warehouse.branch(spark, data_dir, output_dir))
    return plan.outcomes.selectExpr(
        "rel_path",
        "lake",
        "file_size",
        "IF(outcome = 'rejected', NULL, sha256_hash) AS sha256_hash",
        "IF(outcome = 'duplicate_hash', 'duplicate', outcome) AS outcome",
    )


def ingest_lake_bytes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    lakes: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest folders recursively, deduplicating by byte hash and by session code within each lake.

    Returns each file's outcome: ``added``, ``duplicate_hash``, ``duplicate_session`` or
    ``rejected``. Among duplicates, the first by path is added. Use this for folders of finished
    sessions, because later versions of a stored session are skipped.
    """
    files = scan_history(spark, root or history_root(spark, data_dir), lakes)
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    plan = ingest_lake(files, warehouse, hash_mode="bytes", unique_session=True)
    return plan.outcomes.select(
        "rel_path", "lake", "sha256_hash", "session_code", "outcome"
    )
