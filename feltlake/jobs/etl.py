"""End-to-end ETL pipelines: ingest, shred, validate. An error in any step aborts the run.

Each step is idempotent and is committed before the next begins, so a failed run can simply be
retried. Missing tables are created as needed.
"""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feltlake import defaults
from feltlake.audit.integrity import log_validation
from feltlake.functions.times import as_utc
from feltlake.jobs.ingest import ingest_lake
from feltlake.jobs.shred import shred_pending
from feltlake.operators.backlog import staging_backlog
from feltlake.operators.checks import table_counts
from feltlake.plans.parallel import union_by_name
from feltlake.plans.scratch import scratch_scope
from feltlake.schemas import LAKES
from feltlake.sources.lake import read_core, read_lake
from feltlake.sources.landing import history_root, scan_history
from feltlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class EtlConfig:
    """Configuration for a scheduled run."""

    history_root: str
    """The landing folder, either a directory tree or a pack."""
    warehouse: str
    """The folder containing the lake and the core tables."""
    lakes: Sequence[str] | None = None
    """The lakes to ingest and shred. Defaults to all."""
    discovered_only: bool = False
    """Whether to ingest only from the folders recorded by the last ``discover_lakes`` run."""
    hash_mode: str = "bytes"
    """Whether to deduplicate files by their ``text`` or their ``bytes``."""
    unique_session: bool = True
    """Whether to allow only one document per session code in each lake."""
    validate_all: bool = True
    """Whether to revalidate every stored row, or validate only the rows added by the run."""

    @classmethod
    def from_file(cls, path: str) -> EtlConfig:
        """Read a TOML file whose keys are the fields of this class."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


def run_scheduled(
    spark: SparkSession,
    config: EtlConfig,
    since: datetime | None = None,
    batch_size: int | None = defaults.BATCH_SIZE,
) -> DataFrame:
    """Ingest files modified after ``since``, shred one batch per lake, and log validation results.

    Returns the number of files added, the numbers of documents claimed and still pending, and the
    anomaly counts of the seven logged checks.
    """
    now = as_utc()
    warehouse = Warehouse.at(spark, config.warehouse)
    files = scan_history(spark, config.history_root, config.lakes, since=since)
    if config.discovered_only:
        files = files.join(warehouse.read(LAKES), "lake", "semi")
    with scratch_scope():
        added = ingest_lake(
            files, warehouse, config.hash_mode, config.unique_session, now
        ).added
    claimed = shred_pending(warehouse, config.lakes, per_lake=batch_size, now=now)
    validation_results = log_validation(
        warehouse, now=now, only_new=not config.validate_all
    )
    return union_by_name(
        [
            added.selectExpr("'FilesAdded' AS metric", "count(*) AS value"),
            claimed.selectExpr("'DocumentsClaimed' AS metric", "count(*) AS value"),
            staging_backlog(read_lake(warehouse)),
            validation_results.selectExpr(
                "check_name AS metric", "anomaly_count AS value"
            ),
        ]
    )


def etl_incremental_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
    batch_size: int | None = defaults.BATCH_SIZE,
    root: str | None = None,
    lakes: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest recent files, shred one batch per lake, and log validation results.

    Calls :func:`run_scheduled` with the default settings. Documents beyond the batch size stay
    pending for the next run, which keeps the run time predictable regardless of input volume.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    config = EtlConfig(
        root or history_root(spark, data_dir), warehouse.location.uri, lakes
    )
    return run_scheduled(spark, config, since, batch_size)


def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    lakes: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest new text from the lake folders, shred all pending documents, and return row counts.

    A session file that has grown adds only its new players and hands. The job is idempotent.
    """
    now = as_utc()
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    files = scan_history(
        spark, root or history_root(spark, data_dir), lakes, recursive=False
    )
    with scratch_scope():
        ingest_lake(files, warehouse, now=now)
    shred_pending(warehouse, lakes, now=now)
    return table_counts(read_core(warehouse)).drop("position")
