"""Deterministic trial runs.

Some jobs depend on the current time, a generated run id or a cutoff. These wrappers pin those
values so results can be compared across releases or clusters. All writes go to scratch storage.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feltlake.audit import integrity
from feltlake.jobs import etl, identity, landing
from feltlake.plans.scratch import new_scratch_path

SINCE = datetime(2025, 10, 15, tzinfo=UTC)
RUN_TIME = datetime(2025, 11, 1, tzinfo=UTC)
RUN_ID = "00000000-0000-4000-8000-000000000001"


def scan_history_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files written after ``SINCE``."""
    return landing.scan_history_since(spark, data_dir, since=SINCE)


def pack_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the files written up to ``SINCE``, then incrementally add the remaining files."""
    pack_path = new_scratch_path(spark, "pack")
    landing.pack_history_files(spark, data_dir, pack_path, until=SINCE)
    return landing.pack_history_files(spark, data_dir, pack_path)


def etl_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled incremental ETL on the files written after ``SINCE``."""
    return etl.etl_incremental_run(spark, data_dir, since=SINCE)


def merge_global_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending nicknames, using ``RUN_TIME`` as the current time."""
    return identity.merge_global_players(spark, data_dir, now=RUN_TIME)


def validation_log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the integrity checks under ``RUN_ID`` at ``RUN_TIME`` and return the latest entries."""
    return integrity.validation_log_run(spark, data_dir, run_id=RUN_ID, now=RUN_TIME)


def log_with_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the integrity checks with sample failing ids under ``RUN_ID`` at ``RUN_TIME``."""
    return integrity.log_with_samples(spark, data_dir, run_id=RUN_ID, now=RUN_TIME)
