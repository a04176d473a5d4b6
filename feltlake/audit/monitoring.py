"""Ingestion metrics and integrity check trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feltlake.functions.times import seconds_between, utc_date
from feltlake.plans.ordered import (
    UNBOUNDED_FRAME,
    ScanFn,
    count,
    max_aggregate,
    lag_aggregate,
    add_running_aggregates,
    scan_groups,
)
from feltlake.plans.skew import last_per_key
from feltlake.schemas import VALIDATION_LOG
from feltlake.sources.lake import read_lake
from feltlake.sources.warehouse import Warehouse, read_tables

LATE_AFTER_SECONDS = 86_400


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upload volume, write-to-upload lag and backlog per lake and UTC day.

    The median is exact. It is taken at the midpoint of a running count, because Spark's exact
    percentile would buffer all values for a lake and day in one task.
    """
    group_keys = ["lake", "upload_date"]
    uploads = read_lake(Warehouse(spark, data_dir)).select(
        "doc_id",
        "lake",
        "file_size",
        "processed",
        utc_date("upload_time").alias("upload_date"),
        seconds_between("original_last_write_time", "upload_time").alias("lag"),
    )
    has_lag = F.col("lag").isNotNull()
    ranked = add_running_aggregates(
        uploads,
        group_keys,
        ["lag", "doc_id"],
        place=count(has_lag),
        n=count(has_lag, UNBOUNDED_FRAME),
    )
    n_pending = F.expr("count_if(NOT processed)")
    # One row per calendar day, so the window partition stays small even for the largest lake.
    cumulative_window = Window.partitionBy("lake").orderBy("upload_date")
    return ranked.groupBy(group_keys).agg(
        F.count("*").alias("n_documents"),
        F.sum("file_size").alias("total_bytes"),
        n_pending.alias("n_pending"),
        F.sum(n_pending).over(cumulative_window).alias("pending_to_date"),
        F.expr("min(lag) FILTER (WHERE 2 * place >= n) AS median_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("n_late"),
    )


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in anomaly count and the number of consecutive failures per check and run.

    ``newly_failing`` flags the run in which a passing check started to fail; use it for alerting.
    If a retried run logged a check twice, the latest entry is used.
    """
    (log,) = read_tables(spark, data_dir, VALIDATION_LOG)
    group_keys = ["check_name"]
    order_cols = ["log_time", "log_id"]

    def add_streak_columns(df: DataFrame, scan: ScanFn) -> DataFrame:
        numbered = scan(
            df,
            group_keys,
            order_cols,
            run=count(),
            before=lag_aggregate(order_cols, "anomaly_count"),
        )
        passing_run = F.expr("IF(anomaly_count > 0, 0, run)")
        return scan(
            numbered, group_keys, order_cols, last_clean_run=max_aggregate(passing_run)
        )

    runs = last_per_key(log.drop("sample_data"), ["check_name", "run_id"], order_cols)
    return scan_groups(runs, group_keys, add_streak_columns, probe=log).selectExpr(
        "check_name",
        "run_id",
        "log_time",
        "anomaly_count",
        "anomaly_count - before.anomaly_count AS change",
        "run - last_clean_run AS failing_streak",
        "failing_streak = 1 AND run > 1 AS newly_failing",
    )
