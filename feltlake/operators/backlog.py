"""Batching and metrics for the backlog of documents waiting to be shredded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feltlake.plans.ordered import count, add_running_aggregates

# For rank limits up to this threshold, Spark applies the limit per task before the window shuffle.
_TOP_K_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def assign_batch_numbers(lake: DataFrame, batch_size: int) -> DataFrame:
    """Return pending documents with a ``batch_number`` assigned per lake in ``doc_id`` order."""
    validate_batch_size(batch_size)
    ranked = add_running_aggregates(
        lake.filter("NOT processed"), ["lake"], ["doc_id"], place=count()
    )
    batch_number = F.expr(f"int((place - 1) div {batch_size:d} + 1)")
    return ranked.withColumn("batch_number", batch_number).drop("place")


def get_next_batch(lake: DataFrame, batch_size: int | None) -> DataFrame:
    """Return ``doc_id`` and ``lake`` for the oldest ``batch_size`` pending documents per lake.

    If ``batch_size`` is None, return all pending documents.
    """
    pending = lake.filter("NOT processed").select("doc_id", "lake")
    if batch_size is None:
        return pending
    validate_batch_size(batch_size)
    if batch_size <= int(lake.sparkSession.conf.get(_TOP_K_LIMIT)):
        lake_window = Window.partitionBy("lake").orderBy("doc_id")
        ranked = pending.withColumn("place", F.row_number().over(lake_window))
    else:
        ranked = add_running_aggregates(pending, ["lake"], ["doc_id"], place=count())
    return ranked.filter(F.col("place") <= batch_size).drop("place")


def staging_backlog(lake: DataFrame) -> DataFrame:
    """Return one ``StagingPending`` metric row counting pending documents across all lakes."""
    return lake.filter("NOT processed").selectExpr(
        "'StagingPending' AS metric", "count(*) AS value"
    )


def validate_batch_size(batch_size: int) -> None:
    """Raise ``ValueError`` if ``batch_size`` is below 1, since the backlog would never drain."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
