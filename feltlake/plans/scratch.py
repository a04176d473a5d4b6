"""Materialize intermediate results so they survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feltlake.sources.folders import Location, ScratchLocation, escape_glob

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchLocation] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_DIR, None) or active_checkpoint_dir
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="feltlake-")
    if active_checkpoint_dir is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/feltlake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Best for narrow rows that are reread in full."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, kept until the :func:`scratch_scope` or application ends.

    Best for wide rows where each consumer reads only a subset. Also useful for a join side that is
    usually small: Spark knows the actual file sizes and broadcasts only when they are small enough.
    If ``by`` is set, the output is partitioned by that column to allow partition pruning.
    """
    spark = rows.sparkSession
    location = ScratchLocation(spark, f"{get_scratch_root(spark)}/feltlake")
    if (scope := _scope.get()) is not None:
        scope.append(location)
    writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
    writer.parquet(location.uri)
    location.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(escape_glob(location.uri))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``. Intended for a modest number of files."""
    return sum(
        Location.of_url(rows.sparkSession, url).size() for url in rows.inputFiles()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's spill files on exit so they do not accumulate in long runs."""
    locations: list[ScratchLocation] = []
    token = _scope.set(locations)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in locations:
            location.remove()
