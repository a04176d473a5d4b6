"""Smaller input splits for highly compressed tables.

Spark splits a scan by on-disk size, and a task that feeds a wide shuffle buffers all its rows in
memory until they are sorted by target partition. At six bytes per row on disk, the default 128 MB
split takes gigabytes of memory.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from feltlake.schemas import Table

MAX_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_SIZE_UNITS = ["", "k", "m", "g", "t", "p"]


def get_read_session(spark: SparkSession, table: Table) -> SparkSession:
    """Return a session configured like ``spark``, with splits capped at ``table.split_bytes``.

    The split size comes from the session that opens the files. Setting it on ``spark`` would
    affect every other scan, and the setting would have to remain in place after this call.
    """
    if (
        table.split_bytes is None
        or _parse_byte_size(spark.conf.get(MAX_SPLIT_BYTES)) <= table.split_bytes
    ):
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        # Also copy non-Spark keys, which hold file system settings such as credentials.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set(MAX_SPLIT_BYTES, table.split_bytes)
    return session


def row_group_options(table: Table) -> dict[str, int]:
    """Return writer options that cap row groups, which are unsplittable, at ``table.split_bytes``."""
    return (
        {} if table.split_bytes is None else {"parquet.block.size": table.split_bytes}
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)
