"""Helpers for increasing parallelism and avoiding redundant computation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.sources.folders import Location

_MAX_CONCURRENT_JOBS = 12
_MIN_SPLIT_BYTES = 4 << 20
_TASKS_PER_CORE = 3


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark jobs concurrently and return their results in order.

    Each job inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores when the input is too small for Spark to split.

    A few megabytes of compressed XML take seconds to parse. Input with a file or a sizeable row
    group for each core is returned unchanged, so this never shuffles large inputs.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    # DataFrame.inputFiles could copy millions of paths into Python, with one Py4J call each.
    urls = df._jdf.inputFiles()
    if not 0 < len(urls) < n_cores:
        return df
    files = [Location.of_url(spark, url) for url in urls]
    n_splits = sum(
        min(file.row_groups(), file.size() // _MIN_SPLIT_BYTES + 1) for file in files
    )
    return df.repartition(n_cores) if n_splits < n_cores else df


def repartition_evenly(df: DataFrame, unique_col: str) -> DataFrame:
    """Hash-partition on a unique column to balance rows across cores, regardless of file layout."""
    return df.repartition(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, unique_col
    )


def once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter pushed
    past it, but it never duplicates the input of a generator.
    """
    return F.explode(F.array(expression))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
