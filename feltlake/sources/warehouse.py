"""A directory of Parquet tables with atomic multi-table commits.

::

    <folder>/<table>.parquet            initial data (optional)
    <folder>/<table>/load=<id>/         data written by one load
    <folder>/_loads/<number>.json       manifest, written last; lists each table's directories

Every load writes to new directories and readers follow only the latest manifest, so a job that
fails between table writes exposes no partial data and can be retried without cleanup. Committed
files are never modified or deleted. Concurrent readers are supported, but only one writer.

Intermediate batches of a multi-batch load write incremental manifests, which list only their own
directories. Each references the last full manifest as its ``base``, and readers merge the manifests
from that version onward.

Feeds may be appended to directly in their ``<table>.parquet``. All other tables must be appended to
through loads, because jobs rely on the manifest to detect new data since their last run.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.plans.parallel import run_in_parallel, union_by_name
from feltlake.plans.scratch import new_scratch_path
from feltlake.plans.skew import lookup_join
from feltlake.schemas import Table
from feltlake.sources.folders import Location, ScratchLocation, escape_glob
from feltlake.sources.splits import get_read_session, row_group_options

log = logging.getLogger(__name__)

# Upserts are merged on read. The writer compacts a table once it exceeds this many upsert parts.
MAX_UPSERTS = 16
# Label for compaction loads.
COMPACT_LABEL = "compact"

MANIFEST_DIR = "_loads"
MANIFEST_SCHEMA = """version bigint,
    parts array<struct<table string, mode string, path string, version bigint>>"""
_INITIAL_SUFFIX = ".parquet"
# Partition column for staged batches, and the marker file written once staging is complete.
_STAGED_BATCH_COLUMN = "staged_batch"
_STAGED = "_STAGED"


class Change(NamedTuple):
    """A pending write: the target table, the rows and the write mode."""

    table: Table
    rows: DataFrame
    mode: str


def append(table: Table, rows: DataFrame) -> Change:
    """Return a change that appends rows to a table."""
    return Change(table, rows, "append")


def upsert(table: Table, rows: DataFrame) -> Change:
    """Return a change that upserts rows by the table's key. Keys must be unique in ``rows``."""
    return Change(table, rows, "upsert")


def replace(table: Table, rows: DataFrame) -> Change:
    """Return a change that overwrites the whole table."""
    return Change(table, rows, "replace")


class Part(NamedTuple):
    """The directory that one load wrote for one table, with that load's version and label."""

    table: str
    mode: str
    path: str
    version: int = 0
    label: str = "initial"


class Warehouse:
    """A snapshot of a directory's tables, plus any loads committed through this instance.

    ``version`` increments with each load. ``notes`` holds metadata that jobs commit together with
    their data, such as a stream's last completed micro-batch. ``base_version`` is the latest
    version with a full manifest; later loads have only added parts.
    """

    def __init__(self, spark: SparkSession, folder: str, create: bool = False):
        self.spark = spark
        self.location = Location(spark, folder)
        if create:
            self.location.make_folder()
        elif not self.location.exists():
            raise FileNotFoundError(f"no warehouse at {self.location.uri}")

        self.version = self.base_version = 0
        self.notes: dict[str, Any] = {}
        self._loaded: list[Part] = []
        names = self.location.names()
        self._initial = [
            Part(
                name.removesuffix(_INITIAL_SUFFIX),
                "append",
                f"{self.location.uri}/{name}",
            )
            for name in names
            if name.endswith(_INITIAL_SUFFIX)
        ]
        if MANIFEST_DIR in names:
            self._read_manifest()

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Warehouse:
        """Open or create a warehouse; without a folder, a new one in ``spark.checkpoint.dir``."""
        if not folder:
            folder = new_scratch_path(spark, "warehouse")
            log.info("no output folder was given; writing to %s", folder)
        return cls(spark, folder, create=True)

    @classmethod
    def branch(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> Warehouse:
        """Return a warehouse in ``output_dir`` that starts as a shallow clone of ``data_dir``.

        No data is copied. ``data_dir`` is read-only unless both paths are the same, which updates
        the warehouse in place. An existing warehouse in ``output_dir`` is resumed. The default
        ``output_dir`` is a new directory under ``spark.checkpoint.dir``.
        """
        target = cls.at(spark, output_dir)
        source = cls(spark, data_dir)
        if not target.version and target.location.uri != source.location.uri:
            target._commit(
                source.version + 1, source._initial + source._loaded, source.notes
            )
        return target

    def parts(self, table: Table) -> list[Part]:
        """Return a table's active parts, oldest first."""
        return [
            part
            for part in _current(self._initial + self._loaded)
            if part.table == table.name
        ]

    def parts_after(self, version: int, tables: Iterable[Table]) -> list[Part]:
        """Return the active parts of ``tables`` committed after the given warehouse version."""
        return [
            part
            for table in tables
            for part in self.parts(table)
            if part.version > version
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return bool(self.parts(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its upserts merged. The result is empty if it was never written."""
        parts = self.parts(table)
        base_parts = [part for part in parts if part.mode != "upsert"]
        upsert_parts = [part for part in parts if part.mode == "upsert"]
        if not upsert_parts:
            return self.read_parts(table, base_parts)
        upserts_df = self._newest_rows(table, upsert_parts)
        if not base_parts:
            return upserts_df
        upsert_keys_df = upserts_df.select(*table.key)
        base_df = self.read_parts(table, base_parts)
        unchanged_df = lookup_join(
            base_df, upsert_keys_df, table.key, "anti", match_nulls=True
        )
        return unchanged_df.unionByName(upserts_df)

    def read_parts(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        """Read a table's rows from the given parts, such as those returned by :meth:`load`."""
        return self._scan(table, [part for part in parts if part.table == table.name])

    def load(
        self,
        label: str,
        changes: Sequence[Change],
        notes: Mapping[str, Any] | None = None,
        before_write: Callable[[Table], None] | None = None,
    ) -> list[Part]:
        """Write the changes in parallel, then commit them atomically with the ``notes`` metadata.

        ``before_write`` is called before each table write; if it raises, the load is aborted.
        """
        parts = self._next_parts(label, changes)

        def iter_write_tasks() -> Iterator[Callable[[], None]]:
            for change, part in zip(changes, parts):
                if before_write:
                    before_write(change.table)
                yield partial(_write, change.table, change.rows, part.path)

        run_in_parallel(self.spark, iter_write_tasks())
        self._commit(
            self.version + 1, self._loaded + parts, {**self.notes, **(notes or {})}
        )
        self._compact_crowded(changes)
        return parts

    def load_batches(
        self,
        label: str,
        changes: Sequence[Change],
        n_batches: int,
        notes: Callable[[int], Mapping[str, Any]],
        before_write: Callable[[int, Table], None],
    ) -> list[Part]:
        """Append or upsert rows, committing one load per ``batch_number`` from 1 to ``n_batches``.

        One Spark job per table stages a directory for each batch. Each batch's directories are then
        moved into place, table by table, and committed with ``notes(batch)``. This needs no Spark
        job, and its cost does not grow with the number of earlier batches. Any compaction runs
        after the last batch.

        ``before_write`` is called before each table of each batch; if it raises, earlier batches
        stay committed and the rest are discarded.
        """
        if any(change.mode == "replace" for change in changes):
            raise ValueError("a table cannot be replaced in batches")
        if n_batches == 1:
            return self.load(label, changes, notes(1), partial(before_write, 1))

        staging_dirs = [
            ScratchLocation(self.spark, f"{self.location.uri}/{c.table.name}")
            for c in changes
        ]
        committed_parts = []
        try:
            run_in_parallel(
                self.spark,
                (
                    partial(_write_staged_batches, *pair)
                    for pair in zip(changes, staging_dirs)
                ),
            )
            for batch_number in range(1, n_batches + 1):
                parts = self._next_parts(label, changes)
                for change, stage, part in zip(changes, staging_dirs, parts):
                    before_write(batch_number, change.table)
                    _promote_staged_batch(
                        stage, batch_number, Location(self.spark, part.path)
                    )
                merged_notes = {**self.notes, **notes(batch_number)}
                if batch_number < n_batches:
                    self._commit_addition(parts, merged_notes)
                else:
                    self._commit(self.version + 1, self._loaded + parts, merged_notes)
                committed_parts += parts
                log.info("stored batch %d of %d", batch_number, n_batches)
        finally:
            for stage in staging_dirs:
                stage.remove()
        self._compact_crowded(changes)
        return committed_parts

    def compact(self, tables: Iterable[Table]) -> list[Part]:
        """Rewrite each table as a single part with large files, without changing its rows."""
        changes = [
            replace(
                table,
                _with_partition_columns(table, self.read(table)).hint(
                    "rebalance", *table.folders
                ),
            )
            for table in tables
        ]
        return self.load(COMPACT_LABEL, changes)

    def unused_folders(self, table: Table) -> list[str]:
        """List the directories of superseded and aborted loads, for a retention policy to delete.

        The list includes any load in progress, and a branch may still reference the others.
        """
        table_dir = self.location / table.name
        active_paths = {part.path for part in self.parts(table)}
        return [
            path
            for name in table_dir.names()
            if (path := f"{table_dir.uri}/{name}") not in active_paths
        ]

    def _next_parts(self, label: str, changes: Sequence[Change]) -> list[Part]:
        version = self.version + 1
        folder = f"load={version:010d}-{uuid.uuid4().hex[:12]}"
        return [
            Part(
                table.name,
                mode,
                f"{self.location.uri}/{table.name}/{folder}",
                version,
                label,
            )
            for table, _, mode in changes
        ]

    def _compact_crowded(self, changes: Sequence[Change]) -> None:
        if to_compact := [
            c.table for c in changes if self._count_upserts(c.table) > MAX_UPSERTS
        ]:
            self.compact(to_compact)

    def _count_upserts(self, table: Table) -> int:
        return sum(part.mode == "upsert" for part in self.parts(table))

    def _newest_rows(self, table: Table, upsert_parts: list[Part]) -> DataFrame:
        if len(upsert_parts) == 1:
            return self._scan(table, upsert_parts)
        df = self._scan(
            table, upsert_parts, "bigint(substring_index(load, '-', 1)) AS _version"
        )
        # Aggregate each column separately so that column pruning still applies.
        value_columns = [name for name in table.columns if name not in table.key]
        latest_df = df.groupBy(*table.key).agg(
            *(F.max_by(c, "_version").alias(c) for c in value_columns)
        )
        return latest_df.select(*table.columns)

    def _scan(self, table: Table, parts: list[Part], *extra_columns: str) -> DataFrame:
        """Read the declared columns from the parts, using one scan per table directory."""
        if not parts:
            return create_empty_df(self.spark, table)
        # Partition paths do not distinguish an empty string from null.
        non_nullable = set(table.folders) & set(table.required)
        columns = [
            f"coalesce({c}, '') AS {c}" if c in non_nullable else c
            for c in table.columns
        ]
        session = get_read_session(self.spark, table)
        # A union inherits the SparkSession of its first input, which must be the caller's session.
        scans = [] if session is self.spark else [create_empty_df(self.spark, table)]
        for base_path, group in groupby(
            parts, lambda part: part.path.rpartition("/load=")[0]
        ):
            reader = session.read.schema(f"{table.ddl}, load string")
            if base_path:
                reader = reader.option("basePath", base_path)
            scan_df = reader.parquet(*(escape_glob(part.path) for part in group))
            scans.append(scan_df.selectExpr(*columns, *extra_columns))
        return union_by_name(scans)

    def _read_manifest(self) -> None:
        manifest_dir = self.location / MANIFEST_DIR
        if names := [name for name in manifest_dir.names() if name.endswith(".json")]:
            latest = json.loads((manifest_dir / names[-1]).read_text())
            self.version, self.notes = latest["version"], latest["notes"]
            self.base_version = latest.get("base", self.version)
            prior_versions = range(max(self.base_version, 1), self.version)
            manifests = [
                *(json.loads(self._manifest(v).read_text()) for v in prior_versions),
                latest,
            ]
            parts = [
                Part(**entry) for manifest in manifests for entry in manifest["parts"]
            ]
            self._loaded = _rebase_paths(parts, ".", self.location.uri)

    def _commit(self, version: int, parts: list[Part], notes: dict[str, Any]) -> None:
        parts = _current(parts)
        self._publish(version, version, parts, notes)
        self._loaded = parts

    def _commit_addition(self, parts: list[Part], notes: dict[str, Any]) -> None:
        self._publish(self.version + 1, self.base_version, parts, notes)
        self._loaded += parts

    def _publish(
        self, version: int, base: int, parts: list[Part], notes: dict[str, Any]
    ) -> None:
        """Write a manifest. Paths inside the warehouse are relative so that it can be relocated."""
        entries = [
            part._asdict() for part in _rebase_paths(parts, self.location.uri, ".")
        ]
        manifest = {"version": version, "base": base, "notes": notes, "parts": entries}
        self._manifest(version).publish_text(json.dumps(manifest, indent=1))
        self.version, self.base_version, self.notes = version, base, notes

    def _manifest(self, version: int) -> Location:
        return self.location / f"{MANIFEST_DIR}/{version:010d}.json"


class WarehouseTransaction:
    """A warehouse wrapper that buffers changes from dependent steps and commits them as one load.

    Each table is written once, however many steps overwrite it. Steps that upsert into the same
    table must use disjoint keys, and those rows are not visible to later steps.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._changes: dict[str, Change] = {}

    def has(self, table: Table) -> bool:
        return table.name in self._changes or self._warehouse.has(table)

    def read(self, table: Table) -> DataFrame:
        change = self._changes.get(table.name)
        return (
            change.rows
            if change and change.mode == "replace"
            else self._warehouse.read(table)
        )

    def load(self, label: str, changes: Sequence[Change]) -> None:
        log.info("drafted: %s", label)
        for table, rows, mode in changes:
            change = Change(table, _conform_to_schema(table, rows), mode)
            if mode != "replace" and (pending_change := self._changes.get(table.name)):
                change = pending_change._replace(
                    rows=pending_change.rows.union(change.rows)
                )
            self._changes[table.name] = change

    def commit(self, label: str) -> list[Part]:
        """Write all buffered changes and commit them atomically."""
        return self._warehouse.load(label, list(self._changes.values()))


# Accepted by steps that only need to read tables and load changes.
Tables = Warehouse | WarehouseTransaction


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a consistent snapshot of the latest warehouse version."""
    warehouse = Warehouse(spark, data_dir)
    return [warehouse.read(table) for table in tables]


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def _conform_to_schema(table: Table, rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing columns with null."""
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ),
        *extra_columns,
    )


def _write(table: Table, rows: DataFrame, path: str) -> None:
    writer = _with_partition_columns(
        table, _conform_to_schema(table, rows)
    ).write.partitionBy(*table.folders)
    writer.options(**row_group_options(table)).parquet(path, compression="zstd")


def _write_staged_batches(change: Change, stage: Location) -> None:
    """Stage the rows in the same format as :func:`_write`, also partitioned by ``batch_number``."""
    table = change.table
    df = _with_partition_columns(
        table,
        _conform_to_schema(
            table, change.rows, f"batch_number AS {_STAGED_BATCH_COLUMN}"
        ),
    )
    writer = df.hint("rebalance", _STAGED_BATCH_COLUMN).write.partitionBy(
        _STAGED_BATCH_COLUMN, *table.folders
    )
    writer.options(**row_group_options(table)).parquet(stage.uri, compression="zstd")
    (stage / _STAGED).publish_text("")


def _promote_staged_batch(stage: Location, batch_number: int, target: Location) -> None:
    """Move a staged batch to ``target``. An empty batch gets only Spark's ``_SUCCESS`` marker."""
    batch_dir = stage / f"{_STAGED_BATCH_COLUMN}={batch_number}"
    if batch_dir.exists():
        batch_dir.move_to(target)
    elif (stage / _STAGED).exists():
        (target / "_SUCCESS").publish_text("")
    else:
        raise FileNotFoundError(
            f"the batches in {stage.uri} were removed before they were stored"
        )


def _with_partition_columns(table: Table, rows: DataFrame) -> DataFrame:
    derived_columns = [
        f"{expr} AS {name}" for name, expr in table.folders.items() if name != expr
    ]
    return rows.selectExpr("*", *derived_columns) if derived_columns else rows


def _current(parts: list[Part]) -> list[Part]:
    """Return the parts that have not been superseded by a later overwrite."""
    last_replace = {
        part.table: i for i, part in enumerate(parts) if part.mode == "replace"
    }
    return [
        part for i, part in enumerate(parts) if i >= last_replace.get(part.table, 0)
    ]


def _rebase_paths(parts: list[Part], old_root: str, new_root: str) -> list[Part]:
    return [
        (
            part._replace(path=new_root + part.path[len(old_root) :])
            if part.path.startswith(f"{old_root}/")
            else part
        )
        for part in parts
    ]
