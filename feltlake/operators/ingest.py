"""Select which landed files to ingest into the lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.operators.documents import (
    fingerprint_bytes,
    fingerprint_text,
    normalize_documents,
    parse_documents,
    split_malformed,
)
from feltlake.operators.keys import next_id
from feltlake.plans.ordered import add_prefix_sums
from feltlake.plans.parallel import run_in_parallel, spread, union_by_name
from feltlake.plans.scratch import checkpoint, spill
from feltlake.plans.skew import join_document_facts, first_per_key, anti_join_stored

FINGERPRINTS = {"text": fingerprint_text, "bytes": fingerprint_bytes}

PATH_ORDER = ("rel_path",)
ARRIVAL_ORDER = ("last_write_time", "rel_path")

_EXTRA_CANDIDATE_FILES = 4
_MAX_FILTER_VALUES = 500


class IngestPlan(NamedTuple):
    """The planned result of ingesting a batch of files."""

    added: DataFrame
    """New lake rows."""
    rejected: DataFrame
    """Files that are not session documents, with their full content and rejection reason."""
    outcomes: DataFrame
    """Outcome per file: ``added``, ``duplicate_hash``, ``duplicate_session`` or ``rejected``."""


def plan_ingest(
    files: DataFrame,
    lake: DataFrame,
    now: datetime,
    hash_mode: str = "text",
    unique_session: bool = False,
    order: Sequence[str] = PATH_ORDER,
) -> IngestPlan:
    """Select the files not yet in the lake, keeping the first by ``order`` among duplicates.

    Each file is read once, because a session file may grow between reads. Deduplication then runs
    on the keys only, and the XML content is joined just once, on a unique key.
    """
    if hash_mode not in FINGERPRINTS:
        raise ValueError(
            f"hash_mode must be one of {sorted(FINGERPRINTS)}, not {hash_mode!r}"
        )
    inspected, first_doc_id = run_in_parallel(
        files.sparkSession,
        [
            lambda: spill(_inspect_files(files, hash_mode)),
            lambda: next_id(lake, "doc_id"),
        ],
    )
    sessions, malformed = split_malformed(inspected)

    order = [*order, "sha256_hash", "file_id"]
    keys = sessions.select(*dict.fromkeys(["lake", "session_code", *order]))
    n_files = inspected.count()
    deduped = hash_deduped = dedup_by_hash(keys, lake, order, n_files)
    if unique_session:
        hash_deduped = checkpoint(hash_deduped)
        deduped = dedup_by_session(hash_deduped, lake, order, n_files)
    accepted, totals = add_prefix_sums(deduped, order, place=F.lit(1))
    doc_ids = accepted.selectExpr("file_id", f"place + {first_doc_id:d} AS doc_id")

    is_text_hash = hash_mode == "text"
    added = join_document_facts(
        sessions, doc_ids, "file_id", totals["place"]
    ).withColumns(
        {
            "upload_time": F.lit(now),
            "original_creation_time": F.col("creation_time"),
            "original_last_write_time": F.col("last_write_time"),
            "processed": F.lit(False),
            "text_sha256": (
                F.col("sha256_hash") if is_text_hash else F.sha2("xml_content", 256)
            ),
        }
    )
    rejected = fingerprint_bytes(malformed, "byte_hash").withColumn(
        "upload_time", F.lit(now)
    )
    outcomes = _label_file_outcomes(
        inspected, hash_deduped if unique_session else accepted, accepted
    )
    return IngestPlan(added, rejected, outcomes)


def dedup_by_hash(
    documents: DataFrame,
    lake: DataFrame,
    order: Sequence[str] = PATH_ORDER,
    max_rows: int | None = None,
) -> DataFrame:
    """Keep the first document per lake and hash, excluding hashes already stored in that lake.

    ``max_rows`` is an optional upper bound on the document count that makes small batches cheaper.
    """
    keys = ["lake", "sha256_hash"]
    return anti_join_stored(first_per_key(documents, keys, order), lake, keys, max_rows)


def dedup_by_session(
    documents: DataFrame,
    lake: DataFrame,
    order: Sequence[str] = PATH_ORDER,
    max_rows: int | None = None,
) -> DataFrame:
    """Deduplicate like :func:`dedup_by_hash`, but by session code. Documents without a code are kept."""
    keys = ["lake", "code_key"]
    incoming, stored = (
        df.withColumn("code_key", key("session_code")) for df in (documents, lake)
    )
    deduped = first_per_key(incoming.filter("code_key IS NOT NULL"), keys, order)
    without_code = incoming.filter("code_key IS NULL")
    return union_by_name(
        [anti_join_stored(deduped, stored, keys, max_rows), without_code]
    ).drop("code_key")


def summarize_lakes(files: DataFrame) -> DataFrame:
    """Aggregate history file metadata per lake. For a directory tree, no files are opened."""
    return files.groupBy("lake").agg(
        F.count("*").alias("n_files"),
        F.count_if("nested").alias("n_nested"),
        F.sum("file_size").alias("total_bytes"),
        F.max("last_write_time").alias("last_write_time"),
    )


def latest_documents(files: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` most recently written non-empty files per lake, ranked by ``position``.

    Do not filter empty files out of ``files`` beforehand: in a pack, that requires reading their
    content. Candidates are selected by path and write time, and only those are read. If too many
    candidates are empty, this falls back to a full scan.
    """
    candidates = checkpoint(_read_latest_files(files, n + _EXTRA_CANDIDATE_FILES))
    empty_counts = candidates.filter("file_size = 0").groupBy("lake").count()
    if not empty_counts.filter(F.col("count") > _EXTRA_CANDIDATE_FILES).isEmpty():
        candidates = _read_latest_files(files.filter("file_size > 0"), n)
    return _top_n_by_write_time(candidates.filter("file_size > 0"), n)


def _top_n_by_write_time(files: DataFrame, n: int) -> DataFrame:
    """Keep the latest ``n`` files per lake. Tasks shuffle only their local top ``n``, avoiding skew."""
    newest_first = Window.partitionBy("lake").orderBy(
        F.desc("last_write_time"), "rel_path"
    )
    ranked = files.withColumn("position", F.row_number().over(newest_first))
    return ranked.filter(F.col("position") <= n)


def _read_latest_files(files: DataFrame, n: int) -> DataFrame:
    """Read the latest ``n`` files per lake, filtering on write time so the scan can skip the rest."""
    latest = spill(
        _top_n_by_write_time(files.select("lake", "rel_path", "last_write_time"), n)
    )
    write_times = latest.select(F.unix_micros("last_write_time")).take(
        _MAX_FILTER_VALUES + 1
    )
    if len(write_times) <= _MAX_FILTER_VALUES:
        timestamps = [
            F.expr(f"timestamp_micros({micros})") for (micros,) in write_times
        ]
        files = files.filter(F.col("last_write_time").isin(timestamps))
    return files.join(latest, "rel_path", "semi")


def _inspect_files(files: DataFrame, hash_mode: str) -> DataFrame:
    """Hash and parse files. A stream may repeat a path, so ``file_id`` identifies rows once materialized."""
    documents = FINGERPRINTS[hash_mode](normalize_documents(spread(files)))
    return parse_documents(documents).select(
        F.monotonically_increasing_id().alias("file_id"),
        "rel_path",
        "lake",
        "file_name",
        "file_size",
        "creation_time",
        "last_write_time",
        "sha256_hash",
        "is_session",
        "session_code",
        "xml_content",
        F.when(~F.col("is_session"), F.col("content")).alias("content"),
    )


def _label_file_outcomes(
    inspected: DataFrame, hash_deduped: DataFrame, accepted: DataFrame
) -> DataFrame:
    for flag, files in {"is_fresh": hash_deduped, "is_accepted": accepted}.items():
        inspected = inspected.join(
            files.selectExpr("file_id", f"true AS {flag}"), "file_id", "left"
        )
    return inspected.selectExpr(
        "rel_path",
        "lake",
        "file_size",
        "sha256_hash",
        "session_code",
        """CASE WHEN is_accepted THEN 'added'
                WHEN is_fresh THEN 'duplicate_session'
                WHEN is_session THEN 'duplicate_hash'
                ELSE 'rejected' END AS outcome""",
    )
