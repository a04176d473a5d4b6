"""Archive maintenance jobs that verify, compact, restore and reconcile the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.session_xml import Projection
from feltlake.functions.times import as_utc
from feltlake.operators import novelty
from feltlake.operators.documents import (
    fingerprint_text,
    loadable_documents,
    normalize_documents,
)
from feltlake.operators.elements import hand_numbers, player_name_keys
from feltlake.operators.xml_paths import path_counts
from feltlake.plans.ordered import (
    UNBOUNDED_FRAME,
    count,
    lag_aggregate,
    add_running_aggregates,
)
from feltlake.plans.parallel import spread, union_by_name
from feltlake.plans.scratch import checkpoint, new_scratch_path
from feltlake.plans.skew import join_document_facts, lookup_join
from feltlake.schemas import HANDS, LAKE, LEDGER, PLAYERS, REJECTED_ELEMENTS, SESSIONS
from feltlake.sources.lake import apply_ledger, read_lake
from feltlake.sources.landing import history_root, scan_history
from feltlake.sources.task_files import write_files
from feltlake.sources.warehouse import Warehouse, read_tables, replace, upsert

# Matches a single path segment that is safe from path traversal.
_SAFE_NAME_PATTERN = r"\A(?!\.\.?\z)[^/\\]+\z"


def lake_hash_verify(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find documents that no longer match their stored hash, and a landing file to repair each.

    ``source_path`` is a file from any lake whose text matches the stored hash, if one exists. The
    stored hash is the text hash, falling back to the upload hash for older rows without one.
    """
    (lake,) = read_tables(spark, data_dir, LAKE)
    lake = lake.withColumn("sha256_hash", F.coalesce("text_sha256", "sha256_hash"))
    corrupted = fingerprint_text(lake, "actual_hash").filter(
        "actual_hash != sha256_hash"
    )
    files = spread(scan_history(spark, root or history_root(spark, data_dir)))
    source_paths = (
        fingerprint_text(normalize_documents(files))
        .groupBy("sha256_hash")
        .agg(F.min("rel_path").alias("source_path"))
    )
    # Stored hashes are never null, so undecodable files need no filter (it would hash files twice).
    return lookup_join(
        corrupted, source_paths, ["sha256_hash"], match_nulls=True
    ).selectExpr(
        "doc_id", "lake", "sha256_hash AS stored_hash", "actual_hash", "source_path"
    )


def lake_dedup_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate texts per lake, compact them into large files and list the retained documents.

    The oldest copy is retained, and marked processed if any copy was. Hashes are recomputed, because
    a stored hash may cover the raw bytes or a text that has since been corrupted. Ledger and
    quarantine records of the dropped duplicates are deleted too.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    lake = warehouse.read(LAKE)
    retained = checkpoint(
        apply_ledger(fingerprint_text(lake, "text_hash"), warehouse)
        .groupBy("lake", "text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by(F.expr(LAKE.folders["upload_month"]), "doc_id").alias(
                "upload_month"
            ),
            F.count("*").alias("n_copies"),
            F.max("processed").alias("processed"),
            (F.sum("file_size") - F.min_by("file_size", "doc_id")).alias("bytes_saved"),
        )
        .select(
            "doc_id", "lake", "upload_month", "n_copies", "processed", "bytes_saved"
        )
    )
    processed_flags = retained.select("doc_id", "upload_month", "processed")
    deduplicated = join_document_facts(
        lake.drop("processed"), processed_flags, "doc_id", retained.count()
    )
    changes = [replace(LAKE, deduplicated.hint("rebalance", *LAKE.folders))]
    if warehouse.has(LEDGER):
        ledger = (
            warehouse.read(LEDGER).drop("processed").join(processed_flags, "doc_id")
        )
        changes.append(replace(LEDGER, ledger))
    if warehouse.has(REJECTED_ELEMENTS):
        quarantined = warehouse.read(REJECTED_ELEMENTS).join(
            processed_flags, "doc_id", "semi"
        )
        changes.append(replace(REJECTED_ELEMENTS, quarantined))
    warehouse.load("compact lake", changes)
    return retained


def restore_history_files(
    spark: SparkSession, data_dir: str, restore_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each archived file to ``restore_dir/<lake>/``, and list them.

    File names are compared case-insensitively, as on the source machines. Names that would allow
    path traversal are skipped.
    """
    (lake,) = read_tables(spark, data_dir, LAKE)
    latest = checkpoint(
        lake.filter(
            F.col("lake").rlike(_SAFE_NAME_PATTERN)
            & F.col("file_name").rlike(_SAFE_NAME_PATTERN)
        )
        .groupBy("lake", F.lower("file_name"))
        .agg(
            F.max(F.struct("original_last_write_time", "doc_id"))["doc_id"].alias(
                "doc_id"
            ),
            F.count("*").alias("n_versions"),
        )
        .select("doc_id", "n_versions")
    )
    files = join_document_facts(
        spread(lake), latest, "doc_id", latest.count()
    ).selectExpr(
        "concat(lake, '/', file_name) AS rel_path",
        "doc_id",
        "n_versions",
        "CAST(octet_length(xml_content) AS bigint) AS file_size",
        "sha2(xml_content, 256) AS sha256_hash",
        "CAST(xml_content AS binary) AS content",
    )
    return write_files(files, restore_dir or new_scratch_path(spark, "restore"))


def lake_warehouse_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Requeue processed documents whose session, players or hands are missing from the warehouse.

    These gaps occur when a loader marks documents as processed and crashes before writing their
    rows. The next shred backfills them. Returns the documents and what is missing for each.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    sessions = warehouse.read(SESSIONS)
    processed = read_lake(warehouse).filter("processed")
    documents = checkpoint(
        loadable_documents(processed, Projection(players=True, hands=True)).select(
            "doc_id",
            "session_key",
            player_name_keys().alias("names"),
            hand_numbers().alias("numbers"),
        )
    )
    seats = documents.select(
        "doc_id", "session_key", F.explode("names").alias("name_key")
    )
    hands = documents.select(
        "doc_id", "session_key", F.explode("numbers").alias("hand_number")
    )
    stored_seats = novelty.get_stored_seats(sessions, warehouse.read(PLAYERS))
    stored_hands = novelty.get_stored_hands(sessions, warehouse.read(HANDS))
    missing_by_entity = {
        "session": lookup_join(
            documents, novelty.get_stored_sessions(sessions), ["session_key"], "anti"
        ),
        "player": lookup_join(seats, stored_seats, novelty.SEAT_KEY, "anti"),
        "hand": lookup_join(hands, stored_hands, novelty.HAND_KEY, "anti"),
    }
    report = checkpoint(
        union_by_name(
            df.selectExpr("doc_id", "session_key", f"'{entity}' AS entity")
            for entity, df in missing_by_entity.items()
        )
        .groupBy("doc_id", "session_key")
        .agg(
            F.expr("any(entity = 'session') AS session_missing"),
            F.expr("count_if(entity = 'player') AS missing_players"),
            F.expr("count_if(entity = 'hand') AS missing_hands"),
        )
    )
    requeued = report.withColumns(
        {"processed": F.lit(False), "change_time": F.lit(as_utc())}
    )
    warehouse.load("reconcile", [upsert(LEDGER, requeued)])
    return report


def unarchived_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sessions and hands with no source document, which a rebuild would lose.

    Returns one row per session code that has no loadable document, or has stored hand numbers that
    appear in none of its documents. Run this before ``rebuild_warehouse`` replaces the tables.
    """
    return (
        find_unarchived_hands(*read_tables(spark, data_dir, LAKE, SESSIONS, HANDS))
        .groupBy("session_key")
        .agg(
            F.expr("any(hand_number IS NULL) AS session_lost"),
            F.count("hand_number").alias("hands_lost"),
        )
    )


def find_unarchived_hands(
    lake: DataFrame, sessions: DataFrame, hands: DataFrame
) -> DataFrame:
    """Return the stored (``session_key``, ``hand_number``) pairs found in no loadable document.

    A null hand number represents the session itself.
    """
    hand_number_col = F.explode(
        F.array_append(hand_numbers(), F.lit(None).cast("bigint"))
    )
    archived = loadable_documents(lake, Projection(hands=True)).select(
        "session_key",
        hand_number_col.alias("hand_number"),
        F.lit(True).alias("archived"),
    )
    stored = [
        novelty.get_stored_sessions(sessions),
        novelty.get_stored_hands(sessions, hands),
    ]
    return (
        union_by_name([archived, *stored])
        .groupBy(novelty.HAND_KEY)
        .agg(F.count("archived").alias("n_documents"))
        .filter("n_documents = 0")
        .select(novelty.HAND_KEY)
    )


def archived_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the landing files that are safe to delete, each with its oldest matching document.

    A file qualifies only if its own lake currently contains its exact text. Hashes are recomputed,
    so the source file of a document corrupted after upload is retained for repair.
    """
    (lake,) = read_tables(spark, data_dir, LAKE)
    join_keys = ["lake", "sha256_hash"]
    oldest_documents = (
        fingerprint_text(lake).groupBy(join_keys).agg(F.min("doc_id").alias("doc_id"))
    )
    files = spread(scan_history(spark, root or history_root(spark, data_dir)))
    hashed_files = fingerprint_text(normalize_documents(files))
    # A null-safe join avoids a filter that would hash every file twice; document text is never null.
    archived = lookup_join(
        hashed_files, oldest_documents, join_keys, "inner", match_nulls=True
    )
    return archived.select("rel_path", "file_size", "last_write_time", "doc_id")


def session_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the changes between consecutive uploads of each session with multiple documents.

    Relative to the previous version, a document is a ``copy``, its set of hands has ``grown``,
    ``shrunk`` or ``diverged``, or it was ``edited`` elsewhere. Clients should only ever add hands.
    """
    (lake,) = read_tables(spark, data_dir, LAKE)
    order_by = ["upload_time", "doc_id"]
    documents = checkpoint(
        loadable_documents(
            fingerprint_text(lake, "text_hash"), Projection(hands=True)
        ).select("session_key", *order_by, "text_hash", hand_numbers().alias("numbers"))
    )
    versions = add_running_aggregates(
        documents,
        ["session_key"],
        order_by,
        version=count(),
        n_versions=count(frame=UNBOUNDED_FRAME),
        before=lag_aggregate(order_by, "text_hash", "numbers"),
    )
    return versions.filter("n_versions > 1").selectExpr(
        "doc_id",
        "session_key",
        "CAST(version AS int) AS version",
        "bigint(size(numbers)) AS n_hands",
        "bigint(size(array_except(numbers, coalesce(before.numbers, array())))) AS hands_added",
        "bigint(size(array_except(coalesce(before.numbers, array()), numbers))) AS hands_dropped",
        """CASE WHEN before IS NULL THEN 'first'
                WHEN before.text_hash = text_hash THEN 'copy'
                WHEN hands_added > 0 AND hands_dropped > 0 THEN 'diverged'
                WHEN hands_added > 0 THEN 'grown'
                WHEN hands_dropped > 0 THEN 'shrunk'
                ELSE 'edited' END AS change""",
    )


def xml_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the XML elements and attributes observed in each lake, to detect schema drift.

    Paths look like ``/session/hands/hand/@pot``. Every well-formed document is included regardless
    of its root element, so the profile also covers what the shredder ignores. Duplicate texts
    within a lake are parsed only once.
    """
    (lake,) = read_tables(spark, data_dir, LAKE)
    distinct_texts = lake.groupBy("lake", "xml_content").agg(
        F.count("*").alias("n_copies")
    )
    return (
        path_counts(distinct_texts)
        .groupBy("lake", "path")
        .agg(
            F.sum("n_copies").alias("n_documents"),
            F.expr("sum(n * n_copies) AS n_nodes"),
            F.max("n").alias("max_per_document"),
        )
    )
