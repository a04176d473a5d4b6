"""Jobs that inspect the landing folder and do not require an existing warehouse.

Each job reads ``history_files`` in the data folder, unless ``root`` specifies another history root.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake import defaults
from feltlake.functions.session_xml import RESULT_FIELDS, Projection
from feltlake.functions.values import is_true, read_value
from feltlake.operators import documents, elements, ingest
from feltlake.plans.parallel import once, spread
from feltlake.schemas import HISTORY_PACK, LAKES, MONEY_TOTAL
from feltlake.sources.landing import history_root, scan_history, sync_pack
from feltlake.sources.warehouse import Warehouse, replace


def discover_lakes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Find the folders under the history root that contain XML files, and store them as ``lakes``.

    Each row includes the folder's file count, total size and latest file timestamp.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    lakes = ingest.summarize_lakes(_scan_files(spark, data_dir, root))
    warehouse.load("discover", [replace(LAKES, lakes)])
    return warehouse.read(LAKES)


def list_history_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List every history file with its lake and size. For a directory tree, only metadata is read."""
    files = _scan_files(spark, data_dir, root)
    return files.select("rel_path", "lake", "file_name", "nested", "file_size")


def pack_history_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    lakes: Sequence[str] | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Compact the small landing files into a pack of large files, and list its full contents.

    The pack is written to ``output_dir``, which any job can then use as its ``root``. Files are
    preserved byte for byte, regardless of content. Later runs upsert new and changed files. Files
    modified after ``until`` are deferred to a later run, since they may still be growing.
    """
    pack = Warehouse.at(spark, output_dir)
    sync_pack(pack, root or history_root(spark, data_dir), lakes, until)
    return documents.fingerprint_bytes(pack.read(HISTORY_PACK), "byte_hash").selectExpr(
        "rel_path",
        "substring_index(rel_path, '/', 1) AS lake",
        "pack_run",
        "file_size",
        "byte_hash",
        "creation_time",
        "last_write_time",
    )


def scan_history_since(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """List the files modified after ``since`` (all by default), with their byte and text hashes.

    This is the manifest for an incremental ingest. ``text_hash`` is null for an undecodable file.
    """
    return _add_text_hash(_scan_files(spark, data_dir, root, since=since)).select(
        "rel_path",
        "lake",
        "file_name",
        "file_size",
        "last_write_time",
        "byte_hash",
        "text_hash",
    )


def file_copies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find files with duplicate text in each lake folder, and the space that the duplicates use.

    Deduplicating by text keeps only ``first_path``. Deduplicating by bytes treats them as
    ``n_encodings`` distinct files.
    """
    variants = (
        _add_text_hash(_scan_files(spark, data_dir, root))
        .groupBy("lake", "text_hash", "byte_hash")
        .agg(
            F.count("text_hash").alias("n_files"),
            F.min("rel_path").alias("first_path"),
            F.min("file_size").alias("file_size"),
        )
    )
    return (
        variants.groupBy("lake", "text_hash")
        .agg(
            F.min("first_path").alias("first_path"),
            F.sum("n_files").alias("n_files"),
            F.count("*").alias("n_encodings"),
            F.expr(
                "sum(n_files * file_size) - min_by(file_size, first_path) AS spare_bytes"
            ),
        )
        .filter("n_files > 1")
    )


def normalize_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the normalized text that the lake would store for each file; null if undecodable."""
    normalized = documents.normalize_documents(
        spread(_scan_files(spark, data_dir, root))
    )
    return normalized.select("rel_path", "lake", "xml_content")


def malformed_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the files that ingestion would reject as ``undecodable`` or ``not_session``."""
    _, malformed = documents.split_malformed(
        _parse_files(spark, data_dir, root, Projection())
    )
    return malformed.select("rel_path", "lake", "file_size", "reason")


def file_session_codes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each document's session code, and whether it was derived from the file name."""
    sessions, _ = documents.split_malformed(
        _parse_files(spark, data_dir, root, Projection())
    )
    return sessions.selectExpr(
        "rel_path", "session_code", "coalesce(sessioncode, '') = '' AS from_file_name"
    )


def latest_documents(
    spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None
) -> DataFrame:
    """List the ``n`` most recently modified files in each lake, including subfolders."""
    latest_files = ingest.latest_documents(
        _scan_files(spark, data_dir, root, with_empty=True), n
    )
    return latest_files.select(
        "lake", "position", "rel_path", "last_write_time", "file_size"
    )


def files_per_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the file count and latest file for each lake and table number in the landing folder."""
    files = documents.extract_table_numbers(spread(_scan_files(spark, data_dir, root)))
    newest_first = F.struct(-F.unix_micros("last_write_time"), "rel_path")
    return (
        files.filter("table_number IS NOT NULL")
        .groupBy("lake", "table_number")
        .agg(
            F.count("*").alias("n_files"),
            F.min_by("rel_path", newest_first).alias("newest_path"),
            F.max("last_write_time").alias("last_write_time"),
        )
    )


def latest_file_check(
    spark: SparkSession,
    data_dir: str,
    table_number: str = defaults.EXPECTED_TABLE_NUMBER,
    root: str | None = None,
) -> DataFrame:
    """Check that the latest file in each lake folder is a session at the expected table.

    Subfolders are ignored. If the latest file is malformed, it is reported as invalid rather than
    skipped. Only the reported files are parsed.
    """
    files = _scan_files(spark, data_dir, root, recursive=False, with_empty=True)
    return documents.check_file_identity(
        ingest.latest_documents(files), table_number
    ).select(
        "lake",
        "rel_path",
        "last_write_time",
        "session_code",
        "table_name",
        "table_number",
        "is_valid",
    )


def audit_file_identity(
    spark: SparkSession,
    data_dir: str,
    table_number: str = defaults.EXPECTED_TABLE_NUMBER,
    root: str | None = None,
) -> DataFrame:
    """Validate the table name and file name of every session document.

    A file is valid if its table name contains ``table_number`` and its name matches its session code.
    """
    validated = documents.check_file_identity(
        spread(_scan_files(spark, data_dir, root)), table_number
    )
    return validated.filter("is_session").select(
        "rel_path",
        "session_code",
        "table_name",
        "table_number",
        "table_match",
        "file_match",
        "is_valid",
    )


def multiple_winners_from_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find hands with multiple winners in the raw files, without loading them into the warehouse.

    As in a load, only the first occurrence of each hand number and the results of listed players
    are counted. Files are processed independently, so this takes a single pass with no shuffle.
    """

    def get_winning_results(hand: Column) -> Column:
        flagged_winners = F.filter(
            hand["results"], lambda result: is_true(result["winner"])
        )
        return F.filter(
            flagged_winners, lambda result: elements.is_listed_player(result["player"])
        )

    def is_split_pot(hand: Column, index: Column) -> Column:
        is_first_occurrence = (
            F.array_position("numbers", F.get("numbers", index)) == index + 1
        )
        return (F.array_size(get_winning_results(hand)) > 1) & is_first_occurrence

    def add_winnings(total: Column, result: Column) -> Column:
        winnings = F.zeroifnull(
            read_value(result["winnings"], RESULT_FIELDS["winnings"])
        )
        return (total + winnings).cast(MONEY_TOTAL)

    winners = get_winning_results(F.col("hand"))
    return (
        _parse_files(
            spark, data_dir, root, Projection(players=True, hands=True, results=True)
        )
        .filter("loadable")
        .withColumn("listed", once(elements.player_name_keys()))
        .withColumn("numbers", F.transform("hands.id", elements.hand_number))
        .withColumn("hand", F.explode(F.filter("hands", is_split_pot)))
        .select(
            "rel_path",
            elements.hand_number(F.col("hand.id")).alias("hand_number"),
            "session_code",
            F.array_size(winners).cast("bigint").alias("winners"),
            F.aggregate(winners, F.lit(0).cast(MONEY_TOTAL), add_winnings).alias(
                "total_winnings"
            ),
        )
    )


def _scan_files(
    spark: SparkSession, data_dir: str, root: str | None, **options
) -> DataFrame:
    return scan_history(spark, root or history_root(spark, data_dir), **options)


def _add_text_hash(files: DataFrame) -> DataFrame:
    normalized = documents.normalize_documents(
        documents.fingerprint_bytes(spread(files), "byte_hash")
    )
    return documents.fingerprint_text(normalized, "text_hash")


def _parse_files(
    spark: SparkSession, data_dir: str, root: str | None, projection: Projection
) -> DataFrame:
    normalized = documents.normalize_documents(
        spread(_scan_files(spark, data_dir, root))
    )
    return documents.parse_documents(normalized, projection)
