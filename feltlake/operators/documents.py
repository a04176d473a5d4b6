"""Decode files into documents, fingerprint them and parse their XML.

Every transformation is row-wise, runs in the JVM and adds columns to its input.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.functions.encoding import file_text
from feltlake.functions.session_xml import (
    Projection,
    is_session,
    parse_envelope,
    refusal,
    extract_session_fields,
)
from feltlake.functions.text import file_stem, key, null_if_empty, strip, table_number
from feltlake.plans.parallel import once, spread

# Documents are shredded lake by lake, oldest first.
LAKE_ORDER = ("lake", "doc_id")


def normalize_documents(files: DataFrame) -> DataFrame:
    """Add ``xml_content``: the file's text without BOM or XML declaration, or null if undecodable."""
    return files.withColumn("xml_content", once(file_text(F.col("content"))))


def fingerprint_text(documents: DataFrame, column: str = "sha256_hash") -> DataFrame:
    """Add the SHA-256 of the decoded text, which matches duplicates across encodings."""
    return documents.withColumn(column, F.sha2("xml_content", 256))


def fingerprint_bytes(files: DataFrame, column: str = "sha256_hash") -> DataFrame:
    """Add the SHA-256 of the raw bytes, which matches only byte-identical files."""
    return files.withColumn(column, F.sha2("content", 256))


def parse_documents(
    documents: DataFrame, parts: Projection = Projection()
) -> DataFrame:
    """Parse ``xml_content`` once and add the extracted fields as columns.

    Adds ``is_session``, the raw fields selected by ``parts`` (see ``extract_session_fields``), the
    columns from :func:`derive_session_code`, and ``loadable``, which is true if the document has
    both a session code and a game type.
    """
    envelope, fields = _build_parse_exprs(parts)
    parsed = (
        documents.withColumn("_envelope", envelope)
        .withColumns(fields)
        .drop("_envelope")
    )
    is_loadable = F.col("session_key").isNotNull() & key("general.gametype").isNotNull()
    return derive_session_code(parsed).withColumn("loadable", is_loadable)


def derive_session_code(parsed: DataFrame) -> DataFrame:
    """Add ``session_code`` and ``session_key`` from the attribute, falling back to the file stem."""
    code = F.coalesce(null_if_empty(F.col("sessioncode")), file_stem("file_name"))
    return parsed.withColumn(
        "session_code", F.when(F.col("is_session"), code)
    ).withColumn("session_key", key("session_code"))


def loadable_documents(
    documents: DataFrame, parts: Projection = Projection()
) -> DataFrame:
    """Parse lake documents, keep the loadable ones and add the ``doc_order`` sort key."""
    parsed = parse_documents(
        documents if documents.isStreaming else spread(documents), parts
    )
    return parsed.filter("loadable").withColumn("doc_order", F.struct(*LAKE_ORDER))


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into sessions and rejects, adding a ``reason`` to the rejects."""
    text = F.col("xml_content")
    reason = F.when(text.isNull(), "undecodable").otherwise(refusal(text))
    return parsed.filter("is_session"), parsed.filter("NOT is_session").withColumn(
        "reason", reason
    )


def extract_table_numbers(files: DataFrame) -> DataFrame:
    """Parse files and add the trimmed ``table_name`` and the ``table_number`` extracted from it."""
    parsed = parse_documents(
        normalize_documents(files), Projection(("gametype", "tablename"))
    )
    table_name = F.when(F.col("is_session"), null_if_empty(strip("general.tablename")))
    return parsed.withColumn("table_name", table_name).withColumn(
        "table_number", table_number("table_name")
    )


def check_file_identity(files: DataFrame, expected_table_number: str) -> DataFrame:
    """Validate each file's content against the expected table number and its file name.

    ``table_match`` is true if the table name contains the expected number, ``file_match`` if the
    file stem matches the session code, and ``is_valid`` if both hold. Here ``session_code`` comes
    only from the XML attribute, since a code derived from the file name would always match.
    """
    declared_code = F.when(F.col("is_session"), null_if_empty(F.col("sessioncode")))
    table_match = (
        F.col("table_name").contains(str(expected_table_number)).eqNullSafe(True)
    )
    file_match = (F.lower(file_stem("file_name")) == F.lower(declared_code)).eqNullSafe(
        True
    )
    return extract_table_numbers(files).withColumns(
        {
            "session_code": declared_code,
            "table_match": table_match,
            "file_match": file_match,
            "is_valid": table_match & file_match,
        }
    )


@cache
def _build_parse_exprs(parts: Projection) -> tuple[Column, dict[str, Column]]:
    """Build the expressions that parse a document into ``_envelope`` and extract its fields."""
    envelope = F.col("_envelope")
    fields = {
        "is_session": is_session(envelope),
        **extract_session_fields(envelope, parts),
    }
    return once(parse_envelope(F.col("xml_content"), parts)), fields
