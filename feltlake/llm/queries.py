"""Queries that run each operator on a full table in a data directory with production settings.

The directory contains ``<table>.parquet`` for ``documents``, ``labels``, ``pages`` and
``benchmark``. These reports return digests where the operators return text or token IDs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.llm.decontamination import find_contamination
from feltlake.llm.html_extraction import extract_main_text, fit_block_labeller
from feltlake.llm.language_id import fit_languages, identify_languages
from feltlake.llm.licenses import scan_licenses
from feltlake.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from feltlake.llm.packing import tokenize_and_chunk, pack_pieces
from feltlake.llm.quality import score_quality
from feltlake.llm.simhash import simhash_components
from feltlake.llm.toxicity import fit_toxicity, score_toxicity
from feltlake.plans.parallel import spread
from feltlake.sources.folders import escape_glob

# Tokenizer file name (relative to TOKENIZER_DIR) and the end-of-document token ID.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def compute_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences and the CRC-32 of its token IDs."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_chunk(documents, tokenizer_file, EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, returning one row per piece."""
    return compute_packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using a block labeller trained on the same pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(spread(pages), fit_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    return simhash_components(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is ``held_out`` from training."""
    held_out = _assign_fold(4) == 2
    model = fit_languages(read_table(spark, data_dir, "documents").filter(~held_out))
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using the weighted votes of the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(_read_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One of five folds is ``held_out`` from training."""
    held_out = _assign_fold(5) == 0
    documents = _read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped as duplicates of earlier documents and hash the remaining text."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return apply_bitmaps(documents, compute_keep_bitmaps(documents)).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. ``score`` is the highest template coverage."""
    findings = F.col("findings")
    base_findings = F.filter(findings, lambda finding: finding.is_base)

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("bigint").alias("n_base"),
        F.array_min(base_findings.first_word).alias("first_word"),
        F.array_max(base_findings.first_word).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings.coverage), F.lit(0.0)).alias("score"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing benchmark items, returning one row per document and item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned to use all cores."""
    return spread(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string. Null IDs get -1 (no fold)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))
