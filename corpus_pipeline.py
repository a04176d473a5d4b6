"""Pipeline that turns raw documents into a packing layout for training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. All stages support extra columns with any name, texts of
any length (without truncation), and empty DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltlake.llm.decontamination import drop_contaminated
from feltlake.llm.line_dedup import drop_repeated_lines
from feltlake.llm.quality import drop_low_quality
from feltlake.llm.queries import compute_packing_layout, read_table
from feltlake.llm.simhash import drop_near_duplicates
from feltlake.plans.parallel import spread
from feltlake.plans.scratch import spill


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document. Rows are kept even if their text becomes empty."""
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group and drop duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` item from ``sf_dir``. Empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Empty text counts as one token."""
    return compute_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    losing an executor only requires recomputing part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, spread(docs), sf_dir))
    return docs
