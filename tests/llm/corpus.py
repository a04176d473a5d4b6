"""Helpers for building small test corpora. All text generated here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ko ri mu ten sal vo nik da fe lum por shi gra wen tol".split()
_SHORT_WORDS = "the of and to a in is that".split()

# Names that the operators use for internal columns and join aliases.
CONFLICTING_COLUMNS = (
    "text_hash",
    "document",
    "verdict",
    "row",
    "words",
    "lines",
    "key",
    "size",
    "start",
    "rank",
    "count",
    "fingerprint",
    "keep",
    "kept",
    "n_lines",
    "n_words",
    "score",
    "label",
    "offset",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "12 + 34 = 46",
    "É\xa0ß \U0001f600 日本語\x00",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words of pseudo-language text, determined by the seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_ids_and_texts(df: DataFrame) -> list[tuple]:
    """Collect sorted ``(doc_id, text)`` pairs.

    Also assert that the columns added by :func:`with_conflicting_columns` are unchanged.
    """
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(row[2:] == CONFLICTING_COLUMNS for row in rows)
    return sorted((row[:2] for row in rows), key=repr)


def table(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
