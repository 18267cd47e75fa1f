"""Small synthetic corpora for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables for each synthetic test language.
SYLLABLES = {
    "aa": "the an ing er st ou wh ble tion ly".split(),
    "bb": "sch ein ung ver keit ü pf ach ß ge".split(),
    "cc": "que eau é ment oi aux ç ier elle ê".split(),
    "dd": "ka ko mi ryu zu ja vy qo xi py".split(),
}

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  leading and trailing \n\n",
    "no break em   　wide\x85next \x1c\x1f\x00 end",
    "emoji 😀😀 astral 𝒜𝓑 İstanbul ΟΔΟΣ é ́mark ﻿bom",
    "中文没有空格的很长的一句话。日本語 のテキスト",
    "it's 12,345.67 -- they'll 'S ''d <|endoftext|> a\n\n<|endoftext|>b <|startoftext|>",
    "1234 5678 ### $$$",
    "a" * 3000,
]

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row band bucket shard hashes score size kept _salt _pieces a.b".split()
)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate text from random synthetic words, with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choice([" "] * 12 + [", ", ".\n"])
        for _ in range(num_words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text, ...)`` tuples. Omitted columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text, ...)`` tuples."""
    return spark.createDataFrame(build_document_table(rows)).repartition(3)


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write the documents to ``data_dir`` as Parquet and return the directory path."""
    pq.write_table(build_document_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a very long text, duplicate rows, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 40), generate_text(2, 30_000)], -2
        )
    )
    return [
        *rows,
        rows[-2],
        (3, generate_text(3, 30)),
        (None, generate_text(1, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column set to the sentinel "mine" for each conflicting name and each of ``names``."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in {*CONFLICTING_COLUMN_NAMES, *names})
    )


def assert_column_conflicts_handled(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that ``output_columns`` were overwritten and other conflicting columns preserved."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert rows
    for row in rows:
        assert all(
            row[name] == "mine"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in output_columns
        )
        assert all(row[name] != "mine" for name in output_columns)
