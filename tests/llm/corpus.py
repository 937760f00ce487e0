"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Synthetic edge cases for pre-tokenization: unusual whitespace, contractions, special tokens, multi-byte characters.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x00",
    "a",
    "the",
    "The",
    "ing",
    "é",
    "e\u0301",
    "ß",
    "İ",
    "世界",
    "の",
    "я",
    "😀",
    "\U000323b0",
    "\u088f",
    "'",
    "'s",
    "'ll",
    "'r",
    "e",
    ",",
    ".",
    "...",
    "1",
    "2024",
    "²",
    "#",
    "<|",
    "<|endoftext|>",
    "|>",
    "aaaa",
    "-" * 9,
]


def generate_text(
    seed: int, num_words: int, syllables: tuple[int, int] = (1, 4)
) -> str:
    rng = random.Random(seed)
    syllable_pool = [
        consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(*syllables)))
        for _ in range(num_words)
    )


def generate_edge_case_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def document_table(rows: list) -> pa.Table:
    """Build a document table from texts or dicts of column overrides. Document IDs default to the row index."""
    overrides = [row if isinstance(row, dict) else {"text": row} for row in rows]
    defaults = [
        {"doc_id": n, "lang": "en", "source": "web", "n_chars": len(row["text"] or "")}
        for n, row in enumerate(overrides)
    ]
    return pa.Table.from_pylist(
        [default | row for default, row in zip(defaults, overrides)], DOCUMENT_SCHEMA
    )


def documents(spark, rows: list) -> DataFrame:
    return spark.createDataFrame(document_table(rows))


def sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sql_rows(statement: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return sorted(connection.sql(statement).fetchall())
