"""Test helpers: small synthetic text tables and reference implementations of tokenization and hashing."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, frozen, collect_sorted_rows
from tillflow.llm.words import WHITESPACE_WORD_PATTERN

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Tokenization edge cases: null, blank, Unicode whitespace, NUL, non-ASCII cased letters, and emoji.
EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\x0b\x0c", "one", "a\u00a0b\u2003c\x85d"),
    *("x\0y \0", "ÉCOLE École İ ß \U0001f600", "...", "\n\n"),
]

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ly", "ea", "st"],
    "de": ["sch", "ung", "ei", "ü", "keit", "ge", "tz"],
    "ru": ["ов", "ни", "ка", "щи", "ло", "ря", "де"],
}


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, a few of them frequent, with a newline after every third sentence."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [
        ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        for i in range(n_words - 1)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_words(
    text: str | None, pattern: str = WHITESPACE_WORD_PATTERN
) -> list[str]:
    return re.findall(pattern, ascii_lower(text))


def splitmix64(value: int) -> int:
    """Compute the SplitMix64 hash of a single Python integer."""
    mixed = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * multiplier % 2**64
    return mixed ^ mixed >> 31


def word_hash(word: str) -> int:
    return splitmix64(
        sum(splitmix64(offset << 8 | byte) for offset, byte in enumerate(word.encode()))
    )


def spark_xxhash64(*values: int | bytes) -> int:
    """Reproduce Spark's `xxhash64`, treating integers as `bigint`."""
    seed = 42
    for value in values:
        data = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (seed >> 63 << 64)


def create_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: pa.Schema
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).coalesce(3)


def table(rows: Sequence[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(table(tables.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_reference_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual_df` matches the result of `sql` in DuckDB, comparing only the query's columns."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql)
    assert_same_rows(
        collect_sorted_rows(actual_df.select(*expected.columns)),
        [frozen(row) for row in expected.fetchall()],
    )
