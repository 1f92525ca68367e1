"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string
import tracemalloc
import zlib
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtally.llm.words import WORD_PATTERN
from logtally.sources.datasets import table_path
from tests.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÄÖÜ Straße ǅ İstanbul",
    "no\u00a0break\u2003em\x1cunit\x85next",
    "漢字とかな 😀👍🏽 e\u0301 \ufeff\x00",
    "it's we'll 'tis O'Re's !'s <|endoftext|>x<|endoftext|> <|endof",
    "1234567890 ٣٤٥ #*$%&|<> 3.14",
    "a" * 3_001,
    "trailing   \n\n",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lowered: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").translate(_TO_LOWER) if lowered else text or ""
    )


def random_words(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> list:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    """Generate text from the given syllables to simulate a single language."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)
    )


def rows(spark: SparkSession, values: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return table(
        spark, (dict(zip(schema.names, row)) for row in values), schema
    ).coalesce(2)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    values = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return rows(spark, values, DOCUMENT_SCHEMA)


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak Python and NumPy memory usage, in bytes, while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_sql(statement: str, docs: DataFrame | str) -> pa.Table:
    """Run DuckDB SQL against ``documents``, loaded from a DataFrame or a data directory."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        if isinstance(docs, str):
            connection.execute(
                f"CREATE VIEW documents AS FROM '{table_path(docs, 'documents')}'"
            )
        else:
            connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(statement))
