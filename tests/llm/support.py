"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from panelwise.llm.tables import SCHEMAS
from tests.support import arrow_table, make_df

# Texts that expose tokenization, offset and division bugs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "\x00 nul\x1fbytes \x7f",
    "İstanbul ß ſ \u212a 😀 日本語\u00a0non\u2003breaking",
    "x" * 70_000,
    "ha " * 3000,
]
# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    a b cell count draw fingerprint group kept label leader leaks licenses n_tokens n_words
    personal_data probability rate root row score secrets selected shard size tokens topic value
    weights word words odd.name
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a few frequent stop words and many rare words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgkmnpvz" for vowel in "aeiou"]
    return " ".join(
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )


def document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build ``documents`` rows with sequential IDs starting at 0."""
    return [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, document_rows(texts), SCHEMAS["documents"])


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_fixture_texts(folder: str) -> list[str | None]:
    """Read the fixture document texts, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_by_doc_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def edge_case_rows() -> list[tuple]:
    """Build ``documents`` rows with edge-case and long texts, duplicates, and a null per column."""
    rows = document_rows(
        [*EDGE_CASE_TEXTS, generate_text(1, 30), generate_text(2, 4000)]
    )
    null_rows = [
        (None, generate_text(3, 25), "en", None, 1),
        (50, generate_text(4, 25), None, "web", None),
    ]
    return [*rows, rows[-2], *null_rows]
