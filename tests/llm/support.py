"""Synthetic corpora and edge-case texts that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r ",
    "x",
    "Two Words",
    "  leading and trailing  \n",
    "no break here \x1c\x85 nor\x00here",
    "ÉCOLE İstanbul straße ﬁn ①",
    "日本語のテキスト、句読点。𠮷🙂👨‍👩‍👧",
    "12345 678 ### <s> </s> <|endoftext|> ▁▁a",
    "same line\nsame line\r\n \n \nsame line",
    "ha " * 120,
]

SYLLABLES = {
    "north": ["sch", "ung", "ein", "keit", "tz", "ö", "ver", "ach"],
    "south": ["ción", "ado", "ll", "que", "ñ", "os", "ra", "mi"],
    "west": ["th", "ing", "er", "wh", "ed", "ly", "ou", "st"],
    "east": ["жи", "ск", "ов", "на", "пр", "ть", "ы", "ко"],
    "isle": ["ka", "shi", "no", "tsu", "mo", "ri", "ya", "ku"],
    "lake": ["ää", "kk", "ss", "inen", "uu", "la", "vo", "ja"],
    "hill": ["eau", "oi", "è", "eux", "ier", "ç", "ai", "ment"],
}


def generate_text(rng: Random, n_words: int, language: str = "west") -> str:
    """Generate `n_words` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return frame(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(3)


def by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each corpus table as a single Parquet file. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_document_rows(
    texts: Iterable[str | None], language: str | None = "west"
) -> list[tuple]:
    return [
        (doc_id, text, language, "web", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
