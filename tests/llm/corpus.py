"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mizzle.sources.tables import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "north": ["th", "ing", "er", "an", "st", "ou", "wh", "ly"],
    "south": ["ción", "ll", "ue", "an", "os", "ña", "ra", "do"],
    "east": ["sch", "ung", "er", "ü", "keit", "pf", "st", "ie"],
}


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return create_literal_df(spark, [dict(zip(names, row)) for row in rows], schema)


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    """Generate random words in a synthetic language."""
    lengths = rng.choices([1, 2, 3], k=count)
    return ["".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths]


def generate_text(rng: random.Random, count: int, language: str = "north") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, count, language))


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))
