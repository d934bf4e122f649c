"""Helpers for building small synthetic corpora, plus edge cases that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_SYLLABLES = "ba ke lo mi nu ra so ti vé zü dor fen gal hup".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Ünïcödé 文字列 🙂 text",
    "a" * 3000,
    "\x00\x01 nul bytes",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of two or three syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate a text of ``word_count`` random words."""
    return " ".join(words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(parts)), num_edits), words(rng, num_edits)
    ):
        parts[index] = word
    return " ".join(parts)


def table(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame from ``(id, text)`` tuples."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus a dotted-name column and a map column."""
    extra_columns = {name: lit("clash") for name in [*column_names.split(), "a.b"]}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
