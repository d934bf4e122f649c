"""Input handling shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from marketlens.operators.skew import broadcast_if_small


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped, and the row with the greatest text is kept for each id. Null
    text sorts first, and ties are broken by the greatest JSON serialization of the other columns.
    Uniqueness is checked on the ids first, to avoid shuffling full rows if there are no duplicates.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs_with_id
    tiebreaker = to_json(struct("*").dropFields("text"))
    row = max_by(struct("*"), struct("text", tiebreaker)).alias("row")
    return docs_with_id.groupBy("doc_id").agg(row).select("row.*")


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null texts as empty strings."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` does not appear in ``rejected``."""
    rejected_ids = broadcast_if_small(
        rejected.select(col("doc_id").alias("rejected_id"))
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )
