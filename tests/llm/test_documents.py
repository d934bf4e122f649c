"""Tests for deduplicating documents by ID."""

import pytest

from marketlens.llm.documents import deduplicate_by_id
from tests.llm.corpus import add_conflicting_columns

ROWS = [
    *[(1, "same", "forum"), (1, "same", "web"), (1, "same", "news")],
    *[(2, "b", "forum"), (2, "a", "web")],
    *[(3, None, "web"), (3, "", "forum")],
    *[(4, None, None), (4, None, None), (None, "no id", "web")],
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[::-1]])
def test_deduplication_is_independent_of_row_order(spark, rows):
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(1)
    docs_df = add_conflicting_columns(docs_df, "row count")
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (1, "same", "web"),
        (2, "b", "forum"),
        (3, "", "forum"),
        (4, None, None),
    ]
    assert sorted(row[:3] for row in deduplicated_df.collect()) == expected
