"""Tests that byte-pair encoding matches tiktoken and round-trips losslessly."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from marketlens.llm import bpe, plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(word=st.text("aeinrsté文", min_size=1, max_size=60))
def test_merge_matches_tiktoken_for_single_word(ranks, library, word):
    assert bpe.merge(word.encode(), ranks) == library.encode_ordinary(word)


def test_encode_matches_tiktoken_and_round_trips(spark, ranks, library):
    rng = random.Random(10)
    edge_case_fragments = [
        *"   \n\t\r'sa1.é\x1c\x85\xa0\u1680\u2003\u3000—",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("trailing  ", " leading", " ", "x", generate_text(rng, 90_000), "ab" * 4000),
        *(
            "".join(rng.choices(edge_case_fragments, k=rng.randint(1, 30)))
            for _ in range(600)
        ),
    ]
    encoded_df = bpe.encode(make_documents_df(spark, texts), ranks, block_bytes=50_000)
    rows_by_id = index_by_key(bpe.decode(encoded_df, ranks))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert rows_by_id[doc_id].ids == library.encode_ordinary(text), repr(text)
        assert rows_by_id[doc_id].decoded == text.encode()


def test_encode_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, ranks, library
):
    rows = [(1, "same")] * 5 + [
        (1, "other"),
        (None, "no id"),
        (None, "no id"),
        (2, None),
    ]
    invalid_utf8_df = spark.range(3, 4).select("id", unhex(lit("61FF")).cast("string"))
    docs_df = add_conflicting_columns(
        table(spark, rows).union(invalid_utf8_df), "ids block copies bucket"
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""))
        for doc_id, text in [*rows, (3, "a\ufffd")]
    ]
    actual = map(tuple, bpe.encode(docs_df, ranks).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [
        row.ids for row in bpe.encode(docs_df.where("doc_id = 2"), ranks).collect()
    ] == [[]]
    assert bpe.decode(bpe.encode(docs_df.limit(0), ranks), ranks).count() == 0


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    token_id_lists = [[ranks[b"a"]], [], None, [None], [ranks[b"a"], -1], [10**9]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, ids array<int>"
    )
    decoded_rows = (
        bpe.decode(add_conflicting_columns(encoded_df, "decoded"), ranks)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in decoded_rows] == [b"a", b"", None, None, None, None]


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_documents_df(spark, ["a"]), {b"a": 0})


def test_round_trip_plan_matches_tiktoken_and_reuses_exchange(
    spark, data_root, library
):
    sample = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    result_df = plans.token_round_trip(spark, str(data_root / "sf0.001"))
    rows_by_id = index_by_key(result_df)
    for doc_id, text in zip(sample["doc_id"], sample["text"]):
        token_ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, token_ids)), text)
        )
        assert rows_by_id[doc_id][1:] == (len(token_ids), *digests)
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
