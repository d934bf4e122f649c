"""End-to-end pipeline tests on a corpus that exercises every stage."""

import hashlib
import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

# The password and the insult are synthetic test data.
PASSWORD, INSULT = "7c1e9b40d25f8a63e1", "blorgh"


def add_document_metadata(df):
    metadata_columns = {"lang": lit(None).cast("string"), "source": lit("web")}
    return df.withColumns({**metadata_columns, "n_chars": length("text").cast("long")})


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str | None]]:
    """Write the input tables and return their directory and the expected output texts by ID."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 150) for _ in range(30))]
    item = generate_text(rng, 30)
    toxic_texts = [f"{INSULT} {generate_text(rng, 150)} {INSULT}" for _ in range(20)]
    duplicate_or_leaked = [
        clean_texts[10],
        replace_random_words(rng, clean_texts[11], 1),
        f"{generate_text(rng, 50)} {item}",
    ]
    texts = [
        *clean_texts,
        *toxic_texts,
        *duplicate_or_leaked,
        f"my password={PASSWORD} ok",
    ]
    labels = [
        (doc_id, int(texts[doc_id] in toxic_texts))
        for doc_id in range(len(clean_texts) + 15)
    ]
    tables = {
        "documents": add_document_metadata(table(spark, enumerate(texts))),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(0, item)], "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), dict(enumerate(clean_texts)) | {
        len(texts) - 1: "my password=[SECRET] ok"
    }


def test_pipeline_applies_every_stage(spark, corpus, ranks):
    data_dir, expected = corpus
    actual = index_by_key(corpus_pipeline.run(spark, data_dir))
    tokens_by_id = {v: k for k, v in ranks.items()}
    assert actual.keys() == expected.keys()
    for doc_id, row in actual.items():
        expected_bytes = (expected[doc_id] or "").encode()
        assert b"".join(
            map(tokens_by_id.get, row.ids)
        ) == expected_bytes and row.n_tokens == len(row.ids)
        assert row.decoded_sha256 == hashlib.sha256(expected_bytes).hexdigest()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus, ranks, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(8, "twice")] * 2,
        (None, "no id"),
        (9, "xy " * 300_000),
    ]
    docs_df = add_conflicting_columns(
        add_document_metadata(table(spark, rows)),
        "is_toxic component_id n_secrets doc ids",
    )
    result_df = stage(spark, docs_df, corpus[0])
    assert len(result_df.collect()) == len(rows) - 2 * (name == "near_duplicates")
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), corpus[0]).count() == 0
