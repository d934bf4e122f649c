"""Tests for every plan on tables in which all non-ID columns are null."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import lit

from marketlens.llm.__main__ import PLANS

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

COLUMNS = {
    "documents": ("doc_id", {"text": "string", "lang": "string", "source": "string"}),
    "labels": ("doc_id", {"quality": "int", "toxic": "int"}),
    "benchmark": ("item_id", {"text": "string"}),
    "embeddings": ("vec_id", {"embedding": "array<float>"}),
}


def test_every_plan_handles_null_columns(spark, ranks, tmp_path):
    for table_name, (id_column, dtypes) in COLUMNS.items():
        null_columns = {
            column: lit(None).cast(dtype) for column, dtype in dtypes.items()
        }
        spark.range(1).toDF(id_column).withColumns(null_columns).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )

    def run_plan(plan_name: str) -> list[tuple]:
        return [row[1:] for row in PLANS[plan_name](spark, str(tmp_path)).collect()]

    with ThreadPoolExecutor(len(PLANS)) as pool:
        actual = dict(zip(PLANS, pool.map(run_plan, PLANS)))
    assert actual == {
        "benchmark_contamination": [(False, 0, None, 0.0)],
        "personal_data_surrogates": [(None, 0)],
        "toxicity_grades": [(0.0, 0.0, False)],
        "repeated_substrings": [(0, 0, 0, EMPTY_SHA256)],
        "quality_resampling": [(0, 0.0, 1, True)],
        "redacted_secrets": [(None, 0, 0, [])],
        "near_duplicate_components": [(0, 0)],
        "nearest_embeddings": [],
        "token_round_trip": [(0, EMPTY_SHA256, EMPTY_SHA256)],
    }
