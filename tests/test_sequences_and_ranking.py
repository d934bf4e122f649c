"""Tests that block-wise operators exactly match the results of fully sorting each group."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from marketlens.operators import distribution, ranking, sequences
from marketlens.schema import DOUBLE, LONG, STRING, build_schema
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import make_df

ROW_SCHEMA = build_schema(key=STRING, step=LONG, value=DOUBLE)


def make_sequence_df(spark, rows):
    return make_df(
        spark, [dict(zip(ROW_SCHEMA.names, row)) for row in rows], ROW_SCHEMA
    ).repartition(5)


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_window_columns_match_python_reference_for_any_block_length(
    spark, block_length
):
    rng = random.Random(3)
    rows = [
        (key, step, rng.choice([None, None, -2.0, 0.5, 1.0, 3.0]))
        for key, size in [("hot", 90), ("few", 4), ("one", 1)]
        for step in sorted(rng.sample(range(200), size))
    ]
    result_df = sequences.with_window_columns(
        make_sequence_df(spark, rows),
        ["key"],
        "step",
        floor(col("step") / block_length),
        previous=sequences.previous_non_null("value"),
        following=sequences.next_non_null("value"),
        highest_before=sequences.max_before("value"),
        product_before=sequences.product_before("value"),
        sum_before=sequences.sum_before("value"),
        sum_after=sequences.sum_after("value"),
        sum_overall=sequences.sum_overall("value"),
        lowest_overall=sequences.min_overall("value"),
    )

    def compute_expected_row(key, step, value):
        non_null = [
            (row_step, row_value)
            for row_key, row_step, row_value in rows
            if row_key == key and row_value
        ]
        before = [row_value for row_step, row_value in non_null if row_step < step]
        after = [row_value for row_step, row_value in non_null if row_step > step]
        all_values = [row_value for _, row_value in non_null]
        return (
            *(
                key,
                step,
                value,
                before[-1] if before else None,
                after[0] if after else None,
            ),
            *(max(before, default=None), math.prod(before, start=1.0)),
            *(sum(before, 0.0), sum(after, 0.0)),
            *(sum(all_values) if all_values else None, min(all_values, default=None)),
        )

    assert_rows_equal(result_df, [compute_expected_row(*row) for row in rows])


def test_exact_medians(spark):
    rng = random.Random(5)
    groups = {
        str(size): [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 500, 501)
    }
    groups["mostly copies"] = (
        [0.0] * 400 + [-0.0] * 5 + [rng.random() for _ in range(200)]
    )
    groups["two halves"] = [1.0] * 50 + [2.0] * 50
    rows = [(key, 0, value) for key, values in groups.items() for value in values]
    medians_df = distribution.exact_medians(
        make_sequence_df(spark, rows), ["key"], "value"
    )
    assert dict(collect_rows(medians_df)) == {
        key: statistics.median(groups[key]) for key in groups
    }


def test_add_row_number_distributes_ties_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [1.0] * 2000 + [step / 100 for step in range(400)]
    df = make_sequence_df(spark, [("", 0, value) for value in values])
    numbered_df = ranking.add_row_number(df, [desc("value")])
    expected = list(enumerate(sorted(values, reverse=True), start=1))
    assert sorted(collect_rows(numbered_df, "position", "value")) == expected
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(values) / 4


@pytest.mark.parametrize("n", [1, 40, 1500])
def test_take_first_n_per_group(spark, n):
    groups = {"hot": [step % 700 for step in range(2000)], "few": [5, 3]}
    df = make_sequence_df(
        spark, [(key, step, 0.0) for key, steps in groups.items() for step in steps]
    )
    first_n_df = ranking.take_first_n_per_group(df, ["key"], ["step"], n)
    expected = [
        (key, step, 0.0, position)
        for key, steps in groups.items()
        for position, step in enumerate(sorted(steps)[:n], start=1)
    ]
    assert_rows_equal(first_n_df, expected)
