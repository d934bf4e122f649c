"""Physical plan tests for column pruning, filter pushdown, shuffle reduction and skew handling."""

import re

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from marketlens.operators import skew
from marketlens.plans.catalog import PLANS
from marketlens.sources.folders import checkpoint_df
from tests.compare import assert_rows_equal, collect_values
from tests.samples import timestamp_at

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def explain(spark, data_root, configure, capsys):
    """Provide a function that returns the physical plan for a plan name or DataFrame.

    AQE and automatic broadcast joins are disabled to simulate planning for large tables.
    """
    configure(NO_AQE_OR_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(query) -> str:
        df = (
            PLANS[query](spark, str(data_root / "sf0.001"))
            if isinstance(query, str)
            else query
        )
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("lookup_symbol", "EqualTo(symbol,BTC)"),
        ("top_gainers", "GreaterThan(price_change_pct_24h,0.0)"),
        ("most_volatile_large_cap", "LessThanOrEqual(market_cap_rank,50)"),
        ("furthest_from_ath", "GreaterThan(ath,0.0)"),
    ],
)
def test_top_n_queries_push_down_filters_and_avoid_shuffle(explain, name, pushed):
    plan = explain(name)
    assert "TakeOrderedAndProject" in plan and pushed in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("advancer_count", "price_change_pct_24h"),
        ("price_history", "symbol current_price fetched_at"),
        ("above_mean_cap", "id symbol name market_cap"),
        ("movers_history", "id symbol price_change_pct_24h fetched_at"),
        ("recompute_ranks", "id market_cap market_cap_rank"),
        ("max_drawdown", "id current_price fetched_at"),
        ("price_spikes", "id current_price fetched_at"),
        ("reported_change_audit", "id current_price price_change_pct_24h fetched_at"),
    ],
)
def test_scans_prune_unused_columns(explain, name, columns):
    plan = explain(name)
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    )
    assert set(scanned_columns) == set(columns.split())
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["select_universe", "movers_history"])
def test_per_cycle_top_n_applies_partial_limit_before_first_shuffle(explain, name):
    before_first_shuffle = explain(name).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", before_first_shuffle)


@pytest.mark.parametrize(
    "name", ["new_high_events", "max_drawdown", "trend_transitions"]
)
def test_block_aggregates_reuse_input_shuffle(explain, name):
    assert explain(name).count("FileScan") == 1


def test_drawdown_adds_only_daily_aggregate_shuffle_to_running_max(explain):
    running_max_shuffles = explain("new_high_events").count("Exchange")
    assert explain("max_drawdown").count("Exchange") == running_max_shuffles + 1


def test_symbol_collisions_avoids_shuffle_by_asset_and_cycle(explain):
    plan = re.sub(r"#\d+", "", explain("symbol_collisions"))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(shuffle_keys) == [
        "symbol",
        "symbol",
        "symbol, fetched_at",
        "symbol, id",
    ]


@pytest.mark.parametrize(
    ("name", "layouts"),
    [("cast_to_schema", 2), ("landing_rejects", 2)],
)
def test_json_is_parsed_once_and_never_shuffled(explain, name, layouts):
    plan = explain(name)
    assert plan.count("from_json(") == layouts
    assert not re.search("Exchange|Python", plan)


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which a third of the rows share one hot key."""
    configure(NO_AQE_OR_BROADCAST_CONF)
    key = when(col("id") % 3 == 0, 15_000).otherwise(col("id"))
    return spark.range(0, 30_000, numPartitions=24).select(key.alias("key"))


def max_partition_fraction(df) -> float:
    partition_sizes = collect_values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(0, 30_000, 2).select("id", -col("id")).toDF("key", "value")
    unsalted_df = skewed.join(lookup_df, "key", "left")
    salted_df = skew.skew_join(skewed, lookup_df, ["key"])
    assert_rows_equal(salted_df, unsalted_df)
    assert (
        max_partition_fraction(salted_df) < 1 / 4
        and max_partition_fraction(unsalted_df) > 1 / 3
    )


@pytest.mark.parametrize("max_rows", [15_000, 14_999])
def test_broadcast_or_skew_join_distributes_hot_key_at_and_above_threshold(
    spark, skewed, max_rows
):
    lookup_df = spark.range(0, 30_000, 2).toDF("key")
    joined_df = skew.broadcast_or_skew_join(
        skewed, lookup_df, ["key"], "inner", max_rows
    )
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key"))
    assert max_partition_fraction(joined_df) < 1 / 3


def test_skew_join_partitioning_is_independent_of_row_order_on_retry(spark, skewed):
    df = skewed.withColumn("serial", monotonically_increasing_id())
    lookup_df = spark.range(30_000).toDF("key")

    def assign_partitions(sort_order):
        reordered_df = checkpoint_df(df.sortWithinPartitions(sort_order))
        return skew.skew_join(reordered_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )

    assert_rows_equal(
        assign_partitions(asc("serial")), assign_partitions(desc("serial"))
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_threshold(spark, explain, max_rows, join):
    lookup_df = skew.broadcast_if_small(spark.range(5), max_rows)
    assert join in explain(spark.range(9).join(lookup_df, "id"))


def test_salted_sort_distributes_hot_key(skewed):
    sorted_df = skew.salted_sort(skewed, "key").withColumn("task", spark_partition_id())
    keys, partition_ids = zip(*sorted_df.collect())
    assert list(keys) == sorted(collect_values(skewed, "key"))
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4
