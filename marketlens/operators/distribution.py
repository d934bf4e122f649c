"""Exact ranks, cumulative sums and medians over a numeric column, for groups of any size.

Values are bucketed into *ranges* split at approximate quantiles. The split points only affect
how evenly the work is distributed, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit

from marketlens.operators.sequences import WindowAggregate, with_window_columns
from marketlens.operators.skew import broadcast_or_skew_join
from marketlens.session import get_bucket_count
from marketlens.sources.folders import checkpoint_df


def fit_range_bucketizer(df: DataFrame, value_col: str) -> Bucketizer:
    """Return a Bucketizer that adds each value's ``_range``. Computing the splits takes one scan."""
    num_buckets = get_bucket_count(df.sparkSession)
    quantiles = df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(splits=splits, inputCol=value_col, outputCol="_range")


def window_over_values(
    df: DataFrame, keys: Sequence[str], value_col: str, /, **aggregates: WindowAggregate
) -> DataFrame:
    """Apply ``with_window_columns`` to each group's distinct values, in ascending order.

    The ``copies`` column holds the number of rows with each value.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    bucketed = fit_range_bucketizer(df, value_col).transform(value_counts)
    return with_window_columns(
        bucketed, keys, value_col, col("_range").cast("int"), **aggregates
    ).drop("_range")


def build_adaptive_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, refine: Column
) -> DataFrame:
    """Build a histogram for each group, at full resolution only where it is needed.

    A bin spans the values from ``lowest`` to ``highest``, with their row ``count`` and their sum
    in ``amount``. ``count_above`` and ``amount_above`` are totals over the higher bins, and
    ``group_count`` and ``group_amount`` over all bins. Every range starts as one bin. Bins that
    satisfy ``refine`` are split into one bin per distinct value; only their rows are shuffled.
    """
    bucketed = fit_range_bucketizer(df, value_col).transform(df)
    range_keys = [*keys, "_range"]
    agg_funcs = {"lowest": F.min, "highest": F.max, "count": count, "amount": F.sum}
    bin_aggs = [agg_func(value_col).alias(name) for name, agg_func in agg_funcs.items()]

    def sum_above(name: str, window: WindowSpec) -> Column:
        higher_bins = window.orderBy(desc("lowest")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return coalesce(F.sum(name).over(higher_bins), lit(0))

    group_window = Window.partitionBy(*keys)
    range_window = Window.partitionBy(*range_keys)
    sum_cols = ("count", "amount")
    coarse_bins = checkpoint_df(
        bucketed.groupBy(*range_keys)
        .agg(*bin_aggs)
        .withColumns(
            {f"{name}_above": sum_above(name, group_window) for name in sum_cols}
        )
        .withColumns(
            {f"group_{name}": F.sum(name).over(group_window) for name in sum_cols}
        )
    )
    bins_to_refine = coarse_bins.where(refine).drop(*agg_funcs)
    fine_bins = (
        broadcast_or_skew_join(
            bucketed.select(*range_keys, value_col), bins_to_refine, range_keys, "inner"
        )
        .groupBy(*bins_to_refine.columns, value_col)
        .agg(*bin_aggs)
        .withColumns(
            {
                f"{n}_above": col(f"{n}_above") + sum_above(n, range_window)
                for n in sum_cols
            }
        )
    )
    return (
        coarse_bins.where(~refine).unionByName(fine_bins.drop(value_col)).drop("_range")
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median``, averaging the middle two values for an even count.

    Spark's built-in ``median`` collects all distinct values of a group in the memory of one task.
    """
    count_above = col("count_above")
    contains_median = col("group_count").between(
        2 * count_above, 2 * (count_above + col("count"))
    )
    median_bins = build_adaptive_histogram(
        df, keys, value_col, refine=contains_median
    ).where(contains_median)
    return median_bins.groupBy(*keys).agg(avg("lowest").alias("median"))
