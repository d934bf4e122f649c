"""Skew-resistant joins and sorting that keep a hot key from landing in a single task.

Adaptive query execution measures skew in compressed bytes, so it misses large numbers of identical
rows, and a range sort never splits equal keys. ``skew_join`` and ``salted_sort`` therefore salt
their keys. Computing the salt reads every column, so callers should select what they need first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from marketlens.functions.numbers import quoted_col
from marketlens.session import get_bucket_count
from marketlens.sources.folders import checkpoint_df

# At a few numeric columns per row, this is a few tens of megabytes.
_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and hint a broadcast or sort-merge join based on its row count.

    A broadcast avoids shuffling the other side. Above ``max_rows`` the join is a plain shuffle,
    so use ``broadcast_or_skew_join`` instead if the other side can have hot keys.
    """
    checkpointed = checkpoint_df(df)
    return checkpointed.hint(
        "broadcast" if checkpointed.count() <= max_rows else "merge"
    )


def _add_salt(df: DataFrame) -> DataFrame:
    """Add a ``_salt`` column that differs even between identical rows.

    Each partition is sorted before its rows are numbered, so a retried task assigns the same
    salts. Random salts could drop or duplicate rows on a retry.
    """
    # Map columns aren't orderable, so sort them as strings.
    sort_cols = [
        quoted_col(name).cast("string") if "map<" in dtype else quoted_col(name)
        for name, dtype in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn("_salt", monotonically_increasing_id())


def salted_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort like ``orderBy``, but let rows with equal keys span several consecutive partitions."""
    return _add_salt(df).orderBy(*order, "_salt").drop("_salt")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join ``df`` with a ``lookup_df`` that has at most a few rows per key.

    A frequent-items sketch finds the hot keys, which hold several buckets' worth of rows. Each
    gets that many salt values, and its lookup row is replicated once per salt. The total number
    of replicas is therefore roughly bounded by the bucket count.
    """
    num_buckets = get_bucket_count(df.sparkSession)
    key_hash = xxhash64(*keys)
    sketch = call_function(
        "approx_top_k", key_hash, lit(num_buckets), lit(10 * num_buckets)
    )
    total_rows, top_keys = df.agg(F.count("*"), sketch).first()
    hot_keys = {
        key: num_salts
        for key, count in top_keys
        if (num_salts := count * num_buckets // total_rows) > 1
    }
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)

    num_salts_by_key = map_from_arrays(
        lit(list(hot_keys)), lit(list(hot_keys.values()))
    )
    num_salts = (
        when(key_hash.isin(list(hot_keys)), num_salts_by_key[key_hash])
        .otherwise(1)
        .cast("long")
    )
    salted_df = _add_salt(df).withColumn("_salt", col("_salt") % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast join a narrow ``lookup_df``, falling back to ``skew_join`` above ``max_rows``."""
    checkpointed = checkpoint_df(lookup_df)
    if checkpointed.count() <= max_rows:
        return df.join(broadcast(checkpointed), list(keys), how)
    return skew_join(df, checkpointed, keys, how)
