"""Top-N queries and row numbering that never sort a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from marketlens.functions.numbers import as_column
from marketlens.operators.skew import salted_sort
from marketlens.sources.folders import checkpoint_df

Columns = Sequence[Column | str]

# Number of salt buckets that a group's candidates are spread over before the final ranking.
_NUM_SALT_BUCKETS = 256


def top_n_by(
    quotes: DataFrame, by: Column | str, n: int | None, columns: Columns
) -> DataFrame:
    """Return the ``n`` quotes with the largest ``by`` (all if None), numbered by ``position``.

    Ties are broken by ascending id and then by ``columns``, so the result is deterministic.
    """
    return _rank_quotes(quotes, by, desc("_key"), n, columns)


def bottom_n_by(
    quotes: DataFrame, by: Column | str, n: int | None, columns: Columns
) -> DataFrame:
    """Like ``top_n_by``, but return the quotes with the smallest ``by``."""
    return _rank_quotes(quotes, by, asc("_key"), n, columns)


def _rank_quotes(
    quotes: DataFrame,
    by: Column | str,
    key_order: Column,
    n: int | None,
    columns: Columns,
) -> DataFrame:
    keyed = quotes.select(as_column(by).alias("_key"), col("id").alias("_id"), *columns)
    output_cols = keyed.columns[2:]
    order = [key_order, "_id", *output_cols]
    ranked = (
        add_row_number(keyed, order) if n is None else take_first_n(keyed, order, n)
    )
    return ranked.select("position", *output_cols)


def take_first_n(df: DataFrame, order: Columns, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(
        "position", (monotonically_increasing_id() + 1).cast("int")
    )


def take_first_n_per_group(
    df: DataFrame, keys: Columns, order: Columns, n: int
) -> DataFrame:
    """Return the first ``n`` rows of every group with their ``position``.

    Spark limits each group to ``n`` rows per input task before the shuffle. A hot group spans
    many input tasks, so its candidates are limited again per salt bucket before the final ranking.
    """
    rank_in_bucket = row_number().over(
        Window.partitionBy(*keys, "_heat").orderBy(*order)
    )
    rank_in_group = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    candidates = (
        df.withColumn("_heat", spark_partition_id() % _NUM_SALT_BUCKETS)
        .withColumn("position", rank_in_bucket)
        .where(col("position") <= n)
        .drop("_heat")
    )
    return candidates.withColumn("position", rank_in_group).where(col("position") <= n)


def add_row_number(df: DataFrame, order: Columns, dtype: str = "int") -> DataFrame:
    """Add a global row number ``position`` of integer type ``dtype``, for rankings without a limit.

    A salted range sort spreads the rows over partitions, even when their keys are equal. Range
    boundaries are sampled, so the result is checkpointed before partition sizes are converted to
    offsets. There is only one offset row per partition, so the offsets can be broadcast.
    """
    index_cols = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint_df(salted_sort(df, *order).withColumns(index_cols))
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_part"))
    offsets = sorted_df.groupBy("_part").agg(
        (cumulative_count - F.max("_serial")).alias("_offset")
    )
    position = (col("_serial") + col("_offset")).cast(dtype).alias("position")
    return sorted_df.join(broadcast(offsets), "_part").select(*df.columns, position)
