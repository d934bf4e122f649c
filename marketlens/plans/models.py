"""Machine learning models trained on the snapshot and history tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import models
from marketlens.sources.tables import read_history, read_snapshot


def asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into six segments by market cap, turnover, volatility and all-time-high gap."""
    return models.asset_segments(read_snapshot(spark, data_dir))


def expected_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current volumes with a historical regression on market cap and price change."""
    history = read_history(spark, data_dir)
    snapshot = read_snapshot(spark, data_dir)
    return models.expected_volume_model(history, snapshot)


_FEATURES = """
SELECT id, total_volume, ln(total_volume) AS y, ln(market_cap) AS x1,
       ln(1 + abs(price_change_pct_24h)) AS x2
FROM {} WHERE market_cap > 0 AND total_volume > 0
"""
# Fit two simple regressions: first on x1, then on the residuals of x2 regressed on x1.
EXPECTED_VOLUME_MODEL_SQL = f"""
WITH past AS ({_FEATURES.format("market_history")}), on_size AS (
    SELECT regr_intercept(y, x1) AS y0, regr_slope(y, x1) AS y1,
           regr_intercept(x2, x1) AS m0, regr_slope(x2, x1) AS m1
    FROM past
), on_move AS (
    SELECT if(var_pop(x1) > 0 AND var_pop(x2 - m0 - m1 * x1) > 1e-20,
              regr_slope(y, x2 - m0 - m1 * x1), NULL) AS c
    FROM past, on_size
)
SELECT id, total_volume, exp(y0 + y1 * x1 + c * (x2 - m0 - m1 * x1)) AS expected_volume,
       total_volume / expected_volume AS volume_ratio
FROM ({_FEATURES.format("market_snapshot")}), on_size, on_move
"""


def next_move_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an asset's next price is higher, testing on the last day."""
    return models.next_move_forecast(read_history(spark, data_dir))
