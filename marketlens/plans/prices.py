"""Price time series and return correlation queries on the history table."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import correlation, indicators, prices
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_history


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices per asset."""
    return prices.daily_candles(read_history(spark, data_dir))


DAILY_CANDLES_SQL = f"""
WITH {sql.observations_cte()}
SELECT id, fetched_at::DATE AS day, {sql.CANDLE_AGGREGATES} FROM observations GROUP BY 1, 2
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily realized volatility from its log returns between cycles."""
    return prices.realized_volatility(read_history(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.observations_cte()}
SELECT now.id, now.fetched_at::DATE AS day, count(*) AS moves,
       100 * sqrt(sum(ln(now.price / old.price) ** 2)) AS volatility_pct
FROM observations now ASOF JOIN observations old
     ON now.id = old.id AND now.fetched_at > old.fetched_at
WHERE now.fetched_at::DATE = old.fetched_at::DATE GROUP BY 1, 2
"""


def rolling_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's trailing 24-hour high, low and mean price at every cycle."""
    return prices.rolling_price_range(read_history(spark, data_dir))


ROLLING_PRICE_RANGE_SQL = f"""
WITH {sql.observations_cte()}
SELECT now.*, count(*) AS points, max(old.price) AS high, min(old.price) AS low,
       avg(old.price) AS mean_price
FROM observations now JOIN observations old ON now.id = old.id
WHERE old.fetched_at > now.fetched_at - INTERVAL 24 HOUR AND old.fetched_at <= now.fetched_at
GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown, with its peak, trough and recovery times."""
    return prices.max_drawdown(read_history(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.observations_cte()}, peaks AS (
    SELECT *, max(price) OVER (PARTITION BY id ORDER BY fetched_at) AS peak FROM observations
), troughs AS (
    SELECT id, (price / peak - 1) * 100 AS drawdown_pct, fetched_at AS trough_at, peak FROM peaks
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY drawdown_pct, fetched_at) = 1
)
SELECT id, drawdown_pct, min(fetched_at) FILTER (price = peak) AS peak_at, trough_at,
       min(fetched_at) FILTER (fetched_at > trough_at AND price >= peak AND drawdown_pct < 0)
       AS recovered_at
FROM troughs JOIN observations USING (id) GROUP BY id, drawdown_pct, trough_at
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bad ticks: outliers against the asset's median price over a +/- 1 hour window."""
    return prices.price_spikes(read_history(spark, data_dir))


PRICE_SPIKES_SQL = f"""
WITH {sql.observations_cte()}, compared AS (
    SELECT own.*, median(near.price) AS median_price, count(*) AS points
    FROM observations own JOIN observations near ON own.id = near.id
    WHERE abs(epoch_us(near.fetched_at) - epoch_us(own.fetched_at)) <= 3600e6 GROUP BY ALL
)
SELECT * FROM compared
WHERE points >= 3 AND (price > 1.5 * median_price OR 1.5 * price < median_price)
"""


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's 24-hour change with one derived from the price stored a day earlier."""
    return prices.reported_change_audit(read_history(spark, data_dir))


REPORTED_CHANGE_AUDIT_SQL = f"""
WITH {sql.observations_cte()}, bases AS (
    SELECT now.id, now.fetched_at, max(old.fetched_at) AS base_at,
           arg_max(old.price, old.fetched_at) AS base_price
    FROM observations now JOIN observations old ON now.id = old.id
    WHERE old.fetched_at
          BETWEEN now.fetched_at - INTERVAL 25 HOUR AND now.fetched_at - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT id, fetched_at, price_change_pct_24h AS reported_pct, base_at,
       (current_price / base_price - 1) * 100 AS derived_pct
FROM market_history LEFT JOIN bases USING (id, fetched_at)
WHERE id <> 'unknown' AND current_price > 0
"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs with a return correlation of 0.8 or more over at least 30 cycles."""
    return correlation.return_correlations(read_history(spark, data_dir))


RETURN_CORRELATIONS_SQL = f"""
WITH {sql.observations_cte()}, {sql.CYCLES_CTE}, {sql.MOVES_CTE}
SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared,
       corr(a.log_return, b.log_return) AS correlation
FROM moves a JOIN moves b ON a.fetched_at = b.fetched_at AND a.id < b.id GROUP BY 1, 2
HAVING shared >= 30 AND isfinite(correlation) AND correlation >= 0.8
"""


def period_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correlated pairs per six-hour window, among assets with no missing prices in it."""
    return correlation.period_correlations(read_history(spark, data_dir))


PERIOD_CORRELATIONS_SQL = f"""
WITH {sql.observations_cte()}, {sql.CYCLES_CTE}, {sql.MOVES_CTE}, periods AS (
    SELECT time_bucket(INTERVAL 6 HOUR, fetched_at) AS period_start, min(fetched_at) AS opening,
           count(*) - 1 AS moves
    FROM cycles GROUP BY 1 HAVING count(*) > 10
), complete AS (
    SELECT * FROM moves JOIN periods ON period_start = time_bucket(INTERVAL 6 HOUR, fetched_at)
    WHERE fetched_at > opening QUALIFY count(*) OVER (PARTITION BY id, period_start) = periods.moves
)
SELECT a.period_start, a.id AS id_a, b.id AS id_b, count(*) AS moves,
       corr(a.log_return, b.log_return) AS correlation
FROM complete a JOIN complete b ON a.fetched_at = b.fetched_at AND a.id < b.id GROUP BY 1, 2, 3
HAVING isfinite(correlation) AND correlation >= 0.8
"""


def resample_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's price to 10-minute intervals, forward-filling for up to 24 hours."""
    return indicators.resample_prices(read_history(spark, data_dir))


RESAMPLE_PRICES_SQL = f"""
WITH {sql.observations_cte()}, slots AS (
    SELECT id, unnest(generate_series(time_bucket(INTERVAL 10 MINUTE, min(fetched_at)),
                                      max(fetched_at), INTERVAL 10 MINUTE)) AS slot_start
    FROM observations GROUP BY id
)
SELECT slots.id, slot_start, price, fetched_at AS observed_at, fetched_at < slot_start AS filled
FROM slots ASOF JOIN observations
     ON slots.id = observations.id AND slot_start + INTERVAL 10 MINUTE > fetched_at
WHERE slot_start <= fetched_at + INTERVAL 24 HOUR
"""


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's fast and slow moving averages and RSI at every price observation."""
    return indicators.momentum_indicators(read_history(spark, data_dir))
