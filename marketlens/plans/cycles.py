"""Plans for market-wide metrics per stored cycle or day."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cycles, estimates
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_history


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of the ticker BTC in each cycle."""
    return cycles.price_history(read_history(spark, data_dir))


PRICE_HISTORY_SQL = f"""
SELECT fetched_at, {sql.round_sql("current_price", 2)} AS price_usd
FROM market_history WHERE symbol = 'BTC' ORDER BY 1
"""


def market_cap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total market cap per cycle, in trillions."""
    return cycles.market_cap_history(read_history(spark, data_dir))


MARKET_CAP_HISTORY_SQL = f"""
SELECT fetched_at, {sql.round_sql("sum(market_cap) / 1e12", 3)} AS total_cap_tn
FROM market_history GROUP BY 1 ORDER BY 1
"""


def breadth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of advancers and decliners per cycle, and their difference."""
    return cycles.breadth_history(read_history(spark, data_dir))


BREADTH_HISTORY_SQL = f"""
SELECT fetched_at, {sql.ADVANCER_COUNT} AS advancers, {sql.DECLINER_COUNT} AS decliners,
       advancers - decliners AS net
FROM market_history GROUP BY 1 ORDER BY 1
"""


def dominance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market cap share of BTC, ETH and the ten top-ranked assets per cycle."""
    return cycles.dominance_history(read_history(spark, data_dir))


_TOP_TIER = (
    "sum(if(market_cap_rank <= 10, market_cap, 0)) / nullif(sum(market_cap), 0) * 100"
)
DOMINANCE_HISTORY_SQL = f"""
SELECT fetched_at, {sql.symbol_share_sql("BTC")} AS btc_pct, {sql.symbol_share_sql("ETH")} AS eth_pct,
       {sql.round_sql(_TOP_TIER, 1)} AS top_tier_pct
FROM market_history GROUP BY 1
"""


def sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset count, market cap and volume per cycle and sentiment bucket."""
    return cycles.sentiment_history(read_history(spark, data_dir))


SENTIMENT_HISTORY_SQL = f"""
SELECT fetched_at, {sql.SENTIMENT_BUCKET} AS bucket, count(*) AS assets, sum(market_cap) AS total_cap,
       sum(total_volume) AS total_volume
FROM market_history GROUP BY 1, 2
"""


def movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers of each cycle."""
    return cycles.movers_history(read_history(spark, data_dir))


MOVERS_HISTORY_SQL = " UNION ALL ".join(f"""
    SELECT fetched_at, '{side}' AS side, (row_number() OVER (
               PARTITION BY fetched_at ORDER BY price_change_pct_24h {direction}, id, symbol
           ))::INT AS position, id, symbol, {sql.CHANGE_24H} AS change_24h_pct
    FROM market_history WHERE price_change_pct_24h {sign} 0 QUALIFY position <= 10
    """ for side, direction, sign in [("gainer", "DESC", ">"), ("loser", "ASC", "<")])


def concentration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest assets that make up 50%, 90% and 99% of total market cap in each cycle."""
    return cycles.concentration_history(read_history(spark, data_dir))


CONCENTRATION_HISTORY_SQL = """
WITH running AS (
    SELECT fetched_at, market_cap, row_number() OVER by_cap AS n,
           sum(market_cap) OVER by_cap AS held,
           sum(market_cap) OVER whole AS total, avg(market_cap) OVER whole AS mean
    FROM market_history WHERE market_cap > 0
    WINDOW whole AS (PARTITION BY fetched_at),
           by_cap AS (PARTITION BY fetched_at ORDER BY market_cap DESC ROWS UNBOUNDED PRECEDING)
)
SELECT fetched_at, count(*) AS assets,
       min(n) FILTER (held * 100 >= total * 50) AS assets_for_50,
       min(n) FILTER (held * 100 >= total * 90) AS assets_for_90,
       min(n) FILTER (held * 100 >= total * 99) AS assets_for_99,
       count(*) FILTER (market_cap > mean) AS above_mean
FROM running GROUP BY 1
"""


def universe_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets that enter and leave the tracked universe between consecutive cycles."""
    return cycles.universe_churn(read_history(spark, data_dir))


UNIVERSE_CHURN_SQL = f"""
WITH {sql.CYCLES_CTE}, members AS (
    SELECT DISTINCT id, n FROM market_history JOIN cycles USING (fetched_at) WHERE id <> 'unknown'
), entries AS (
    SELECT a.n FROM members a ANTI JOIN members b ON a.id = b.id AND b.n = a.n - 1
), exits AS (
    SELECT a.n + 1 AS n FROM members a ANTI JOIN members b ON a.id = b.id AND b.n = a.n + 1
), debuts AS (
    SELECT min(n) AS n FROM members GROUP BY id
)
SELECT fetched_at,
       (SELECT count(*) FROM members WHERE n = c.n) AS members,
       (SELECT count(*) FROM entries WHERE n = c.n) AS entered,
       (SELECT count(*) FROM exits WHERE n = c.n) AS exited,
       (SELECT count(*) FROM debuts WHERE n = c.n) AS first_seen
FROM cycles c
"""


def chained_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cap-weighted price index (base 100) unaffected by assets entering or leaving."""
    return cycles.chained_market_index(read_history(spark, data_dir))


CHAINED_MARKET_INDEX_SQL = f"""
WITH {sql.CYCLES_CTE}, priced AS (
    SELECT id, n, max(current_price) AS price, max(circulating_supply) AS supply
    FROM market_history JOIN cycles USING (fetched_at)
    WHERE id <> 'unknown' AND current_price > 0 AND circulating_supply > 0 GROUP BY ALL
), steps AS (
    SELECT now.n, count(*) AS members,
           sum(now.price * old.supply) / sum(old.price * old.supply) AS growth
    FROM priced now JOIN priced old ON old.id = now.id AND old.n = now.n - 1 GROUP BY 1
)
SELECT fetched_at, coalesce(members, 0) AS members, coalesce(growth, 1) AS growth,
       100 * product(coalesce(growth, 1)) OVER (ORDER BY n) AS level
FROM cycles LEFT JOIN steps USING (n)
"""


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta against the chained market index for each asset with at least 30 returns."""
    return cycles.market_betas(read_history(spark, data_dir))


MARKET_BETAS_SQL = f"""
WITH {sql.observations_cte()}, {sql.CYCLES_CTE}, {sql.MOVES_CTE}
SELECT id, count(*) AS returns, nullif(regr_slope(log_return, ln(growth)), 'NaN') AS beta,
       nullif(corr(log_return, ln(growth)) ** 2, 'NaN') AS r_squared
FROM moves JOIN ({CHAINED_MARKET_INDEX_SQL}) USING (fetched_at)
WHERE members > 0 GROUP BY id HAVING count(*) >= 30
"""


def missed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the 10-minute schedule during which no data was stored."""
    return cycles.missed_cycles(read_history(spark, data_dir))


MISSED_CYCLES_SQL = """
WITH covered AS (
    SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS slot FROM market_history
), gaps AS (
    SELECT slot + INTERVAL 10 MINUTE AS gap_start, lead(slot) OVER (ORDER BY slot) AS gap_end
    FROM covered
)
SELECT *, date_diff('minute', gap_start, gap_end) // 10 AS missed
FROM gaps WHERE gap_start < gap_end
"""


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct assets and tickers per day, and the cumulative distinct assets."""
    return estimates.approx_daily_coverage(read_history(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the 24-hour changes in each cycle."""
    return estimates.approx_change_quantiles(read_history(spark, data_dir))
