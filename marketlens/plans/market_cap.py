"""Market cap and dominance queries on the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import market_cap
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_snapshot


def top_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 assets by market cap."""
    return market_cap.top_market_cap(read_snapshot(spark, data_dir))


TOP_MARKET_CAP_SQL = sql.top_n_sql(
    "market_cap DESC", 10, **sql.RANKED_NAME_COLUMNS, cap_bn=sql.CAP_BN
)


def total_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total market cap of all assets, in trillions."""
    return market_cap.total_market_cap(read_snapshot(spark, data_dir))


TOTAL_MARKET_CAP_SQL = f"""
SELECT {sql.round_sql("sum(market_cap) / 1e12", 3)} AS total_cap_tn FROM market_snapshot
"""


def dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market share of every asset with the symbol BTC or ETH."""
    return market_cap.dominance(read_snapshot(spark, data_dir))


DOMINANCE_SQL = f"""
SELECT symbol, name, {sql.DOMINANCE_PCT} AS dominance_pct
FROM market_snapshot WHERE symbol IN ('BTC', 'ETH') ORDER BY 3 DESC, id
"""


def dominance_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BTC and ETH market shares without the name column."""
    return dominance(spark, data_dir).drop("name")


DOMINANCE_BRIEF_SQL = f"SELECT symbol, dominance_pct FROM ({DOMINANCE_SQL})"


def tier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 10 top-ranked assets with the rest by count, market cap and market share."""
    return market_cap.tier_concentration(read_snapshot(spark, data_dir))


TIER_CONCENTRATION_SQL = f"""
SELECT if(market_cap_rank <= 10, 'top', 'rest') AS tier, count(*) AS assets,
       {sql.round_sql("sum(market_cap) / 1e9", 1)} AS total_cap_bn,
       {sql.round_sql(f"sum(market_cap) / {sql.TOTAL_MARKET_CAP} * 100", 1)} AS dominance_pct
FROM market_snapshot GROUP BY 1 ORDER BY 3 DESC, 1
"""


def above_mean_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets whose market cap is above the mean, largest first."""
    return market_cap.above_mean_cap(read_snapshot(spark, data_dir))


ABOVE_MEAN_CAP_SQL = f"""
SELECT symbol, name, {sql.CAP_BN} AS cap_bn FROM market_snapshot
QUALIFY market_cap > avg(market_cap) OVER () ORDER BY market_cap DESC, id
"""


def recompute_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each asset's market cap rank and the cumulative market share at that rank."""
    return market_cap.recompute_ranks(read_snapshot(spark, data_dir))


RECOMPUTE_RANKS_SQL = """
SELECT id, market_cap, market_cap_rank, rank() OVER by_cap AS cap_rank,
       sum(market_cap) OVER by_cap / sum(market_cap) OVER () * 100 AS cumulative_pct
FROM market_snapshot WHERE market_cap > 0 WINDOW by_cap AS (ORDER BY market_cap DESC)
UNION ALL
SELECT id, market_cap, market_cap_rank, NULL, NULL FROM market_snapshot WHERE market_cap <= 0
"""


def capped_dominance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap weights, capped at 5% per asset."""
    return market_cap.capped_dominance_weights(read_snapshot(spark, data_dir))


CAPPED_DOMINANCE_WEIGHTS_SQL = """
WITH caps AS (
    SELECT id, max(market_cap) AS market_cap, greatest(5, 100 / count(*) OVER ()) AS ceiling
    FROM market_snapshot WHERE id <> 'unknown' AND market_cap > 0 GROUP BY id
), trials AS (
    SELECT *, (100 - ceiling * (rank() OVER (ORDER BY market_cap DESC) - 1))
              / sum(market_cap) OVER (ORDER BY market_cap) AS k
    FROM caps
)
SELECT id, market_cap, least(ceiling, market_cap * (
           SELECT arg_max(k, market_cap) FROM trials WHERE k * market_cap <= ceiling * (1 + 1e-12)
       )) AS weight_pct
FROM caps
"""
