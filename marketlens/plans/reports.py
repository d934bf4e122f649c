"""Dashboard charts and metric cards, the post-load check and the exploration report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from marketlens.functions import measures as m
from marketlens.jobs import reports
from marketlens.operators import dashboard, market_cap, movers
from marketlens.plans import sql_parts as sql
from marketlens.plans.movers import TOP_GAINERS_BRIEF_SQL
from marketlens.plans.profile import RANKED_LISTING_ROUNDED_SQL
from marketlens.sources.tables import read_history, read_snapshot
from marketlens.sources.warehouse import Warehouse

_GAINERS = ("price_change_pct_24h DESC", 10, "price_change_pct_24h > 0")
_LOSERS = ("price_change_pct_24h", 10, "price_change_pct_24h < 0")
_WIDEST = (f"{sql.RANGE_PCT} DESC", 15, "low_24h > 0 AND market_cap_rank <= 50")
_MOVE = {
    **sql.NAME_COLUMNS,
    "change_24h_pct": sql.CHANGE_24H,
    "price_usd": sql.PRICE_USD,
}


def top_market_cap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 10 assets by market cap."""
    columns = ["name", "symbol", m.cap_bn()]
    return market_cap.top_market_cap(read_snapshot(spark, data_dir), columns=columns)


TOP_MARKET_CAP_CHART_SQL = sql.top_n_sql(
    "market_cap DESC", 10, name="name", symbol="symbol", cap_bn=sql.CAP_BN
)


def top_gainers_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 10 gainers, including prices."""
    columns = ["symbol", "name", m.change_24h_pct(), m.price_usd()]
    return movers.top_gainers(read_snapshot(spark, data_dir), columns=columns)


TOP_GAINERS_CHART_SQL = sql.top_n_sql(*_GAINERS, **_MOVE)


def top_losers_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 10 losers, including prices."""
    columns = ["symbol", "name", m.change_24h_pct(), m.price_usd()]
    return movers.top_losers(read_snapshot(spark, data_dir), columns=columns)


TOP_LOSERS_CHART_SQL = sql.top_n_sql(*_LOSERS, **_MOVE)


def sentiment_buckets_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment chart data, counting an unchanged price as down."""
    return movers.sentiment_buckets(read_snapshot(spark, data_dir), flat=False)


SENTIMENT_BUCKETS_CHART_SQL = f"""
SELECT replace({sql.SENTIMENT_BUCKET}, 'flat', 'down') AS bucket, count(*) AS assets
FROM market_snapshot GROUP BY 1 ORDER BY 2 DESC, 1
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return the data points of its seven charts."""
    snapshot = read_snapshot(spark, data_dir)
    published_tables = reports.refresh_dashboard(snapshot, Warehouse.temporary(spark))
    return published_tables["charts"].select("chart", "position", "label", "value")


def _chart_sql(name: str, value: str, *top_n_args) -> str:
    points_sql = sql.top_n_sql(*top_n_args, label="name", value=value)
    return f"SELECT '{name}' AS chart, * FROM ({points_sql})"


DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    [
        _chart_sql("market_cap", sql.CAP_BN, "market_cap DESC", 10),
        _chart_sql("gainers", sql.CHANGE_24H, *_GAINERS),
        _chart_sql("losers", sql.CHANGE_24H, *_LOSERS),
        _chart_sql("volume", sql.VOLUME_MN, "total_volume DESC", 15, "market_cap > 0"),
        _chart_sql("volatility", sql.RANGE_PCT, *_WIDEST),
        _chart_sql(
            "ath", sql.ATH_CHANGE_PCT, "market_cap_rank", None, "market_cap_rank <= 20"
        ),
        f"""
        SELECT 'sentiment', (row_number() OVER (ORDER BY assets DESC, bucket))::INT, bucket, assets
        FROM ({SENTIMENT_BUCKETS_CHART_SQL})
        """,
    ]
)


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric cards: asset count, total cap label, advancers, decliners and BTC share."""
    return dashboard.dashboard_cards(read_snapshot(spark, data_dir))


_TRILLIONS = f"printf('%.2f', {sql.round_sql('sum(market_cap) / 1e12', 2)})"
DASHBOARD_CARDS_SQL = f"""
SELECT count(*) AS total_rows,
       '$' || rtrim(rtrim({_TRILLIONS}, '0'), '.') || 'T' AS total_cap_label,
       {sql.ADVANCER_COUNT} AS advancers, {sql.DECLINER_COUNT} AS decliners,
       {sql.symbol_share_sql("BTC")} AS dominance_pct
FROM market_snapshot
"""


def total_market_cap_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card showing the formatted total market cap, such as $2.47T."""
    return dashboard_cards(spark, data_dir).select("total_cap_label")


TOTAL_MARKET_CAP_LABEL_SQL = f"SELECT total_cap_label FROM ({DASHBOARD_CARDS_SQL})"


def advancer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card showing the number of assets with a positive 24-hour change."""
    return dashboard_cards(spark, data_dir).select("advancers")


ADVANCER_COUNT_SQL = f"SELECT advancers FROM ({DASHBOARD_CARDS_SQL})"


def decliner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card showing the number of assets with a negative 24-hour change."""
    return dashboard_cards(spark, data_dir).select("decliners")


DECLINER_COUNT_SQL = f"SELECT decliners FROM ({DASHBOARD_CARDS_SQL})"


def dominance_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card showing the market share of the largest asset with the symbol BTC."""
    return dashboard_cards(spark, data_dir).select("dominance_pct")


DOMINANCE_CARD_SQL = f"SELECT dominance_pct FROM ({DASHBOARD_CARDS_SQL})"


def post_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-load summary: row count, top 10 by rank, top gainers and BTC/ETH shares."""
    return reports.inspect_snapshot(read_snapshot(spark, data_dir))


_SHARES = sql.top_n_sql(
    f"{sql.DOMINANCE_PCT} DESC",
    None,
    "symbol IN ('BTC', 'ETH')",
    symbol="symbol",
    dominance_pct=sql.DOMINANCE_PCT,
)
POST_LOAD_CHECK_SQL = f"""
SELECT 'count' AS section, 1 AS position, count(*) AS total_rows FROM market_snapshot
UNION ALL BY NAME SELECT 'listing' AS section, * FROM ({RANKED_LISTING_ROUNDED_SQL})
UNION ALL BY NAME SELECT 'gainers' AS section, * FROM ({TOP_GAINERS_BRIEF_SQL})
UNION ALL BY NAME SELECT 'dominance' AS section, * FROM ({_SHARES})
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save the 28 standard analyses, and return every saved row as JSON."""
    snapshot = read_snapshot(spark, data_dir)
    history = read_history(spark, data_dir)
    json_col = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("result")
    analyses = reports.publish_analyses(snapshot, history, Warehouse.temporary(spark))
    return reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("analysis"), json_col)
            for name, df in analyses.items()
        ),
    )
