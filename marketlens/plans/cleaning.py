"""Plans that clean the decoded feed records, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning
from marketlens.plans import sql_parts as sql
from marketlens.schema import FEED_KEY_BY_COLUMN, STRING_DEFAULTS
from marketlens.sources.tables import read_feed_quotes


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the feed fields to match the stored schema, preserving nulls."""
    return cleaning.project_fields(read_feed_quotes(spark, data_dir))


PROJECT_FIELDS_SQL = f"SELECT id, symbol, name, {sql.RENAMED_NUMERIC_COLUMNS}, fetched_at FROM feed_quotes"


def fill_numeric_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill numeric nulls in the projected feed records with 0."""
    return cleaning.fill_numeric_defaults(project_fields(spark, data_dir))


FILL_NUMERIC_DEFAULTS_SQL = f"""
SELECT id, symbol, name, {sql.FILLED_NUMERIC_COLUMNS}, fetched_at FROM feed_quotes
"""


def normalize_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing strings in the projected feed records with defaults and uppercase the tickers."""
    return cleaning.normalize_identity(project_fields(spark, data_dir))


NORMALIZE_IDENTITY_SQL = f"""
SELECT {sql.FILLED_STRING_COLUMNS}, {sql.RENAMED_NUMERIC_COLUMNS}, fetched_at FROM feed_quotes
"""


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed records to stored quotes: project, rename and fill nulls."""
    return cleaning.clean_quotes(read_feed_quotes(spark, data_dir))


CLEAN_QUOTES_SQL = sql.clean_quotes_sql("feed_quotes")


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 250 cleaned quotes by market cap in each cycle."""
    return cleaning.select_universe(clean_quotes(spark, data_dir))


SELECT_UNIVERSE_SQL = f"""
SELECT *, (row_number() OVER (
           PARTITION BY fetched_at ORDER BY market_cap DESC, {sql.STORED_COLUMNS}
       ))::INT AS position
FROM ({CLEAN_QUOTES_SQL}) QUALIFY position <= 250
"""


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing feed values per cycle and field, before defaults are applied."""
    return cleaning.feed_quality(read_feed_quotes(spark, data_dir))


FEED_QUALITY_SQL = " UNION ALL ".join(f"""
    SELECT fetched_at, '{key}' AS field, count(*) AS records, count(*) - count({key}) AS missing,
           count(*) FILTER ({key} = {STRING_DEFAULTS.get(key, 0)!r}) AS like_default,
           missing * 100 / records AS missing_pct
    FROM feed_quotes GROUP BY 1
    """ for key in FEED_KEY_BY_COLUMN.values())
