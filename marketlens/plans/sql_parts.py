"""DuckDB SQL fragments shared by the plans' equivalent SQL queries."""

from marketlens.schema import FEED_KEY_BY_COLUMN, NUMERIC_COLUMNS, QUOTE_COLUMNS


def round_sql(expression: str, digits: int) -> str:
    """Build an expression that rounds to ``digits`` decimals: scale, round half to even, unscale."""
    return f"(round_even(({expression}) * 1e{digits}, 0) / 1e{digits} + 0)"


def top_n_sql(order: str, n: int | None, where: str = "true", /, **columns: str) -> str:
    """Build a query numbering the top ``n`` snapshot rows by ``order``, then id and ``columns``."""
    tiebreakers = ", ".join(columns.values())
    select_list = ", ".join(
        f'{expression} AS "{name}"' for name, expression in columns.items()
    )
    return f"""
    SELECT (row_number() OVER (ORDER BY {order}, id, {tiebreakers}))::INT AS position, {select_list}
    FROM market_snapshot WHERE {where} ORDER BY 1 LIMIT {n or "ALL"}
    """


NAME_COLUMNS = {"symbol": "symbol", "name": "name"}
RANKED_NAME_COLUMNS = {"rank": "market_cap_rank", **NAME_COLUMNS}

PRICE_USD = round_sql("current_price", 4)
CHANGE_24H = round_sql("price_change_pct_24h", 2)
CHANGE_7D = round_sql("price_change_pct_7d", 2)
CAP_BN = round_sql("market_cap / 1e9", 2)
VOLUME_MN = round_sql("total_volume / 1e6", 1)
TURNOVER_PCT = round_sql("total_volume / market_cap * 100", 2)
RANGE_PCT = round_sql("(high_24h - low_24h) / low_24h * 100", 2)
ATH_CHANGE_PCT = round_sql("ath_change_pct", 2)
TOTAL_MARKET_CAP = "(SELECT nullif(sum(market_cap), 0) FROM market_snapshot)"
DOMINANCE_PCT = round_sql(f"market_cap / {TOTAL_MARKET_CAP} * 100", 2)

ADVANCER_COUNT = "count(*) FILTER (price_change_pct_24h > 0)"
DECLINER_COUNT = "count(*) FILTER (price_change_pct_24h < 0)"

SENTIMENT_BUCKET = """
    CASE WHEN price_change_pct_24h > 5 THEN 'strong_up'
         WHEN price_change_pct_24h <= -5 THEN 'strong_down'
         ELSE ['down', 'flat', 'up'][sign(price_change_pct_24h) + 2] END
"""
TREND = """
    CASE [sign(price_change_pct_24h), sign(price_change_pct_7d)]
         WHEN [1, -1] THEN 'recovery' WHEN [1, 1] THEN 'uptrend' WHEN [-1, 1] THEN 'correction'
         ELSE 'downtrend' END
"""


def symbol_share_sql(symbol: str) -> str:
    """Build an aggregate expression for the market share of the largest asset with ``symbol``."""
    max_cap_sql = f"max(if(symbol = '{symbol}', market_cap, 0))"
    return round_sql(f"{max_cap_sql} / nullif(sum(market_cap), 0) * 100", 1)


STORED_COLUMNS = ", ".join(QUOTE_COLUMNS)
RENAMED_NUMERIC_COLUMNS = ", ".join(
    f"{FEED_KEY_BY_COLUMN[name]} AS {name}" for name in NUMERIC_COLUMNS
)
FILLED_NUMERIC_COLUMNS = ", ".join(
    f"coalesce({FEED_KEY_BY_COLUMN[name]}, 0) AS {name}" for name in NUMERIC_COLUMNS
)
# Unicode uppercases the sharp s to "SS", but DuckDB's upper() does not, so replace it first.
FILLED_STRING_COLUMNS = """
    coalesce(id, 'unknown') AS id, upper(replace(coalesce(symbol, ''), 'ß', 'ss')) AS symbol,
    coalesce(name, 'unknown') AS name
"""


def clean_quotes_sql(source_table: str) -> str:
    """Build a query that normalizes timestamped feed records to the stored quote schema."""
    return f"SELECT {FILLED_STRING_COLUMNS}, {FILLED_NUMERIC_COLUMNS}, fetched_at FROM {source_table}"


def observations_cte(source_table: str = "market_history") -> str:
    """Build a CTE with each asset's highest positive price per cycle, excluding unknown IDs."""
    return f"""
    observations AS (
        SELECT id, fetched_at, max(current_price) AS price FROM {source_table}
        WHERE id <> 'unknown' AND current_price > 0 GROUP BY ALL
    )
    """


CANDLE_AGGREGATES = """
    arg_min(price, fetched_at) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, fetched_at) AS close, count(*) AS observations
"""

CYCLES_CTE = """
    cycles AS (
        SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS n
        FROM (SELECT DISTINCT fetched_at FROM market_history)
    )
"""

# Requires the CTEs defined by ``observations_cte()`` and ``CYCLES_CTE``.
MOVES_CTE = """
    numbered AS (
        SELECT * FROM observations JOIN cycles USING (fetched_at)
    ), moves AS (
        SELECT now.id, now.fetched_at, ln(now.price / old.price) AS log_return
        FROM numbered now JOIN numbered old ON old.id = now.id AND old.n = now.n - 1
    )
"""


def json_number_sql(key: str) -> str:
    """Build an expression that extracts ``key`` from the JSON object ``item`` as a double."""
    return f"try_cast(item ->> '{key}' AS DOUBLE)"


def json_numbers_sql(keys: list[str]) -> str:
    """Build a select list of numeric ``keys`` from ``item``, truncating the rank to an integer."""
    return ", ".join(
        (
            f"try_cast(trunc({json_number_sql(key)}) AS BIGINT) AS {key}"
            if key == "market_cap_rank"
            else f"{json_number_sql(key)} AS {key}"
        )
        for key in keys
    )


def json_array_items_sql(json_expr: str) -> str:
    """Build an expression that parses a JSON array into a list, or null for any other input."""
    return f"""
    CASE WHEN json_valid({json_expr}) THEN
        CASE WHEN json_type({json_expr}) = 'ARRAY' THEN json_extract({json_expr}, '$[*]') END
    END
    """
