"""Small test cases with hand-calculated expected results."""

import math

import pytest

from marketlens.operators import cleaning, dashboard, identity
from marketlens.plans.quote_streams import stream_dedup_quotes
from marketlens.schema import FEED_QUOTE_SCHEMA
from tests.compare import assert_rows_equal
from tests.samples import append_rows, timestamp_at, make_feed_quote, make_df, quote

T0 = timestamp_at()
T1 = timestamp_at(hours=1)
T2 = timestamp_at(hours=2)


def make_quote_with_changes(id, timestamp=T0, day=1.0, week=1.0, **overrides) -> dict:
    return quote(
        id, timestamp, price_change_pct_24h=day, price_change_pct_7d=week, **overrides
    )


@pytest.fixture
def priced(spark):
    """Return two days of quotes for one asset, with a lower-priced duplicate, a missing price and an unknown-ID row."""
    timestamps = [T0, T1, T1, T2, timestamp_at(hours=3), timestamp_at(days=1)]
    price_points = zip(timestamps, [2, 8, 1, 0, 4, 5])
    rows = [
        quote("a", timestamp, current_price=price) for timestamp, price in price_points
    ]
    return make_df(spark, [*rows, quote("unknown")])


def test_select_top_by_market_cap(spark):
    market_caps = [("c", T0, 5), ("b", T0, 5), ("a", T0, 1), ("d", T0, 9), ("a", T1, 0)]
    quotes_df = make_df(
        spark,
        [quote(id, timestamp, market_cap=cap) for id, timestamp, cap in market_caps],
    )
    result_df = cleaning.select_universe(quotes_df, n=2).select(
        "fetched_at", "position", "id"
    )
    assert_rows_equal(result_df, [(T0, 1, "d"), (T0, 2, "b"), (T1, 1, "a")])


def test_feed_quality(spark):
    records = [make_feed_quote(id, ath=None) for id in (None, "a", "a")] + [
        make_feed_quote("unknown", ath=0)
    ]
    result_df = cleaning.feed_quality(make_df(spark, records, FEED_QUOTE_SCHEMA))
    assert result_df.count() == 15
    expected = [
        ("id", 4, 1, 1, 25.0),
        ("ath", 4, 3, 1, 75.0),
        ("low_24h", 4, 0, 0, 0.0),
    ]
    assert_rows_equal(
        result_df.where("field IN ('id', 'ath', 'low_24h')").drop("fetched_at"),
        expected,
    )


def test_symbol_collisions(spark):
    market_caps = [("a", T0, 9), ("b", T0, 1), ("a", T1, 9), ("c", T2, 2), ("b", T2, 2)]
    rows = [
        quote(id, timestamp, symbol="X", market_cap=cap)
        for id, timestamp, cap in market_caps
    ]
    non_colliding_rows = [quote("d", T0, symbol="Y")] * 2 + [quote("e", T1, symbol="Y")]
    assert_rows_equal(
        identity.symbol_collisions(make_df(spark, rows + non_colliding_rows)),
        [("X", 3, 2, "b")],
    )


def test_post_load_check(spark):
    rows = [
        make_quote_with_changes(
            "btc", day=-1.005, market_cap=2e9, current_price=1.23456
        ),
        make_quote_with_changes("x", day=2.5, market_cap=1e9, market_cap_rank=0),
    ]
    assert_rows_equal(
        dashboard.post_load_check(make_df(spark, rows)),
        [
            ("count", 1, 2, *[None] * 7),
            ("listing", 1, None, 0, "X", "x", 1.0, 2.5, 1.0, None),
            ("listing", 2, None, 1, "BTC", "btc", 1.2346, -1.0, 2.0, None),
            ("gainers", 1, None, None, "X", "x", None, 2.5, None, None),
            ("dominance", 1, None, None, "BTC", *[None] * 4, 66.67),
        ],
    )


def test_stream_dedup_quotes(spark, tmp_path):
    duplicates_after_cleaning = [
        make_feed_quote(ath=None, symbol="a"),
        make_feed_quote(ath=0, received_at=T2),
    ]
    append_rows(
        tmp_path,
        "feed_quotes",
        [*duplicates_after_cleaning, make_feed_quote(ath=7), make_feed_quote("a", T1)],
    )
    result_df = stream_dedup_quotes(spark, str(tmp_path)).select(
        "symbol", "ath", "fetched_at"
    )
    assert_rows_equal(result_df, [("A", 0.0, T0), ("A", 7.0, T0), ("A", 1.0, T1)])
