"""Tests for snapshot analyses on eight fixed rows: ordering, boundaries, ties and zero defaults."""

import pytest

from marketlens.operators import dashboard, profile
from tests.compare import collect_rows, collect_values
from tests.samples import timestamp_at, make_df, quote

COLUMNS = (
    "id symbol market_cap_rank current_price market_cap total_volume high_24h low_24h "
    "price_change_pct_24h price_change_pct_7d ath ath_change_pct"
).split()
ROWS = [
    ("a1", "BTC", 1, 50000, 1.5e12, 3e10, 51000, 50000, 5, 2, 100000, -50),
    ("a2", "ETH", 2, 2500, 9e11, 4.5e10, 2750, 2500, 6, -3, 4000, -37.5),
    ("a3", "USD", 3, 1, 3e11, 9e10, 1, 1, 0, 0, 1.25, -20),
    ("a4", "AAA", 10, 0.5, 1e11, 1e9, 0.75, 0.5, -5, 4, 2, -75),
    ("a5", "BBB", 11, 8, 1e11, 1e9, 0, 8, -0.001, -1, 16, 0),
    ("a6", "BTC", 101, 0.125, 9e10, 9e9, 0.25, 0.125, 0.125, 0, 12.5, -99),
    ("a7", "CCC", 0, 0, 1e10, 0, 0, 0, 0, 0, 0, 0),
    ("a8", "DDD", 51, 2, 0, 5e6, 2.5, 2, -7.5, -9, 4, -50),
]


@pytest.fixture(scope="module")
def snapshot(spark):
    return make_df(spark, [quote(**dict(zip(COLUMNS, row))) for row in reversed(ROWS)])


@pytest.mark.parametrize(
    ("analysis", "names"),
    [
        (profile.ranked_listing, "a7 a1 a2 a3 a4 a5 a8 a6"),
        (profile.lookup_symbol, "a1"),
    ],
)
def test_returns_expected_assets_in_order(snapshot, analysis, names):
    assert collect_values(analysis(snapshot), "name") == names.split()


@pytest.mark.parametrize(
    ("analysis", "expected"),
    [
        (profile.count_price_above, [(4,)]),
        (profile.share_price_below, [(37.5,)]),
        (profile.price_stats, [(0.0, 50000.0, 52511.625 / 8)]),
        (dashboard.dashboard_cards, [(8, "$3T", 3, 3, 50.0)]),
    ],
)
def test_aggregates(snapshot, analysis, expected):
    assert collect_rows(analysis(snapshot)) == expected


@pytest.mark.parametrize(
    ("cap", "label"),
    [
        (0, "$0T"),
        (5e11, "$0.5T"),
        (2.468e12, "$2.47T"),
        (1e13, "$10T"),
        (1.5e19, "$15000000T"),
    ],
)
def test_total_cap_label(spark, cap, label):
    cards_df = dashboard.dashboard_cards(make_df(spark, [quote(market_cap=cap)]))
    assert collect_values(cards_df, "total_cap_label") == [label]


def compute_capped_weights(market_caps: list[float], max_weight: float) -> list[float]:
    max_weight, capped_indices = max(max_weight, 100 / len(market_caps)), set()
    while True:
        uncapped_total = sum(
            market_cap
            for index, market_cap in enumerate(market_caps)
            if index not in capped_indices
        )
        weights = [
            (
                max_weight
                if index in capped_indices
                else (100 - max_weight * len(capped_indices))
                * market_cap
                / uncapped_total
            )
            for index, market_cap in enumerate(market_caps)
        ]
        overweight_indices = {
            index for index, weight in enumerate(weights) if weight > max_weight
        }
        if not overweight_indices:
            return weights
        capped_indices |= overweight_indices
