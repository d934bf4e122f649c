"""Jobs that run a set of analyses on one snapshot and publish the results together."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from marketlens.operators import (
    cycles,
    dashboard,
    highs,
    market_cap,
    movers,
    profile,
    trading,
)
from marketlens.sources.folders import checkpoint_df
from marketlens.sources.parquet_tables import VersionedTable
from marketlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Most analyses end in a single-task stage, so run several concurrently to keep the cluster busy.
_CONCURRENT_ANALYSES = 8


def refresh_dashboard(
    snapshot: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish the ``charts`` and ``cards`` of ``snapshot``, replacing the previous version."""
    results = {
        "charts": dashboard.chart_points(snapshot),
        "cards": dashboard.dashboard_cards(snapshot),
    }
    return _publish_results(results, warehouse.dashboard)


def publish_analyses(
    snapshot: DataFrame, history: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish the 28 standard analyses, each as a separate table named after the analysis.

    Four of the five history analyses share one checkpointed per-cycle aggregate.
    """
    totals_df = checkpoint_df(cycles.cycle_totals(history))
    sections = [
        (snapshot, [profile.row_count]),
        (totals_df, [profile.last_updated, profile.cycle_count]),
        (snapshot, [profile.ranked_listing, profile.lookup_symbol]),
        (
            snapshot,
            [profile.count_price_above, profile.share_price_below, profile.price_stats],
        ),
        (
            snapshot,
            [
                market_cap.top_market_cap,
                market_cap.total_market_cap,
                market_cap.dominance,
            ],
        ),
        (snapshot, [market_cap.tier_concentration, market_cap.above_mean_cap]),
        (snapshot, [movers.top_gainers, movers.top_losers, movers.consistent_gainers]),
        (snapshot, [movers.sentiment_buckets, movers.trend_labels]),
        (snapshot, [trading.top_volume, trading.top_turnover]),
        (snapshot, [trading.most_volatile, trading.least_volatile]),
        (snapshot, [highs.ath_gap_by_rank, highs.nearest_ath, highs.furthest_from_ath]),
        (history, [cycles.price_history]),
    ]
    results = {
        analysis.__name__: analysis(df)
        for df, analyses in sections
        for analysis in analyses
    }
    results["market_cap_history"] = totals_df.select(*cycles.CAP_COLUMNS).orderBy(
        "fetched_at"
    )
    results["breadth_history"] = totals_df.select(*cycles.BREADTH_COLUMNS).orderBy(
        "fetched_at"
    )
    return _publish_results(results, warehouse.exploration)


def inspect_snapshot(snapshot: DataFrame) -> DataFrame:
    """Log the snapshot's schema and return the post-load check report."""
    log.info(
        "columns: %s", ", ".join(f"{name} {dtype}" for name, dtype in snapshot.dtypes)
    )
    return dashboard.post_load_check(snapshot)


def _publish_results(
    results: dict[str, DataFrame], table: VersionedTable
) -> dict[str, DataFrame]:
    """Write each result to a subfolder of one new table version and return the saved DataFrames."""
    with table.new_version() as version, ThreadPoolExecutor(
        _CONCURRENT_ANALYSES
    ) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(table.spark)(version.save), name, df
            )
            for name, df in results.items()
        }
        return {name: future.result() for name, future in futures.items()}
