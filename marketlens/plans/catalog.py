"""Registry of all plans by name, used by the CLI and by callers that run every plan."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    cleaning,
    cycles,
    feed,
    highs,
    identity,
    landing,
    market_cap,
    models,
    movers,
    prices,
    profile,
    quality,
    quote_streams,
    reports,
    snapshots,
    trading,
    trends,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(feed, cleaning, landing, upkeep, quote_streams, reports),
    *(profile, market_cap, movers, trading, highs, snapshots),
    *(cycles, prices, trends, identity, quality, models),
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB query equivalent to the named plan, or None if there isn't one."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
