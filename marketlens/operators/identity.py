"""Asset identity resolution: ticker collisions, renames and id changes over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from marketlens.functions.measures import has_asset_id
from marketlens.functions.times import to_microseconds
from marketlens.operators.sequences import (
    with_group_aggregates,
    with_time_window_columns,
    next_non_null,
    min_overall,
    previous_non_null,
    sum_before,
    sum_overall,
)
from marketlens.operators.sightings import aggregate_by_asset_cycle
from marketlens.operators.skew import skew_join
from marketlens.schema import UNKNOWN
from marketlens.sources.folders import checkpoint_df


def _has_symbol_and_name() -> Column:
    return (col("symbol") != "") & (col("name") != UNKNOWN)


def symbol_collisions(history: DataFrame) -> DataFrame:
    """Return the tickers used by several assets in the same cycle.

    ``leader_id`` is the asset that used the ticker most recently; ties go to the largest market cap.
    """
    valid_quotes = history.where(has_asset_id() & (col("symbol") != ""))
    # Comparing the min and max id avoids the extra shuffle of a distinct count.
    collisions = (
        valid_quotes.groupBy("symbol", "fetched_at")
        .agg((F.min("id") != F.max("id")).alias("is_shared"))
        .where("is_shared")
        .groupBy("symbol")
        .agg(count("*").alias("shared_cycles"))
    )
    last_seen = col("last.fetched_at")
    last_cap = col("last.market_cap")
    leader_sort_key = struct(-to_microseconds(last_seen), -last_cap, "id")
    symbol_stats = (
        valid_quotes.groupBy("symbol", "id")
        .agg(F.max(struct("fetched_at", "market_cap")).alias("last"))
        .groupBy("symbol")
        .agg(
            count("*").alias("assets"),
            min_by("id", when(last_seen.isNotNull(), leader_sort_key)).alias(
                "leader_id"
            ),
        )
    )
    return symbol_stats.join(collisions, "symbol").select(
        "symbol", "assets", "shared_cycles", "leader_id"
    )


def asset_identity_history(history: DataFrame) -> DataFrame:
    """Return each asset's ticker and name history as SCD Type 2 versions with validity periods.

    A cycle without the asset doesn't close a version; reverting to an old label starts a new one.
    """
    label = F.min(struct("symbol", "name")).alias("label")
    with_previous_label = with_time_window_columns(
        aggregate_by_asset_cycle(history.where(_has_symbol_and_name()), label),
        ["id"],
        last_label=previous_non_null("label"),
        seen_before=sum_before(lit(1)),
        seen_in_all=sum_overall(lit(1)),
    )
    changes = checkpoint_df(
        with_previous_label.where(~col("label").eqNullSafe(col("last_label")))
    )
    versions = with_time_window_columns(
        changes,
        ["id"],
        versions_before=sum_before(lit(1)),
        valid_to=next_non_null("fetched_at"),
        seen_by_end=next_non_null("seen_before"),
    )
    return versions.select(
        "id",
        (col("versions_before") + 1).cast("int").alias("version"),
        "label.*",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        (coalesce("seen_by_end", "seen_in_all") - col("seen_before")).alias(
            "sightings"
        ),
    )


def asset_lineage(history: DataFrame) -> DataFrame:
    """Group the ids that ever shared a ticker and name, directly or transitively.

    A lineage is identified by its smallest id. Each label is represented by the smallest id that
    used it, and only an id with several labels adds edges between representatives. The graph size
    is therefore bounded by the number of renames, however many ids share a label.
    """
    label = when(_has_symbol_and_name(), array("symbol", "name")).otherwise(array("id"))
    id_labels = (
        history.where(has_asset_id()).select("id", label.alias("label")).distinct()
    )
    representatives = checkpoint_df(
        with_group_aggregates(
            id_labels, ["label"], "id", stand_in=min_overall("id")
        ).drop("label")
    )
    anchors = representatives.groupBy("id").agg(F.min("stand_in").alias("anchor"))
    renames = skew_join(representatives, anchors, ["id"]).where(
        col("stand_in") != col("anchor")
    )
    roots = find_connected_components(
        renames.select("stand_in", "anchor").toDF("id", "parent")
    )
    with_roots = skew_join(anchors, roots.toDF("anchor", "root"), ["anchor"])
    members = with_roots.select("id", coalesce("root", "anchor").alias("lineage_id"))
    return with_group_aggregates(
        members, ["lineage_id"], "id", lineage_size=sum_overall(lit(1))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given ``edges`` from ids to smaller parents, point each id at its component's smallest id.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and a path converges in a
    logarithmic number of steps however its ids are ordered.
    """
    edges = checkpoint_df(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_df(_small_star(checkpoint_df(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(src: str, dst: str) -> Column:
        return struct(col(src).alias("node"), col(dst).alias("neighbour"))

    return edges.select(
        inline(array(make_edge("id", "parent"), make_edge("parent", "id")))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id that has a parent has no other edge."""
    not_converged = (F.min("neighbour") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to the smallest id in its neighbourhood."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "neighbour", lowest=min_overall("neighbour")
    )
    larger_neighbours = with_min.where(col("neighbour") > col("node"))
    return (
        larger_neighbours.select("neighbour", least("lowest", "node"))
        .toDF("id", "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each id and all its parents to the smallest of those parents."""
    with_min = with_group_aggregates(
        edges, ["id"], "parent", lowest=min_overall("parent")
    )
    child_id = when(col("parent") == col("lowest"), col("id")).otherwise(col("parent"))
    return with_min.select(child_id, "lowest").toDF("id", "parent").distinct()
