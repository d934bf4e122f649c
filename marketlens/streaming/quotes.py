"""Streaming jobs over decoded feed records, which may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.times import HOUR, POLL_INTERVAL, to_utc_date, floor_time
from marketlens.operators.cleaning import clean_quotes, project_fields
from marketlens.operators.cycles import cycle_cards
from marketlens.operators.prices import hourly_candles
from marketlens.operators.sequences import with_time_window_columns, previous_non_null
from marketlens.operators.sightings import get_cycle_prices, aggregate_by_asset_cycle
from marketlens.operators.trends import move_alerts
from marketlens.schema import (
    DATE,
    DOUBLE,
    LONG,
    QUOTE_SCHEMA,
    STORAGE_SORT_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from marketlens.session import shuffle_partitions
from marketlens.sources.folders import working_folder
from marketlens.sources.parquet_tables import VersionedTable
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.base import StreamJob

_CARD_SCHEMA = build_schema(
    fetched_at=TIMESTAMP_NTZ,
    total_rows=LONG,
    total_cap_tn=DOUBLE,
    advancers=LONG,
    decliners=LONG,
    dominance_pct=DOUBLE,
)
_PRICE_SCHEMA = build_schema(
    id=STRING, fetched_at=TIMESTAMP_NTZ, current_price=DOUBLE, hour_start=TIMESTAMP_NTZ
)
_CANDLE_SCHEMA = build_schema(
    id=STRING,
    hour_start=TIMESTAMP_NTZ,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    observations=LONG,
)
_OBSERVATION_SCHEMA = build_schema(
    id=STRING, fetched_at=TIMESTAMP_NTZ, change_pct=DOUBLE
)
_TRANSITION_SCHEMA = build_schema(
    _OBSERVATION_SCHEMA, previous_at=TIMESTAMP_NTZ, previous_pct=DOUBLE, day=DATE
)


class MarketCardsStream(StreamJob):
    """Maintains the dashboard's metric cards for every cycle.

    This is a standard streaming aggregation. Its state is a few values per cycle (144 rows a day,
    regardless of quote volume), so it is never evicted and is published in complete output mode.
    """

    name = "market_cards"
    output_mode = "complete"
    state_stores = 8

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._cards = VersionedTable(self.spark, self.path("cards"), _CARD_SCHEMA)

    def start(
        self, stream_df: DataFrame, every: timedelta | None = POLL_INTERVAL
    ) -> StreamingQuery:
        # A query commits one state store per shuffle partition; the count is fixed at first start.
        with shuffle_partitions(stream_df.sparkSession, self.state_stores):
            return super().start(stream_df, every)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cycle_cards(clean_quotes(stream_df))

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._cards.publish(batch_df)

    def read(self) -> DataFrame:
        """Return one row of card metrics per cycle."""
        return self._cards.read()


class DedupQuotesStream(StreamJob):
    """Deduplicates cleaned quotes, regardless of how far apart the duplicates arrive.

    The target table serves as the deduplication state. Duplicates share a cycle, so each micro-batch
    is anti-joined against only the partitions it touches. A replay therefore appends nothing.
    """

    name = "dedup_quotes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._quotes = self.table(
            "quotes", QUOTE_SCHEMA, "fetched_at", order=STORAGE_SORT_COLUMNS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_quotes(stream_df)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        existing_df = self._quotes.read(self._quotes.partitions_of(batch_df))
        self._quotes.append(
            batch_df.distinct().join(existing_df, QUOTE_SCHEMA.names, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the deduplicated quotes."""
        return self._quotes.read()


class HourlyCandlesStream(StreamJob):
    """Maintains hourly OHLC candles per asset, recomputing an hour when late prices arrive.

    Candles can't be updated incrementally, because a late row may raise the price that was the low.
    Prices are instead appended to an hour-partitioned log, where duplicates are harmless, and the
    hours affected by each micro-batch are recomputed from that log.
    """

    name = "hourly_candles"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._prices = self.table("prices", _PRICE_SCHEMA, "hour_start", order=["id"])
        self._candles = self.table(
            "candles", _CANDLE_SCHEMA, "hour_start", order=["id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "hour_start", floor_time("fetched_at", HOUR)
        ).select(*_PRICE_SCHEMA.names)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        affected_hours = self._prices.partitions_of(batch_df)
        prices_df = get_cycle_prices(batch_df).withColumnRenamed(
            "price", "current_price"
        )
        self._prices.append(self.prepare(prices_df))
        self._candles.overwrite(hourly_candles(self._prices.read(affected_hours)))

    def read(self) -> DataFrame:
        """Return one candle per asset and hour."""
        return self._candles.read()


class MoveAlertsStream(StreamJob):
    """Records an alert each time an asset enters the strong-rise or strong-fall band.

    Whether an observation triggers an alert depends only on its *transition* from the previous one.
    Each asset's latest observation is stored, so in-order rows need no other lookup. A late row
    changes its own transition and that of the next observation, which may be days later. For those
    assets only, the transition log (``links``) is read from the late row's day onward; the first
    transition also supplies the preceding observation.

    The transition and alert tables are append-only. New data can only increase an observation's
    ``change_pct`` or ``previous_at``, so its maximum row is the current one and replays are safe.
    """

    name = "move_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._latest = VersionedTable(
            self.spark, self.path("latest"), _OBSERVATION_SCHEMA
        )
        self._links = self.table("links", _TRANSITION_SCHEMA, "day", order=["id"])
        self._alerts = self.table("alerts", _TRANSITION_SCHEMA, "day", order=["id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        change_pct = col("price_change_pct_24h").alias("change_pct")
        return project_fields(stream_df).select("id", "fetched_at", change_pct).dropna()

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        with working_folder(self.spark) as work_dir:
            new_df = work_dir.save(
                "new",
                aggregate_by_asset_cycle(
                    batch_df, F.max("change_pct").alias("change_pct")
                ),
            )
            latest_df = self._latest.read()
            earliest_new_df = new_df.groupBy("id").agg(
                F.min("fetched_at").alias("since")
            )
            known_assets_df = work_dir.save(
                "known", latest_df.join(earliest_new_df, "id")
            )
            late_assets_df = known_assets_df.where(col("since") <= col("fetched_at"))
            existing_df = known_assets_df.drop("since").union(
                self._logged(late_assets_df)
            )
            transitions_df = work_dir.save(
                "links", _compute_new_transitions(new_df, existing_df)
            )

            alerts_df = move_alerts(
                transitions_df.join(late_assets_df.select("id", "since"), "id", "left")
            )
            self._alerts.append(
                alerts_df.where(col("is_alert") | col("since").isNotNull())
            )
            self._links.append(transitions_df)
            latest_observation = F.max(struct("fetched_at", "change_pct")).alias(
                "newest"
            )
            updated_df = latest_df.union(new_df).groupBy("id").agg(latest_observation)
            self._latest.publish(updated_df.select("id", "newest.*"))

    def _logged(self, late_assets_df: DataFrame) -> DataFrame:
        """Return each late asset's logged observations from ``since`` on, plus the preceding one."""
        (first_day,) = late_assets_df.agg(F.min(to_utc_date("since"))).first()
        if first_day is None:
            return late_assets_df.drop("since")
        recent_df = self._links.read().where(col("day") >= first_day)
        transitions_df = recent_df.join(
            late_assets_df.select("id", "since"), "id"
        ).where("fetched_at >= since")
        observation_pair = arrays_zip(
            array("fetched_at", "previous_at"), array("change_pct", "previous_pct")
        )
        return (
            transitions_df.select("id", inline(observation_pair))
            .toDF(*_OBSERVATION_SCHEMA.names)
            .dropna()
        )

    def read(self) -> DataFrame:
        """Return the alerts that remain valid after late-data corrections."""
        latest_transition = F.max(
            struct("change_pct", "previous_at", "previous_pct")
        ).alias("link")
        transitions_df = aggregate_by_asset_cycle(
            self._alerts.read(), latest_transition
        ).select("id", "fetched_at", "link.*")
        alerts_df = move_alerts(transitions_df).where("is_alert")
        return alerts_df.select(
            "id", "fetched_at", "band", "previous_band", "change_pct"
        )


def _compute_new_transitions(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return transitions for new observations and for existing ones that now follow a new one."""
    combined_df = new_df.withColumn("is_new", lit(True)).union(
        existing_df.withColumn("is_new", lit(False))
    )
    merged_df = aggregate_by_asset_cycle(
        combined_df, *(F.max(name).alias(name) for name in ("change_pct", "is_new"))
    )
    previous_observation = previous_non_null(
        struct("fetched_at", "change_pct", "is_new")
    )
    return (
        with_time_window_columns(merged_df, ["id"], before=previous_observation)
        .where(col("is_new") | col("before.is_new"))
        .select(
            *_OBSERVATION_SCHEMA.names,
            col("before.fetched_at").alias("previous_at"),
            col("before.change_pct").alias("previous_pct"),
            to_utc_date().alias("day"),
        )
    )
