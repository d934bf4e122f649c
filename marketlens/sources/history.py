"""The history table of all cycles. Past days may be served from compacted daily partitions."""

from pyspark.sql import DataFrame

from marketlens.functions.times import to_utc_date
from marketlens.schema import (
    BOOLEAN,
    DATE,
    QUOTE_SCHEMA,
    QUOTE_COLUMNS,
    STORAGE_SORT_COLUMNS,
    TIMESTAMP_NTZ,
    build_schema,
)
from marketlens.sources.folders import Folder
from marketlens.sources.parquet_tables import (
    PLACEHOLDER_COLUMN,
    Database,
    PartitionedTable,
    VersionedTable,
)

# A table that relies on partition discovery must declare its partition column last.
_CYCLE_PARTITION_SCHEMA = build_schema(
    QUOTE_SCHEMA[:-1], **{PLACEHOLDER_COLUMN: BOOLEAN}, fetched_at=TIMESTAMP_NTZ
)


class HistoryTable(PartitionedTable):
    """A table partitioned by cycle, with a catalog view, ``name``, over it and the daily table.

    The view reads compacted days from the daily table and all other days from the cycle partitions,
    so no cycle is duplicated. Writing a cycle first marks its day as uncompacted.
    """

    def __init__(self, database: Database, path: str, daily_table: PartitionedTable):
        super().__init__(
            database.spark, path, QUOTE_SCHEMA, "fetched_at", STORAGE_SORT_COLUMNS
        )
        self.name = f"{database.name}.market_history"
        self._database = database
        self._daily = daily_table
        self._compacted = VersionedTable(
            self.spark, f"{path}_compacted", build_schema(day=DATE)
        )

    def overwrite(self, df: DataFrame, covering: DataFrame | None = None) -> None:
        if compacted_days := self._compacted_days():
            cycles = df.select("fetched_at")
            cycles = (
                cycles
                if covering is None
                else cycles.union(covering.select("fetched_at"))
            )
            if stale_days := compacted_days & self._days_of(cycles):
                self._list_as_compacted(compacted_days - stale_days)
        super().overwrite(df, covering)
        self._follow()

    def uncompacted(self) -> DataFrame:
        """Return the rows for days that have no up-to-date compacted partition."""
        return self.read().where(
            ~to_utc_date().cast("string").isin(self._compacted_days())
        )

    def mark_compacted(self, cycles: DataFrame) -> None:
        """Serve the days in ``cycles`` from the daily table, which must contain them in full."""
        if days := self._days_of(cycles):
            self._list_as_compacted(self._compacted_days() | days)
            self._follow()

    def ensure(self) -> None:
        """Create or update the view and its two base tables. This lists all partitions."""
        db_name = self._database.name
        select_list = ", ".join(QUOTE_COLUMNS)
        for table_name, schema, path in [
            ("history_cycles", _CYCLE_PARTITION_SCHEMA, self.path),
            ("history_days", self._daily.schema, self._daily.path),
        ]:
            Folder(self.spark, path).create()
            self._database.point(table_name, schema, path)
        date_literals = ", ".join(
            f"DATE '{day}'" for day in sorted(self._compacted_days())
        )
        is_compacted = f"IN ({date_literals})" if date_literals else "IS NULL"
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} AS
            SELECT {select_list} FROM {db_name}.history_days WHERE day {is_compacted}
            UNION ALL
            SELECT {select_list} FROM {db_name}.history_cycles
            WHERE {PLACEHOLDER_COLUMN} IS NULL AND NOT (CAST(fetched_at AS DATE) {is_compacted})
        """)

    def _follow(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            self.ensure()

    def _days_of(self, cycles: DataFrame) -> set[str]:
        return self._daily.partitions_of(cycles.select(to_utc_date().alias("day")))

    def _compacted_days(self) -> set[str]:
        return self._daily.partitions_of(self._compacted.read())

    def _list_as_compacted(self, days: set[str]) -> None:
        days_df = self.spark.createDataFrame([(day,) for day in days], "day string")
        self._compacted.publish(days_df.select(days_df["day"].cast("date")).coalesce(1))
