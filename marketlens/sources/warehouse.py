"""Definitions of the tables maintained by the jobs, all under one root directory."""

import uuid

from pyspark.sql import SparkSession

from marketlens.schema import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    QUOTE_SCHEMA,
    STORAGE_SORT_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from marketlens.sources.folders import Folder, RunFolder, get_checkpoint_dir
from marketlens.sources.history import HistoryTable
from marketlens.sources.landing import ManagedLandingZone, RunLandingZone
from marketlens.sources.parquet_tables import (
    CatalogTable,
    Database,
    AppendOnlyTable,
    PartitionedTable,
    VersionedTable,
)

_DAILY_QUOTE_SCHEMA = build_schema(QUOTE_SCHEMA, day=DATE)
_AUDIT_FIELDS = dict(
    loaded=BOOLEAN, rows_before=LONG, rows_in=LONG, rows_after=LONG, total_cap=DOUBLE
)
_REFRESH_LOG_SCHEMA = build_schema(fetched_at=TIMESTAMP_NTZ, **_AUDIT_FIELDS)
_LOAD_LOG_SCHEMA = build_schema(
    batch_id=LONG,
    delivery=LONG,
    files=LONG,
    **_AUDIT_FIELDS,
    rows_written=LONG,
    version=LONG,
)
_FILE_LOG_SCHEMA = build_schema(
    file_path=STRING, landed_at=TIMESTAMP_NTZ, digest=LONG, rows=LONG, version=LONG
)


class Warehouse:
    """Defines the tables under ``root``. Nothing is created until a job writes to a table.

    The snapshot and history are also registered in the Spark catalog as ``<database>.market_snapshot``
    and ``<database>.market_history``. Of the snapshot versions written by this instance, the latest
    ``keep`` are retained, or all of them if ``keep`` is None.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "analytics",
        keep: int | None = 3,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database
        path = self.path
        catalog = Database(spark, database, path("snapshot/_database"))

        self.snapshot = CatalogTable(
            catalog,
            "market_snapshot",
            path("snapshot"),
            QUOTE_SCHEMA,
            order=STORAGE_SORT_COLUMNS,
            keep=keep,
        )
        self.daily_history = PartitionedTable(
            spark,
            path("daily_history"),
            _DAILY_QUOTE_SCHEMA,
            "day",
            STORAGE_SORT_COLUMNS,
        )
        self.history = HistoryTable(catalog, path("history"), self.daily_history)
        self.latest_quotes = VersionedTable(spark, path("latest_quotes"), QUOTE_SCHEMA)
        self.dashboard = VersionedTable(spark, path("dashboard"))
        self.exploration = VersionedTable(spark, path("exploration"))
        self.versioned_tables = (
            self.snapshot,
            self.latest_quotes,
            self.dashboard,
            self.exploration,
        )

        self.response_log = AppendOnlyTable(spark, path("logs/unusable_responses"))
        self.fetch_log = AppendOnlyTable(spark, path("logs/fetches"))
        self.load_log = AppendOnlyTable(spark, path("logs/loads"), _LOAD_LOG_SCHEMA)
        self.file_log = AppendOnlyTable(
            spark, path("logs/loaded_files"), _FILE_LOG_SCHEMA
        )
        self.refresh_log = AppendOnlyTable(
            spark, path("logs/refreshes"), _REFRESH_LOG_SCHEMA
        )
        self.logs = [
            table for table in vars(self).values() if isinstance(table, AppendOnlyTable)
        ]

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with its own database in the shared checkpoint directory."""
        root = RunFolder(spark, get_checkpoint_dir(spark), "warehouse")
        return cls(spark, root.path, f"analytics_{uuid.uuid4().hex}")

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str = "analytics"
    ) -> "Warehouse":
        """Open an existing warehouse and register its tables in this session's catalog."""
        warehouse = cls(spark, root, database)
        if warehouse.snapshot.current() is None:
            raise FileNotFoundError(
                f"no snapshot has been published in {warehouse.root}"
            )
        warehouse.snapshot.ensure()
        warehouse.history.ensure()
        return warehouse

    def path(self, name: str) -> str:
        """Return the directory path of the table ``name``."""
        return f"{self.root}/{name}"

    def inbox(self, job: str = "load") -> ManagedLandingZone:
        """Return a job's persistent landing zone."""
        return ManagedLandingZone(Folder(self.spark, self.path(f"landing/{job}")))

    def new_landing(self) -> RunLandingZone:
        """Return a new landing zone scoped to a single job run."""
        return RunLandingZone(self.spark, self.path("landing"))
