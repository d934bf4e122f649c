"""Streaming jobs over landed JSON files, which arrive one file per row and in any order."""

import logging
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from marketlens.functions.times import POLL_INTERVAL, time_literal
from marketlens.operators.landed import check_files, file_records
from marketlens.operators.snapshots import current_snapshot, newest_stamp
from marketlens.schema import (
    BOOLEAN,
    LONG,
    QUOTE_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from marketlens.sources.folders import RunFolder, working_folder
from marketlens.sources.landing import list_empty_files, extract_write_id
from marketlens.sources.parquet_tables import PartitionedTable, VersionedTable
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.base import StreamJob

log = logging.getLogger(__name__)

# Rerunning a fetch lands the batch again; write_id keeps its files separate from the earlier ones.
_DELIVERY_KEYS = ["batch_id", "write_id"]
_VALIDATION_RESULT_SCHEMA = build_schema(
    batch_id=LONG, write_id=STRING, landed_at=TIMESTAMP_NTZ, good=BOOLEAN, epoch=LONG
)


class FileStreamJob(StreamJob):
    """A streaming job that also detects empty files in the source directory, which Spark skips."""

    _stream: DataFrame | None = None

    def start(
        self, stream_df: DataFrame, every: timedelta | None = POLL_INTERVAL
    ) -> StreamingQuery:
        self._stream = stream_df
        return super().start(stream_df, every)

    def _new_empty_files(
        self, processed_table: PartitionedTable, epoch_id: int
    ) -> DataFrame | None:
        """Return empty files not processed in an earlier epoch, or None if no directory is watched."""
        empty_files_df = (
            None if self._stream is None else list_empty_files(self._stream)
        )
        if empty_files_df is None:
            return None
        return empty_files_df.join(
            processed_table.read().where(col("epoch") < epoch_id),
            "file_path",
            "left_anti",
        )


class RefreshStream(FileStreamJob):
    """Keeps the warehouse's history and snapshot tables up to date.

    A batch is valid if all of its files pass validation. Each cycle in the history comes from the
    valid batch with the highest ID that contains it, and the latest cycle is the snapshot.

    Batches have no completion marker, so a late file can extend a batch or invalidate it after it
    was published. Parsed files are therefore retained, and a small ledger maps batches to cycles.
    Each micro-batch compares the selected delivery (``winner``) per cycle before and after, and
    rewrites only the cycles that changed. This may restore an earlier batch or delete a cycle.
    """

    name = "refresh"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        parsed_file_schema = build_schema(
            _VALIDATION_RESULT_SCHEMA, file_path=STRING, records=ArrayType(QUOTE_SCHEMA)
        )
        ledger_schema = build_schema(
            _VALIDATION_RESULT_SCHEMA, fetched_at=TIMESTAMP_NTZ
        )
        self._files = self.table("files", parsed_file_schema, "epoch")
        self._ledger = VersionedTable(self.spark, self.path("ledger"), ledger_schema)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        if (empty_files_df := self._new_empty_files(self._files, epoch_id)) is not None:
            batch_df = batch_df.unionByName(empty_files_df)
        self._files.overwrite(
            check_files(batch_df).select(
                "*", extract_write_id(), _epoch_column(epoch_id)
            )
        )
        new_entries_df = (
            self._files.read([str(epoch_id)])
            .withColumn(
                "fetched_at", explode_outer(array_distinct("records.fetched_at"))
            )
            .groupBy(*_DELIVERY_KEYS, "good", "epoch", "fetched_at")
            .agg(F.max("landed_at").alias("landed_at"))
        )
        is_prior_epoch = col("epoch") < epoch_id
        ledger_df = self._ledger.publish(
            self._ledger.read().where(is_prior_epoch).unionByName(new_entries_df)
        )
        if invalid_count := ledger_df.where(~is_prior_epoch & ~col("good")).count():
            log.warning(
                "batches with bad files: %d, listed by bad_files()", invalid_count
            )

        previous_df = _select_latest_valid_deliveries(
            ledger_df.where(is_prior_epoch)
        ).withColumnRenamed("winner", "former")
        comparison_df = previous_df.join(
            _select_latest_valid_deliveries(ledger_df), "fetched_at", "full"
        )
        changes_df = comparison_df.where(~col("winner").eqNullSafe(col("former")))
        with working_folder(self.spark) as work_dir:
            self._apply(
                work_dir.save("changes", changes_df.select("fetched_at", "winner.*"))
            )

    def _apply(self, changes_df: DataFrame) -> None:
        """Rewrite the changed cycles and delete those with a null ``batch_id``.

        A new snapshot is staged before the history write and published after it, so a failure in
        either write leaves both tables unchanged.
        """
        history = self.warehouse.history
        snapshot = self.warehouse.snapshot
        is_late = col("fetched_at") < newest_stamp(snapshot.read())
        latest_change = (
            changes_df.withColumn("is_late", is_late)
            .orderBy(desc("fetched_at"))
            .first()
        )
        if latest_change is None:
            return

        incoming_df = self._records_of(changes_df)
        if latest_change.is_late:
            publish_context = nullcontext()
        elif latest_change.batch_id is None:
            unchanged_df = history.read().join(changes_df, "fetched_at", "left_anti")
            publish_context = snapshot.publishing(
                current_snapshot(incoming_df.unionByName(unchanged_df))
            )
        else:
            is_latest = col("fetched_at") == time_literal(latest_change.fetched_at)
            publish_context = snapshot.publishing(incoming_df.where(is_latest))
        with publish_context:
            history.overwrite(
                incoming_df, covering=changes_df.where(col("batch_id").isNull())
            )

    def _records_of(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the quotes of each cycle's selected delivery, reading only its epoch partitions."""
        epoch_partitions = self._files.partitions_of(
            deliveries_df.select(explode("epochs").alias("epoch"))
        )
        selected_files_df = self._files.read(epoch_partitions).join(
            deliveries_df, _DELIVERY_KEYS, "left_semi"
        )
        return (
            file_records(selected_files_df, *_DELIVERY_KEYS)
            .join(deliveries_df, [*_DELIVERY_KEYS, "fetched_at"], "left_semi")
            .select(*QUOTE_SCHEMA.names)
        )

    def bad_files(self) -> DataFrame:
        """Return the files that failed validation and so invalidate their batch."""
        return self._files.read().where(~col("good")).select("batch_id", "file_path")

    def read(self) -> DataFrame:
        """Return the history, with ``in_snapshot`` flagging the rows of the published cycle."""
        is_published = col("fetched_at").eqNullSafe(
            newest_stamp(self.warehouse.snapshot.read())
        )
        return self.warehouse.history.read().withColumn("in_snapshot", is_published)


def _epoch_column(epoch_id: int) -> Column:
    return lit(epoch_id).cast("long").alias("epoch")


def _select_latest_valid_deliveries(ledger_df: DataFrame) -> DataFrame:
    """Return the latest valid delivery per cycle, with the ``epochs`` in which its files arrived."""
    valid_df = ledger_df.join(
        ledger_df.where(~col("good")), _DELIVERY_KEYS, "left_anti"
    )
    return (
        valid_df.where(col("fetched_at").isNotNull())
        .groupBy("fetched_at", *_DELIVERY_KEYS)
        .agg(
            F.max("landed_at").alias("landed_at"),
            sort_array(collect_set("epoch")).alias("epochs"),
        )
        .groupBy("fetched_at")
        .agg(
            F.max(struct("batch_id", "landed_at", "write_id", "epochs")).alias("winner")
        )
    )


class IngestAndDeleteStream(FileStreamJob):
    """Loads each valid file's records into a table exactly once, then deletes the file.

    Files are processed independently. Incoming rows are written to the job's own landing zone and
    loaded into an epoch partition that is overwritten on replay; valid files are deleted afterwards.
    Files in a watched directory are externally owned, so they are loaded in place and never
    deleted (``retired`` is false).
    """

    name = "retire_inputs"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        record_schema = build_schema(QUOTE_SCHEMA, file_path=STRING, epoch=LONG)
        file_status_schema = build_schema(file_path=STRING, retired=BOOLEAN, epoch=LONG)
        self.records = self.table("records", record_schema, "epoch")
        self._receipts = self.table("receipts", file_status_schema, "epoch")

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        empty_files_df = self._new_empty_files(self._receipts, epoch_id)
        with working_folder(self.spark) as work_dir:
            if empty_files_df is None:
                file_status_df = self._land_load_and_retire(
                    batch_df, epoch_id, work_dir
                )
            else:
                validated_df = work_dir.save(
                    "files", check_files(batch_df.unionByName(empty_files_df))
                )
                self.records.overwrite(
                    file_records(validated_df, "file_path", _epoch_column(epoch_id))
                )
                file_status_df = validated_df.withColumn("retired", lit(False))
            self._receipts.overwrite(
                file_status_df.select("*", _epoch_column(epoch_id))
            )

    def _land_load_and_retire(
        self, batch_df: DataFrame, epoch_id: int, work_dir: RunFolder
    ) -> DataFrame:
        landing_zone = self.warehouse.inbox(self.name)
        validated_df = work_dir.save(
            "files",
            check_files(
                landing_zone.read(landing_zone.receive(batch_df), "delivered_as")
            ),
        )
        source_path = col("delivered_as").alias("file_path")
        self.records.overwrite(
            file_records(validated_df, source_path, _epoch_column(epoch_id))
        )
        deleted_df = landing_zone.retire(validated_df.where("good")).withColumn(
            "retired", lit(True)
        )
        file_status_df = validated_df.join(deleted_df, "file_path", "left").fillna(
            {"retired": False}
        )
        return file_status_df.select(source_path, "retired")

    def read(self) -> DataFrame:
        """Return each input file's loaded row count and whether it was deleted (``retired``)."""
        row_counts_df = (
            self.records.read()
            .groupBy("file_path")
            .agg(count("*").alias("rows_loaded"))
        )
        files_df = (
            self._receipts.read()
            .join(row_counts_df, "file_path", "left")
            .fillna({"rows_loaded": 0})
        )
        return files_df.select("file_path", "retired", "rows_loaded")
