"""Base class for streaming jobs, covering checkpointing, triggers and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.functions.times import POLL_INTERVAL
from marketlens.sources.parquet_tables import PartitionedTable
from marketlens.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one warehouse directory.

    Restarting the same job on the same warehouse resumes from the checkpoint.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def path(self, name: str) -> str:
        """Return the directory path of a table owned by this job."""
        return self.warehouse.path(f"streams/{self.name}/{name}")

    def table(
        self,
        name: str,
        schema: StructType,
        partition_column: str,
        order: Sequence[str] = (),
    ) -> PartitionedTable:
        """Return a partitioned table owned by this job."""
        return PartitionedTable(
            self.spark, self.path(name), schema, partition_column, order
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Apply micro-batch ``epoch_id`` to the tables. It is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, every: timedelta | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query with a fixed-interval trigger, or ``availableNow`` if ``every`` is None."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        return writer.foreachBatch(self.process).start(
            checkpointLocation=self.path("checkpoint")
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the output."""
        self.start(stream_df, every=None).awaitTermination()
        return self.read()
