"""Base classes for streaming jobs, providing an output directory, a checkpoint within it and two trigger modes.

Reviews can arrive months late and must still be counted, so no job sets a watermark. Results are
independent of arrival order and batch boundaries, and restarts neither lose nor duplicate data.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storepulse.sources.scratch import releasing_intermediates
from storepulse.sources.stored_table import StoredTable
from storepulse.sources.tables import FILES_PER_BATCH, InputTable


class StreamJob(ABC):
    """A streaming job that consumes ``source`` rows and maintains one result in ``folder``."""

    name: str
    source: InputTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def follow(self, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Create this job's input stream from the files arriving in ``path``."""
        return self.source.stream_files(self.spark, path, files_per_batch)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` (e.g. ``"1 minute"``), process available files and stop."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{self.name}"
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed batch. Safe to call while the query is running."""


class TableStreamJob(StreamJob):
    """A streaming job that applies each micro-batch's changes to a ``StoredTable``."""

    schema: str
    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/{self.name}", self.schema, self.keys)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. For aggregations, each batch contains the updated totals of the affected groups."""

    def commit(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch. Must be idempotent, because Spark may replay a batch after a restart."""
        self.table.upsert(batch_df, label)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_intermediates(self.spark):
                self.commit(batch_df, f"batch-{batch_id}")

        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def read(self) -> DataFrame:
        return self.table.read()
