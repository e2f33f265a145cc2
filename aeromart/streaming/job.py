"""Base class for streaming jobs, providing checkpointing, triggers and idempotent replays."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeromart.sources.files import Folder
from aeromart.sources.scratch import materialize, scratch_scope
from aeromart.sources.stored import NO_WATERMARK, StoredTable
from aeromart.sources.tables import read_stream


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint in `folder`. Keep or delete them together."""

    name: str

    # Whether to materialize each micro-batch. Worthwhile when `prepare` costs more than a scan.
    writes_batches_down = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[StoredTable] = []

    def source(
        self, data_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Return the input stream from the exports in `data_dir`. Defaults to `flights_raw`."""
        return read_stream(self.spark, data_dir, "flights_raw", max_files_per_batch)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""

    @abstractmethod
    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of prepared rows. The same batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval`, or with `availableNow` if unset."""
        checkpoint = f"checkpoints/{self.name}"
        has_committed_batches = any(
            table.version().mark != NO_WATERMARK for table in self._tables
        )
        if has_committed_batches and not Folder(self.spark, self.folder).has(
            checkpoint
        ):
            # Batch IDs would restart at 0, so new micro-batches would be skipped as replays.
            raise FileNotFoundError(
                f"{self.folder} has the job's tables but not {checkpoint}"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.folder}/{checkpoint}")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the output."""
        self.start(stream).awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> StoredTable:
        self._tables.append(
            StoredTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
        )
        return self._tables[-1]

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            rows = (
                materialize(batch_df, self.spark)
                if self.writes_batches_down
                else batch_df
            )
            self.absorb(rows, batch_id)
