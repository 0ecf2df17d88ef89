"""Runner for streaming jobs that keep their state in the target table.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict anything from a state
store. The partitioned Parquet table holds the state instead, and each micro-batch reads only the affected
partitions. Spark replays interrupted micro-batches and the writes are idempotent, so a stream restarts
without data loss or duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skilltide.lake import DataFolder, Lake
from skilltide.sources.tables import TableSpec

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: its source table, its target table and the function that applies each micro-batch."""

    source: str
    table: TableSpec
    apply: Callable[[DataFrame, DataFolder, Lake], None]

    def start(
        self,
        data: DataFolder,
        lake: Lake,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that processes new files and stops, or polls at the interval ``every`` (e.g. "10 minutes")."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            data.stream(self.source, files_per_batch)
            .writeStream.foreachBatch(lambda batch, _: self.apply(batch, data, lake))
            .option(
                "checkpointLocation", f"{lake.path}/stream_offsets/{self.table.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        lake_dir: str | None,
        files_per_batch: int,
    ) -> DataFrame:
        """Process all new files in the input folder and return the target table."""
        lake = Lake(spark, lake_dir)
        self.start(
            DataFolder(spark, data_dir), lake, files_per_batch
        ).awaitTermination()
        return lake.read(self.table)
