"""Incremental view updates from a telemetry stream."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peakwatch.sources.batches import split_by_arrival
from peakwatch.sources.folders import Folder
from peakwatch.sources.outputs import COMPACT_PARQUET_OPTIONS, write_parquet
from peakwatch.sources.tables import declared_schema


class View(Protocol):
    """A materialized view that is updated incrementally from micro-batches."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Replaying a batch with the same ``batch_id`` is idempotent."""

    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""


def read_telemetry_stream(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream telemetry from the Parquet files collectors write anywhere under ``landing_dir``."""
    reader = spark.readStream.schema(declared_schema("telemetry"))
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(str(landing_dir), recursiveFileLookup=True)


def start_view_updates(
    view: View, stream: DataFrame, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the view, resuming from the checkpoint.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until it is stopped. Without
    one it processes all available data and terminates.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint_dir))
    return writer.foreachBatch(view.update).trigger(**trigger).start()


def backfill_view(
    view: View, telemetry: DataFrame, work_dir: str, n_batches: int
) -> DataFrame:
    """Backfill a view by replaying archived telemetry in arrival order and return its result.

    Rerunning with the same ``work_dir`` resumes after the last completed batch.
    """
    spark = telemetry.sparkSession
    landing = Folder(spark, f"{work_dir}/landing")
    batches = split_by_arrival(telemetry, "received_at", n_batches)
    if not set(landing.names()) <= set(batches):
        raise ValueError(
            f"{work_dir} holds the replay of another archive, or of other batches"
        )

    def process_available_files() -> None:
        stream = read_telemetry_stream(spark, landing.path)
        start_view_updates(view, stream, f"{work_dir}/checkpoint").awaitTermination()

    # A partially written batch is the first one pending, so it is rewritten before being read.
    pending_names = [name for name in batches if not (landing / name).is_complete()]
    for name in pending_names:
        write_parquet(batches[name], (landing / name).path, **COMPACT_PARQUET_OPTIONS)
        process_available_files()
    if not pending_names:
        process_available_files()
    return view.read()
