"""Jobs that load raw data into the stores.

The merge jobs can be run incrementally on successive inputs with the same ``output_dir``. Batches
that are already in the store are skipped, so an interrupted run can resume.
"""

from pyspark.sql import DataFrame, SparkSession

from peakwatch.functions import utc
from peakwatch.operators.readings import filter_invalid_readings, filter_valid_readings
from peakwatch.sources.batches import split_by_arrival
from peakwatch.sources.labels import load_labels, read_label_lines
from peakwatch.sources.outputs import require_source_outside_targets, write_parquet
from peakwatch.sources.tables import TRAFFIC_COLUMNS, read_table, table_path
from peakwatch.sources.workspace import resolve_output_folder
from peakwatch.streaming.ingest import CurrentForecasts, CurrentReadings
from peakwatch.streaming.rollups import DailyAggregates
from peakwatch.streaming.runner import View


def telemetry_store_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Load raw traffic into the Parquet store, quarantining invalid rows with a rejection reason.

    Any existing store is overwritten. Other jobs can use the output folder as their ``data_dir``.
    ``by_date`` partitions the store by UTC date, at the cost of one shuffle.
    """
    folder = resolve_output_folder(spark, output_dir)
    store_path = f"{folder}/telemetry.parquet"
    quarantine_path = f"{folder}/quarantine"
    require_source_outside_targets(
        spark, table_path(spark, data_dir, "telemetry"), store_path, quarantine_path
    )
    ingest_columns = ("reading_id", "received_at")
    raw = read_table(
        spark, data_dir, "telemetry", *TRAFFIC_COLUMNS, optional=ingest_columns
    )
    write_parquet(filter_invalid_readings(raw), quarantine_path)
    if by_date:
        readings_with_date = filter_valid_readings(raw).withColumn(
            "date", utc.date_of("timestamp")
        )
        write_parquet(readings_with_date.hint("rebalance", "date"), store_path, "date")
    else:
        write_parquet(filter_valid_readings(raw), store_path)
    return spark.read.schema(raw.schema).parquet(store_path).select(*TRAFFIC_COLUMNS)


def incident_labels_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    label_files: str | None = None,
) -> DataFrame:
    """Parse incident labels into typed columns, write them as CSV and quarantine malformed lines.

    Records are read from the CSV files at ``label_files`` if given, otherwise from the
    ``incident_lines`` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    target_paths = f"{folder}/labels", f"{folder}/malformed_labels"
    if label_files is None:
        return load_labels(read_table(spark, data_dir, "incident_lines"), *target_paths)
    require_source_outside_targets(spark, label_files, *target_paths)
    return load_labels(read_label_lines(spark, label_files), *target_paths)


def _apply_batches(
    view: View, df: DataFrame, arrival_col: str, n_batches: int
) -> DataFrame:
    for batch_id, batch in split_by_arrival(df, arrival_col, n_batches).items():
        view.update(batch, batch_id)
    return view.read()


def telemetry_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert late, duplicate and corrected readings, keeping the latest per site and timestamp."""
    view = CurrentReadings(spark, resolve_output_folder(spark, output_dir))
    telemetry = read_table(spark, data_dir, "telemetry")
    current_readings = _apply_batches(view, telemetry, "received_at", n_batches)
    return current_readings.select(
        "pop", "timestamp", "traffic_gbps", "reading_id", "received_at"
    )


def daily_aggregates_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Update the daily capacity table, recomputing only the site-days affected by each batch."""
    view = DailyAggregates(spark, resolve_output_folder(spark, output_dir))
    return _apply_batches(
        view, read_table(spark, data_dir, "telemetry"), "received_at", n_batches
    )


def forecast_store_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Merge overlapping forecast runs into a serving table of the latest forecast per hour."""
    view = CurrentForecasts(spark, resolve_output_folder(spark, output_dir))
    issued_forecasts = read_table(spark, data_dir, "issued_forecasts")
    return _apply_batches(view, issued_forecasts, "issued_at", n_batches)
