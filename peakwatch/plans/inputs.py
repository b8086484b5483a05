"""Input loaders shared across jobs, and reports on excluded series."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peakwatch.operators.enrichment import ExogenousTables
from peakwatch.operators.series import HourlyTraffic, filter_min_length, regular_series
from peakwatch.sources.outputs import write_csv
from peakwatch.sources.tables import read_table, read_traffic
from peakwatch.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def report_short_series(
    extents: DataFrame, min_hours: int, output_dir: str | None
) -> None:
    """Write sites with series shorter than ``min_hours`` to ``skipped_series``; warn if any."""
    path = f"{resolve_output_folder(extents.sparkSession, output_dir)}/skipped_series"
    n_hours = F.col("n_obs")
    short_series = extents.filter(n_hours < min_hours).select(
        "pop",
        F.when(n_hours == 0, "no_usable_readings")
        .otherwise("too_short")
        .alias("reason"),
        n_hours.alias("n_hours"),
        F.lit(min_hours).alias("required_hours"),
    )
    observation = Observation()
    write_csv(short_series.observe(observation, F.count("*").alias("n_short")), path)
    if n_short := observation.get["n_short"]:
        logger.warning(
            "Skipped %d series shorter than %d hours; see %s", n_short, min_hours, path
        )


def report_retired_series(
    extents: DataFrame, cutoff_ts: Column, output_dir: str
) -> None:
    """Write the sites whose series end before ``cutoff_ts`` to ``retired_series``."""
    retired_series = extents.filter(F.col("last_ts") < cutoff_ts)
    write_csv(retired_series.select("pop", "last_ts"), f"{output_dir}/retired_series")


def validated_series(
    traffic: HourlyTraffic, min_hours: int, output_dir: str | None
) -> DataFrame:
    """Return series ready for modelling: hourly, finite, gap-free and at least ``min_hours`` long.

    Sites without such a series are reported and skipped instead of failing the job.
    """
    report_short_series(traffic.extents(), min_hours, output_dir)
    return filter_min_length(traffic.series(), min_hours)


def load_series(
    spark: SparkSession, data_dir: str, min_hours: int, output_dir: str | None
) -> DataFrame:
    """Load all telemetry from ``data_dir`` and return its ``validated_series``."""
    return validated_series(
        HourlyTraffic(read_traffic(spark, data_dir)), min_hours, output_dir
    )


def load_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly series for every site in ``data_dir``."""
    readings = read_traffic(spark, data_dir)
    return regular_series(readings, expected_rows=readings.count())


def load_exogenous(spark: SparkSession, data_dir: str) -> ExogenousTables:
    """Load the site, subscriber count and calendar tables from ``data_dir``."""
    event_columns = ("region_name", "start_ts", "end_ts")
    return ExogenousTables(
        sites=read_table(spark, data_dir, "sites", "pop", "region_name"),
        subscriber_counts=read_table(spark, data_dir, "subscriber_counts"),
        holidays=read_table(spark, data_dir, "holidays"),
        demand_events=read_table(spark, data_dir, "demand_events", *event_columns),
    )
