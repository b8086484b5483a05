"""Daily, weekly and monthly traffic aggregates for capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.functions.numeric import finite_or_null
from peakwatch.operators.ordering import interpolated_quantile, with_position
from peakwatch.operators.readings import (
    is_within_last,
    normalize_readings,
    filter_valid_readings,
)

# Hourly averages within this relative tolerance of the weekly maximum tie for the busy hour.
BUSY_HOUR_TIE_TOLERANCE = 1e-12

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def daily_aggregates(readings: DataFrame) -> DataFrame:
    """Compute the mean, peak, exact p95 and sample standard deviation per site and UTC day.

    ``n_observations`` includes rows with missing values, which the other statistics ignore.
    """
    df = normalize_readings(readings).select(
        "pop",
        utc.floor_to("timestamp", utc.DAY).alias("day"),
        F.isnotnull("traffic_gbps").alias("has_value"),
        "traffic_gbps",
    )
    ranked = with_position(df, ["day", "pop", "has_value"], ["traffic_gbps"])
    return ranked.groupBy("pop", "day").agg(
        F.avg("traffic_gbps").alias("mean_traffic_gbps"),
        F.max("traffic_gbps").alias("peak_traffic_gbps"),
        interpolated_quantile("traffic_gbps", 0.95).alias("p95_traffic_gbps"),
        F.stddev_samp("traffic_gbps").alias("std_traffic_gbps"),
        F.count("*").alias("n_observations"),
    )


def daily_peak(readings: DataFrame) -> DataFrame:
    """Compute the maximum finite traffic per UTC date and site; null if all values are missing."""
    return (
        normalize_readings(readings)
        .groupBy(utc.date_of("timestamp").alias("date"), "pop")
        .agg(F.max("traffic_gbps").alias("peak_gbps"))
    )


def weekly_hour_profile(readings: DataFrame) -> DataFrame:
    """Compute mean traffic per site, week (starting Monday) and hour of day."""
    return (
        filter_valid_readings(readings)
        .groupBy(
            "pop",
            utc.week_start("timestamp").alias("week"),
            utc.hour_of_day("timestamp").alias("hour_of_day"),
        )
        .agg(F.avg("traffic_gbps").alias("avg_gbps"), F.count("*").alias("n_readings"))
    )


def busy_hours(readings: DataFrame) -> DataFrame:
    """Return the hour of day with the highest mean per site and week, the earliest if tied."""
    max_avg_gbps = F.col("highest")
    return (
        weekly_hour_profile(readings)
        .withColumn(
            "highest", F.max("avg_gbps").over(Window.partitionBy("pop", "week"))
        )
        .filter(
            max_avg_gbps - F.col("avg_gbps")
            <= BUSY_HOUR_TIE_TOLERANCE * F.abs(max_avg_gbps)
        )
        .groupBy("pop", "week")
        .agg(
            F.min("hour_of_day").alias("busy_hour"),
            F.min_by("avg_gbps", "hour_of_day").alias("busy_hour_traffic_gbps"),
        )
    )


def overview_kpis(readings: DataFrame) -> DataFrame:
    """Return one row with site and row counts, plus peak and mean traffic for the last 24 hours."""
    recent_gbps = F.when(
        is_within_last(readings, utc.DAY), finite_or_null("traffic_gbps")
    )
    return readings.withColumn("recent_gbps", recent_gbps).agg(
        F.count_distinct("pop").alias("n_pops"),
        F.count("*").alias("n_observations"),
        F.max("recent_gbps").alias("peak_24h_gbps"),
        F.avg("recent_gbps").alias("avg_24h_gbps"),
    )


def approx_monthly_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the median, p95 and p99 per site and month using mergeable sketches."""
    percentiles = F.percentile_approx(
        "traffic_gbps", [0.5, 0.95, 0.99], SKETCH_ACCURACY
    )
    return (
        filter_valid_readings(readings)
        .groupBy("pop", utc.month_start("timestamp").alias("month"))
        .agg(
            F.count("*").alias("n_readings"),
            percentiles[0].alias("p50_gbps"),
            percentiles[1].alias("p95_gbps"),
            percentiles[2].alias("p99_gbps"),
            F.max("traffic_gbps").alias("peak_gbps"),
        )
    )
