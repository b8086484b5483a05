"""Data quality checks for raw telemetry: coverage, sampling frequency, ordering and validity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import finite_or_null
from peakwatch.operators.ordering import with_overall_position, with_previous
from peakwatch.operators.readings import normalize_readings

# Log2 of the theta sketch's nominal entries: exact up to 16,384 values, then about 0.8% error.
_SKETCH_SIZE = 14


class InvalidSeriesError(ValueError):
    """Raised when a series fails strict validation and cannot be used for modelling."""


def validate_series(
    readings: DataFrame, min_rows: int = utc.HOURS_PER_WEEK, strict: bool = False
) -> DataFrame:
    """Count data quality issues per site and set ``status`` to the first failed check, or "ok".

    If ``strict`` is set, raise ``InvalidSeriesError`` when any series fails a check.
    """
    timestamp_type = dict(readings.dtypes).get("timestamp")
    if timestamp_type not in ("timestamp", "timestamp_ntz"):
        raise TypeError(f"the time column must be a timestamp, got {timestamp_type}")
    timestamp_counts = (
        readings.filter(F.isnotnull("pop"))
        .groupBy("pop", "timestamp")
        .agg(
            F.count("*").alias("rows"),
            F.count(finite_or_null("traffic_gbps")).alias("values"),
        )
    )
    row_count = F.col("rows")
    has_timestamp = F.isnotnull("timestamp")
    site_counts = timestamp_counts.groupBy("pop").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(F.when(has_timestamp, 0).otherwise(row_count)).alias("n_no_timestamp"),
        F.sum(row_count - F.col("values")).alias("n_missing"),
        F.sum(F.when(has_timestamp, row_count - 1).otherwise(0)).alias("n_duplicates"),
    )
    report = site_counts.withColumn(
        "status",
        F.when(F.col("n_no_timestamp") > 0, "bad_time")
        .when(F.col("n_missing") > 0, "missing_values")
        .when(F.col("n_rows") < min_rows, "too_short")
        .when(F.col("n_duplicates") > 0, "duplicate_times")
        .otherwise("ok"),
    )
    if strict:
        first_invalid = report.filter(F.col("status") != "ok").orderBy("pop").first()
        if first_invalid is not None:
            raise InvalidSeriesError(
                f"series {first_invalid['pop']!r} is unfit: {first_invalid['status']}"
            )
    return report


def check_time_order(telemetry: DataFrame) -> DataFrame:
    """Report per site how often and how far timestamps go backwards in arrival order."""
    arrivals = normalize_readings(telemetry).select(
        "pop", "timestamp", "received_at", "reading_id"
    )
    lagged = with_previous(
        arrivals, ["pop"], ["received_at", "reading_id"], "timestamp"
    )
    seconds_behind = F.greatest(
        utc.seconds_between("timestamp", "previous"), F.lit(0.0)
    )
    return lagged.groupBy("pop").agg(
        F.count("*").alias("n_rows"),
        F.count_if(seconds_behind > 0).alias("n_out_of_order"),
        F.max(seconds_behind).alias("max_step_back_seconds"),
        (F.max(seconds_behind) == 0).alias("is_ordered"),
    )


def series_catalog(readings: DataFrame) -> DataFrame:
    """Return one row per site with its sort position by name, row count and time range."""
    site_stats = (
        readings.filter(F.isnotnull("pop"))
        .groupBy("pop")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    return with_overall_position(site_stats, ["pop"]).select(
        "pop",
        (F.col("pos") + 1).alias("sort_position"),
        F.col("n_readings").alias("n_rows"),
        "first_ts",
        "last_ts",
    )


def _sampling_intervals(readings: DataFrame) -> DataFrame:
    """Compute each site's min/max gap between distinct timestamps and its period, in microseconds."""
    timestamps = normalize_readings(readings).select("pop", "timestamp")
    lagged = with_previous(timestamps, ["pop"], ["timestamp"], "timestamp")
    gap_us = F.nullifzero(utc.micros_between("previous", "timestamp"))
    gap_stats = lagged.groupBy("pop").agg(
        (F.count(gap_us) + 1).alias("n_timestamps"),
        F.min(gap_us).alias("min_gap_us"),
        F.max(gap_us).alias("max_gap_us"),
        F.max("timestamp").alias("last_ts"),
    )
    is_regular = (F.col("n_timestamps") >= 3) & (
        F.col("min_gap_us") == F.col("max_gap_us")
    )
    period_us = F.when(is_regular, F.col("min_gap_us")).otherwise(
        utc.to_micros(utc.HOUR)
    )
    return gap_stats.withColumns({"is_regular": is_regular, "period_us": period_us})


def infer_frequency(readings: DataFrame) -> DataFrame:
    """Infer each site's sampling interval.

    Defaults to one hour unless the site has at least three distinct timestamps, all evenly spaced.
    """
    return _sampling_intervals(readings).select(
        "pop",
        "n_timestamps",
        (F.col("min_gap_us") / 1e6).alias("min_gap_seconds"),
        (F.col("max_gap_us") / 1e6).alias("max_gap_seconds"),
        "is_regular",
        (F.col("period_us") / 1e6).alias("step_seconds"),
    )


def future_timestamps(readings: DataFrame, horizon: int) -> DataFrame:
    """Generate each site's next ``horizon`` timestamps at its inferred sampling interval."""
    require_positive(horizon=horizon)
    steps = _sampling_intervals(readings).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    future_ts = utc.shift("last_ts", F.col("step"), F.col("period_us"))
    return steps.select("pop", "step", future_ts.alias("timestamp"))


def approx_daily_coverage(telemetry: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct site and reading counts per UTC date."""
    # Hash site names first because the sketch ignores empty strings.
    site_hash = F.when(F.isnotnull("pop"), F.xxhash64("pop"))
    site_sketch = F.theta_sketch_agg(site_hash, _SKETCH_SIZE)
    reading_sketch = F.theta_sketch_agg("reading_id", _SKETCH_SIZE)
    return (
        telemetry.filter(F.isnotnull("timestamp"))
        .groupBy(utc.date_of("timestamp").alias("date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_estimate(site_sketch).alias("n_pops"),
            F.theta_sketch_estimate(reading_sketch).alias("n_readings"),
        )
    )
