"""Capacity planning: projected demand, headroom, upgrade dates and measured growth."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.functions.load_factors import growth_factor, is_valid_growth
from peakwatch.functions.numeric import is_finite
from peakwatch.operators.enrichment import (
    with_calendar_factors,
    with_holiday_flag,
    with_site_columns,
)
from peakwatch.operators.ordering import interpolated_quantile, with_position
from peakwatch.operators.readings import filter_valid_readings
from peakwatch.operators.series import regular_series
from peakwatch.operators.spine import time_spine

GROWTH_RATE = "growth_rate_per_year"


def _has_capacity() -> Column:
    return is_finite("capacity_gbps") & (F.col("capacity_gbps") > 0)


def with_capacity(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's ``capacity_gbps``, which is null unless it is finite and positive."""
    return with_site_columns(df, sites.filter(_has_capacity()), "capacity_gbps")


def demand_projection(
    sites: DataFrame,
    holidays: DataFrame,
    start: datetime,
    end: datetime,
    period: timedelta = utc.HOUR,
) -> DataFrame:
    """Project demand per site and period from ``start`` to ``end``, inclusive.

    ``trend_gbps`` is the base load with growth applied since ``start``. ``demand_gbps`` is the
    trend multiplied by the calendar factors. Naive datetimes are treated as UTC.
    """
    valid_sites = sites.filter(
        is_finite("base_traffic_gbps") & is_valid_growth(GROWTH_RATE)
    )
    growth = growth_factor(GROWTH_RATE, days=F.col("step") * (period / utc.DAY))
    spine = time_spine(valid_sites, ["pop"], start, end, period).withColumn(
        "trend_gbps", F.col("base_traffic_gbps") * growth
    )
    demand = (F.col("trend_gbps") * F.col("load_factor")).alias("demand_gbps")
    return with_calendar_factors(spine, holidays).select(
        "pop", "timestamp", "trend_gbps", demand
    )


def compute_headroom(forecast: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare each site's maximum forecast upper bound with its installed capacity."""
    peaks = forecast.groupBy("pop").agg(
        F.max("forecast").alias("peak_forecast_gbps"),
        F.max("upper_80").alias("needed_gbps"),
    )
    utilisation = F.col("needed_gbps") / F.col("capacity_gbps")
    return with_capacity(peaks, sites).withColumns(
        {"utilisation": utilisation, "is_short": utilisation > 1}
    )


def estimate_upgrade_timing(
    readings: DataFrame, sites: DataFrame, lookback: timedelta, max_weeks: int
) -> DataFrame:
    """Find the first week each site's recent p95 traffic reaches capacity under planned growth.

    ``weeks_left`` and ``upgrade_by`` are null if that takes longer than ``max_weeks``.
    """
    valid_readings = filter_valid_readings(readings)
    latest_micros = valid_readings.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    latest_ts = F.timestamp_micros(F.lit(latest_micros).cast("long"))
    recent = valid_readings.filter(
        F.col("timestamp") >= utc.shift(latest_ts, -1, lookback)
    )
    site_p95 = (
        with_position(recent.select("pop", "traffic_gbps"), ["pop"], ["traffic_gbps"])
        .groupBy("pop")
        .agg(interpolated_quantile("traffic_gbps", 0.95).alias("p95_gbps"))
    )

    def is_at_capacity(week: Column) -> Column:
        return F.col("p95_gbps") * growth_factor(GROWTH_RATE, 7 * week) >= F.col(
            "capacity_gbps"
        )

    weeks_left = F.get(
        F.filter(F.sequence(F.lit(0), F.lit(max_weeks)), is_at_capacity), 0
    )
    return (
        site_p95.join(
            sites.filter(_has_capacity() & is_valid_growth(GROWTH_RATE)), "pop"
        )
        .select("pop", "p95_gbps", "capacity_gbps", weeks_left.alias("weeks_left"))
        .withColumn(
            "upgrade_by", F.date_add(utc.date_of(latest_ts), 7 * F.col("weeks_left"))
        )
    )


def fit_growth(readings: DataFrame, holidays: DataFrame, min_hours: int) -> DataFrame:
    """Fit each site's level, annual growth and weekend uplift by least squares on log traffic.

    The only regressors are time and a weekend indicator, so weekdays and weekends share a slope
    and have separate intercepts. The fit needs only sums, which avoids collecting rows per site.
    """
    hourly = (
        with_holiday_flag(regular_series(readings), holidays)
        .filter((F.col("n_readings") > 0) & (F.col("y") > 0) & ~F.col("is_holiday"))
        .select(
            "pop",
            utc.is_weekend("timestamp").alias("weekend"),
            utc.period_number("timestamp", utc.HOUR).alias("hour"),
            F.log("y").alias("log_gbps"),
        )
    )
    day_type_stats = hourly.groupBy("pop", "weekend").agg(
        F.count("*").alias("n_hours"),
        F.min("hour").alias("first_hour"),
        F.avg("hour").alias("mean_hour"),
        F.avg("log_gbps").alias("mean_log"),
        F.regr_sxx("log_gbps", "hour").alias("sxx"),
        F.regr_sxy("log_gbps", "hour").alias("sxy"),
    )
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))

    def intercept(is_weekend: bool) -> Column:
        mean_log, mean_hour = (
            F.max(F.when(F.col("weekend") == is_weekend, F.col(name)))
            for name in ("mean_log", "mean_hour")
        )
        return mean_log - slope * (mean_hour - F.min("first_hour"))

    fits = day_type_stats.groupBy("pop").agg(
        F.sum("n_hours").alias("n_hours"),
        F.exp(intercept(False)).alias("level_gbps"),
        F.expm1(slope * (utc.YEAR / utc.HOUR)).alias(GROWTH_RATE),
        F.expm1(intercept(True) - intercept(False)).alias("weekend_uplift"),
    )
    return fits.filter((F.col("n_hours") >= min_hours) & F.isnotnull("weekend_uplift"))
