"""Capacity-planning jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.models import ConformalNaive
from peakwatch.operators import capacity, events, hierarchy, history
from peakwatch.operators.capacity import GROWTH_RATE
from peakwatch.operators.enrichment import peak_per_subscriber
from peakwatch.plans.inputs import load_all_series
from peakwatch.sources.tables import read_table, read_traffic


def demand_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2026, 1, 1),
    end: datetime = datetime(2026, 4, 1),
) -> DataFrame:
    """Project each site's hourly load from its base load, growth rate and calendar factors."""
    parameter_cols = ["base_traffic_gbps", GROWTH_RATE, "weekend_uplift"]
    sites = read_table(spark, data_dir, "sites", "pop", *parameter_cols)
    return capacity.demand_projection(
        sites, read_table(spark, data_dir, "holidays"), start, end
    )


def capacity_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capacity each site needs next week and flag installed capacity shortfalls."""
    forecast = (
        ConformalNaive()
        .fit(load_all_series(spark, data_dir))
        .predict(utc.HOURS_PER_WEEK)
    )
    sites = read_table(spark, data_dir, "sites", "pop", "capacity_gbps")
    return capacity.compute_headroom(forecast, sites)


def capacity_upgrade_timing(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 30, max_weeks: int = 260
) -> DataFrame:
    """Estimate the week in which each site's 95th-percentile load will reach its capacity."""
    require_positive(lookback_days=lookback_days, max_weeks=max_weeks)
    sites = read_table(spark, data_dir, "sites", "pop", "capacity_gbps", GROWTH_RATE)
    traffic = read_traffic(spark, data_dir)
    return capacity.estimate_upgrade_timing(
        traffic, sites, lookback_days * utc.DAY, max_weeks
    )


def site_growth_fit(
    spark: SparkSession, data_dir: str, *, min_hours: int = 336
) -> DataFrame:
    """Fit each site's observed annual growth and weekend uplift to refresh planning parameters."""
    holidays = read_table(spark, data_dir, "holidays")
    return capacity.fit_growth(read_traffic(spark, data_dir), holidays, min_hours)


def traffic_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily peak demand per subscriber."""
    subscriber_counts = read_table(spark, data_dir, "subscriber_counts")
    return peak_per_subscriber(read_traffic(spark, data_dir), subscriber_counts)


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly regional and national peaks with the sum of the individual site peaks."""
    sites = read_table(spark, data_dir, "sites", "pop", "region_name")
    return hierarchy.coincident_peaks(load_all_series(spark, data_dir), sites)


def event_capacity_plan(
    spark: SparkSession, data_dir: str, *, max_lag_hours: int = 24
) -> DataFrame:
    """Use historical lift to flag sites each upcoming broadcast or release would overload."""
    sites = read_table(spark, data_dir, "sites", "pop", "region_name", "capacity_gbps")
    schedule = read_table(spark, data_dir, "demand_events")
    return events.event_capacity_plan(
        read_traffic(spark, data_dir), sites, schedule, max_lag_hours
    )


def level_shifts(
    spark: SparkSession, data_dir: str, *, n_days: int = 7, min_size: float = 1.1
) -> DataFrame:
    """Detect level shifts in each site's traffic and report the change in subscriber count."""
    subscriber_counts = read_table(spark, data_dir, "subscriber_counts")
    return history.detect_level_shifts(
        load_all_series(spark, data_dir), subscriber_counts, n_days, min_size
    )
