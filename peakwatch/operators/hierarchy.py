"""Hierarchical peak and forecast aggregation at site, regional and national level.

Results have one row per ``level`` (site, region or national), ``node`` and period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_between
from peakwatch.functions import utc
from peakwatch.functions.numeric import FLOAT_TOLERANCE, integer_divide
from peakwatch.models import Forecaster
from peakwatch.operators.enrichment import with_site_columns
from peakwatch.operators.series import filter_min_length, series_window, tail
from peakwatch.sources.workspace import materialize

NATIONAL_NODE = "all"
UNKNOWN_REGION = "unknown"
WEIGHTED_MIN_HOURS = 3 * utc.HOURS_PER_WEEK


def with_region(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``region_name``, defaulting to "unknown" if the site is unlisted or has no region."""
    return with_site_columns(df, sites, "region_name").fillna(
        {"region_name": UNKNOWN_REGION}
    )


def _filter_active_series(series: DataFrame, cutoff_ts: Column) -> DataFrame:
    """Keep series whose last timestamp is at or after ``cutoff_ts``."""
    last_ts = utc.shift(
        "timestamp", F.col("n_obs") - 1 - F.col("pos"), F.col("period_us")
    )
    return series.filter(last_ts >= cutoff_ts)


def held_until(series: DataFrame, origin: Column, max_lag_hours: int) -> DataFrame:
    """Forward-fill hourly series to ``origin``, dropping any more than ``max_lag_hours`` behind."""
    rows_after = F.col("n_obs") - 1 - F.col("pos")
    hours_to_origin = integer_divide(
        utc.micros_between("timestamp", origin), utc.to_micros(utc.HOUR)
    )
    lag, fill_offset = F.col("lag"), F.col("held")
    hours_to_fill = F.when(rows_after == 0, lag).otherwise(0)
    return (
        series.withColumn("lag", hours_to_origin - rows_after)
        .filter(lag <= max_lag_hours)
        .withColumn("held", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .withColumns(
            {
                "timestamp": utc.shift("timestamp", fill_offset),
                "pos": F.col("pos") + fill_offset,
                "n_obs": F.col("n_obs") + lag,
                "n_readings": F.when(fill_offset == 0, F.col("n_readings")).otherwise(
                    0
                ),
            }
        )
        .drop("lag", "held")
    )


def roll_up(site_rows: DataFrame, by: str, *aggregates: Column) -> DataFrame:
    """Aggregate site rows per ``by`` at regional and national level (null ``region_name``)."""
    is_national = F.isnull("region_name")
    return (
        site_rows.groupingSets([["region_name", by], [by]], "region_name", by)
        .agg(*aggregates)
        .withColumn("level", F.when(is_national, "national").otherwise("region"))
        .withColumn("node", F.coalesce("region_name", F.lit(NATIONAL_NODE)))
    )


def coincident_peaks(series: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare weekly regional and national peak load with the sum of individual site peaks.

    Sites peak at different hours, so shared links need only ``coincidence_factor`` times that sum.
    """
    site_hours = materialize(with_region(series.select("pop", "timestamp", "y"), sites))
    week = utc.week_start("timestamp").alias("week")
    node_week_keys = ["level", "node", "week"]
    peak = F.col("peak_gbps")
    site_peak_sum = F.col("site_peaks_gbps")
    node_peaks = (
        roll_up(site_hours, "timestamp", F.sum("y").alias("load"))
        .select("*", week)
        .withColumn(
            "peak_gbps", F.max("load").over(Window.partitionBy(*node_week_keys))
        )
        .filter(peak - F.col("load") <= FLOAT_TOLERANCE * F.abs(peak))
        .groupBy(*node_week_keys, peak)
        .agg(F.min("timestamp").alias("peak_ts"))
    )
    site_peaks = site_hours.groupBy("pop", "region_name", week).agg(
        F.max("y").alias("y")
    )
    peak_totals = roll_up(
        site_peaks,
        "week",
        F.count("*").alias("n_pops"),
        F.sum("y").alias("site_peaks_gbps"),
    )
    factor = F.when(site_peak_sum > 0, peak / site_peak_sum).alias("coincidence_factor")
    return node_peaks.join(peak_totals, node_week_keys).select(
        *node_week_keys, "n_pops", "peak_ts", peak, site_peak_sum, factor
    )


def forecast_bottom_up(
    series: DataFrame,
    sites: DataFrame,
    model: Forecaster,
    origin: Column,
    horizon: int,
    max_lag_hours: int,
) -> DataFrame:
    """Sum site forecasts for the hours after ``origin``, by region and nationally.

    Sites with no data for more than ``max_lag_hours`` are treated as decommissioned and excluded.
    """
    active_series = _filter_active_series(series, utc.shift(origin, -max_lag_hours))
    forecasts = model.fit(active_series).predict(horizon + max_lag_hours)
    start_ts = utc.shift(origin, 1)
    end_ts = utc.shift(origin, horizon)
    horizon_forecasts = forecasts.filter(F.col("timestamp").between(start_ts, end_ts))
    aggregates = [F.sum("forecast").alias("forecast"), F.count("*").alias("n_pops")]
    return roll_up(
        with_region(horizon_forecasts, sites), "timestamp", *aggregates
    ).select("level", "node", "timestamp", "forecast", "n_pops")


def reconcile_weighted(series: DataFrame, origin: Column, horizon: int) -> DataFrame:
    """Reconcile seasonal naive site forecasts with an independent national forecast.

    Site forecasts repeat the last week, and the national forecast averages the last two. The
    discrepancy is allocated to nodes in proportion to their base forecast's mean squared error
    over the last week. Series that end before ``origin`` are excluded.
    """
    week_hours = utc.HOURS_PER_WEEK
    require_between(1, week_hours, horizon=horizon)
    recent = tail(
        _filter_active_series(filter_min_length(series, WEIGHTED_MIN_HOURS), origin),
        WEIGHTED_MIN_HOURS,
    )
    y = F.col("y")
    lag_1w = F.col("week_ago")
    lag_2w = F.col("fortnight_ago")
    lagged = recent.withColumns(
        {
            "week_ago": F.lag(y, week_hours).over(series_window()),
            "fortnight_ago": F.lag(y, 2 * week_hours).over(series_window()),
        }
    )
    site_hours = materialize(
        tail(lagged, week_hours).select(
            "pop",
            utc.shift("timestamp", week_hours).alias("timestamp"),
            (F.col("pos") < F.col("n_obs") - week_hours + horizon).alias("is_ahead"),
            y,
            lag_1w,
            lag_2w,
            F.avg((y - lag_1w) ** 2).over(Window.partitionBy("pop")).alias("variance"),
        )
    )
    # One row per hour of the week, regardless of the number of sites.
    national_hours = site_hours.groupBy("timestamp", "is_ahead").agg(
        F.sum((y + lag_1w) / 2).alias("national_base"),
        F.sum(y).alias("sites_base"),
        F.sum("variance").alias("sites_variance"),
        (F.sum(y - (lag_1w + lag_2w) / 2) ** 2).alias("squared_error"),
    )
    total_variance = (
        F.col("sites_variance") + national_hours.agg(F.avg("squared_error")).scalar()
    )
    discrepancy = F.col("national_base") - F.col("sites_base")
    national = national_hours.filter("is_ahead").withColumn(
        "gap_per_variance", F.zeroifnull(F.try_divide(discrepancy, total_variance))
    )
    adjustment_factor = F.col("gap_per_variance")
    site_rows = site_hours.join(
        F.broadcast(national.select("timestamp", adjustment_factor)), "timestamp"
    )
    return site_rows.select(
        F.lit("site").alias("level"),
        F.col("pop").alias("node"),
        "timestamp",
        y.alias("base_forecast"),
        (y + adjustment_factor * F.col("variance")).alias("forecast"),
    ).unionByName(
        national.select(
            F.lit("national").alias("level"),
            F.lit(NATIONAL_NODE).alias("node"),
            "timestamp",
            F.col("national_base").alias("base_forecast"),
            (F.col("sites_base") + adjustment_factor * F.col("sites_variance")).alias(
                "forecast"
            ),
        )
    )
