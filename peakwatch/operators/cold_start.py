"""Cold-start forecasts for sites with less than the week of history that every model needs.

A few hours of data are enough to estimate a site's level but not its weekly seasonality, so the
weekly profile comes from established sites. The level is normalised by the profile over the hours
the site has reported, which avoids underestimating a site with only night-time readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import FLOAT_TOLERANCE
from peakwatch.operators.ordering import (
    interpolated_quantile,
    unbounded_window,
    with_position,
)
from peakwatch.operators.series import (
    filter_min_length,
    series_window,
    filter_active_series,
    tail,
)
from peakwatch.sources.workspace import materialize_to_parquet


def compute_weekly_profile(series: DataFrame, origin: Column) -> DataFrame:
    """Compute ``shape`` per ``hour_of_week``: the median ratio of site traffic to its weekly mean.

    Uses the last week of every site that has a full week up to the origin and a positive mean. The
    median is robust to an outage at a single site and is exact for any number of sites.
    """
    last_week = tail(
        filter_min_length(filter_active_series(series, origin), utc.HOURS_PER_WEEK),
        utc.HOURS_PER_WEEK,
    )
    ratios = (
        last_week.withColumn("mean", F.avg("y").over(unbounded_window(series_window())))
        .filter(F.col("mean") > FLOAT_TOLERANCE)
        .select(_hour_of_week(), (F.col("y") / F.col("mean")).alias("ratio"))
    )
    ranked = with_position(ratios, ["hour_of_week"], ["ratio"])
    return ranked.groupBy("hour_of_week").agg(
        interpolated_quantile("ratio", 0.5).alias("shape")
    )


def forecast_from_weekly_profile(
    series: DataFrame, origin: Column, horizon: int = 168, max_lag_hours: int = 24
) -> DataFrame:
    """Forecast ``horizon`` hours past the origin for recently active series shorter than a week.

    ``level_gbps`` and ``forecast`` are null if there are no established sites, or if the profile is
    zero for all of the new site's ``n_hours``.
    """
    require_positive(horizon=horizon)
    require_between(0, float("inf"), max_lag_hours=max_lag_hours)
    recent = materialize_to_parquet(
        tail(
            filter_active_series(series, utc.shift(origin, -max_lag_hours)),
            utc.HOURS_PER_WEEK,
        )
    )
    # The profile has one row per hour of the week, so it is small enough to broadcast.
    profile = F.broadcast(
        materialize_to_parquet(compute_weekly_profile(recent, origin))
    )

    def with_profile(df: DataFrame) -> DataFrame:
        return df.select("*", _hour_of_week()).join(profile, "hour_of_week", "left")

    level = F.when(F.sum("shape") > FLOAT_TOLERANCE, F.sum("y") / F.sum("shape"))
    new_sites = with_profile(
        recent.filter(F.col("n_obs") < utc.HOURS_PER_WEEK)
    ).groupBy("pop")
    levels = new_sites.agg(F.count("*").alias("n_hours"), level.alias("level_gbps"))
    steps = levels.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    future_hours = with_profile(
        steps.withColumn("timestamp", utc.shift(origin, F.col("step")))
    )
    forecast = (F.col("level_gbps") * F.col("shape")).alias("forecast")
    return future_hours.select("pop", "timestamp", "n_hours", "level_gbps", forecast)


def _hour_of_week() -> Column:
    return utc.hour_of_week("timestamp").alias("hour_of_week")
