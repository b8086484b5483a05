"""Drift detection: compare recent residual distributions with a detector's calibration set."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import FLOAT_TOLERANCE, integer_divide
from peakwatch.operators.detection import required_length
from peakwatch.operators.series import filter_min_length, seasonal_residuals

# Round residuals to this many decimals so that floating-point noise does not break ties.
_DECIMALS = 6


def residual_drift(series: DataFrame, n_weeks: int, max_distance: float) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each recent week and the calibration set.

    The calibration set is all residuals before the last ``n_weeks`` weeks. A single sort by
    residual yields every empirical CDF. ``window_no`` starts at 1 for the oldest week.
    """
    require_positive(n_weeks=n_weeks, max_distance=max_distance)
    week_hours = utc.HOURS_PER_WEEK
    n_monitored = n_weeks * week_hours
    offset = F.col("pos") - (F.col("n_obs") - n_monitored)
    residuals = seasonal_residuals(
        filter_min_length(series, required_length(n_monitored))
    ).select(
        "pop",
        "timestamp",
        F.round("residual", _DECIMALS).alias("residual"),
        F.when(offset >= 0, integer_divide(offset, week_hours) + 1)
        .otherwise(0)
        .alias("window_no"),
        (F.col("n_obs") - n_monitored - week_hours).alias("n_calibration"),
    )
    # The default range frame includes all rows tied with the current row.
    cdf_window = Window.partitionBy("pop").orderBy("residual")
    cumulative_counts = residuals.withColumns(
        {
            f"at_most_{week_no}": F.count_if(F.col("window_no") == week_no).over(
                cdf_window
            )
            for week_no in range(n_weeks + 1)
        }
    )

    def build_week_stats(week_no: int) -> Column:
        diff = F.col(f"at_most_{week_no}") / week_hours - F.col("at_most_0") / F.col(
            "n_calibration"
        )
        return F.struct(
            F.lit(week_no).alias("window_no"),
            F.min(F.when(F.col("window_no") == week_no, F.col("timestamp"))).alias(
                "window_start"
            ),
            F.max("n_calibration").alias("n_calibration"),
            F.max(F.abs(diff)).alias("ks_distance"),
        )

    return (
        cumulative_counts.groupBy("pop")
        .agg(F.array(*map(build_week_stats, range(1, n_weeks + 1))).alias("windows"))
        .select("pop", F.inline("windows"))
        .withColumn("is_drift", F.col("ks_distance") > max_distance + FLOAT_TOLERANCE)
    )
