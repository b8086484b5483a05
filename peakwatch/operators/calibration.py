"""Robust location and scale estimates for each site's residuals.

A residual is observed minus expected traffic. The location is the median and the scale comes from
the median absolute deviation (MAD), so past anomalies do not inflate future detection thresholds.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import FLOAT_TOLERANCE, is_finite, median_of_sorted
from peakwatch.operators.ordering import unbounded_window
from peakwatch.operators.readings import filter_valid_readings
from peakwatch.operators.series import ROWS_PER_TASK, SITE, period_means
from peakwatch.operators.skew import find_skewed_groups, lookup_join, salted_join
from peakwatch.sources.workspace import materialize, materialize_to_parquet

# Detector constants: the factor converting MAD to standard deviation for Gaussian noise, the
# default alert threshold, and the minimum number of residuals for a reliable calibration.
MAD_TO_SIGMA = 1.4826
DEFAULT_THRESHOLD = 3.5
MIN_RESIDUALS = 24

# The approximate median has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1_000


def _scale_columns(mad: Column, stddev: Column) -> dict[str, Column]:
    """Return the scale and its source: MAD, falling back to stddev, then 1 for a flat series."""
    use_mad = mad >= FLOAT_TOLERANCE
    use_stddev = stddev >= FLOAT_TOLERANCE
    return {
        "scale": F.when(use_mad, MAD_TO_SIGMA * mad)
        .when(use_stddev, stddev)
        .otherwise(1.0),
        "scale_source": F.when(use_mad, "mad")
        .when(use_stddev, "std")
        .otherwise("unit"),
    }


def calibrate(residuals: DataFrame, keys: Sequence[str] = SITE) -> DataFrame:
    """Compute ``n_residuals``, exact ``median`` and ``scale`` per key with enough finite residuals.

    Both medians come from one collected array per key. This is intended for hourly residuals
    (70 KB per key per year); use ``approx_calibrate`` for raw readings at any sampling rate.
    """
    abs_deviations = F.transform(
        "sorted", lambda residual: F.abs(residual - F.col("median"))
    )
    return (
        residuals.filter(is_finite("residual"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_residuals"),
            F.sort_array(F.collect_list("residual")).alias("sorted"),
            F.stddev_pop("residual").alias("deviation"),
        )
        .filter(F.col("n_residuals") >= MIN_RESIDUALS)
        .withColumn("median", median_of_sorted("sorted"))
        .withColumn("sorted", F.sort_array(abs_deviations))
        .withColumns(_scale_columns(median_of_sorted("sorted"), F.col("deviation")))
        .drop("sorted", "deviation")
    )


def calibrate_iteratively(
    residuals: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Repeatedly calibrate and drop outliers until no residual's score exceeds ``threshold``.

    A site also stops when fewer than ``MIN_RESIDUALS`` would remain. Iteration counts vary widely
    between sites, so each site loops over its hourly residuals within one task instead of rerunning
    a cluster-wide job until the slowest site converges.
    """
    require_positive(threshold=threshold)

    def calibrate_site(table: pa.Table) -> pa.Table:
        values, n_rounds = table["residual"].to_numpy(), 0
        while True:
            median = np.median(values)
            abs_deviations = np.abs(values - median)
            mad = np.median(abs_deviations)
            stddev = values.std()
            scale = (
                MAD_TO_SIGMA * mad
                if mad >= FLOAT_TOLERANCE
                else stddev if stddev >= FLOAT_TOLERANCE else 1.0
            )
            inliers = values[abs_deviations / scale <= threshold]
            if not MIN_RESIDUALS <= len(inliers) < len(values):
                break
            values, n_rounds = inliers, n_rounds + 1
        return pa.table(
            {
                "pop": table["pop"][:1],
                "n_rounds": pa.array([n_rounds], pa.int32()),
                "n_kept": [len(values)],
                "n_removed": [len(table) - len(values)],
                "median": [median],
                "scale": [scale],
            }
        )

    schema = "pop string, n_rounds int, n_kept long, n_removed long, median double, scale double"
    finite_df = residuals.filter(is_finite("residual")).select("pop", "residual")
    return (
        finite_df.groupBy("pop")
        .applyInArrow(calibrate_site, schema)
        .filter(F.col("n_kept") >= MIN_RESIDUALS)
    )


def approx_calibrate(readings: DataFrame) -> DataFrame:
    """Calibrate on each raw reading's residual against the same hour's mean one week earlier.

    Medians come from mergeable quantile sketches, so no site's residuals are sorted or collected.
    A non-skewed site runs in one task after one shuffle; a skewed site is spread over many tasks.
    """
    valid_df = filter_valid_readings(readings)
    if skewed_groups := find_skewed_groups(valid_df, SITE):
        skewed_sites = F.broadcast(skewed_groups.sizes.select("pop"))
        non_skewed_df, skewed_df = (
            valid_df.join(skewed_sites, "pop", how)
            for how in ("left_anti", "left_semi")
        )
        stats_df = _sketch_by_site(
            non_skewed_df, readings.count() - skewed_groups.n_rows
        )
        stats_df = stats_df.unionByName(
            _sketch_across_tasks(materialize_to_parquet(skewed_df))
        )
    else:
        stats_df = _sketch_by_site(valid_df, readings.count())
    scale = _scale_columns(F.col("mad"), F.col("deviation"))["scale"]
    return stats_df.select("pop", "n_residuals", "median", "mad", scale.alias("scale"))


def _approx_median(values: Column) -> Column:
    return F.percentile_approx(values, 0.5, _SKETCH_ACCURACY)


def _sketch_by_site(readings: DataFrame, expected_rows: int) -> DataFrame:
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    hour = utc.period_number("timestamp", utc.HOUR).alias("hour")
    residual = F.col("residual")
    site_window = Window.partitionBy("pop").orderBy("hour")
    week_before = site_window.rangeBetween(-utc.HOURS_PER_WEEK, -utc.HOURS_PER_WEEK)
    return (
        readings.select("pop", hour, "traffic_gbps")
        .repartition(max(math.ceil(expected_rows / ROWS_PER_TASK), parallelism), "pop")
        .withColumn(
            "residual", F.col("traffic_gbps") - F.avg("traffic_gbps").over(week_before)
        )
        .filter(F.isnotnull(residual))
        .withColumn(
            "median", _approx_median(residual).over(unbounded_window(site_window))
        )
        .groupBy("pop")
        .agg(
            F.count("*").alias("n_residuals"),
            F.max("median").alias("median"),
            F.stddev_pop(residual).alias("deviation"),
            _approx_median(F.abs(residual - F.col("median"))).alias("mad"),
        )
        .filter(F.col("n_residuals") >= MIN_RESIDUALS)
    )


def _sketch_across_tasks(readings: DataFrame) -> DataFrame:
    last_week = period_means(readings).withColumn(
        "timestamp", utc.shift("timestamp", 1, utc.WEEK)
    )
    by_hour = readings.withColumn("timestamp", utc.floor_to("timestamp", utc.HOUR))
    joined_df = salted_join(by_hour, last_week, ["pop", "timestamp"])
    residual = F.col("traffic_gbps") - F.col("y")
    residuals = materialize(joined_df.select("pop", residual.alias("residual")))
    stats_df = materialize(
        residuals.groupBy("pop")
        .agg(
            F.count("*").alias("n_residuals"),
            _approx_median(F.col("residual")).alias("median"),
            F.stddev_pop("residual").alias("deviation"),
        )
        .filter(F.col("n_residuals") >= MIN_RESIDUALS)
    )
    abs_deviation = F.abs(F.col("residual") - F.col("median"))
    mad_df = (
        lookup_join(residuals, stats_df.select("pop", "median"), ["pop"])
        .groupBy("pop")
        .agg(_approx_median(abs_deviation).alias("mad"))
    )
    return stats_df.join(mad_df, "pop")
