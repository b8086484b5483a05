"""Resampled, forward-filled time series, used as input to every model and detector.

A *series table* has one row per site and period, normally an hour:

``pop``, ``timestamp``  the site and the start of the period
``y``                   the mean traffic, forward-filled for periods with no readings
``n_readings``          the number of readings aggregated, 0 for a forward-filled period
``pos``, ``n_obs``      the row's 0-based position in its series, and the length of the series
``period_us``           the period in microseconds

Readings are pre-aggregated map-side before any grouping by site. After that, a site has one row
per hour regardless of its sampling rate, so every per-site window is bounded by the time range.
The table is partitioned by site, and downstream windows, aggregations and joins by site reuse
that partitioning.
"""

import math
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import is_finite
from peakwatch.operators.ordering import unbounded_window
from peakwatch.operators.readings import as_readings, filter_valid_readings
from peakwatch.sources.workspace import materialize

SITE = ("pop",)
SERIES_COLUMNS = ("timestamp", "y", "pos", "n_obs", "period_us")

# Most sites report once per period, so averaging alone would not reduce the row count. Packing
# this many periods into each row for the shuffles and the sort builds a series three times faster.
_BLOCK_PERIODS = 12

# Gaps are filled in chunks of this many periods to bound array size.
_FILL_PERIODS = 4096

# By default Spark sizes tasks by the packed blocks, which are far smaller than the exploded rows.
ROWS_PER_TASK = 500_000


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` (site by default), ordered oldest first."""
    return Window.partitionBy(*(keys or SITE)).orderBy("pos")


def period_means(readings: DataFrame, period: timedelta = utc.HOUR) -> DataFrame:
    """Aggregate valid readings into a mean ``y`` and ``n_readings`` per site and period."""
    require_positive(period=period.total_seconds())
    return (
        filter_valid_readings(readings)
        .groupBy("pop", utc.floor_to("timestamp", period).alias("timestamp"))
        .agg(F.avg("traffic_gbps").alias("y"), F.count("*").alias("n_readings"))
    )


def _valid_period_number(period: timedelta) -> Column:
    return F.when(is_finite("traffic_gbps"), utc.period_number("timestamp", period))


def _period_blocks(readings: DataFrame, period: timedelta) -> DataFrame:
    """Pack consecutive period means into one row per block, forward-filling within each block.

    A site's rows without a timestamp or a finite value form one block with a null ``block_start``.
    """
    require_positive(period=period.total_seconds())
    period_number = F.col("number")
    slot = F.col("slot")
    values = [
        F.when(slot == index, F.col("traffic_gbps")) for index in range(_BLOCK_PERIODS)
    ]
    # Use sum / count: avg would add a second count per period to every block's aggregation buffer.
    mean_exprs = [F.try_divide(F.sum(value), F.count(value)) for value in values]
    mean_cols = [f"mean_{index}" for index in range(_BLOCK_PERIODS)]
    filled_means = [
        F.coalesce(*mean_cols[index::-1]) for index in range(_BLOCK_PERIODS)
    ]
    return (
        readings.withColumn("number", _valid_period_number(period))
        .withColumn("slot", F.pmod(period_number, _BLOCK_PERIODS))
        .groupBy("pop", (period_number - slot).alias("block_start"))
        .agg(
            F.min(period_number).alias("first_seen"),
            F.max(period_number).alias("last_seen"),
            F.array(*map(F.count, values)).alias("counts"),
            *(expr.alias(name) for expr, name in zip(mean_exprs, mean_cols)),
        )
        .withColumn("filled", F.array(*filled_means))
        .drop(*mean_cols)
    )


def regular_series(
    readings: DataFrame, period: timedelta = utc.HOUR, expected_rows: int = 0
) -> DataFrame:
    """Resample readings into a series table, from each site's first observed period to its last.

    Pass an estimate for ``expected_rows``, such as the number of readings, to keep partition size
    constant as the number of sites grows.
    """
    return _expand_blocks(
        _repartition_by_site(
            _period_blocks(filter_valid_readings(readings), period), expected_rows
        ),
        period,
    )


def _repartition_by_site(blocks: DataFrame, expected_rows: int) -> DataFrame:
    """Repartition by site for the expected output size, unless one task per core is enough."""
    spark = blocks.sparkSession
    n_tasks = math.ceil(expected_rows / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return blocks
    # A join by site would reshuffle the series if it had fewer partitions than the other side.
    return blocks.repartition(max(n_tasks, shuffle_partitions), "pop")


def _expand_blocks(blocks: DataFrame, period: timedelta) -> DataFrame:
    window = Window.partitionBy("pop").orderBy("block_start")
    blocks = blocks.withColumns(
        {
            "held_until": F.coalesce(
                F.lead("first_seen").over(window) - 1, "last_seen"
            ),
            "first": F.min("first_seen").over(unbounded_window(window)),
            "last": F.max("last_seen").over(unbounded_window(window)),
        }
    )
    period_number = F.col("number")
    slot = F.least(period_number - F.col("block_start"), F.lit(_BLOCK_PERIODS)).cast(
        "int"
    )
    chunk_starts = F.sequence("first_seen", "held_until", F.lit(_FILL_PERIODS))
    chunk_periods = F.sequence(
        "run_start", F.least(F.col("run_start") + _FILL_PERIODS - 1, "held_until")
    )
    chunks = blocks.withColumn("run_start", F.explode(chunk_starts))
    return chunks.withColumn("number", F.explode(chunk_periods)).select(
        "pop",
        utc.period_start(period_number, period).alias("timestamp"),
        F.coalesce(F.get("filled", slot), F.element_at("filled", -1)).alias("y"),
        F.zeroifnull(F.get("counts", slot)).alias("n_readings"),
        (period_number - F.col("first")).alias("pos"),
        (F.col("last") - F.col("first") + 1).alias("n_obs"),
        F.lit(utc.to_micros(period)).cast("long").alias("period_us"),
    )


def series_extents(readings: DataFrame, period: timedelta = utc.HOUR) -> DataFrame:
    """Compute each site's ``first_ts``, ``last_ts`` and ``n_obs`` without building its series.

    A site with no valid readings has length 0.
    """
    period_number = _valid_period_number(period)
    return _aggregate_extents(
        readings.filter(F.isnotnull("pop")),
        F.min(period_number),
        F.max(period_number),
        period,
    )


def _aggregate_extents(
    df: DataFrame, first: Column, last: Column, period: timedelta
) -> DataFrame:
    return df.groupBy("pop").agg(
        utc.period_start(first, period).alias("first_ts"),
        utc.period_start(last, period).alias("last_ts"),
        F.zeroifnull(last - first + 1).alias("n_obs"),
        F.lit(utc.to_micros(period)).cast("long").alias("period_us"),
    )


class HourlyTraffic:
    """Hourly means, materialized so that multiple results share one scan of the readings."""

    def __init__(self, readings: DataFrame):
        self._blocks = materialize(
            _period_blocks(readings.filter(F.isnotnull("pop")), utc.HOUR)
        )

    def series(self) -> DataFrame:
        """Return the ``regular_series`` of the readings."""
        blocks = self._blocks.filter(F.isnotnull("block_start"))
        return _expand_blocks(
            _repartition_by_site(blocks, self._expected_rows), utc.HOUR
        )

    def extents(self) -> DataFrame:
        """Return the ``series_extents`` of the readings."""
        return _aggregate_extents(
            self._blocks, F.min("first_seen"), F.max("last_seen"), utc.HOUR
        )

    def latest_hour(self) -> Column:
        """Return the latest hour across all series as a constant column."""
        hour_number = self._blocks.agg(F.max("last_seen")).first()[0]
        return utc.period_start(F.lit(hour_number).cast("long"), utc.HOUR)

    @cached_property
    def _expected_rows(self) -> int:
        return self._blocks.count() * _BLOCK_PERIODS


def filter_min_length(series: DataFrame, n_obs: int) -> DataFrame:
    """Return the series with at least ``n_obs`` rows."""
    return series.filter(F.col("n_obs") >= n_obs)


def head(series: DataFrame, n_obs: Column) -> DataFrame:
    """Truncate each series to its first ``n_obs`` rows and update its length."""
    return series.filter(F.col("pos") < n_obs).withColumn("n_obs", n_obs.cast("long"))


def tail(series: DataFrame, n_rows: int) -> DataFrame:
    """Return the last ``n_rows`` rows of each series, with their positions unchanged."""
    return series.filter(F.col("pos") >= F.col("n_obs") - n_rows)


def filter_active_series(series: DataFrame, cutoff: Column) -> DataFrame:
    """Return the series whose last period starts at or after ``cutoff``."""
    rows_after = F.col("n_obs") - 1 - F.col("pos")
    return series.filter(
        utc.shift("timestamp", rows_after, F.col("period_us")) >= cutoff
    )


def truncate_series(series: DataFrame, cutoff: Column) -> DataFrame:
    """Drop the periods that start after ``cutoff`` from each series."""
    return head(
        series,
        F.least(F.col("pos") + _count_periods_through("timestamp", cutoff), "n_obs"),
    )


def truncate_extents(extents: DataFrame, cutoff: Column) -> DataFrame:
    """Adjust ``series_extents`` to match ``truncate_series`` at a period-aligned ``cutoff``."""
    n_obs = F.greatest(
        F.least(_count_periods_through("first_ts", cutoff), "n_obs"), F.lit(0)
    )
    last_ts = F.when(n_obs > 0, F.least("last_ts", cutoff))
    return extents.withColumns({"n_obs": n_obs, "last_ts": last_ts})


def _count_periods_through(start: str, cutoff: Column) -> Column:
    return F.floor(utc.micros_between(start, cutoff) / F.col("period_us")) + 1


def with_seasonal_residual(
    series: DataFrame,
    season_length: int = utc.HOURS_PER_WEEK,
    growth: str | None = None,
) -> DataFrame:
    """Add ``residual``: the value minus its seasonal lag, null in the first season.

    ``growth`` names a column that scales the lagged value before it is subtracted.
    """
    require_positive(season_length=season_length)
    seasonal_lag = F.lag("y", season_length).over(series_window())
    expected = seasonal_lag if growth is None else seasonal_lag * F.col(growth)
    return series.withColumn("residual", F.col("y") - expected)


def seasonal_residuals(
    series: DataFrame,
    season_length: int = utc.HOURS_PER_WEEK,
    growth: str | None = None,
) -> DataFrame:
    """Return the rows of ``with_seasonal_residual`` with a non-null residual."""
    return with_seasonal_residual(series, season_length, growth).filter(
        F.isnotnull("residual")
    )


def append_forecast(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union history and forecast into one readings table, labelled by ``kind``."""
    history = as_readings(series, "y").withColumn("kind", F.lit("history"))
    future = as_readings(forecast, "forecast").withColumn("kind", F.lit("forecast"))
    return history.unionByName(future)
