"""Time spines: regular time grids shared by all keys.

A grid is far larger than its input: one event with a timestamp that is off by decades adds hundreds
of thousands of hours to every key. The grid is therefore built in chunks of a few thousand periods,
indexed by the ``run`` column. Only each chunk's first row is shuffled, into partitions sized for
the final grid, and then exploded. This bounds array and partition sizes for any time range.
"""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import finite_or_null, integer_divide
from peakwatch.sources.workspace import materialize_to_parquet

RUN_PERIODS = 4096
_GRID_ROWS_PER_TASK = 2_000_000


def time_spine(
    df: DataFrame,
    keys: Sequence[str],
    start: datetime,
    end: datetime,
    period: timedelta = utc.HOUR,
) -> DataFrame:
    """Repeat each row for every ``timestamp`` from start to end inclusive, with a 0-based ``step``.

    ``keys`` uniquely identify the input rows. Naive datetimes are treated as UTC.
    """
    require_positive(period=period.total_seconds())
    start = utc.ensure_tz_aware(start)
    end = utc.ensure_tz_aware(end)
    if end < start:
        raise ValueError(f"the grid ends at {end}, before it starts at {start}")
    last_step = (end - start) // period
    chunks = _repartition_for_grid(
        _explode_run_starts(df, last_step), keys, df.count() * (last_step + 1)
    )
    steps = chunks.withColumn(
        "step", F.explode(F.sequence("step", _run_end(last_step)))
    )
    return steps.withColumn(
        "timestamp", utc.shift(F.lit(start), F.col("step"), period)
    ).drop("run")


def event_totals(
    events: DataFrame, key: str, time: str, value: str, period: timedelta = utc.HOUR
) -> DataFrame:
    """Bucket an event log into ``total`` and ``n_events`` per key on one grid shared by all keys.

    Empty periods are zero-filled, and events with a null key or timestamp are ignored. The log is
    scanned once and pre-aggregated map-side, so hot keys add little shuffle volume.
    """
    require_positive(period=period.total_seconds())
    period_totals = materialize_to_parquet(
        events.filter(F.isnotnull(key) & F.isnotnull(time))
        .groupBy(
            F.col(key).alias("key"), utc.period_number(time, period).alias("number")
        )
        .agg(
            F.sum(finite_or_null(value)).alias("total"), F.count("*").alias("n_events")
        )
    )
    bounds = (F.zeroifnull(agg_func("number")) for agg_func in (F.min, F.max))
    first_period, last_period, n_keys = period_totals.agg(
        *bounds, F.approx_count_distinct("key")
    ).first()
    step_totals = period_totals.withColumn("step", F.col("number") - first_period).drop(
        "number"
    )
    chunk_starts = _explode_run_starts(
        period_totals.select("key").distinct(), last_period - first_period
    )
    marks = step_totals.unionByName(chunk_starts, allowMissingColumns=True)

    # Each row covers the periods up to the next row. A chunk's placeholder start row is dropped
    # if there are events at the same step.
    chunk_window = Window.partitionBy("key", "run").orderBy("step", "n_events")
    end_step = F.coalesce(
        F.lead("step").over(chunk_window) - 1, _run_end(last_period - first_period)
    )
    grid = (
        _repartition_for_grid(marks, ["key"], n_keys * (last_period - first_period + 1))
        .withColumn("until", end_step)
        .filter(F.col("step") <= F.col("until"))
        .select(
            "*", F.posexplode(F.sequence("step", "until")).alias("offset", "own_step")
        )
    )
    is_range_start = F.col("offset") == 0
    return grid.select(
        F.col("key").alias(key),
        utc.period_start(F.col("own_step") + first_period, period).alias("timestamp"),
        F.zeroifnull(F.when(is_range_start, F.col("total"))).alias("total"),
        F.zeroifnull(F.when(is_range_start, F.col("n_events"))).alias("n_events"),
    )


def _explode_run_starts(df: DataFrame, last_step: int) -> DataFrame:
    """Repeat each row at every chunk's first ``step``, exploding twice to bound array size."""
    last_step_col = F.lit(last_step).cast("long")
    stride = RUN_PERIODS**2
    coarse_starts = df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step_col, F.lit(stride)))
    )
    chunk_starts = F.sequence(
        "step", F.least(F.col("step") + stride - 1, last_step_col), F.lit(RUN_PERIODS)
    )
    return coarse_starts.withColumn("step", F.explode(chunk_starts))


def _run_end(last_step: int) -> Column:
    return F.least((F.col("run") + 1) * RUN_PERIODS - 1, F.lit(last_step))


def _repartition_for_grid(
    marks: DataFrame, keys: Sequence[str], n_grid_rows: int
) -> DataFrame:
    """Repartition by key and ``run``, sizing partitions for the exploded grid, not the input."""
    n_cores = marks.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_grid_rows / _GRID_ROWS_PER_TASK), n_cores)
    return marks.withColumn("run", integer_divide("step", RUN_PERIODS)).repartition(
        n_tasks, *keys, "run"
    )
