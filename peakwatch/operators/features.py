"""Lag and rolling features. Windows are row-based and exclude the current row."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.operators.ordering import apply_lookback_window
from peakwatch.operators.readings import (
    time_order_columns,
    normalize_readings,
    filter_valid_readings,
)
from peakwatch.operators.series import SITE, series_window

# An hour, a day and a week of hourly rows.
DEFAULT_LAGS = (1, 24, 168)
DEFAULT_WINDOWS = (24, 168)


def with_lags(df: DataFrame, window: WindowSpec, lags: Sequence[int]) -> DataFrame:
    """Add ``lag_k``, the value of ``y`` k rows earlier, for each lag."""
    for lag in lags:
        require_positive(lag=lag)
    return df.withColumns({f"lag_{lag}": F.lag("y", lag).over(window) for lag in lags})


def _tile_size(size: int) -> int:
    """Return the tile size used to split a window into equal sub-windows.

    Spark re-aggregates a sliding frame for every row, so it is much cheaper to compute a long
    window from a short sliding frame and a few lags of that frame.
    """
    require_positive(window=size)
    max_tiles = max(math.isqrt(size // 3), 1)
    return size // max(
        n_tiles for n_tiles in range(1, max_tiles + 1) if size % n_tiles == 0
    )


def _choose_tile_sizes(sizes: Sequence[int]) -> dict[int, int]:
    """Map window sizes to tile sizes, reusing the longest window's tile where it divides evenly."""
    shared = _tile_size(max(sizes, default=1))
    return {
        size: shared if size > 0 and size % shared == 0 else _tile_size(size)
        for size in sizes
    }


def _lagged_tile_stats(
    statistic: str, size: int, tile: int, window: WindowSpec
) -> list[Column]:
    return [
        F.lag(f"_{statistic}_{tile}", offset).over(window)
        for offset in range(0, size, tile)
    ]


def with_partial_means(
    df: DataFrame, window: WindowSpec, sizes: Sequence[int]
) -> DataFrame:
    """Add ``rmean_k``, the mean of non-null ``y`` values over up to k preceding rows."""
    tile_sizes = _choose_tile_sizes(sizes)
    tile_stats = {
        f"_{name}_{tile}": aggregate("y").over(window.rowsBetween(-tile, -1))
        for tile in tile_sizes.values()
        for name, aggregate in (("sum", F.sum), ("count", F.count))
    }
    means = {
        f"rmean_{size}": F.try_divide(
            sum(map(F.zeroifnull, _lagged_tile_stats("sum", size, tile, window))),
            sum(map(F.zeroifnull, _lagged_tile_stats("count", size, tile, window))),
        )
        for size, tile in tile_sizes.items()
    }
    return df.withColumns(tile_stats).withColumns(means).drop(*tile_stats)


def with_full_window_stats(
    df: DataFrame, window: WindowSpec, sizes: Sequence[int]
) -> DataFrame:
    """Add the mean ``rmean_k`` and sample standard deviation ``rstd_k`` of the k preceding rows.

    Both are null until the window is full. Requires ``pos`` and a non-null ``y`` column.
    """
    tile_sizes = _choose_tile_sizes(sizes)
    tile_stats = {
        f"_{name}_{tile}": aggregate("y").over(window.rowsBetween(-tile, -1))
        for tile in tile_sizes.values()
        for name, aggregate in (("mean", F.avg), ("variance", F.var_pop))
    }
    stats = {}
    for size, tile in tile_sizes.items():
        means, variances = (
            _lagged_tile_stats(name, size, tile, window)
            for name in ("mean", "variance")
        )
        mean, sum_sq_dev = _combine_tile_moments(means, variances, tile)
        is_full = F.col("pos") >= size
        stats[f"rmean_{size}"] = F.when(is_full, mean)
        stats[f"rstd_{size}"] = F.when(
            is_full, F.sqrt(F.try_divide(sum_sq_dev, F.lit(size - 1)))
        )
    return df.withColumns(tile_stats).withColumns(stats).drop(*tile_stats)


def _combine_tile_moments(means: list, variances: list, tile: int) -> tuple:
    """Combine tile moments (columns or arrays) into a window mean and sum of squared deviations."""
    # Shift by the first tile's mean to avoid catastrophic cancellation in the sum of squares.
    offsets = [mean - means[0] for mean in means]
    mean_offset = sum(offsets) / len(means)
    between_ss = (
        sum(offset * offset for offset in offsets)
        - len(means) * mean_offset * mean_offset
    )
    return means[0] + mean_offset, tile * (sum(variances) + between_ss)


def _sliding_moments(values: np.ndarray, tile: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the rolling mean and variance over ``tile`` values using Welford's algorithm."""
    n_tiles = len(values) - tile + 1
    total, mean, sum_sq_dev = np.zeros((3, n_tiles))
    for i in range(tile):
        value = values[i : i + n_tiles]
        delta = value - mean
        mean_update = delta / (i + 1)
        total += value
        mean += mean_update
        sum_sq_dev += delta * (delta - mean_update)
    return total / tile, sum_sq_dev / tile


def _append_history_features(
    lags: Sequence[int], windows: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append lag and rolling features to complete, sorted series; warm-up values are invalid."""
    tile_sizes = _choose_tile_sizes(windows)
    lookback = max([*lags, *windows], default=0)
    values = np.zeros(lookback)
    for batch in batches:
        values = np.concatenate(
            [values[len(values) - lookback :], batch["y"].to_numpy()]
        )
        features = {
            f"lag_{lag}": values[lookback - lag :][: len(batch)] for lag in lags
        }
        moments = {
            tile: _sliding_moments(values, tile) for tile in set(tile_sizes.values())
        }
        for size, tile in tile_sizes.items():
            starts = range(lookback - tile, lookback - size - 1, -tile)
            tiles = (
                [moment[start:][: len(batch)] for start in starts]
                for moment in moments[tile]
            )
            features[f"rmean_{size}"], sum_sq_dev = _combine_tile_moments(*tiles, tile)
            features[f"rstd_{size}"] = np.sqrt(sum_sq_dev / (size - 1))
        names = [*batch.schema.names, *features]
        yield pa.record_batch([*batch.columns, *features.values()], names=names)


def lag_features(readings: DataFrame) -> DataFrame:
    """Compute lags, partial rolling means and calendar features for every raw reading.

    Warm-up rows are included. ``day_of_week`` follows the SQL convention, with Sunday as 0.
    """

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged = with_lags(
            df.withColumn("y", F.col("traffic_gbps")), window, DEFAULT_LAGS
        )
        return with_partial_means(lagged, window, DEFAULT_WINDOWS)

    lookback = max(*DEFAULT_LAGS, *DEFAULT_WINDOWS)
    features = apply_lookback_window(
        normalize_readings(readings),
        SITE,
        time_order_columns(readings),
        lookback,
        add_features,
    )
    date = utc.date_of("timestamp")
    return features.select(
        "pop",
        "timestamp",
        "y",
        F.col("lag_1").alias("lag_1h"),
        F.col("lag_24").alias("lag_1d"),
        F.col("lag_168").alias("lag_1w"),
        F.col("rmean_24").alias("rmean_24h"),
        F.col("rmean_168").alias("rmean_1w"),
        utc.hour_of_day("timestamp").alias("hour"),
        (F.dayofweek(date) - 1).alias("day_of_week"),
        F.month(date).alias("month"),
    )


def rolling_stats(
    readings: DataFrame, sizes: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the mean and standard deviation over full windows preceding each valid reading."""

    def add_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_full_window_stats(
            df.withColumn("y", F.col("traffic_gbps")), window, sizes
        )

    stats = apply_lookback_window(
        filter_valid_readings(readings),
        SITE,
        time_order_columns(readings),
        max(sizes),
        add_stats,
    )
    return stats.select(
        "pop", "pos", "timestamp", "y", *history_feature_names((), sizes)
    )


def history_feature_names(lags: Sequence[int], windows: Sequence[int]) -> list[str]:
    """Return the lag and rolling feature names in the order the models expect."""
    rolling = [
        f"{statistic}_{size}" for size in windows for statistic in ("rmean", "rstd")
    ]
    return [*(f"lag_{lag}" for lag in lags), *rolling]


def model_features(
    series: DataFrame,
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    keys: Sequence[str] = SITE,
    is_dealt: bool = False,
) -> DataFrame:
    """Add calendar, lag and rolling features to a series table and drop the warm-up rows.

    Set ``is_dealt`` if each series is already in a single partition. The same values are then
    computed in one vectorised pass with no shuffle, which is many times faster than sliding frames.
    """
    if is_dealt:
        placeholders = dict.fromkeys(
            history_feature_names(lags, windows), F.lit(None).cast("double")
        )
        ordered = series.drop(*placeholders).sortWithinPartitions(*keys, "pos")
        append_features = partial(_append_history_features, lags, windows)
        features = ordered.mapInArrow(
            append_features, ordered.withColumns(placeholders).schema
        )
    else:
        window = series_window(*keys)
        features = with_full_window_stats(
            with_lags(series, window, lags), window, windows
        )
    valid_features = features.filter(F.col("pos") >= max([*lags, *windows], default=0))
    return valid_features.withColumns(utc.calendar_features("timestamp"))
