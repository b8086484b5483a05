"""Forecast error metrics as aggregate expressions.

A metric is null if any actual or forecast value in its group is null or non-finite, because scoring
only the easy hours would overstate forecast accuracy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakwatch.functions.numeric import (
    FLOAT_TOLERANCE,
    ColumnOrName,
    as_column,
    finite_or_null,
)

# Added to the denominator so that a zero actual gives a very large but finite percentage error.
MAPE_EPSILON = 1e-8


def _absolute_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    return finite_or_null(F.abs(as_column(actual) - as_column(forecast)))


def _mean_if_complete(column: Column) -> Column:
    return F.when(F.count(column) == F.count("*"), F.avg(column))


def mae(actual: ColumnOrName = "actual", forecast: ColumnOrName = "forecast") -> Column:
    """Return the mean absolute error, in the units of the series."""
    return _mean_if_complete(_absolute_error(actual, forecast))


def rmse(
    actual: ColumnOrName = "actual", forecast: ColumnOrName = "forecast"
) -> Column:
    """Return the root mean squared error, clamped so that rounding cannot put it below the MAE."""
    raw_rmse = F.sqrt(_mean_if_complete(_absolute_error(actual, forecast) ** 2))
    return F.greatest(raw_rmse, mae(actual, forecast))


def mape(
    actual: ColumnOrName = "actual",
    forecast: ColumnOrName = "forecast",
    epsilon: float = MAPE_EPSILON,
) -> Column:
    """Return the mean absolute percentage error."""
    return 100 * _mean_if_complete(
        _absolute_error(actual, forecast) / (F.abs(actual) + epsilon)
    )


def smape(
    actual: ColumnOrName = "actual", forecast: ColumnOrName = "forecast"
) -> Column:
    """Return the symmetric MAPE, from 0 to 200. A row's error is 0 if both values are 0."""
    abs_sum = F.abs(actual) + F.abs(forecast)
    ratio = F.when(abs_sum == 0, 0.0).otherwise(
        _absolute_error(actual, forecast) / abs_sum
    )
    return 200 * _mean_if_complete(ratio)


def error_metric_columns(
    actual: ColumnOrName = "actual", forecast: ColumnOrName = "forecast"
) -> list[Column]:
    """Return all four error metrics, aliased by metric name, for use in ``agg``."""
    return [
        metric(actual, forecast).alias(metric.__name__)
        for metric in (mae, rmse, mape, smape)
    ]


def interval_coverage(
    actual: ColumnOrName = "actual",
    lower: ColumnOrName = "lower_80",
    upper: ColumnOrName = "upper_80",
) -> Column:
    """Return the fraction of actuals in the prediction interval, ignoring rows without bounds."""
    is_covered = as_column(actual).between(
        as_column(lower) - FLOAT_TOLERANCE, as_column(upper) + FLOAT_TOLERANCE
    )
    return F.avg(is_covered.cast("double"))
