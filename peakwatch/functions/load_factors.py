"""Multiplicative load factors for broadband demand planning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.functions.numeric import ColumnOrName, as_column, is_finite


class DailyPeak(NamedTuple):
    """A Gaussian load peak: ``height * exp(-(h - hour)^2 / width)`` at hour of day h."""

    hour: int
    height: float
    width: float


# Planning assumptions: morning and evening peaks, plus weekend and holiday uplifts.
DAILY_PEAKS = (
    DailyPeak(hour=9, height=0.18, width=8),
    DailyPeak(hour=21, height=0.42, width=6),
)
DEFAULT_WEEKEND_UPLIFT = 0.15
HOLIDAY_FACTOR = 1.25


def diurnal_factor(
    ts: ColumnOrName, peaks: Sequence[DailyPeak] = DAILY_PEAKS
) -> Column:
    """Return the UTC hour's load relative to the night baseline. Peaks do not wrap at midnight."""
    hour = utc.hour_of_day(ts)
    uplifts = (
        peak.height * F.exp(-((hour - peak.hour) ** 2) / peak.width) for peak in peaks
    )
    return sum(uplifts, F.lit(1.0))


def weekend_factor(ts: ColumnOrName, uplift: ColumnOrName) -> Column:
    """Return ``1 + uplift`` on weekends and 1 otherwise. A null uplift uses the default."""
    factor = 1 + F.coalesce(uplift, F.lit(DEFAULT_WEEKEND_UPLIFT))
    return F.when(utc.is_weekend(ts), factor).otherwise(1.0)


def holiday_factor(is_holiday: ColumnOrName) -> Column:
    """Return ``HOLIDAY_FACTOR`` on holidays and 1 otherwise."""
    return F.when(as_column(is_holiday), HOLIDAY_FACTOR).otherwise(1.0)


def is_valid_growth(annual_rate: ColumnOrName) -> Column:
    """Check that the rate can be compounded: it must be finite and greater than -1."""
    return is_finite(annual_rate) & (as_column(annual_rate) > -1)


def growth_factor(annual_rate: ColumnOrName, days: Column | float) -> Column:
    """Return the load multiplier after ``days`` days at a compound annual growth rate."""
    return F.pow(1 + as_column(annual_rate), days / (utc.YEAR / utc.DAY))
