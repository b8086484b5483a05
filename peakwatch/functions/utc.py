"""UTC calendar arithmetic on timestamp columns.

Everything is derived from epoch microseconds, so results do not depend on the session's time
zone and no job has to change that setting.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions.numeric import ColumnOrName, integer_divide

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
YEAR = timedelta(days=365.25)

HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_WEEKDAY_OFFSET = timedelta(days=3)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def ensure_tz_aware(dt: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive input as UTC."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def require_whole_hour(**arguments: datetime) -> datetime:
    """Return the single keyword argument in UTC; raise ``ValueError`` unless it is hour-aligned."""
    ((name, dt),) = arguments.items()
    if (ensure_tz_aware(dt) - _EPOCH) % HOUR:
        raise ValueError(f"{name} must be the start of a UTC hour, got {dt}")
    return ensure_tz_aware(dt).astimezone(UTC)


def get_max_timestamp(df: DataFrame, ts: ColumnOrName) -> datetime:
    """Return the latest timestamp in the DataFrame, or the epoch if there is none."""
    micros = df.agg(F.zeroifnull(F.max(F.unix_micros(ts)))).first()[0]
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(ensure_tz_aware(dt))


def floor_to(ts: ColumnOrName, period: timedelta) -> Column:
    """Round the timestamp down to the start of its epoch-aligned period."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, to_micros(period)))


def period_number(ts: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the timestamp's period, counted from the epoch; negative before 1970."""
    return integer_divide(F.unix_micros(floor_to(ts, period)), to_micros(period))


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp for a period index from ``period_number``."""
    return F.timestamp_micros(period_index * to_micros(period))


def shift(
    ts: ColumnOrName, steps: Column | int, period: timedelta | Column = HOUR
) -> Column:
    """Shift the timestamp by whole periods. A period given as a column is in microseconds."""
    period_micros = to_micros(period) if isinstance(period, timedelta) else period
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(steps).cast("long") * period_micros
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from start to end."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from start to end, including the fractional part."""
    return micros_between(start, end) / 1e6


def date_of(ts: ColumnOrName) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def week_start(ts: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of its week, Monday 00:00 UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros + to_micros(_EPOCH_WEEKDAY_OFFSET), to_micros(WEEK))
    )


def month_start(ts: ColumnOrName) -> Column:
    """Return the first date of the UTC month."""
    return F.trunc(date_of(ts), "month")


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), HOURS_PER_DAY).cast("int")


def hour_of_week(ts: ColumnOrName) -> Column:
    """Return the number of whole hours since Monday 00:00 UTC, from 0 to 167."""
    hours = period_number(ts, HOUR) + _EPOCH_WEEKDAY_OFFSET // HOUR
    return F.pmod(hours, HOURS_PER_WEEK).cast("int")


def is_weekend(ts: ColumnOrName) -> Column:
    """Return whether the UTC date is a Saturday or a Sunday."""
    return F.weekday(date_of(ts)) >= 5


def to_timestamp_ntz(ts: ColumnOrName) -> Column:
    """Convert the timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def calendar_features(ts: ColumnOrName) -> dict[str, Column]:
    """Return the calendar features for the ML models; ``dow`` is 0 for Monday."""
    date = date_of(ts)
    return {
        "hour": hour_of_day(ts),
        "dow": F.weekday(date),
        "is_weekend": is_weekend(ts).cast("int"),
        "month": F.month(date),
        "day_of_year": F.dayofyear(date),
    }
