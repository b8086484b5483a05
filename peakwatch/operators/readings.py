"""Operators for filtering, selecting and splitting raw readings.

A readings table has ``pop`` (the site), ``timestamp`` and ``traffic_gbps``. Site names are matched
exactly, and rows are not deduplicated unless an operator says otherwise.
"""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import (
    ColumnOrName,
    as_column,
    finite_or_null,
    is_finite,
)
from peakwatch.operators.ordering import with_position
from peakwatch.operators.skew import lookup_join

READING_KEYS = ("timestamp", "pop")

# Spark pushes a top-N window filter below the shuffle when N is at most this threshold.
_RANK_PUSHDOWN_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def as_readings(
    df: DataFrame,
    value: ColumnOrName,
    time: ColumnOrName = "timestamp",
    key: ColumnOrName = "pop",
) -> DataFrame:
    """Convert keyed measurements to the readings schema so they work with every operator."""
    return df.select(
        as_column(key).cast("string").alias("pop"),
        as_column(time).alias("timestamp"),
        as_column(value).cast("double").alias("traffic_gbps"),
    )


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Drop rows with a null site or timestamp and replace non-finite traffic with null."""
    keyed_readings = readings.filter(F.isnotnull("pop") & F.isnotnull("timestamp"))
    return keyed_readings.withColumn("traffic_gbps", finite_or_null("traffic_gbps"))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the rows that have a site, a timestamp and a finite value."""
    return readings.filter(
        F.isnotnull("pop") & F.isnotnull("timestamp") & is_finite("traffic_gbps")
    )


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the rows ``filter_valid_readings`` rejects, with the first applicable ``reason``."""
    reason = (
        F.when(F.isnull("pop"), "no_pop")
        .when(F.isnull("timestamp"), "no_timestamp")
        .when(finite_or_null("traffic_gbps").isNull(), "no_value")
    )
    return readings.withColumn("reason", reason).filter(F.isnotnull("reason"))


def time_order_columns(readings: DataFrame) -> list[str]:
    """Return the per-site sort columns: timestamp, then reading ID if present, otherwise value."""
    return [
        "timestamp",
        "reading_id" if "reading_id" in readings.columns else "traffic_gbps",
    ]


def select_sites(
    readings: DataFrame, pops: DataFrame | Iterable[str] | None = None
) -> DataFrame:
    """Filter to the sites given by name or as a DataFrame with a ``pop`` column.

    ``None`` or an empty collection of names keeps all sites.
    """
    if isinstance(pops, DataFrame):
        return lookup_join(
            readings, pops.select("pop").distinct(), ["pop"], "left_semi"
        )
    names = [pops] if isinstance(pops, str) else list(pops or ())
    return readings.filter(F.col("pop").isin(names)) if names else readings


def is_within_last(readings: DataFrame, lookback: timedelta) -> Column:
    """Return a predicate for rows within ``lookback`` of the table's latest timestamp."""
    latest_ts = readings.agg(F.max("timestamp")).scalar()
    return F.col("timestamp") >= utc.shift(latest_ts, -1, lookback)


def filter_trailing_period(readings: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the rows within ``lookback`` of the table's latest timestamp.

    The cutoff is a literal, which enables row group skipping and ``date`` partition pruning.
    """
    latest_micros = readings.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    cutoff = utc.shift(
        F.timestamp_micros(F.lit(latest_micros).cast("long")), -1, lookback
    )
    recent = readings.filter(F.col("timestamp") >= cutoff)
    if "date" in recent.columns:
        recent = recent.filter(F.col("date") >= utc.date_of(cutoff))
    return recent


def ordered_preview(readings: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by site and time, with a 1-based ``row_no``."""
    require_positive(n_rows=n_rows)
    sort_cols = ["pop", *time_order_columns(readings)]
    first_rows = normalize_readings(readings).orderBy(*sort_cols).limit(n_rows)
    return first_rows.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*sort_cols))
    )


def latest_readings(readings: DataFrame, n_rows: int) -> DataFrame:
    """Return the last ``n_rows`` valid readings per site; ``rows_from_end`` is 1 for the latest."""
    require_positive(n_rows=n_rows)
    df = filter_valid_readings(readings)
    sort_cols = time_order_columns(readings)
    if n_rows <= int(readings.sparkSession.conf.get(_RANK_PUSHDOWN_SETTING)):
        rank = F.row_number().over(
            Window.partitionBy("pop").orderBy(*map(F.desc, sort_cols))
        )
    else:
        df = with_position(df, ["pop"], sort_cols).filter(
            F.col("pos") >= F.col("n_rows") - n_rows
        )
        rank = (F.col("n_rows") - F.col("pos")).cast("int")
    ranked = df.select(*readings.columns, rank.alias("rows_from_end"))
    return ranked.filter(F.col("rows_from_end") <= n_rows)


def holdout_split(readings: DataFrame, n_test: int) -> DataFrame:
    """Number each site's valid readings and label the last ``n_test`` as test, the rest train."""
    require_positive(n_test=n_test)
    numbered = with_position(
        filter_valid_readings(readings), ["pop"], time_order_columns(readings)
    )
    is_test = F.col("pos") >= F.col("n_rows") - n_test
    return numbered.withColumn("split", F.when(is_test, "test").otherwise("train"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols`` values.

    Uses an aggregate rather than a window so that map-side partial aggregation reduces hot keys.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("newest")
    )
    return latest.select(*keys, "newest.*").select(*df.columns)


def current_readings(
    readings: DataFrame, keys: Sequence[str] = READING_KEYS
) -> DataFrame:
    """Return the most recently received valid reading per key (site and timestamp by default)."""
    return get_latest_per_key(
        filter_valid_readings(readings), keys, ["received_at", "reading_id"]
    )
