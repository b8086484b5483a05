"""Enrichment joins for site attributes, holidays, subscriber counts and events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions import load_factors, utc
from peakwatch.operators.readings import filter_valid_readings
from peakwatch.operators.skew import lookup_join
from peakwatch.operators.summaries import daily_peak


def with_site_columns(df: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Left join site columns onto data at hourly or coarser grain; unknown sites get nulls.

    Data at this grain cannot be skewed by site, and a plain join preserves its partitioning.
    """
    return df.join(sites.select("pop", *columns), "pop", "left")


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` for the UTC date of each row's timestamp."""
    # Safe to broadcast: at most one row per date, regardless of the holiday table's size.
    holiday_dates = F.broadcast(
        holidays.select(F.col("date").alias("_holiday")).distinct()
    )
    joined = df.join(
        holiday_dates, utc.date_of("timestamp") == F.col("_holiday"), "left"
    )
    return joined.withColumn("is_holiday", F.isnotnull("_holiday")).drop("_holiday")


def with_calendar_factors(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the time-of-day, weekend and holiday factors, and their product as ``load_factor``.

    Requires the ``timestamp`` and ``weekend_uplift`` columns.
    """
    factors = {
        "diurnal_factor": load_factors.diurnal_factor("timestamp"),
        "weekend_factor": load_factors.weekend_factor("timestamp", "weekend_uplift"),
        "holiday_factor": load_factors.holiday_factor("is_holiday"),
    }
    product = (
        F.col("diurnal_factor") * F.col("weekend_factor") * F.col("holiday_factor")
    )
    return (
        with_holiday_flag(df, holidays)
        .withColumns(factors)
        .withColumn("load_factor", product)
    )


def remove_calendar_effects(
    readings: DataFrame, sites: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add calendar factors and calendar-adjusted traffic (``adjusted_gbps``) to valid readings."""
    df = lookup_join(
        filter_valid_readings(readings),
        sites.select("pop", "weekend_uplift"),
        ["pop"],
        "left",
    )
    adjusted = F.try_divide("traffic_gbps", "load_factor")
    return with_calendar_factors(df, holidays).withColumn("adjusted_gbps", adjusted)


def with_weekly_growth(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's planned weekly growth as ``weekly_factor``, or 1 if it has no valid rate."""
    rate = "growth_rate_per_year"
    factor = F.when(
        load_factors.is_valid_growth(rate), load_factors.growth_factor(rate, days=7)
    )
    joined = with_site_columns(
        df, sites.withColumn("weekly_factor", factor), "weekly_factor"
    )
    return joined.fillna({"weekly_factor": 1.0})


def with_subscribers(
    df: DataFrame,
    counts: DataFrame,
    as_of_date: Column,
    output_col: str = "subscribers",
) -> DataFrame:
    """As-of join the site's latest subscriber count on or before ``as_of_date``.

    ``df`` must be at hourly or coarser grain. Counts are deduplicated by site and date, unioned
    with ``df`` and forward-filled, so the work is linear in both inputs.
    """
    daily_counts = (
        counts.filter(F.isnotnull("subscribers"))
        .groupBy("pop", F.col("as_of").alias("_date"))
        .agg(F.max_by("subscribers", "snapshot_id").alias(output_col))
        .withColumn("_is_row", F.lit(False))
    )
    timeline = df.withColumns(
        {"_date": as_of_date, "_is_row": F.lit(True)}
    ).unionByName(daily_counts, allowMissingColumns=True)
    fill_window = (
        Window.partitionBy("pop")
        .orderBy("_date", "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        output_col, F.last(output_col, ignorenulls=True).over(fill_window)
    )
    return filled.filter("_is_row").drop("_date", "_is_row")


def with_event_counts(
    hourly: DataFrame,
    sites: DataFrame,
    events: DataFrame,
    spanned_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_events``, the number of global or same-region events that overlap each hour.

    Events are clipped to the input's time range and exploded to one row per hour, which turns the
    range join into an equi-join. ``spanned_by`` is an optional table that covers at least the same
    time range and is cheaper to scan.
    """
    hour = utc.period_number("timestamp", utc.HOUR)
    bounds = F.struct(F.min(hour).alias("first"), F.max(hour).alias("last"))
    span = (hourly if spanned_by is None else spanned_by).agg(bounds).scalar()
    inclusive_end = F.timestamp_micros(F.unix_micros("end_ts") - 1)
    event_counts = (
        events.filter(F.isnotnull("end_ts"))
        .withColumn("span", span)
        .filter(F.isnotnull("span.first"))
        .select(
            "region_name",
            F.greatest(utc.period_number("start_ts", utc.HOUR), "span.first").alias(
                "first"
            ),
            F.least(utc.period_number(inclusive_end, utc.HOUR), "span.last").alias(
                "last"
            ),
        )
        .filter(F.col("first") <= F.col("last"))
        .select("region_name", F.explode(F.sequence("first", "last")).alias("_hour"))
        .groupBy("region_name", "_hour")
        .count()
    )
    global_counts = event_counts.filter(F.isnull("region_name")).drop("region_name")
    return (
        with_site_columns(hourly, sites, "region_name")
        .withColumn("_hour", hour)
        .join(global_counts.withColumnRenamed("count", "_everywhere"), "_hour", "left")
        .join(
            event_counts.withColumnRenamed("count", "_regional"),
            ["region_name", "_hour"],
            "left",
        )
        .withColumn("n_events", F.zeroifnull("_everywhere") + F.zeroifnull("_regional"))
        .select(*hourly.columns, "n_events")
    )


@dataclass(frozen=True)
class ExogenousTables:
    """Reference tables that provide exogenous demand features."""

    sites: DataFrame
    subscriber_counts: DataFrame
    holidays: DataFrame
    demand_events: DataFrame

    def attach(
        self,
        hourly: DataFrame,
        subscribers_as_of: Column | None = None,
        spanned_by: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``subscribers``, ``is_holiday`` and ``n_events`` to hourly site rows.

        Subscriber counts are joined as of each row's date, or ``subscribers_as_of`` if given.
        """
        as_of_date = (
            utc.date_of("timestamp") if subscribers_as_of is None else subscribers_as_of
        )
        with_events = with_event_counts(
            hourly, self.sites, self.demand_events, spanned_by
        )
        enriched = with_subscribers(with_events, self.subscriber_counts, as_of_date)
        return with_holiday_flag(enriched, self.holidays)


def peak_per_subscriber(readings: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each site's daily peak in Gbps and in Mbps per subscriber as of that date."""
    peaks = with_subscribers(
        daily_peak(filter_valid_readings(readings)), counts, F.col("date")
    )
    subscribers = F.col("subscribers")
    per_subscriber = F.when(subscribers > 0, 1000 * F.col("peak_gbps") / subscribers)
    return peaks.select(
        "pop",
        "date",
        "peak_gbps",
        "subscribers",
        per_subscriber.alias("peak_mbps_per_subscriber"),
    )
