"""Capacity planning for scheduled broadcasts and releases, based on historical traffic lift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.operators.capacity import with_capacity
from peakwatch.operators.enrichment import with_site_columns
from peakwatch.operators.readings import filter_valid_readings
from peakwatch.operators.series import regular_series
from peakwatch.sources.workspace import materialize


def event_capacity_plan(
    readings: DataFrame, sites: DataFrame, events: DataFrame, max_lag_hours: int
) -> DataFrame:
    """Estimate peak traffic per upcoming event and affected site, and compare it with capacity.

    An hour's baseline is the site's latest prior non-event traffic at the same hour of the week.
    ``lift`` is the ratio of past event traffic to baseline per event kind, pooled across sites, and
    defaults to 1. Sites with no readings for more than ``max_lag_hours`` are excluded as inactive.
    """
    hour = utc.period_number("timestamp", utc.HOUR)
    n_readings, *bounds = (
        filter_valid_readings(readings)
        .agg(F.count("*"), F.min(hour), F.max(hour))
        .first()
    )
    # The series is shuffled in blocks of hours and partitioned by site, as the baselines require.
    series = regular_series(readings, expected_rows=n_readings)
    observed = series.filter(F.col("n_readings") > 0).select("pop", "timestamp", "y")
    min_hour, max_hour = (F.lit(bound).cast("long") for bound in bounds)
    events = events.filter(F.col("start_ts") < F.col("end_ts"))
    start_hour = utc.period_number("start_ts", utc.HOUR)

    past_event_hours = _explode_event_hours(
        events, F.greatest(start_hour, min_hour), max_hour
    ).filter(F.isnotnull(max_hour))
    hours = with_site_columns(observed, sites, "region_name").withColumn("hour", hour)
    hours = materialize(_with_baseline(_with_event_kinds(hours, past_event_hours)))

    upcoming_events = events.filter(
        F.col("start_ts") > utc.period_start(max_hour, utc.HOUR)
    )
    peaks = _baseline_peaks(
        _latest_baselines(hours, active_since=max_hour - max_lag_hours),
        _explode_event_hours(
            upcoming_events, start_hour, start_hour + utc.HOURS_PER_WEEK - 1
        ),
    )
    lift = F.coalesce("lift", F.lit(1.0))
    peak = lift * F.col("baseline")
    return with_capacity(
        peaks.join(_estimate_event_lifts(hours), "kind", "left"), sites
    ).select(
        "demand_event_id",
        "pop",
        "kind",
        lift.alias("lift"),
        peak.alias("peak_gbps"),
        "capacity_gbps",
        (peak > F.col("capacity_gbps")).alias("is_short"),
    )


def _explode_event_hours(events: DataFrame, first: Column, limit: Column) -> DataFrame:
    """Explode each event into one row per ``hour`` it overlaps, from ``first`` to ``limit``."""
    inclusive_end = F.timestamp_micros(F.unix_micros("end_ts") - 1)
    last = F.least(utc.period_number(inclusive_end, utc.HOUR), limit)
    return events.filter(first <= last).withColumn(
        "hour", F.explode(F.sequence(first, last))
    )


def _hour_of_week() -> Column:
    return F.pmod("hour", F.lit(utc.HOURS_PER_WEEK)).alias("hour_of_week")


def _with_event_kinds(hours: DataFrame, event_hours: DataFrame) -> DataFrame:
    """Add ``kinds``, the distinct event kinds active for each site and hour."""
    by_region = event_hours.groupBy("region_name", "hour")
    active_kinds = by_region.agg(F.collect_set("kind").alias("regional"))
    global_kinds = active_kinds.filter(F.isnull("region_name")).select(
        "hour", "regional"
    )
    kinds = F.array_distinct(
        F.flatten(F.array_compact(F.array("regional", "everywhere")))
    )
    return (
        hours.join(
            global_kinds.withColumnRenamed("regional", "everywhere"), "hour", "left"
        )
        .join(active_kinds, ["region_name", "hour"], "left")
        .select(*hours.columns, kinds.alias("kinds"))
    )


def _with_baseline(hours: DataFrame) -> DataFrame:
    """Add ``baseline``: non-event traffic, forward-filled per site and hour of the week."""
    window = Window.partitionBy("pop", "hour_of_week").orderBy("hour")
    non_event_traffic = F.when(F.size("kinds") == 0, F.col("y"))
    baseline = F.last(non_event_traffic, ignorenulls=True).over(window)
    return hours.select("*", _hour_of_week()).withColumn("baseline", baseline)


def _estimate_event_lifts(hours: DataFrame) -> DataFrame:
    event_hours = hours.filter(F.isnotnull("baseline")).withColumn(
        "kind", F.explode("kinds")
    )
    lift = F.when(F.sum("baseline") > 0, F.sum("y") / F.sum("baseline"))
    return event_hours.groupBy("kind").agg(lift.alias("lift"))


def _latest_baselines(hours: DataFrame, active_since: Column) -> DataFrame:
    return (
        hours.groupBy("pop", "region_name", "hour_of_week")
        .agg(
            F.max_by("baseline", "hour").alias("baseline"), F.max("hour").alias("hour")
        )
        .withColumn("last_hour", F.max("hour").over(Window.partitionBy("pop")))
        .filter((F.col("last_hour") >= active_since) & F.isnotnull("baseline"))
    )


def _baseline_peaks(baselines: DataFrame, event_hours: DataFrame) -> DataFrame:
    slots = event_hours.select(
        "demand_event_id", "kind", "region_name", _hour_of_week()
    )
    global_slots = slots.filter(F.isnull("region_name")).drop("region_name")
    event_baselines = baselines.join(global_slots, "hour_of_week").unionByName(
        baselines.join(slots, ["region_name", "hour_of_week"])
    )
    peak_baseline = F.max("baseline").alias("baseline")
    return event_baselines.groupBy("demand_event_id", "kind", "pop").agg(peak_baseline)
