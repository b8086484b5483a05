"""Gap and incident imputation and level shift detection for historical site traffic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import FLOAT_TOLERANCE, median_of_sorted
from peakwatch.operators.enrichment import with_subscribers
from peakwatch.operators.recall import MATCH_BEFORE, fault_hours


def repair_history(
    series: DataFrame, incidents: DataFrame, tolerance: timedelta = MATCH_BEFORE
) -> DataFrame:
    """Impute gap and incident hours with the site's last clean value for the same hour of week.

    Clean hours, and hours with no earlier clean value, are unchanged and have a null ``source_ts``.
    Incident hours run from ``tolerance`` before a labelled start to twelve hours after.
    """
    # Join on site only to avoid reshuffling the series. The time span bounds each site's list size.
    by_site = fault_hours(incidents, tolerance).groupBy("pop")
    faults = by_site.agg(F.collect_list("hour").alias("fault_hours"))
    is_incident = F.array_contains(
        "fault_hours", utc.period_number("timestamp", utc.HOUR)
    )
    status = (
        F.when(F.col("n_readings") == 0, "gap")
        .when(is_incident, "incident")
        .otherwise("clean")
    )
    is_clean = F.col("status") == "clean"
    seasonal_window = Window.partitionBy("pop", utc.hour_of_week("timestamp")).orderBy(
        "timestamp"
    )

    def get_fill_value(column: str) -> Column:
        last_clean = F.last(F.when(is_clean, F.col(column)), ignorenulls=True).over(
            seasonal_window
        )
        return F.when(~is_clean, last_clean)

    return (
        series.join(faults, "pop", "left")
        .withColumn("status", status)
        .select(
            "pop",
            "timestamp",
            F.col("y").alias("traffic_gbps"),
            "status",
            get_fill_value("timestamp").alias("source_ts"),
            F.coalesce(get_fill_value("y"), "y").alias("repaired_gbps"),
        )
    )


def detect_level_shifts(
    series: DataFrame, subscriber_counts: DataFrame, n_days: int, min_size: float
) -> DataFrame:
    """Find dates on which a site's level shifts up or down by a factor of more than ``min_size``.

    The level is the median hourly value of each complete day, which is robust to short incidents.
    For each date, the ``n_days`` starting on it are compared with the preceding ``n_days``. A shift
    is reported only if there is no larger one fewer than ``n_days`` away. ``subscriber_ratio`` is
    the change in subscribers over the same period.
    """
    require_positive(n_days=n_days)
    require_between(1, float("inf"), min_size=min_size)

    def build_day_window(start: int, end: int) -> WindowSpec:
        return Window.partitionBy("pop").orderBy("day").rangeBetween(start, end)

    def compute_mean_level(window: WindowSpec) -> Column:
        return F.when(F.count("*").over(window) == n_days, F.avg("level").over(window))

    daily_levels = (
        series.groupBy("pop", utc.period_number("timestamp", utc.DAY).alias("day"))
        .agg(F.sort_array(F.collect_list("y")).alias("values"))
        .filter(F.size("values") == utc.HOURS_PER_DAY)
        .select("pop", "day", median_of_sorted("values").alias("level"))
    )
    before, after, shift_size, shift_date = map(
        F.col, ("before_gbps", "after_gbps", "size", "shift_date")
    )
    max_shift_day = F.min(F.struct(-shift_size, "day")).over(
        build_day_window(1 - n_days, n_days - 1)
    )["day"]
    shifts = (
        daily_levels.withColumn(
            "before_gbps", compute_mean_level(build_day_window(-n_days, -1))
        )
        .withColumn("after_gbps", compute_mean_level(build_day_window(0, n_days - 1)))
        .filter((before > FLOAT_TOLERANCE) & (after > FLOAT_TOLERANCE))
        .withColumn("ratio", after / before)
        .withColumn("size", F.round(F.greatest("ratio", 1 / F.col("ratio")), 9))
        .withColumn("is_largest", max_shift_day == F.col("day"))
        .filter(F.col("is_largest") & (shift_size > min_size))
        .withColumn("shift_date", F.date_from_unix_date(F.col("day").cast("int")))
    )
    enriched = with_subscribers(
        shifts, subscriber_counts, F.date_sub(shift_date, n_days), "earlier"
    )
    enriched = with_subscribers(
        enriched, subscriber_counts, F.date_add(shift_date, n_days - 1), "later"
    )
    subscriber_ratio = F.when(F.col("earlier") > 0, F.col("later") / F.col("earlier"))
    return enriched.select(
        "pop",
        shift_date,
        before,
        after,
        "ratio",
        subscriber_ratio.alias("subscriber_ratio"),
    )
