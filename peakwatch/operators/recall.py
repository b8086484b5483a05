"""Evaluation of a detector's anomaly flags against operator-labelled incidents."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.operators.detection import ANOMALY_TYPES, OUTAGE, SURGE
from peakwatch.operators.enrichment import with_holiday_flag
from peakwatch.operators.skew import lookup_join
from peakwatch.sources.workspace import materialize

# A flag matches an incident from two hours before its reported start to twelve hours after.
MATCH_BEFORE = timedelta(hours=2)
MATCH_AFTER = timedelta(hours=12)

_WINDOW = ["pop", "first_hour", "last_hour"]


def _filter_fault_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.filter(F.col("type").isin(*ANOMALY_TYPES))


def _with_window(
    incidents: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    exclusive_start = utc.shift("start_ts", -1, before + timedelta(microseconds=1))
    return incidents.withColumns(
        {
            "first_hour": utc.period_number(exclusive_start, utc.HOUR) + 1,
            "last_hour": utc.period_number(utc.shift("start_ts", 1, after), utc.HOUR),
        }
    )


def _explode_window_hours(windowed: DataFrame) -> DataFrame:
    windows = windowed.select(*_WINDOW).distinct()
    return windows.withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))


def fault_hours(
    incidents: DataFrame,
    before: timedelta = MATCH_BEFORE,
    after: timedelta = MATCH_AFTER,
) -> DataFrame:
    """Return each ``pop`` and ``hour`` index in a fault's match window, with ``near_fault`` set."""
    hours = _explode_window_hours(
        _with_window(_filter_fault_incidents(incidents), before, after)
    )
    return hours.select("pop", "hour", F.lit(True).alias("near_fault")).distinct()


class AlertReview:
    """Computes recall and precision for one run of hourly scores.

    Flags are aligned to whole hours, so exploding each match window into hours turns the range join
    into an equi-join. Windows are deduplicated before matching, so the cost per site is bounded by
    its time range regardless of how many labels it has.
    """

    def __init__(
        self,
        scored: DataFrame,
        before: timedelta = MATCH_BEFORE,
        after: timedelta = MATCH_AFTER,
    ):
        if before + after < utc.HOUR:
            raise ValueError("the match window must be at least an hour long")
        self._before, self._after = before, after
        site_window = Window.partitionBy("pop")
        is_first = F.col("timestamp") == F.col("first_ts")
        # Materialize only the flags and each site's first row, so the scores are computed once.
        flags_and_first_rows = materialize(
            scored.select("pop", "timestamp", "z_score", "is_anomaly")
            .withColumn("first_ts", F.min("timestamp").over(site_window))
            .withColumn("n_flagged", F.count_if("is_anomaly").over(site_window))
            .filter(F.col("is_anomaly") | is_first)
        )
        self._sites = flags_and_first_rows.filter(is_first).select(
            "pop", "first_ts", "n_flagged"
        )
        self._flags = flags_and_first_rows.filter("is_anomaly").select(
            "pop",
            "timestamp",
            utc.period_number("timestamp", utc.HOUR).alias("hour"),
            F.abs("z_score").alias("abs_z"),
            F.when(F.col("z_score") < 0, OUTAGE).otherwise(SURGE).alias("flag_type"),
        )

    def in_scope(self, incidents: DataFrame) -> DataFrame:
        """Return incidents at scored sites that start at or after the site's first scored hour."""
        joined = lookup_join(incidents, self._sites.select("pop", "first_ts"), ["pop"])
        return joined.filter(F.col("start_ts") >= F.col("first_ts")).select(
            *incidents.columns
        )

    def match(self, incidents: DataFrame) -> DataFrame:
        """Return in-scope outages and surges with ``n_flags``, ``caught`` and ``first_flag_ts``."""
        match_results = self._with_answers(
            self.in_scope(self._with_window(_filter_fault_incidents(incidents)))
        )
        return match_results.select(
            *incidents.columns, "n_flags", "caught", "first_flag_ts"
        )

    def recall(self, incidents: DataFrame) -> DataFrame:
        """Compute outage, surge and overall recall per scored site.

        A flag of either type counts as a detection. ``n_truth`` also counts labels of other types.
        """
        return self._recall_of(self._answered_label_counts(incidents))

    def exact_recall(self, incidents: DataFrame) -> DataFrame:
        """Compute ``recall`` for exact ground-truth labels, such as those from ``plan_incidents``.

        A fault counts as detected only if a flag of the same type falls within its duration.
        """
        first_hour = utc.period_number("start_ts", utc.HOUR)
        fault_keys = [*_WINDOW, "type"]
        last_hour = first_hour + F.col("end_idx") - F.col("start_idx") - 1
        hours = (
            incidents.withColumns({"first_hour": first_hour, "last_hour": last_hour})
            .groupBy(*fault_keys)
            .count()
            .withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))
        )
        is_detected = F.bool_or(F.col("flag_type").eqNullSafe(F.col("type"))).alias(
            "caught"
        )
        joined = hours.join(self._flags, ["pop", "hour"], "left")
        return self._recall_of(joined.groupBy(*fault_keys, "count").agg(is_detected))

    def precision(self, incidents: DataFrame, holidays: DataFrame) -> DataFrame:
        """Compute precision and matched, holiday and unexplained flag counts per scored site."""
        near_faults = fault_hours(incidents, self._before, self._after)
        is_matched = F.isnotnull("near_fault")
        flag_counts = (
            with_holiday_flag(self._flags, holidays)
            .join(near_faults, ["pop", "hour"], "left")
            .groupBy("pop")
            .agg(
                F.count_if(is_matched).alias("n_matched"),
                F.count_if(~is_matched & F.col("is_holiday")).alias("n_holiday"),
                F.count_if(~is_matched & ~F.col("is_holiday")).alias("n_unexplained"),
            )
        )
        report = self._sites.drop("first_ts").join(flag_counts, "pop", "left").fillna(0)
        return report.withColumn(
            "alert_precision", F.try_divide("n_matched", "n_flagged")
        )

    def sweep(self, incidents: DataFrame, threshold_tenths: Sequence[int]) -> DataFrame:
        """Compute flag counts and recall across all sites at each threshold, given in tenths.

        The scores must have been flagged at the lowest of these thresholds.
        """

        def count_above(score_col: str, weight: Column, alias: str) -> Column:
            weights_above = (
                F.when(F.col(score_col) > tenths / 10, weight)
                for tenths in threshold_tenths
            )
            return F.array(
                *(F.zeroifnull(F.sum(expr)) for expr in weights_above)
            ).alias(alias)

        labels = self._answered_label_counts(_filter_fault_incidents(incidents)).select(
            "peak_abs_z", "count"
        )
        totals = labels.unionByName(
            self._flags.select("abs_z"), allowMissingColumns=True
        ).agg(
            count_above("abs_z", F.lit(1), "n_flagged"),
            F.zeroifnull(F.sum("count")).alias("n_truth"),
            count_above("peak_abs_z", F.col("count"), "n_caught"),
        )
        thresholds = F.lit(list(threshold_tenths)).alias("threshold_tenths")
        return (
            totals.select(
                "n_truth", F.inline(F.arrays_zip(thresholds, "n_flagged", "n_caught"))
            )
            .select("threshold_tenths", "n_flagged", "n_truth", "n_caught")
            .withColumn("recall", F.try_divide("n_caught", "n_truth"))
        )

    def _recall_of(self, label_counts: DataFrame) -> DataFrame:
        def compute_recall(*fault_types: str) -> Column:
            n_labels = F.when(F.col("type").isin(*fault_types), F.col("count"))
            return F.sum(n_labels * F.col("caught").cast("int")) / F.sum(n_labels)

        per_site = label_counts.groupBy("pop")
        recall_exprs = {
            f"{fault_type}_recall": compute_recall(fault_type)
            for fault_type in ANOMALY_TYPES
        }
        recall_exprs["overall_recall"] = compute_recall(*ANOMALY_TYPES)
        recalls = per_site.agg(
            F.sum("count").alias("n_truth"),
            *(expr.alias(name) for name, expr in recall_exprs.items()),
        )
        return self._sites.join(recalls, "pop", "left").select(
            "pop", F.zeroifnull("n_truth").alias("n_truth"), "n_flagged", *recall_exprs
        )

    def _answered_label_counts(self, incidents: DataFrame) -> DataFrame:
        start_hour = utc.floor_to("start_ts", utc.HOUR).alias("start_ts")
        labels = (
            self._with_window(incidents).groupBy(*_WINDOW, "type", start_hour).count()
        )
        return self._with_answers(self.in_scope(labels))

    def _with_window(self, incidents: DataFrame) -> DataFrame:
        return _with_window(incidents, self._before, self._after)

    def _with_answers(self, windowed: DataFrame) -> DataFrame:
        match_stats = (
            _explode_window_hours(windowed)
            .join(self._flags, ["pop", "hour"])
            .groupBy(*_WINDOW)
            .agg(
                F.count("*").alias("n_flags"),
                F.min("timestamp").alias("first_flag_ts"),
                F.max("abs_z").alias("peak_abs_z"),
            )
        )
        joined = lookup_join(windowed, materialize(match_stats), _WINDOW, "left")
        return joined.fillna({"n_flags": 0}).withColumn("caught", F.col("n_flags") > 0)
