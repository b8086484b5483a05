"""Streaming alerts for anomalous readings and site reporting gaps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.models import NotFittedError
from peakwatch.operators.calibration import DEFAULT_THRESHOLD, calibrate
from peakwatch.operators.detection import FLAG_COLUMNS, ResidualDetector
from peakwatch.operators.readings import filter_valid_readings
from peakwatch.operators.series import regular_series, seasonal_residuals, tail
from peakwatch.operators.skew import salted_join
from peakwatch.sources.folders import Folder
from peakwatch.sources.outputs import write_parquet
from peakwatch.sources.store import AppendTable, MergeTable, collect_partition_values
from peakwatch.sources.workspace import materialize
from peakwatch.streaming.layout import partition_by_day, partition_by_end_day


class AnomalyAlerts:
    """One alert per reading whose z-score against the stored baseline exceeds the threshold."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
    ):
        schema = (
            "reading_id long, pop string, timestamp timestamp, observed double, expected double, "
            "z_score double, anomaly_type string"
        )
        self._detector = ResidualDetector(threshold)
        self._baseline = Folder(spark, f"{folder}/baseline")
        self._table = AppendTable(
            spark,
            f"{folder}/alerts",
            schema,
            partition_by_day("timestamp"),
            key="reading_id",
        )

    def calibrate(self, readings: DataFrame, live_from: datetime) -> None:
        """Fit and store each site's weekly baseline and limits from readings before ``live_from``.

        Scoring starts at ``live_from``. An existing baseline is reused to keep restarts consistent.
        """
        if self._baseline.is_complete():
            return
        cutoff = utc.timestamp_literal(live_from)
        series = regular_series(readings.filter(F.col("timestamp") < cutoff))
        last_week = tail(series, utc.HOURS_PER_WEEK).select(
            "pop",
            utc.hour_of_week("timestamp").alias("hour_of_week"),
            F.col("y").alias("expected"),
            cutoff.alias("live_from"),
        )
        residual_stats = calibrate(seasonal_residuals(series)).select(
            "pop", "median", "scale"
        )
        # Sort by hour of week so that each batch reads only the row groups for its own hours.
        baseline = materialize(last_week.join(residual_stats, "pop"))
        write_parquet(baseline.orderBy("hour_of_week", "pop"), self._baseline.path)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if not self._baseline.is_complete():
            raise NotFittedError("calibrate the alerts first")
        baseline = batch.sparkSession.read.parquet(self._baseline.path)
        live_readings = (
            filter_valid_readings(batch)
            .filter(
                F.col("timestamp") >= baseline.select("live_from").limit(1).scalar()
            )
            .withColumnRenamed("traffic_gbps", "observed")
            .withColumn("hour_of_week", utc.hour_of_week("timestamp"))
        )
        hour = F.col("hour_of_week")
        batch_baseline = baseline.filter(
            hour.isin(collect_partition_values(live_readings, hour))
        )
        observations = salted_join(
            live_readings, batch_baseline, ["pop", "hour_of_week"]
        )
        alerts = self._detector.classify(observations).filter("is_anomaly")
        self._table.append(
            batch_id, materialize(alerts.select("reading_id", *FLAG_COLUMNS))
        )

    def read(self) -> DataFrame:
        return self._table.read()


class SilentPeriods:
    """Gaps longer than ``max_gap`` between a site's consecutive valid readings.

    The table stores each site's sessions (periods of continuous reporting) with the start of the
    next session. This is enough state for a late reading to shorten, split or close a gap. Sessions
    are partitioned by the end date of the following gap, and a partition is rewritten only when
    one of its sessions changes. A placeholder row with a null site keeps partitions non-empty.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: timedelta):
        require_positive(max_gap=max_gap.total_seconds())
        schema = "pop string, since_ts timestamp, last_seen_ts timestamp, resumed_ts timestamp"
        self._max_gap = max_gap
        self._table = MergeTable(
            spark, f"{folder}/silences", schema, partition_by_end_day("resumed_ts")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.is_applied(batch_id):
            return
        readings = filter_valid_readings(batch)
        min_date = readings.agg(F.min(utc.date_of("timestamp"))).first()[0]
        previous = self._table.read_where(lambda day: day >= min_date).filter(
            F.isnotnull("pop")
        )
        updated = materialize(self._join_stretches(previous, readings))
        inserts = materialize(updated.subtract(previous))
        deletes = materialize(previous.subtract(updated))
        placeholders = deletes.select(
            utc.floor_to("resumed_ts", utc.DAY).alias("resumed_ts")
        )

        def apply_changes(existing: DataFrame, _: DataFrame) -> DataFrame:
            padded = existing.unionByName(placeholders, allowMissingColumns=True)
            return padded.subtract(deletes).union(inserts)

        self._table.merge(batch_id, inserts.union(deletes), apply_changes)

    def read(self) -> DataFrame:
        gap_seconds = utc.seconds_between("last_seen_ts", "resumed_ts").alias(
            "gap_seconds"
        )
        closed_gaps = self._table.read().dropna()
        return closed_gaps.select("pop", "last_seen_ts", "resumed_ts", gap_seconds)

    def _join_stretches(self, existing: DataFrame, readings: DataFrame) -> DataFrame:
        # A time bucket of length max_gap cannot contain a longer gap, so each forms one session.
        new_sessions = (
            readings.groupBy(
                "pop", utc.floor_to("timestamp", self._max_gap).alias("period")
            )
            .agg(
                F.min("timestamp").alias("since_ts"),
                F.max("timestamp").alias("last_seen_ts"),
            )
            .drop("period")
        )
        site_window = Window.partitionBy("pop").orderBy("since_ts")
        prev_last_seen = F.max("last_seen_ts").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("since_ts") > utc.shift(prev_last_seen, 1, self._max_gap)
        return (
            existing.drop("resumed_ts")
            .unionByName(new_sessions)
            .withColumn("follows_silence", is_new_session)
            .withColumn("stretch", F.count_if("follows_silence").over(site_window))
            .groupBy("pop", "stretch")
            .agg(
                F.min("since_ts").alias("since_ts"),
                F.max("last_seen_ts").alias("last_seen_ts"),
            )
            .withColumn("resumed_ts", F.lead("since_ts").over(site_window))
            .drop("stretch")
        )
