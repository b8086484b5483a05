"""Jobs that use labelled and injected incidents to evaluate the detector and repair history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.operators import history, scenarios
from peakwatch.operators.calibration import DEFAULT_THRESHOLD
from peakwatch.operators.detection import required_length, score_holdout
from peakwatch.operators.readings import as_readings
from peakwatch.operators.recall import MATCH_BEFORE, AlertReview
from peakwatch.operators.scenarios import N_OUTAGES, N_SURGES, standard_faults
from peakwatch.operators.series import HourlyTraffic, series_extents
from peakwatch.plans.anomalies import FORTNIGHT, MAX_THRESHOLD, MIN_THRESHOLD, MONTH
from peakwatch.plans.inputs import load_all_series, load_series, validated_series
from peakwatch.plans.loading import incident_labels_load
from peakwatch.sources.outputs import (
    publish_csv,
    require_source_outside_targets,
    write_parquet,
)
from peakwatch.sources.tables import read_parquet, read_table, read_traffic, table_path
from peakwatch.sources.workspace import materialize, resolve_output_folder

_LABEL = ("pop", "type", "start_ts")

# How many hours before an incident's reported start an alert can still match it.
TOLERANCE_HOURS = MATCH_BEFORE / utc.HOUR


def _tolerance(hours: float) -> timedelta:
    if hours < 0:
        raise ValueError(f"tolerance_hours must not be negative, got {hours}")
    return hours * utc.HOUR


def _build_alert_review(
    series: DataFrame, holdout: int, threshold: float, tolerance_hours: float
) -> AlertReview:
    return AlertReview(
        score_holdout(series, holdout, threshold), before=_tolerance(tolerance_hours)
    )


def _load_incident_labels(
    spark: SparkSession, data_dir: str, folder: str, files: str | None
) -> DataFrame:
    if files is None:
        return read_table(spark, data_dir, "incidents", *_LABEL)
    if str(files).rstrip("/").endswith(".parquet"):
        return read_parquet(spark, files, "incidents", *_LABEL)
    return incident_labels_load(spark, data_dir, output_dir=folder, label_files=files)


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout: int = MONTH,
    threshold: float = DEFAULT_THRESHOLD,
    tolerance_hours: float = TOLERANCE_HOURS,
    label_files: str | None = None,
) -> DataFrame:
    """Flag outages and surges in each site's holdout period and report recall against the labels.

    Labels are read from the CSV or ``.parquet`` files at ``label_files`` if given, otherwise from
    the ``incidents`` table. The report is also written to ``detection_summary`` as CSV.
    """
    require_positive(holdout=holdout, threshold=threshold)
    folder = resolve_output_folder(spark, output_dir)
    labels = _load_incident_labels(spark, data_dir, folder, label_files)
    series = load_series(spark, data_dir, required_length(holdout), folder)
    review = _build_alert_review(series, holdout, threshold, tolerance_hours)
    return publish_csv(review.recall(labels), f"{folder}/detection_summary")


def match_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = MONTH,
    threshold: float = DEFAULT_THRESHOLD,
    tolerance_hours: float = TOLERANCE_HOURS,
) -> DataFrame:
    """Report whether each labelled incident was detected and the time of its first alert."""
    incidents = read_table(
        spark, data_dir, "incidents", "incident_id", *_LABEL
    ).distinct()
    review = _build_alert_review(
        load_all_series(spark, data_dir), holdout, threshold, tolerance_hours
    )
    return review.match(incidents)


def false_alarm_report(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = MONTH,
    threshold: float = DEFAULT_THRESHOLD,
    tolerance_hours: float = TOLERANCE_HOURS,
) -> DataFrame:
    """Report each site's alert precision and how many unmatched alerts fall on holidays."""
    review = _build_alert_review(
        load_all_series(spark, data_dir), holdout, threshold, tolerance_hours
    )
    return review.precision(
        read_table(spark, data_dir, "incidents", *_LABEL),
        read_table(spark, data_dir, "holidays"),
    )


def detector_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = MONTH,
    tolerance_hours: float = TOLERANCE_HOURS,
) -> DataFrame:
    """Compute alert volume and incident recall across the configurable threshold range."""
    threshold_tenths = range(int(10 * MIN_THRESHOLD), int(10 * MAX_THRESHOLD) + 1)
    incidents = read_table(spark, data_dir, "incidents", *_LABEL)
    review = _build_alert_review(
        load_all_series(spark, data_dir), holdout, MIN_THRESHOLD, tolerance_hours
    )
    return review.sweep(incidents, threshold_tenths)


def plan_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = 42,
    n_outages: int = N_OUTAGES,
    n_surges: int = N_SURGES,
) -> DataFrame:
    """Generate reproducible test outages and surges, written to ``planned_incidents`` as CSV."""
    extents = series_extents(read_traffic(spark, data_dir))
    plan = scenarios.plan_incidents(extents, seed, standard_faults(n_outages, n_surges))
    return publish_csv(
        plan, f"{resolve_output_folder(spark, output_dir)}/planned_incidents"
    )


def apply_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the labelled outages and surges to the hourly series for what-if tests."""
    incidents = read_table(spark, data_dir, "incidents").distinct()
    return scenarios.apply_incidents(
        load_all_series(spark, data_dir), incidents
    ).select(
        "pop",
        "timestamp",
        F.col("y").alias("traffic_gbps"),
        "n_incidents",
        "stressed_gbps",
    )


def fault_injection_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    factor_percents: Sequence[int] = (10, 30, 50, 80, 120, 150, 200),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Measure detector recall per site for injected outages and surges of varying magnitude."""
    scored = score_holdout(load_all_series(spark, data_dir), FORTNIGHT, threshold)
    return scenarios.fault_sensitivity(scored, factor_percents, threshold)


def detector_rehearsal(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = 42,
    n_outages: int = N_OUTAGES,
    n_surges: int = N_SURGES,
    holdout: int = MONTH,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Inject faults into each site's holdout period and report the detector's recall on them.

    Unlike operator labels, injected faults give complete, exact ground truth for every site. A
    fault therefore counts as detected only if an alert of the same type falls in its time range.
    """
    fault_specs = standard_faults(n_outages, n_surges)
    traffic = HourlyTraffic(read_traffic(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    series = validated_series(traffic, required_length(holdout), folder)
    sampled_incidents = scenarios.plan_incidents(
        traffic.extents(), seed, fault_specs, within_last=holdout
    )
    plan = publish_csv(sampled_incidents, f"{folder}/planned_incidents")
    stressed_series = scenarios.apply_incidents(series, plan).withColumn(
        "y", F.col("stressed_gbps")
    )
    return AlertReview(score_holdout(stressed_series, holdout, threshold)).exact_recall(
        plan
    )


def history_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    label_files: str | None = None,
    tolerance_hours: float = TOLERANCE_HOURS,
) -> DataFrame:
    """Impute gaps and incident periods in each site's history so forecasts do not repeat them.

    The repaired traffic overwrites any existing store in the output folder, which the forecasting
    jobs can then use as their ``data_dir``. Labels are read as in ``detect_anomalies``.
    """
    folder = resolve_output_folder(spark, output_dir)
    tolerance = _tolerance(tolerance_hours)
    store_path = f"{folder}/telemetry.parquet"
    require_source_outside_targets(
        spark, table_path(spark, data_dir, "telemetry"), store_path
    )
    labels = _load_incident_labels(spark, data_dir, folder, label_files)
    repaired = materialize(
        history.repair_history(load_all_series(spark, data_dir), labels, tolerance)
    )
    write_parquet(as_readings(repaired, "repaired_gbps"), store_path)
    return repaired
