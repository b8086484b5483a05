"""Jobs that calibrate detectors and flag outages and surges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions import utc
from peakwatch.models import BoostedTrees, Forecaster, SeasonalNaive
from peakwatch.operators import calibration, detection, drift, isolation, issued
from peakwatch.operators.calibration import DEFAULT_THRESHOLD
from peakwatch.operators.detection import (
    FLAG_COLUMNS,
    SCORE_COLUMNS,
    ResidualDetector,
    required_length,
    score_holdout,
)
from peakwatch.operators.enrichment import with_weekly_growth
from peakwatch.operators.series import seasonal_residuals
from peakwatch.plans.inputs import load_all_series, load_series
from peakwatch.sources.outputs import round_for_display, write_csv
from peakwatch.sources.tables import read_table, read_traffic
from peakwatch.sources.workspace import materialize, resolve_output_folder

# Review periods in hours, and the allowed range for the user-configurable threshold.
FORTNIGHT = 14 * utc.HOURS_PER_DAY
MONTH = 30 * utc.HOURS_PER_DAY
MIN_THRESHOLD, MAX_THRESHOLD = 2.0, 5.0


def calibrate_detector(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the median and robust scale of each site's week-over-week residuals."""
    series = load_series(spark, data_dir, required_length(holdout=0), output_dir)
    return calibration.calibrate(seasonal_residuals(series))


def calibrate_detector_iterative(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Calibrate iteratively, removing historical anomalies until none remain."""
    residuals = seasonal_residuals(load_all_series(spark, data_dir))
    return calibration.calibrate_iteratively(residuals, threshold)


def approx_calibrate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate on all raw readings, using approximate medians to avoid a sort."""
    return calibration.approx_calibrate(read_traffic(spark, data_dir))


def anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout: int = FORTNIGHT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each site's holdout period with a baseline and detector fitted on earlier hours."""
    require_positive(holdout=holdout, threshold=threshold)
    series = load_series(spark, data_dir, required_length(holdout), output_dir)
    return score_holdout(series, holdout, threshold).select(
        "pop", "timestamp", *SCORE_COLUMNS
    )


def _score_self_calibrated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: Forecaster,
    threshold: float,
) -> DataFrame:
    require_between(MIN_THRESHOLD, MAX_THRESHOLD, threshold=threshold)
    series = load_series(spark, data_dir, model.min_history + FORTNIGHT, output_dir)
    expectations = detection.holdout_expectations(series, model, FORTNIGHT)
    return ResidualDetector(threshold).fit_detect(expectations)


def anomaly_self_calibrated(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count outages and surges in each site's last 14 days, calibrating on those same days."""
    scored = _score_self_calibrated(
        spark, data_dir, output_dir, SeasonalNaive(), threshold
    )
    return detection.count_anomalies(scored)


def flagged_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    anomaly_type: str | None = None,
) -> DataFrame:
    """Return the last 14 days' flagged hours; write them to ``flagged_events`` at two decimals."""
    folder = resolve_output_folder(spark, output_dir)
    scored = _score_self_calibrated(spark, data_dir, folder, SeasonalNaive(), threshold)
    flagged_hours = materialize(detection.flagged(scored, anomaly_type))
    write_csv(round_for_display(flagged_hours), f"{folder}/flagged_events")
    return flagged_hours


def anomaly_gbt_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    n_trees: int = 200,
) -> DataFrame:
    """Score the last 14 days with a boosted-tree forecast as the expected traffic."""
    model = BoostedTrees(n_trees=n_trees)
    return _score_self_calibrated(spark, data_dir, output_dir, model, threshold).select(
        *FLAG_COLUMNS
    )


def anomaly_trend_adjusted(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = MONTH,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Flag hours against a trend-adjusted baseline to reduce false positives from steady growth."""
    sites = read_table(spark, data_dir, "sites", "pop", "growth_rate_per_year")
    series = with_weekly_growth(load_all_series(spark, data_dir), sites)
    trend_model = SeasonalNaive(growth="weekly_factor")
    return detection.flagged(score_holdout(series, holdout, threshold, trend_model))


def anomaly_issued_baseline(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score hours with each external forecaster's latest forecasts as the expected traffic."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    traffic = issued.filter_to_forecast_range(read_traffic(spark, data_dir), forecasts)
    matched = issued.matched(
        issued.with_observed(issued.current_forecasts(forecasts), traffic)
    )
    detector = ResidualDetector(threshold, keys=("pop", "forecaster_name"))
    scored = detector.fit_detect(matched.withColumnRenamed("forecast", "expected"))
    return scored.select(*issued.FORECAST_KEYS, *SCORE_COLUMNS)


def anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = MONTH,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Merge consecutive flagged hours into episodes and report their duration and impact."""
    return detection.merge_anomaly_episodes(
        score_holdout(load_all_series(spark, data_dir), holdout, threshold)
    )


def regional_anomaly_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = MONTH,
    threshold: float = DEFAULT_THRESHOLD,
    min_sites: int = 2,
) -> DataFrame:
    """Find hours when at least ``min_sites`` sites in a region have the same anomaly type."""
    scored = score_holdout(load_all_series(spark, data_dir), holdout, threshold)
    sites = read_table(spark, data_dir, "sites", "pop", "region_name")
    return detection.find_regional_anomaly_hours(scored, sites, min_sites)


def anomaly_isolation_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    min_score: float = 0.65,
) -> DataFrame:
    """Score each site-hour with an isolation forest, a secondary signal that needs no baseline."""
    require_between(0, 1, min_score=min_score)
    hourly_features = isolation.build_hourly_features(load_all_series(spark, data_dir))
    feature_cols = isolation.HOUR_FEATURES
    scored = isolation.with_isolation_score(
        hourly_features, feature_cols, n_trees, sample_size, seed
    )
    is_anomaly = (F.col("isolation_score") > min_score).alias("is_anomaly")
    return scored.select(
        "pop", "timestamp", "observed", "deviation", "isolation_score", is_anomaly
    )


def residual_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_weeks: int = 4,
    max_distance: float = 0.2,
) -> DataFrame:
    """Compare recent and historical residuals; write weeks with drift to ``drift_alerts``."""
    weekly_drift = materialize(
        drift.residual_drift(load_all_series(spark, data_dir), n_weeks, max_distance)
    )
    write_csv(
        weekly_drift.filter("is_drift"),
        f"{resolve_output_folder(spark, output_dir)}/drift_alerts",
    )
    return weekly_drift
