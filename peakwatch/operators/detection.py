"""Outage and surge detection using residual z-scores calibrated per site."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import finite_or_null
from peakwatch.models import Forecaster, NotFittedError, SeasonalNaive
from peakwatch.operators.calibration import DEFAULT_THRESHOLD, MIN_RESIDUALS, calibrate
from peakwatch.operators.folds import WalkForward
from peakwatch.operators.series import SITE, filter_min_length, head, seasonal_residuals

OUTAGE, SURGE = ANOMALY_TYPES = ("outage", "surge")
SCORE_COLUMNS = (
    "observed",
    "expected",
    "residual",
    "z_score",
    "is_anomaly",
    "anomaly_type",
)
FLAG_COLUMNS = ("pop", "timestamp", "observed", "expected", "z_score", "anomaly_type")


def _with_residual(observations: DataFrame) -> DataFrame:
    residual = F.col("observed") - F.col("expected")
    return observations.withColumn("residual", finite_or_null(residual))


@dataclass
class ResidualDetector:
    """Flags rows whose absolute z-score is strictly greater than the threshold.

    Observations need the key columns, ``observed`` and ``expected``. Scoring adds ``median``,
    ``scale``, ``residual``, ``z_score``, ``is_anomaly`` and ``anomaly_type`` (outage, surge or the
    empty string). A row without a finite residual is never flagged.
    """

    threshold: float = DEFAULT_THRESHOLD
    keys: Sequence[str] = SITE
    calibration: DataFrame | None = None

    def __post_init__(self) -> None:
        require_positive(threshold=self.threshold)

    def fit(self, residuals: DataFrame) -> Self:
        """Calibrate each key on its ``residual`` column."""
        self.calibration = calibrate(residuals, self.keys)
        return self

    def detect(self, observations: DataFrame) -> DataFrame:
        """Score the observations of every calibrated key."""
        if self.calibration is None:
            raise NotFittedError("fit the detector first")
        calibration_stats = self.calibration.select(*self.keys, "median", "scale")
        return self.classify(observations.join(calibration_stats, list(self.keys)))

    def fit_detect(self, observations: DataFrame) -> DataFrame:
        """Fit on the residuals of hourly observations, then score the same observations."""
        return self.fit(_with_residual(observations)).detect(observations)

    def classify(self, observations: DataFrame) -> DataFrame:
        """Score observations that already have ``median`` and ``scale`` columns."""
        z_score = F.col("z_score")
        label = F.when(z_score < -self.threshold, OUTAGE).when(
            z_score > self.threshold, SURGE
        )
        return (
            _with_residual(observations)
            .withColumn(
                "z_score", (F.col("residual") - F.col("median")) / F.col("scale")
            )
            .withColumns(
                {"is_anomaly": label.isNotNull(), "anomaly_type": label.otherwise("")}
            )
        )


def holdout_expectations(
    series: DataFrame, model: Forecaster, holdout: int
) -> DataFrame:
    """Return each series' holdout values as ``observed`` and their forecasts as ``expected``."""
    return model.backtest(series, WalkForward.holdout(holdout)).select(
        "pop",
        "timestamp",
        F.col("actual").alias("observed"),
        F.col("forecast").alias("expected"),
    )


def required_length(holdout: int, season_length: int = utc.HOURS_PER_WEEK) -> int:
    """Return the minimum series length that leaves enough training residuals before the holdout."""
    return season_length + MIN_RESIDUALS + holdout


def score_holdout(
    series: DataFrame,
    holdout: int,
    threshold: float = DEFAULT_THRESHOLD,
    baseline: SeasonalNaive | None = None,
) -> DataFrame:
    """Score the last ``holdout`` rows of each series against the seasonal baseline.

    The baseline and the calibration use only the training rows, so a long-running anomaly in the
    holdout cannot leak into either and go undetected.
    """
    baseline = baseline or SeasonalNaive()
    series = filter_min_length(series, required_length(holdout, baseline.season_length))
    training = head(series, F.col("n_obs") - holdout)
    residuals = seasonal_residuals(training, baseline.season_length, baseline.growth)
    detector = ResidualDetector(threshold).fit(residuals)
    return detector.detect(holdout_expectations(series, baseline, holdout))


def flagged(scored: DataFrame, anomaly_type: str | None = None) -> DataFrame:
    """Return anomalous hours with observed and expected values, optionally filtered by type."""
    if anomaly_type not in (None, *ANOMALY_TYPES):
        raise ValueError(
            f"anomaly_type must be one of {ANOMALY_TYPES}, got {anomaly_type!r}"
        )
    matches = (
        F.col("is_anomaly")
        if anomaly_type is None
        else F.col("anomaly_type") == anomaly_type
    )
    return scored.filter(matches).select(*FLAG_COLUMNS)


def anomaly_type_counts() -> list[Column]:
    """Return aggregate expressions for ``n_outages`` and ``n_surges``."""
    return [
        F.count_if(F.col("anomaly_type") == kind).alias(f"n_{kind}s")
        for kind in ANOMALY_TYPES
    ]


def count_anomalies(scored: DataFrame) -> DataFrame:
    """Return each scored site's calibration statistics and anomaly counts by type."""
    return scored.groupBy("pop").agg(
        F.max("median").alias("median"),
        F.max("scale").alias("scale"),
        F.count_if("is_anomaly").alias("n_anomalies"),
        *anomaly_type_counts(),
    )


def merge_anomaly_episodes(scored: DataFrame) -> DataFrame:
    """Merge consecutive anomalous hours with the same site and type into one row."""
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    row_num = F.row_number().over(
        Window.partitionBy("pop", "anomaly_type").orderBy("timestamp")
    )
    return (
        scored.filter("is_anomaly")
        .withColumn("run", utc.period_number("timestamp", utc.HOUR) - row_num)
        .groupBy("pop", "anomaly_type", "run")
        .agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.count("*").alias("n_hours"),
            F.max(F.abs("z_score")).alias("peak_abs_z"),
            F.sum("residual").alias("excess_gbps_hours"),
        )
        .select(
            "pop",
            "start_ts",
            "end_ts",
            "anomaly_type",
            "n_hours",
            "peak_abs_z",
            "excess_gbps_hours",
        )
    )


def find_regional_anomaly_hours(
    scored: DataFrame, sites: DataFrame, min_sites: int
) -> DataFrame:
    """Find hours in which at least ``min_sites`` sites in a region have the same anomaly type."""
    require_positive(min_sites=min_sites)
    regions = sites.filter(F.isnotnull("region_name")).select("pop", "region_name")
    outages = F.col("n_outages")
    surges = F.col("n_surges")
    return (
        scored.join(regions, "pop")
        .groupBy("region_name", "timestamp")
        .agg(F.count("*").alias("n_scored"), *anomaly_type_counts())
        .filter(F.greatest(outages, surges) >= min_sites)
        .withColumn("affected_share", (outages + surges) / F.col("n_scored"))
    )
