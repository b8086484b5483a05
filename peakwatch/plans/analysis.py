"""End-to-end pipeline from raw readings to alerts, run as one restartable job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.models import SeasonalNaive
from peakwatch.operators import detection, evaluation, summaries
from peakwatch.operators.folds import WalkForward
from peakwatch.operators.series import regular_series
from peakwatch.plans.anomalies import FORTNIGHT
from peakwatch.plans.loading import telemetry_store_load
from peakwatch.sources.folders import Folder
from peakwatch.sources.outputs import read_csv, write_csv, write_parquet
from peakwatch.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_FOLD_METRICS_SCHEMA = (
    "pop string, forecaster_name string, fold int, "
    "mae double, rmse double, mape double, smape double, horizon int"
)


def full_analysis_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the traffic store, busy-hour table, baseline backtest and flagged hours.

    Each stage reads the output of earlier stages. A rerun with the same ``output_dir`` skips
    completed stages and reruns an interrupted one. Returns one summary row per series.
    """
    folder = resolve_output_folder(spark, output_dir)

    def read_stage(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def load_store(_: str) -> None:
        telemetry_store_load(spark, data_dir, output_dir=folder)

    def write_series(path: str) -> None:
        readings = read_stage("telemetry.parquet")
        write_parquet(regular_series(readings, expected_rows=readings.count()), path)

    def write_busy_hours(path: str) -> None:
        write_parquet(summaries.busy_hours(read_stage("telemetry.parquet")), path)

    def write_fold_metrics(path: str) -> None:
        write_csv(
            evaluation.walk_forward(
                read_stage("series"), SeasonalNaive(), WalkForward()
            ),
            path,
        )

    def write_flagged_hours(path: str) -> None:
        scored = detection.score_holdout(read_stage("series"), FORTNIGHT)
        write_parquet(detection.flagged(scored), path)

    stages = {
        "telemetry.parquet": load_store,
        "series": write_series,
        "busy_hours": write_busy_hours,
        "fold_metrics": write_fold_metrics,
        "flagged_hours": write_flagged_hours,
    }
    for name, write_stage in stages.items():
        target = Folder(spark, folder) / name
        if target.is_complete():
            logger.info("Stage %s is already finished", name)
        else:
            write_stage(target.path)

    hour_counts = read_stage("series").groupBy("pop").agg(F.count("*").alias("n_hours"))
    week_counts = (
        read_stage("busy_hours").groupBy("pop").agg(F.count("*").alias("n_weeks"))
    )
    flag_counts = read_stage("flagged_hours").groupBy("pop").count()
    metrics = read_csv(spark, f"{folder}/fold_metrics", _FOLD_METRICS_SCHEMA)
    was_scored = F.col("n_hours") >= detection.required_length(FORTNIGHT)
    n_flagged = F.when(was_scored, F.zeroifnull("count")).alias("n_flagged")
    return (
        hour_counts.join(week_counts, "pop")
        .join(evaluation.mean_errors(metrics, by=["pop"]), "pop", "left")
        .join(flag_counts, "pop", "left")
        .select("pop", "n_hours", "n_weeks", "mae_mean", n_flagged)
    )
