"""Forecast serving from stored models, and an append-only log of issued forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.models import Release
from peakwatch.models.base import FORECAST_COLUMNS
from peakwatch.operators.evaluation import stack
from peakwatch.operators.series import filter_active_series, truncate_series
from peakwatch.sources.folders import Folder

_KEY = ["pop", "forecaster_name", "issued_at", "step"]
_LOG_SCHEMA = (
    "pop string, forecaster_name string, issued_at timestamp, step int, timestamp timestamp, "
    "forecast double, lower_80 double, upper_80 double, trained_through timestamp, issue_date date"
)


def issue_forecasts(
    release: Release, series: DataFrame, issued_at: datetime, horizon: int
) -> DataFrame:
    """Generate each stored model's forecasts for its sites whose series extend to ``issued_at``.

    ``series`` comes from ``Release.series_since_training``. Data after ``issued_at`` is ignored.
    """
    origin = utc.timestamp_literal(issued_at)
    history = truncate_series(filter_active_series(series, origin), origin)
    forecasts = {
        name: model.advance(history).predict(horizon)
        for name, model in release.models.items()
    }
    return stack(forecasts, "forecaster_name").select(
        "pop",
        "forecaster_name",
        origin.alias("issued_at"),
        *FORECAST_COLUMNS,
        utc.timestamp_literal(release.trained_through).alias("trained_through"),
    )


def unserved_sites(
    release: Release, series: DataFrame, issued_at: datetime
) -> DataFrame:
    """Return the sites that ``issue_forecasts`` skips, with the ``reason``."""
    first_rows = series.filter(F.col("pos") == 0)
    active_sites = filter_active_series(first_rows, utc.timestamp_literal(issued_at))
    unserved_by_reason = {
        "not_trained": active_sites.join(release.sites, "pop", "left_anti").select(
            "pop"
        ),
        "no_recent_readings": release.sites.join(
            active_sites, "pop", "left_anti"
        ).select("pop"),
    }
    return stack(unserved_by_reason, "reason")


class ForecastLog:
    """Append-only log of forecasts as first issued, partitioned by issue date.

    Writes are idempotent: rerunning an hour, after a failure or for late-arriving sites, appends
    only the missing rows. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path) / "forecast_log"

    def read(self, issued_at: datetime | None = None) -> DataFrame:
        """Read all forecasts, or only those for ``issued_at``, pruning to its date partition."""
        self._folder.create()
        df = self._spark.read.schema(_LOG_SCHEMA).parquet(self._folder.path)
        if issued_at is not None:
            issue_ts = utc.timestamp_literal(issued_at)
            df = df.filter(
                (df.issue_date == utc.date_of(issue_ts)) & (df.issued_at == issue_ts)
            )
        return df.drop("issue_date")

    def add(self, forecasts: DataFrame, issued_at: datetime) -> None:
        """Append the forecasts for ``issued_at`` that are not already in the log."""
        new_rows = forecasts.join(self.read(issued_at), _KEY, "left_anti").hint(
            "rebalance"
        )
        output = new_rows.withColumn("issue_date", utc.date_of("issued_at"))
        output.write.parquet(self._folder.path, mode="append", partitionBy="issue_date")
