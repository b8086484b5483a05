"""The common interface for forecasting models."""

import copy
import dataclasses
import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import collect_ordered
from peakwatch.operators.folds import WalkForward
from peakwatch.operators.series import SERIES_COLUMNS, SITE, filter_min_length
from peakwatch.sources.journal import Journal
from peakwatch.sources.outputs import write_parquet

INTERVAL_COLUMNS = ("lower_80", "upper_80")
FORECAST_COLUMNS = ("step", "timestamp", "forecast", *INTERVAL_COLUMNS)
BACKTEST_COLUMNS = (
    "pop",
    "fold",
    "step",
    "timestamp",
    "actual",
    "forecast",
    *INTERVAL_COLUMNS,
)


class NotFittedError(RuntimeError):
    """Raised when a model is used before it is fitted."""


def null_interval_columns() -> dict[str, Column]:
    """Return null interval columns for models without prediction intervals."""
    return {name: F.lit(None).cast("double") for name in INTERVAL_COLUMNS}


def step_timestamp() -> Column:
    """Return the timestamp ``step`` periods after a series' ``last_ts``."""
    return utc.shift("last_ts", F.col("step"), F.col("period_us"))


class Forecaster(ABC):
    """Base class for models that fit and forecast all series in a series table at once.

    The fitted state is a DataFrame, so it stays distributed. Subclasses are dataclasses
    whose fields are the model's settings.
    """

    name: str
    keys: tuple[str, ...] = SITE
    _state: DataFrame | None = None

    @property
    def min_history(self) -> int:
        """The minimum series length required for fitting; defaults to one week of hourly data."""
        return utc.HOURS_PER_WEEK

    @property
    def state(self) -> DataFrame:
        """The fitted state used to forecast each series."""
        self.require_fitted()
        return self._state

    def require_fitted(self) -> None:
        """Raise ``NotFittedError`` unless the model has been fitted or loaded."""
        if self._state is None:
            raise NotFittedError(f"fit the {self.name} model first")

    def fit(self, series: DataFrame, keys: Sequence[str] = SITE) -> Self:
        """Fit every series with at least ``min_history`` rows; shorter series are skipped."""
        missing = [
            name for name in (*keys, *SERIES_COLUMNS) if name not in series.columns
        ]
        if missing:
            raise TypeError(
                f"expected a series table from regular_series; it lacks {missing}"
            )
        self.keys = tuple(keys)
        self._state = self._fit(filter_min_length(series, self.min_history))
        return self

    def predict(self, horizon: int) -> DataFrame:
        """Return one row per series and step with ``timestamp``, ``forecast`` and 80% bounds."""
        require_positive(horizon=horizon)
        forecasts = self._predict(self.state, horizon)
        return forecasts.withColumn("timestamp", step_timestamp()).select(
            *self.keys, *FORECAST_COLUMNS
        )

    def advance(self, series: DataFrame) -> Self:
        """Return a copy that forecasts from the end of each given series, without refitting.

        Each series must include its last timestamp in the model state; only later observations are
        applied. Series missing that timestamp, or absent from the input, are dropped from the copy.
        """
        keys = list(self.keys)
        values = collect_ordered("timestamp", "y")
        new_observations = (
            series.select(*keys, "timestamp", "y")
            .join(self.state.select(*keys, "last_ts").distinct(), keys)
            .filter(F.col("timestamp") >= F.col("last_ts"))
            .groupBy(*keys)
            .agg(
                F.min("timestamp").alias("last_ts"),
                F.max("timestamp").alias("arrived_until"),
                F.slice(values, 2, F.size(values)).alias("arrived"),
            )
        )
        new_state = self._advance(self.state.join(new_observations, [*keys, "last_ts"]))
        clone = copy.copy(self)
        clone._state = new_state.withColumn("last_ts", F.col("arrived_until")).select(
            self.state.columns
        )
        return clone

    def backtest(
        self, series: DataFrame, plan: WalkForward, journal: Journal | None = None
    ) -> DataFrame:
        """Pair each test row with a forecast from a model fitted only on its fold's training data.

        If a ``journal`` specific to these series is given, results are checkpointed and reused.
        """
        eligible_series = filter_min_length(
            series, plan.required_length(self.min_history)
        )
        if journal is None:
            return self._backtest(eligible_series, plan).select(*BACKTEST_COLUMNS)
        model_journal = journal.given(self.name, plan, self._settings())
        return self._resume_backtest(eligible_series, plan, model_journal).select(
            *BACKTEST_COLUMNS
        )

    def save(self, path: str) -> None:
        """Write the settings and fitted state to a directory that ``load_forecaster`` can read."""
        write_parquet(self.state, f"{path}/state")
        metadata = {"name": self.name, "keys": self.keys, "settings": self._settings()}
        spark = self.state.sparkSession
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(metadata))
        )
        write_parquet(metadata_df.toDF("description"), f"{path}/model")

    def restore(self, spark: SparkSession, path: str, keys: Sequence[str]) -> Self:
        """Load the fitted state written by ``save``."""
        self.keys = tuple(keys)
        self._state = spark.read.parquet(f"{path}/state")
        return self

    @abstractmethod
    def _fit(self, series: DataFrame) -> DataFrame:
        """Return the fitted state for the given series."""

    @abstractmethod
    def _predict(self, state: DataFrame, horizon: int) -> DataFrame:
        """Return the keys, ``last_ts``, ``period_us``, ``step``, ``forecast`` and both bounds."""

    def _advance(self, state: DataFrame) -> DataFrame:
        """Return the state updated with the observations in its ``arrived`` array column."""
        raise TypeError(f"the {self.name} model cannot go on without being refitted")

    def _backtest(self, series: DataFrame, plan: WalkForward) -> DataFrame:
        """Backtest with the fold as an extra key; valid if series are fitted independently."""
        forecasts = (
            self._fitted_by_fold(series, plan).predict(plan.horizon).drop("timestamp")
        )
        return plan.test_rows(series).join(forecasts, ["pop", "fold", "step"])

    def _fitted_by_fold(self, series: DataFrame, plan: WalkForward) -> Self:
        """Return a copy refitted on the training rows of each site and ``fold``."""
        return copy.copy(self).fit(plan.training_rows(series), keys=("pop", "fold"))

    def _resume_backtest(
        self, series: DataFrame, plan: WalkForward, journal: Journal
    ) -> DataFrame:
        """Checkpoint all folds as one journal step, since they run as a single Spark job."""
        return journal.table("all_folds", lambda: self.backtest(series, plan))

    def _settings(self) -> dict[str, object]:
        saved_fields = (
            field
            for field in dataclasses.fields(self)
            if field.metadata.get("saved", True)
        )
        return {field.name: getattr(self, field.name) for field in saved_fields}
