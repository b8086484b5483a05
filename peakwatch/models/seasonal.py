"""Seasonal naive baselines, with and without conformal prediction intervals."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import integer_divide
from peakwatch.models.base import Forecaster, null_interval_columns
from peakwatch.operators.folds import WalkForward
from peakwatch.operators.series import series_window, tail

# A backtest over more seasons than this is cheaper as a join than as one lag per season.
_MAX_LAGGED_SEASONS = 8

MIN_CONFORMAL_ERRORS = 24


@dataclass
class SeasonalNaive(Forecaster):
    """Repeats each series' last season over the forecast horizon.

    ``growth`` optionally names a column with a growth factor that compounds once per season.
    """

    season_length: int = utc.HOURS_PER_WEEK
    growth: str | None = None

    name = "seasonal_naive"

    def __post_init__(self) -> None:
        require_positive(season_length=self.season_length)

    @property
    def min_history(self) -> int:
        return max(super().min_history, self.season_length)

    def _fit(self, series: DataFrame) -> DataFrame:
        rows_after = F.col("n_obs") - 1 - F.col("pos")
        return tail(series, self.season_length).select(
            *self.keys,
            utc.shift("timestamp", rows_after, F.col("period_us")).alias("last_ts"),
            "period_us",
            (self.season_length - rows_after).cast("int").alias("first_step"),
            "y",
            *([self.growth] if self.growth else []),
        )

    def _predict(self, state: DataFrame, horizon: int) -> DataFrame:
        steps = F.sequence("first_step", F.lit(horizon), F.lit(self.season_length))
        return (
            state.filter(F.col("first_step") <= horizon)
            .withColumn("step", F.explode(steps))
            .withColumns(
                {"forecast": self._grown(F.col("y")), **null_interval_columns()}
            )
        )

    def _advance(self, state: DataFrame) -> DataFrame:
        """Update each seasonal position with its latest new observation, if any."""
        n_new = F.size("arrived")
        age = F.pmod(n_new - F.col("first_step"), self.season_length)
        latest_value = F.coalesce(F.get("arrived", n_new - 1 - age), "y")
        return state.withColumns(
            {"y": latest_value, "first_step": self.season_length - age}
        )

    def _backtest(self, series: DataFrame, plan: WalkForward) -> DataFrame:
        """Backtest using seasonal lags, which avoids duplicating the history for each fold."""
        n_seasons = math.ceil(plan.horizon / self.season_length)
        if n_seasons > _MAX_LAGGED_SEASONS:
            return super()._backtest(series, plan)
        seasonal_lags = [
            F.lag("y", season * self.season_length).over(series_window())
            for season in range(1, n_seasons + 1)
        ]
        recent_df = series.filter(
            F.col("pos") >= plan.train_size() - self.season_length
        )
        test_df = plan.test_rows(
            recent_df.withColumn("earlier", F.array(*seasonal_lags))
        )
        lag_value = F.element_at("earlier", self._repeat_number())
        return test_df.withColumns(
            {"forecast": self._grown(lag_value), **null_interval_columns()}
        )

    def _repeat_number(self) -> Column:
        return (integer_divide(F.col("step") - 1, self.season_length) + 1).cast("int")

    def _grown(self, value: Column) -> Column:
        return (
            value * F.pow(self.growth, self._repeat_number()) if self.growth else value
        )


@dataclass
class ConformalNaive(Forecaster):
    """The seasonal naive baseline with a split-conformal 80% prediction interval.

    The margin is the k-th smallest of a series' N absolute season-over-season changes, with
    k = ceiling(0.8 * (N + 1)). It is calibrated for horizons of up to one season.
    """

    season_length: int = utc.HOURS_PER_WEEK

    name = "conformal_naive"

    def __post_init__(self) -> None:
        require_positive(season_length=self.season_length)

    @property
    def min_history(self) -> int:
        return max(super().min_history, self.season_length + MIN_CONFORMAL_ERRORS)

    def _fit(self, series: DataFrame) -> DataFrame:
        seasonal_lag = F.lag("y", self.season_length).over(series_window(*self.keys))
        n_errors = F.col("n_obs") - self.season_length
        margins = (
            series.withColumn("margin", F.abs(F.col("y") - seasonal_lag))
            .filter(F.isnotnull("margin"))
            .withColumn(
                "k",
                F.row_number().over(Window.partitionBy(*self.keys).orderBy("margin")),
            )
            .filter(F.col("k") == F.ceil(4 * (n_errors + 1) / 5))
            .select(*self.keys, "margin")
        )
        last_season = SeasonalNaive(self.season_length).fit(series, self.keys).state
        return last_season.join(margins, list(self.keys))

    def _predict(self, state: DataFrame, horizon: int) -> DataFrame:
        forecast = F.col("forecast")
        margin = F.col("margin")
        df = SeasonalNaive(self.season_length)._predict(state, horizon)
        return df.withColumns(
            {"lower_80": forecast - margin, "upper_80": forecast + margin}
        )

    def _advance(self, state: DataFrame) -> DataFrame:
        return SeasonalNaive(self.season_length)._advance(state)
