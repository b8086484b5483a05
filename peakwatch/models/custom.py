"""Adapter for running user-defined single-series models in forecasts and backtests."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.models.base import INTERVAL_COLUMNS, Forecaster


class SeriesModel(Protocol):
    """A single-series model implemented with pandas or NumPy."""

    name: str

    def fit(self, series: pd.Series) -> object:
        """Fit the model to time-ordered values indexed by UTC timestamps."""

    def predict(self, horizon: int) -> ArrayLike | pd.DataFrame:
        """Return forecast values, or a DataFrame with ``forecast`` and optional 80% bounds."""


@dataclass
class CustomForecaster(Forecaster):
    """Runs a new ``SeriesModel`` from ``factory`` on each series using ``applyInPandas``.

    Fitting and prediction happen in the same call, so fitted models never have to be pickled.
    """

    factory: Callable[[], SeriesModel]

    def __post_init__(self) -> None:
        model = self.factory()
        missing = [
            attr for attr in ("name", "fit", "predict") if not hasattr(model, attr)
        ]
        if missing:
            raise TypeError(
                f"a model needs name, fit and predict; this one lacks {missing}"
            )
        self.name = model.name

    def save(self, path: str) -> None:
        raise TypeError(
            "a custom model is fitted anew for each forecast and has no state to save"
        )

    def _fit(self, series: DataFrame) -> DataFrame:
        return series.select(
            *self.keys, "period_us", F.unix_micros("timestamp").alias("at"), "y"
        )

    def _predict(self, state: DataFrame, horizon: int) -> DataFrame:
        factory = self.factory

        def fit_and_predict(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("at")
            timestamps = pd.DatetimeIndex(
                pdf["at"].to_numpy("datetime64[us]"), tz="UTC"
            )
            model = factory()
            model.fit(pd.Series(pdf["y"].to_numpy(), index=timestamps))
            forecast = _forecast_columns(model.name, model.predict(horizon), horizon)
            origin = {name: pdf[name].iat[-1] for name in pdf.columns if name != "y"}
            return pd.DataFrame(
                {**origin, "step": np.arange(1, horizon + 1), **forecast}
            )

        origin_schema = state.drop("y").schema.toNullable().toDDL()
        schema = f"{origin_schema}, step int, forecast double, lower_80 double, upper_80 double"
        forecasts_df = state.groupBy(*self.keys).applyInPandas(fit_and_predict, schema)
        return forecasts_df.withColumn("last_ts", F.timestamp_micros("at"))


def _forecast_columns(
    model_name: str, result: ArrayLike | pd.DataFrame, horizon: int
) -> dict[str, np.ndarray]:
    columns = result if isinstance(result, pd.DataFrame) else {"forecast": result}
    forecast = np.asarray(columns["forecast"], dtype=float)
    if forecast.shape != (horizon,):
        raise ValueError(
            f"{model_name} gave {forecast.size} values for a horizon of {horizon}"
        )
    nans = np.full(horizon, np.nan)
    bounds = {
        name: np.asarray(columns.get(name, nans), dtype=float)
        for name in INTERVAL_COLUMNS
    }
    return {"forecast": forecast, **bounds}


class ExponentialSmoothing:
    """A minimal ``SeriesModel`` that forecasts the exponentially weighted level for every step."""

    name = "exp_smoothing"

    def __init__(self, weight_of_newest: float = 0.3):
        self.weight_of_newest = weight_of_newest
        self.level = np.nan

    def fit(self, series: pd.Series) -> "ExponentialSmoothing":
        """Compute the exponentially smoothed level, initialized to the first value."""
        self.level = (
            series.ewm(alpha=self.weight_of_newest, adjust=False).mean().iloc[-1]
        )
        return self

    def predict(self, horizon: int) -> np.ndarray:
        """Return the final level for every step of the horizon."""
        return np.full(horizon, self.level)
