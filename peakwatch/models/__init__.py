"""Forecasting models. Each fits and forecasts all series in a series table at once."""

from peakwatch.models.base import Forecaster, NotFittedError
from peakwatch.models.custom import CustomForecaster, ExponentialSmoothing, SeriesModel
from peakwatch.models.registry import (
    build_forecaster,
    build_forecasters,
    load_forecaster,
)
from peakwatch.models.seasonal import ConformalNaive, SeasonalNaive

__all__ = [
    "ConformalNaive",
    "CustomForecaster",
    "ExponentialSmoothing",
    "Forecaster",
    "NotFittedError",
    "SeasonalNaive",
    "SeriesModel",
    "build_forecaster",
    "build_forecasters",
    "load_forecaster",
]
