"""Tests for the common forecaster interface, baseline models and custom models."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from peakwatch.models import (
    ConformalNaive,
    CustomForecaster,
    Forecaster,
    NotFittedError,
    SeasonalNaive,
    build_forecaster,
    load_forecaster,
)
from peakwatch.models.registry import MODELS
from peakwatch.operators.folds import WalkForward
from peakwatch.operators.series import regular_series, series_extents
from tests.support import (
    at,
    generate_seasonal_traffic,
    make_hourly_readings,
    collect_sorted_rows,
    make_series_df,
    to_sorted_pandas,
    telemetry,
)


@pytest.mark.parametrize("name", MODELS)
def test_predict_raises_when_not_fitted(name):
    model = build_forecaster(name)
    assert model.name == name
    with pytest.raises(NotFittedError):
        model.predict(24)


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        ("seasonal_naive", {"season_length": 0}),
        ("sarima", {"order": (1, 1)}),
        ("sarima", {"order": (1, -1, 0)}),
        ("sarima", {"seasonal_order": (1, 0, 0, 0)}),
        ("gbt", {"lags": (0,)}),
        ("gbt", {"windows": (1,)}),
        ("gbt", {"n_trees": 0}),
    ],
)
def test_rejects_invalid_model_settings(name, settings):
    with pytest.raises(ValueError):
        build_forecaster(name, **settings)


def test_fit_rejects_raw_readings(spark):
    with pytest.raises(TypeError, match="regular_series"):
        SeasonalNaive().fit(make_hourly_readings(spark, {"a": range(200)}))


@pytest.mark.parametrize("horizon", [48, 168, 200])
def test_seasonal_naive_repeats_last_week(spark, horizon):
    series = make_series_df(spark, a=range(336), short=range(167))
    forecast = to_sorted_pandas(SeasonalNaive().fit(series).predict(horizon), "step")
    assert set(forecast["pop"]) == {"a"}
    assert forecast["forecast"].tolist() == [
        168 + step % 168 for step in range(horizon)
    ]
    assert forecast["timestamp"].tolist() == [at(336 + step) for step in range(horizon)]
    assert forecast["lower_80"].isna().all()


def test_forecast_preserves_series_frequency(spark):
    raw_df = telemetry(
        spark, [("a", quarter_hour / 4, 1.0) for quarter_hour in range(200)]
    )
    forecast = (
        SeasonalNaive(96).fit(regular_series(raw_df, timedelta(minutes=15))).predict(2)
    )
    assert collect_sorted_rows(forecast, "timestamp") == [(at(50),), (at(50.25),)]


def test_conformal_margin_is_an_order_statistic(spark):
    series = make_series_df(spark, a=[*[0] * 168, *range(1, 25)])
    row = ConformalNaive().fit(series).predict(1).first()
    assert (row.lower_80, row.forecast, row.upper_80) == (-20, 0, 20)


@pytest.mark.parametrize("name", ["seasonal_naive", "conformal_naive", "sarima"])
def test_save_and_load_preserves_forecasts(spark, tmp_path, name):
    model = build_forecaster(name).fit(
        make_series_df(spark, a=generate_seasonal_traffic(200))
    )
    model.save(str(tmp_path))
    assert collect_sorted_rows(
        load_forecaster(spark, str(tmp_path)).predict(30)
    ) == collect_sorted_rows(model.predict(30))


@pytest.mark.parametrize(
    ("name", "settings"), [("sarima", {}), ("gbt", {"n_trees": 2})]
)
def test_extreme_values_do_not_corrupt_forecasts_for_other_sites(spark, name, settings):
    series = make_series_df(
        spark,
        sound=generate_seasonal_traffic(300),
        absurd=[1.7e308, -1.7e308, 0] * 100 + [1],
    )
    forecast = build_forecaster(name, **settings).fit(series).predict(24)
    normal_site_forecast = to_sorted_pandas(forecast, "step").query("pop == 'sound'")[
        "forecast"
    ]
    assert (
        len(normal_site_forecast) == 24 and normal_site_forecast.between(50, 160).all()
    )


@pytest.mark.parametrize(
    ("length", "plan", "train_sizes"),
    [
        (720, WalkForward(24, 3), [648, 672, 696]),
        (250, WalkForward(24, 4, 200), [200, 224]),
        (250, WalkForward(24, None, 168), [168, 192, 216]),
        (720, WalkForward(24, 100), []),
    ],
)
def test_walk_forward_train_sizes(spark, length, plan, train_sizes):
    extents = series_extents(make_hourly_readings(spark, {"a": range(length)}))
    assert collect_sorted_rows(plan.folds(extents), "fold", "n_train") == list(
        enumerate(train_sizes)
    )


@pytest.mark.parametrize(
    "sizes", [(0, 4, None), (24, -1, None), (24, 4, 0), (24, None, None)]
)
def test_walk_forward_rejects_invalid_sizes(sizes):
    with pytest.raises(ValueError):
        WalkForward(*sizes)


@pytest.mark.parametrize("plan", [WalkForward(24, 3), WalkForward(60, None, 170)])
def test_optimized_baseline_backtest_matches_refitting_each_fold(spark, plan):
    series = make_series_df(
        spark, a=generate_seasonal_traffic(400), b=generate_seasonal_traffic(300)
    ).withColumn("g", F.lit(1.5))
    model = SeasonalNaive(24, growth="g")
    optimized_df = model.backtest(series, plan)
    refitted_df = Forecaster._backtest(model, series, plan)
    assert collect_sorted_rows(optimized_df) == collect_sorted_rows(
        refitted_df, *optimized_df.columns
    )


def test_custom_backtest_fits_new_instance_on_sorted_training_data_only(spark):
    class SpyModel:
        name = "probe"
        seen = None

        def fit(self, series):
            assert self.seen is None
            assert (
                series.index.is_monotonic_increasing and str(series.index.tz) == "UTC"
            )
            self.seen = series

        def predict(self, horizon):
            predictions = np.full(horizon, self.seen.iloc[-1])
            return pd.DataFrame({"forecast": predictions, "upper_80": len(self.seen)})

    series = make_series_df(spark, a=range(200), b=range(1000, 1180)).repartition(5)
    backtest_df = (
        CustomForecaster(SpyModel).backtest(series, WalkForward(5, 2)).where("step = 1")
    )
    assert collect_sorted_rows(
        backtest_df, "pop", "fold", "actual", "forecast", "lower_80", "upper_80"
    ) == [
        ("a", 0, 190, 189, None, 190),
        ("a", 1, 195, 194, None, 195),
        ("b", 0, 1170, 1169, None, 170),
        ("b", 1, 1175, 1174, None, 175),
    ]


def test_rejects_custom_forecast_with_wrong_length(spark):
    class ShortForecastModel:
        name = "stingy"

        def fit(self, series):
            return self

        def predict(self, horizon):
            return [0.0] * (horizon - 1)

    forecast = (
        CustomForecaster(ShortForecastModel)
        .fit(make_series_df(spark, a=range(168)))
        .predict(24)
    )
    with pytest.raises(
        PythonException, match="stingy gave 23 values for a horizon of 24"
    ):
        forecast.collect()


def test_rejects_custom_model_with_incomplete_interface():
    with pytest.raises(TypeError, match="lacks"):
        CustomForecaster(object)
