"""Tests for updating saved models with new observations, and for model release and serving."""

import numpy as np
import pytest

from peakwatch import cli
from peakwatch.models import (
    ConformalNaive,
    Forecaster,
    SeasonalNaive,
)
from peakwatch.operators.features import model_features
from tests import awkward_network
from tests.support import (
    assert_same_rows,
    at,
    generate_seasonal_traffic,
    collect_sorted_rows,
    make_series_df,
)

VALUES = generate_seasonal_traffic(460)


def write_network_data(data_dir, **hours_by_site):
    """Write telemetry for each site's given hours, using the hour offset as the traffic value."""
    data_dir.mkdir()
    rows = [
        (0, at(hour), pop, float(hour), at(hour))
        for pop, hours in hours_by_site.items()
        for hour in hours
    ]
    return awkward_network.write(data_dir, {"telemetry": rows})


def forbid_fitting(monkeypatch):
    monkeypatch.setattr(
        Forecaster, "fit", lambda *_: pytest.fail("a model was refitted")
    )


def test_baseline_advance_matches_refitting_on_extended_series(spark):
    extended_series = {"same": VALUES[:200], "day": VALUES[:224], "weeks": VALUES}
    fitted_model = SeasonalNaive().fit(
        make_series_df(spark, **dict.fromkeys([*extended_series, "cut"], VALUES[:200]))
    )
    updated_model = fitted_model.advance(
        make_series_df(spark, **extended_series, cut=VALUES[:199], unknown=VALUES)
    )
    refitted_model = SeasonalNaive().fit(make_series_df(spark, **extended_series))
    assert_same_rows(
        updated_model.predict(200).toArrow(), refitted_model.predict(200).toArrow()
    )
    assert fitted_model.predict(1).count() == 4


def test_advance_preserves_prediction_interval_width(spark):
    fitted_model = ConformalNaive().fit(make_series_df(spark, a=range(200)))
    updated_model = fitted_model.advance(
        make_series_df(spark, a=[*range(200), *[1000] * 168])
    )
    assert collect_sorted_rows(updated_model.predict(1)) == [
        ("a", 1, at(368), 1000, 832, 1168)
    ]


def test_serve_forecasts_command_requires_model_dir():
    parse_args = cli.build_parser().parse_args
    assert (
        parse_args("serve_forecasts data --model-dir models".split()).model_dir
        == "models"
    )
    with pytest.raises(SystemExit):
        parse_args("serve_forecasts data".split())
