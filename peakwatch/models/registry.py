"""Registry for building and loading models by name."""

import dataclasses
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from peakwatch.models.base import Forecaster
from peakwatch.models.seasonal import ConformalNaive, SeasonalNaive

MODELS = {
    model.name: model
    for model in (
        SeasonalNaive,
        ConformalNaive,
    )
}

# Users often refer to boosted trees by the name of a popular single-machine library.
ALIASES = {}


def build_forecaster(name: str, **settings: object) -> Forecaster:
    """Create an unfitted model by name or alias."""
    model_cls = MODELS.get(ALIASES.get(name, name))
    if model_cls is None:
        raise ValueError(
            f"no model is called {name!r}; choose from {', '.join(MODELS)}"
        )
    return model_cls(**settings)


def build_forecasters(names: Sequence[str], **settings: object) -> list[Forecaster]:
    """Create each named model once, applying only the settings that it supports."""
    if not names:
        raise ValueError("models must name at least one model")
    models = {}
    for model in map(build_forecaster, names):
        model_settings = {
            name: value for name, value in settings.items() if hasattr(model, name)
        }
        models[model.name] = dataclasses.replace(model, **model_settings)
    return list(models.values())


def load_forecaster(spark: SparkSession, path: str, **tables: object) -> Forecaster:
    """Load a fitted model written by ``Forecaster.save``.

    DataFrame settings, such as ``exogenous``, are not saved and must be passed again.
    """
    metadata = json.loads(spark.read.parquet(f"{path}/model").first()[0])
    model = build_forecaster(metadata["name"], **metadata["settings"], **tables)
    return model.restore(spark, path, metadata["keys"])
