"""Minimum-trace reconciliation of site, regional and national forecasts.

The method is that of Wickramasuriya, Athanasopoulos and Hyndman (2019): with one constraint per
region and one for the nation in the rows of C, and W the covariance of the forecast errors,

    reconciled = base - W C' (C W C')^-1 C base.

W has a row and a column per node and is never formed. Shrunk as Schäfer and Strimmer (2005)
propose, it is a diagonal plus a term whose rank is the number T of past errors. So every sum over
nodes is an aggregate, and the one system to solve has T + 1 unknowns however large the network.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.functions.numeric import FLOAT_TOLERANCE, collect_ordered
from peakwatch.functions.vectors import gram_matrix, scale_vector, multiply_by_matrix
from peakwatch.models import Forecaster
from peakwatch.operators.folds import WalkForward
from peakwatch.operators.hierarchy import roll_up, with_region
from peakwatch.operators.readings import as_readings
from peakwatch.operators.series import HourlyTraffic, filter_min_length
from peakwatch.sources.workspace import materialize

# Keeps the covariance invertible when the errors are perfectly correlated.
_MIN_SHRINKAGE = 1e-3

_NODE = ["level", "node"]


def node_forecasts(
    series: DataFrame, sites: DataFrame, model: Forecaster, plan: WalkForward
) -> DataFrame:
    """Back-test and forecast every site, region and the nation independently.

    The series must end at the same hour, as ``hierarchy.held_until`` leaves them. Each node's row
    has its ``errors`` in time order and its ``base`` forecast for one horizon.
    """
    active = filter_min_length(series, plan.required_length(model.min_history))
    nodes = node_series(with_region(active, sites))
    error = F.col("actual") - F.col("forecast")
    tested = model.backtest(nodes, plan).groupBy("pop")
    ahead = model.fit(nodes).predict(plan.horizon).groupBy("pop")
    level, node = (F.split("pop", ":", 2)[part] for part in (0, 1))
    named = (
        ahead.agg(
            collect_ordered("step", "forecast").alias("base"),
            F.min("timestamp").alias("first_ts"),
        )
        .join(tested.agg(collect_ordered("timestamp", error).alias("errors")), "pop")
        .withColumns({"level": level, "node": node, "pop": node})
    )
    return with_region(named, sites).drop("pop")


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Turn the rows of ``node_forecasts`` into ``base_forecast`` and a coherent ``forecast``."""
    variance = F.greatest(_raw_moment(F.col("errors"), 2), F.lit(FLOAT_TOLERANCE))
    nodes = materialize(forecasts.withColumn("variance", variance))
    adjusted = F.zip_with(
        "base", "adjustment", lambda base, adjustment: base + adjustment
    )
    site_hours = _with_adjustment(nodes).select(
        *_NODE, "region_name", F.posexplode(adjusted).alias("ahead", "forecast")
    )
    totals = roll_up(site_hours, "ahead", F.sum("forecast").alias("forecast"))
    return (
        site_hours.unionByName(totals)
        .join(nodes.select(*_NODE, "base", "first_ts"), _NODE)
        .select(
            *_NODE,
            utc.shift("first_ts", F.col("ahead")).alias("timestamp"),
            F.get("base", "ahead").alias("base_forecast"),
            "forecast",
        )
    )


def node_series(site_hours: DataFrame) -> DataFrame:
    """Sites and their totals as one series table.

    A total spans its oldest site's history. A site carried no traffic before its first hour, so it
    adds nothing there. The hours are kept in blocks, from which the table is cheap to read again.
    """
    totals = roll_up(site_hours, "timestamp", F.sum("y").alias("y"))
    sites = site_hours.withColumns({"level": F.lit("site"), "node": F.col("pop")})
    # Models tell series apart by ``pop`` alone, and a region may be named like a site.
    name = F.concat_ws(":", *_NODE)
    readings = as_readings(sites, "y", key=name).unionByName(
        as_readings(totals, "y", key=name)
    )
    return HourlyTraffic(readings).series()


def _raw_moment(vector: Column, power: int) -> Column:
    return F.aggregate(
        vector, F.lit(0.0), lambda total, x: total + x**power
    ) / F.size(vector)


def _estimate_shrinkage(nodes: DataFrame, n_errors: int) -> float:
    """How far to pull the error correlations towards zero: their noise over their size."""
    standardised = scale_vector("errors", 1 / F.sqrt("variance"))
    gram = gram_matrix(nodes, standardised, n_errors)
    own_squares, own_fourths = nodes.agg(
        F.sum(_raw_moment(standardised, 2) ** 2), F.sum(_raw_moment(standardised, 4))
    ).first()
    size = np.sum(gram**2) / n_errors**2 - own_squares
    noise = np.sum(np.diag(gram) ** 2) / n_errors - own_fourths - size
    if size <= FLOAT_TOLERANCE or n_errors < 2:
        return 1.0
    return float(np.clip(noise / (n_errors - 1) / size, _MIN_SHRINKAGE, 1))


def _build_constraints(nodes: DataFrame) -> DataFrame:
    """Per region and for the nation: its errors and base less those of its sites, as ``gaps``."""
    is_site = F.col("level") == "site"
    values = F.concat("errors", "base")
    cells = nodes.filter(is_site).select(
        "region_name", "variance", F.posexplode(values).alias("cell", "value")
    )
    site_sums = (
        roll_up(
            cells,
            "cell",
            F.sum("value").alias("value"),
            F.sum("variance").alias("variance"),
        )
        .groupBy(*_NODE)
        .agg(
            collect_ordered("cell", "value").alias("site_sums"),
            F.max("variance").alias("of_sites"),
        )
    )
    gaps = F.zip_with(values, "site_sums", lambda own, of_sites: own - of_sites)
    return nodes.join(site_sums, _NODE).select(
        *_NODE, "variance", "of_sites", gaps.alias("gaps")
    )


def _with_adjustment(nodes: DataFrame) -> DataFrame:
    """The site rows, each with the ``adjustment`` to add to its base forecast."""
    sites = nodes.filter(F.col("level") == "site")
    constraints = materialize(_build_constraints(nodes))
    shape = nodes.select(*_NODE, F.size("errors").alias("n_errors"))
    nation = constraints.filter(F.col("level") == "national").join(shape, _NODE).first()
    if nation is None:
        return sites.withColumn("adjustment", F.col("base"))
    n_errors = nation.n_errors
    horizon = len(nation.gaps) - nation.n_errors
    shrinkage = _estimate_shrinkage(nodes, n_errors)
    loading = math.sqrt((1 - shrinkage) / n_errors)

    # Regions touch each other only through the T error factors and the national constraint. Given
    # those ``shared`` unknowns, a region's multiplier is (its base gap - links . shared) / pivot.
    regions = constraints.filter(F.col("level") == "region")
    pivot = shrinkage * (F.col("variance") + F.col("of_sites"))
    links_and_gap = F.concat(
        scale_vector(F.slice("gaps", 1, n_errors), loading),
        F.array(shrinkage * F.col("of_sites")),
        F.slice("gaps", n_errors + 1, horizon),
    )
    n_shared = n_errors + 1
    sums = gram_matrix(
        regions, scale_vector(links_and_gap, 1 / F.sqrt(pivot)), n_shared + horizon
    )
    system, targets = np.split(sums[:n_shared], [n_shared], axis=1)
    system[:-1, :-1] += np.eye(n_errors)
    system[-1, :-1] -= loading * np.array(nation.gaps[:n_errors])
    system[:-1, -1] = system[-1, :-1]
    system[-1, -1] -= shrinkage * (nation.variance + nation.of_sites)
    targets[-1] -= nation.gaps[n_errors:]
    shared = np.linalg.solve(system, targets)

    multiplier = multiply_by_matrix(
        scale_vector(links_and_gap, 1 / pivot), np.vstack([-shared, np.eye(horizon)])
    )
    multipliers = regions.select(
        F.col("node").alias("region_name"), multiplier.alias("regional")
    )
    own_weight = shrinkage * F.col("variance")
    site_links = F.concat(scale_vector("errors", -loading), F.array(own_weight))
    return (
        sites.join(multipliers, "region_name")
        .withColumn("shared", multiply_by_matrix(site_links, shared))
        .withColumn(
            "adjustment",
            F.zip_with("shared", "regional", lambda s, r: s + own_weight * r),
        )
    )
