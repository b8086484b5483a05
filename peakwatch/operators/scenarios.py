"""Synthetic fault injection for what-if traffic scenarios and detector evaluation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.functions.numeric import deterministic_uniform
from peakwatch.operators.detection import OUTAGE, SURGE, ResidualDetector


class FaultSpec(NamedTuple):
    """A fault type, its count per series, and the half-open ranges to sample from."""

    type: str
    per_series: int
    duration: tuple[int, int]
    factor: tuple[float, float]


# The default fault scenario, and the margins at each end of a series in which no fault starts.
N_OUTAGES, N_SURGES = 4, 3
STANDARD_FAULTS = (
    FaultSpec(OUTAGE, per_series=N_OUTAGES, duration=(1, 6), factor=(0.1, 0.3)),
    FaultSpec(SURGE, per_series=N_SURGES, duration=(2, 8), factor=(1.5, 2.0)),
)
START_MARGIN_HOURS = 48
END_MARGIN_HOURS = 24


def standard_faults(n_outages: int, n_surges: int) -> list[FaultSpec]:
    """Return the standard fault specs with the given counts per series."""
    if min(n_outages, n_surges) < 0:
        raise ValueError("n_outages and n_surges must not be negative")
    counts = {OUTAGE: n_outages, SURGE: n_surges}
    return [spec._replace(per_series=counts[spec.type]) for spec in STANDARD_FAULTS]


def plan_incidents(
    extents: DataFrame,
    seed: int,
    fault_specs: Sequence[FaultSpec] = STANDARD_FAULTS,
    within_last: int | None = None,
) -> DataFrame:
    """Sample labelled faults for each row of ``series_extents``, optionally only near the end.

    A site's plan depends only on the seed, its name and its extent. Faults may overlap.
    """
    incident_specs = [spec for spec in fault_specs for _ in range(spec.per_series)]
    if not incident_specs:
        raise ValueError("plan at least one fault per series")

    def sample_uniform(salt: str, low: Column, high: Column) -> Column:
        return low + (high - low) * deterministic_uniform(
            seed, "pop", "incident_no", F.lit(salt)
        )

    def get_bounds(name: str) -> tuple[Column, Column]:
        return F.col(name)[0], F.col(name)[1]

    incident_structs = (
        F.struct(
            F.lit(incident_no).alias("incident_no"),
            F.lit(spec.type).alias("type"),
            F.lit(list(spec.duration)).alias("duration"),
            F.lit(list(spec.factor)).cast("array<double>").alias("factor"),
        )
        for incident_no, spec in enumerate(incident_specs, start=1)
    )
    n_obs = F.col("n_obs")
    min_start_idx = F.greatest(
        F.lit(START_MARGIN_HOURS), n_obs - F.lit(within_last).cast("long")
    )
    start_idx = F.floor(
        sample_uniform("start", min_start_idx, n_obs - END_MARGIN_HOURS)
    )
    factor = sample_uniform("factor", *get_bounds("factor"))
    return (
        extents.filter(min_start_idx < n_obs - END_MARGIN_HOURS)
        .select("*", F.inline(F.array(*incident_structs)))
        .select(
            "pop",
            "incident_no",
            "type",
            start_idx.alias("start_idx"),
            (
                start_idx + F.floor(sample_uniform("duration", *get_bounds("duration")))
            ).alias("end_idx"),
            utc.shift("first_ts", start_idx, F.col("period_us")).alias("start_ts"),
            F.when(F.col("type") == OUTAGE, factor).alias("severity"),
            F.when(F.col("type") == SURGE, factor).alias("magnitude"),
        )
    )


def apply_incidents(series: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``n_incidents`` and ``stressed_gbps``, the value scaled by all active incidents.

    Incidents are not deduplicated. Each applies from ``start_idx`` (inclusive) to ``end_idx``
    (exclusive), scaling by its severity for an outage and by its magnitude for a surge.
    """
    fault_type = F.col("type")
    factor = F.when(fault_type == OUTAGE, F.col("severity")).when(
        fault_type == SURGE, F.col("magnitude")
    )
    # A zero factor must yield zero even if the product of the other factors overflows.
    product = F.when(F.bool_or(F.col("factor") == 0), 0.0).otherwise(
        F.product("factor")
    )
    agg_exprs = [F.sum("n_incidents").alias("n_incidents"), product.alias("factor")]
    first_pos = F.greatest("start_idx", F.lit(0))
    last_pos = F.least("end_idx", "n_obs") - 1
    position_factors = (
        incidents.withColumns({"factor": factor, "n_incidents": F.lit(1)})
        .filter(F.isnotnull("factor") & (F.col("start_idx") < F.col("end_idx")))
        .groupBy("pop", "start_idx", "end_idx")
        .agg(*agg_exprs)
        .join(series.filter(F.col("pos") == 0).select("pop", "n_obs"), "pop")
        .filter(first_pos <= last_pos)
        .withColumn("pos", F.explode(F.sequence(first_pos, last_pos)))
        .groupBy("pop", "pos")
        .agg(*agg_exprs)
    )
    return (
        series.join(position_factors, ["pop", "pos"], "left")
        .withColumn("n_incidents", F.zeroifnull("n_incidents"))
        .withColumn("stressed_gbps", F.col("y") * F.coalesce("factor", F.lit(1.0)))
        .drop("factor")
    )


def fault_sensitivity(
    scored: DataFrame, factor_percents: Sequence[int], threshold: float
) -> DataFrame:
    """Compute the fraction of scored hours in which a fault would be detected, per site and factor.

    Factors under 100% must be flagged as outages and those over 100% as surges.
    """
    if not factor_percents or 100 in factor_percents:
        raise ValueError("give at least one factor, and none of exactly 100 percent")
    percent = F.col("factor_percent")
    injected = scored.withColumn(
        "factor_percent", F.explode(F.lit(sorted(set(factor_percents))))
    ).withColumn("observed", F.col("observed") * percent / 100)
    n_detected = F.count_if(
        F.col("anomaly_type") == F.when(percent < 100, OUTAGE).otherwise(SURGE)
    )
    return (
        ResidualDetector(threshold)
        .classify(injected)
        .groupBy("pop", "factor_percent")
        .agg(n_detected.alias("n_caught"), (n_detected / F.count("*")).alias("recall"))
    )
