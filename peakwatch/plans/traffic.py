"""Jobs that summarise and extract traffic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import finite_or_null
from peakwatch.operators import readings, summaries
from peakwatch.operators.templates import run_template
from peakwatch.sources.tables import read_table, read_traffic

HEAVY_LOAD_BY_MONTH = """
SELECT pop,
       trunc(utc_date, 'MONTH') AS month,
       count(*) AS n_readings,
       count_if(traffic_gbps > :threshold) AS n_above,
       max(traffic_gbps) AS peak_gbps
FROM {data}
GROUP BY ALL
"""
HEAVY_LOAD_PARAMETERS = {"threshold": 100}


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily capacity table: mean, peak, p95 and standard deviation per site."""
    return summaries.daily_aggregates(read_traffic(spark, data_dir))


def daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak traffic per site and UTC date."""
    return summaries.daily_peak(read_traffic(spark, data_dir))


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean traffic per site, week and hour of day."""
    return summaries.weekly_hour_profile(read_traffic(spark, data_dir))


def busy_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest hour of day for each site and week."""
    return summaries.busy_hours(read_traffic(spark, data_dir))


def approx_traffic_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly traffic percentiles per site without sorting."""
    return summaries.approx_monthly_percentiles(read_traffic(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site and observation counts, plus peak and mean traffic over the last 24 hours."""
    return summaries.overview_kpis(read_traffic(spark, data_dir))


def recent_traffic(spark: SparkSession, data_dir: str, *, days: int = 30) -> DataFrame:
    """Return all rows within ``days`` days of the latest timestamp across all sites."""
    require_positive(days=days)
    recent = readings.filter_trailing_period(
        read_traffic(spark, data_dir), days * utc.DAY
    )
    return recent.select(
        "timestamp", "pop", finite_or_null("traffic_gbps").alias("traffic_gbps")
    )


def select_series(
    spark: SparkSession,
    data_dir: str,
    *,
    pops: Sequence[str] = (),
    tier: str | None = "core",
) -> DataFrame:
    """Filter readings by ``pops``, falling back to ``tier``; keep all sites if neither is set."""
    selected_sites = pops
    if not pops and tier:
        selected_sites = read_table(spark, data_dir, "sites", "pop", "tier").filter(
            F.col("tier") == tier
        )
    df = readings.select_sites(
        readings.normalize_readings(read_traffic(spark, data_dir)), selected_sites
    )
    return df.select("pop", "timestamp", "traffic_gbps")


def ordered_preview(
    spark: SparkSession, data_dir: str, *, n_rows: int = 10
) -> DataFrame:
    """Return the first ``n_rows`` rows of the traffic table, ordered by site and timestamp."""
    preview = readings.ordered_preview(read_traffic(spark, data_dir), n_rows)
    return preview.select("row_no", "pop", "timestamp", "traffic_gbps")


def series_tail(spark: SparkSession, data_dir: str, *, n_rows: int = 168) -> DataFrame:
    """Return the latest ``n_rows`` readings for each site."""
    latest = readings.latest_readings(read_traffic(spark, data_dir), n_rows)
    return latest.select("pop", "rows_from_end", "timestamp", "traffic_gbps")


def sql_template(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ad hoc SQL on the valid readings; by default, report heavy load per site and month.

    The query reads from ``{data}`` and may use ``:name`` parameters. The table has an extra column,
    ``utc_date``, that does not depend on the session's time zone.
    """
    if sql is None:
        sql = HEAVY_LOAD_BY_MONTH
        parameters = {**HEAVY_LOAD_PARAMETERS, **(parameters or {})}
    valid_readings = readings.filter_valid_readings(read_traffic(spark, data_dir))
    return run_template(
        sql, valid_readings.withColumn("utc_date", utc.date_of("timestamp")), parameters
    )
