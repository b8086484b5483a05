"""Jobs that audit the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from peakwatch.operators import quality
from peakwatch.sources.tables import read_table, read_traffic


def validate_series(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each site's raw readings for modelling and report the reason for any failure."""
    return quality.validate_series(read_traffic(spark, data_dir), strict=strict)


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each site for out-of-order readings and report the largest backward time step."""
    return quality.check_time_order(read_table(spark, data_dir, "telemetry"))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites in the telemetry in name order, with their row counts and time ranges."""
    return quality.series_catalog(read_traffic(spark, data_dir))


def infer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each site's sampling interval, defaulting to one hour if it is irregular."""
    return quality.infer_frequency(read_traffic(spark, data_dir))


def future_timestamps(
    spark: SparkSession, data_dir: str, *, horizon: int = 24
) -> DataFrame:
    """Generate the next ``horizon`` forecast timestamps at each site's sampling interval."""
    return quality.future_timestamps(read_traffic(spark, data_dir), horizon)


def approx_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed coverage: row count and approximate distinct site and reading counts."""
    return quality.approx_daily_coverage(read_table(spark, data_dir, "telemetry"))
