"""DuckDB queries for the expected results of the loading jobs."""

from peakwatch.plans.inputs_sql import DAILY_STATISTICS, DELIVERED, READINGS

TELEMETRY_STORE_LOAD = (
    f"WITH {READINGS} SELECT timestamp, pop, traffic_gbps FROM usable"
)

TELEMETRY_UPSERT = f"""
WITH {READINGS}
SELECT pop, timestamp, traffic_gbps, reading_id, received_at FROM usable
QUALIFY row_number() OVER (
    PARTITION BY pop, timestamp ORDER BY received_at DESC, reading_id DESC) = 1
"""

DAILY_AGGREGATES_INCREMENTAL = (
    f"SELECT {DAILY_STATISTICS} FROM ({TELEMETRY_UPSERT}) GROUP BY 1, 2"
)

FORECAST_STORE_MERGE = f"""
WITH {DELIVERED}
SELECT pop, forecaster_name, timestamp, run_id, issued_at, forecast, lower_80, upper_80
FROM newest_forecasts
"""
