"""DuckDB queries for the expected contents of the live views once all readings have arrived."""

from peakwatch.plans.anomalies_sql import (
    FLAG_COLUMNS,
    WEEKLY_RESIDUALS,
    calibration,
    scored_cte,
)
from peakwatch.plans.forecasts_sql import seasonal_naive_sql
from peakwatch.plans.inputs_sql import DELIVERED, MAE, READINGS, RMSE, SERIES

STREAM_TELEMETRY_INGEST = f"""
WITH {READINGS}
SELECT DISTINCT reading_id, timestamp, pop, traffic_gbps, received_at,
       received_at > timestamp + INTERVAL 1 HOUR AS is_late
FROM usable
"""

STREAM_HOURLY_ROLLUP = f"""
WITH {READINGS}
SELECT pop, date_trunc('hour', timestamp) AS hour_start, count(*) AS n_readings,
       avg(traffic_gbps) AS mean_gbps, max(traffic_gbps) AS peak_gbps
FROM usable GROUP BY 1, 2
"""

STREAM_ANOMALY_ALERTS = f"""
WITH live AS (WITH {READINGS} SELECT * FROM usable WHERE timestamp >= TIMESTAMP '2025-12-30'),
history AS (SELECT * FROM telemetry WHERE timestamp < TIMESTAMPTZ '2025-12-30 00:00:00+00')
FROM (
    WITH telemetry AS (FROM history), {SERIES}, {calibration(WEEKLY_RESIDUALS)},
    baseline AS (
        SELECT pop, isodow(timestamp) AS day_no, hour(timestamp) AS hour_no,
               arg_max(y, pos) AS expected
        FROM series GROUP BY 1, 2, 3
    ),
    observations AS (
        SELECT reading_id, live.pop, timestamp, traffic_gbps AS observed, expected
        FROM live JOIN baseline
          ON baseline.pop = live.pop AND day_no = isodow(timestamp) AND hour_no = hour(timestamp)
    ),
    {scored_cte()}
    SELECT DISTINCT reading_id, {FLAG_COLUMNS} FROM scored WHERE is_anomaly
)
"""

STREAM_SILENT_PERIODS = f"""
WITH {READINGS},
neighbours AS (
    SELECT pop, timestamp AS last_seen_ts,
           lead(timestamp) OVER (PARTITION BY pop ORDER BY timestamp) AS resumed_ts
    FROM usable
)
SELECT *, (epoch_us(resumed_ts) - epoch_us(last_seen_ts)) / 1e6 AS gap_seconds
FROM neighbours WHERE gap_seconds > 5400
"""

STREAM_FORECAST_REFRESH = f"WITH {SERIES} {seasonal_naive_sql(24)}"

STREAM_FORECAST_ERRORS = f"""
WITH {READINGS}, {DELIVERED},
actuals AS (
    SELECT pop, date_trunc('hour', timestamp) AS timestamp, traffic_gbps AS actual FROM usable
)
SELECT pop, forecaster_name, timestamp::DATE AS date, count(*) AS n_pairs, {MAE} AS mae,
       {RMSE} AS rmse, avg(actual - forecast) AS bias
FROM actuals JOIN newest_forecasts USING (pop, timestamp) GROUP BY 1, 2, 3
"""
