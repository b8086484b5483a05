"""DuckDB queries for the expected results of the serving jobs with the seasonal baseline model."""

from peakwatch.plans.inputs_sql import SERIES

BASELINE_SITES = f"""
WITH {SERIES}
SELECT pop, n AS n_hours, last_ts, y AS last_gbps FROM series WHERE pos = n - 1 AND n >= 168
"""

DAILY_BASELINE_FORECASTS = f"""
WITH {SERIES},
steps AS (
    SELECT pop, last_ts, timestamp + to_hours(24 * day) AS issued_at, step::INT AS step,
           timestamp + to_hours(24 * day + step) AS target
    FROM series, range(7) days(day), range(1, 25) hours(step)
    WHERE timestamp = (SELECT max(timestamp) - to_hours(168) FROM series) AND pos >= 167
)
SELECT f.pop, 'seasonal_naive' AS forecaster_name, issued_at, step, target AS timestamp,
       seen.y AS actual, earlier.y AS forecast
FROM steps f
JOIN series earlier ON earlier.pop = f.pop AND earlier.timestamp = target - to_hours(168)
LEFT JOIN series seen ON seen.pop = f.pop AND seen.timestamp = target
WHERE issued_at <= f.last_ts
"""
