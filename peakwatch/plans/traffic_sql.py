"""DuckDB queries for the traffic summaries and extracts."""

from peakwatch.plans.inputs_sql import DAILY_STATISTICS, READINGS

DAILY_AGGREGATES = f"WITH {READINGS} SELECT {DAILY_STATISTICS} FROM timed GROUP BY 1, 2"

DAILY_PEAK = f"""
WITH {READINGS}
SELECT timestamp::DATE AS date, pop, max(traffic_gbps) AS peak_gbps FROM timed GROUP BY 1, 2
"""

WEEKLY_HOUR_PROFILE = f"""
WITH {READINGS}
SELECT pop, date_trunc('week', timestamp)::TIMESTAMP AS week, hour(timestamp)::INT AS hour_of_day,
       avg(traffic_gbps) AS avg_gbps, count(*) AS n_readings
FROM usable GROUP BY 1, 2, 3
"""

BUSY_HOUR_SUMMARY = f"""
WITH profile AS (
    SELECT *, max(avg_gbps) OVER (PARTITION BY pop, week) AS top FROM ({WEEKLY_HOUR_PROFILE})
)
SELECT pop, week, hour_of_day AS busy_hour, avg_gbps AS busy_hour_traffic_gbps
FROM profile WHERE avg_gbps >= top - 1e-12 * abs(top)
QUALIFY row_number() OVER (PARTITION BY pop, week ORDER BY hour_of_day) = 1
"""

OVERVIEW_KPIS = f"""
WITH {READINGS},
marked AS (SELECT *, timestamp >= max(timestamp) OVER () - INTERVAL 24 HOUR AS recent FROM all_rows)
SELECT count(DISTINCT pop) AS n_pops, count(*) AS n_observations,
       max(traffic_gbps) FILTER (recent) AS peak_24h_gbps,
       avg(traffic_gbps) FILTER (recent) AS avg_24h_gbps
FROM marked
"""

RECENT_TRAFFIC = f"""
WITH {READINGS}
SELECT timestamp, pop, traffic_gbps FROM all_rows
WHERE timestamp >= (SELECT max(timestamp) FROM all_rows) - INTERVAL 720 HOUR
"""

SELECT_SERIES = f"""
WITH {READINGS}
SELECT pop, timestamp, traffic_gbps FROM timed
WHERE pop IN (SELECT pop FROM sites WHERE tier = 'core')
"""

ORDERED_PREVIEW = f"""
WITH {READINGS}
SELECT (row_number() OVER (ORDER BY pop, timestamp, reading_id))::INT AS row_no,
       pop, timestamp, traffic_gbps
FROM timed QUALIFY row_no <= 10
"""

SERIES_TAIL = f"""
WITH {READINGS}
SELECT pop, (row_number() OVER newest_first)::INT AS rows_from_end, timestamp, traffic_gbps
FROM usable
WINDOW newest_first AS (PARTITION BY pop ORDER BY timestamp DESC, reading_id DESC)
QUALIFY rows_from_end <= 168
"""

SQL_TEMPLATE = f"""
WITH {READINGS}
SELECT pop, date_trunc('month', timestamp)::DATE AS month, count(*) AS n_readings,
       count(*) FILTER (traffic_gbps > 100) AS n_above, max(traffic_gbps) AS peak_gbps
FROM usable GROUP BY 1, 2
"""
