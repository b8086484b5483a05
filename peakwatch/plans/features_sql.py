"""DuckDB queries for the series and feature tables."""

from peakwatch.plans.inputs_sql import (
    CALENDAR_FACTORS,
    READINGS,
    SERIES,
    subscribers_as_of_sql,
)

HOURLY_SERIES = f"""
WITH {SERIES}
SELECT pop, timestamp, y AS traffic_gbps, n_readings, n_readings = 0 AS is_filled FROM series
"""

EVENTS_TO_SERIES = """
WITH placed AS (
    SELECT event_type, date_trunc('hour', ts) AS timestamp, value, 1 AS one
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
),
hours AS (
    SELECT generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR) AS all_hours FROM placed
),
grid AS (
    SELECT event_type, unnest((SELECT all_hours FROM hours)) AS timestamp
    FROM (SELECT DISTINCT event_type FROM placed)
)
SELECT event_type, timestamp, coalesce(sum(value) FILTER (isfinite(value)), 0) AS total,
       count(one) AS n_events
FROM grid LEFT JOIN placed USING (event_type, timestamp) GROUP BY 1, 2
"""

SEASONAL_RESIDUALS = f"""
WITH {SERIES} SELECT pop, timestamp, y, y - week_ago AS residual FROM series WHERE pos >= 168
"""

_POSITION = (
    "row_number() OVER (PARTITION BY pop ORDER BY timestamp, reading_id) - 1 AS pos"
)

_TRAILING_WINDOWS = """
WINDOW by_pos AS (PARTITION BY pop ORDER BY pos),
       last_day AS (PARTITION BY pop ORDER BY pos ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       last_week AS (PARTITION BY pop ORDER BY pos ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)"""

HOLDOUT_SPLIT = f"""
WITH {READINGS}
SELECT pop, pos, timestamp, traffic_gbps,
       if(pos + 336 >= count(*) OVER (PARTITION BY pop), 'test', 'train') AS split
FROM (SELECT *, {_POSITION} FROM usable)
"""

LAG_FEATURES = f"""
WITH {READINGS}
SELECT pop, timestamp, y, lag(y, 1) OVER by_pos AS lag_1h, lag(y, 24) OVER by_pos AS lag_1d,
       lag(y, 168) OVER by_pos AS lag_1w,
       avg(y) OVER last_day AS rmean_24h, avg(y) OVER last_week AS rmean_1w,
       hour(timestamp)::INT AS hour, dayofweek(timestamp)::INT AS day_of_week,
       month(timestamp)::INT AS month
FROM (SELECT *, traffic_gbps AS y, {_POSITION} FROM timed) {_TRAILING_WINDOWS}
"""

ROLLING_STATS_FULL = f"""
WITH {READINGS}
SELECT pop, pos, timestamp, y,
       if(pos >= 24, avg(y) OVER last_day, NULL) AS rmean_24,
       if(pos >= 24, stddev_samp(y) OVER last_day, NULL) AS rstd_24,
       if(pos >= 168, avg(y) OVER last_week, NULL) AS rmean_168,
       if(pos >= 168, stddev_samp(y) OVER last_week, NULL) AS rstd_168
FROM (SELECT *, traffic_gbps AS y, {_POSITION} FROM usable) {_TRAILING_WINDOWS}
"""

MODEL_FEATURES = f"""
WITH {SERIES}
SELECT pop, timestamp, y, hour(timestamp)::INT AS hour, (isodow(timestamp) - 1)::INT AS dow,
       (isodow(timestamp) > 5)::INT AS is_weekend, month(timestamp)::INT AS month,
       dayofyear(timestamp)::INT AS day_of_year,
       lag(y, 1) OVER by_pos AS lag_1, lag(y, 24) OVER by_pos AS lag_24, week_ago AS lag_168,
       avg(y) OVER last_day AS rmean_24, stddev_samp(y) OVER last_day AS rstd_24,
       avg(y) OVER last_week AS rmean_168, stddev_samp(y) OVER last_week AS rstd_168
FROM series {_TRAILING_WINDOWS}
QUALIFY pos >= 168
"""

CALENDAR_LOAD_FACTORS = f"""
WITH {READINGS},
factors AS (
    SELECT pop, timestamp, traffic_gbps, {CALENDAR_FACTORS} FROM usable LEFT JOIN sites USING (pop)
)
SELECT *,
       traffic_gbps / nullif(diurnal_factor * weekend_factor * holiday_factor, 0) AS adjusted_gbps
FROM factors
"""

EXOGENOUS_FEATURES = f"""
WITH {SERIES}
SELECT s.pop, s.timestamp, s.y, {subscribers_as_of_sql("s.pop", "s.timestamp::DATE")} AS subscribers,
       s.timestamp::DATE IN (SELECT date FROM holidays) AS is_holiday,
       (SELECT count(*) FROM demand_events e
        WHERE timezone('UTC', e.start_ts) < s.timestamp + INTERVAL 1 HOUR
          AND timezone('UTC', e.end_ts) > s.timestamp
          AND (e.region_name IS NULL OR e.region_name = sites.region_name)) AS n_events
FROM series s LEFT JOIN sites USING (pop)
"""
