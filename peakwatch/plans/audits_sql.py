"""DuckDB queries for the feed audits."""

from peakwatch.plans.inputs_sql import READINGS

VALIDATE_SERIES = f"""
WITH {READINGS}
SELECT pop, count(*) AS n_rows, count(*) - count(timestamp) AS n_no_timestamp,
       count(*) - count(traffic_gbps) AS n_missing,
       count(timestamp) - count(DISTINCT timestamp) AS n_duplicates,
       CASE WHEN n_no_timestamp > 0 THEN 'bad_time' WHEN n_missing > 0 THEN 'missing_values'
            WHEN n_rows < 168 THEN 'too_short' WHEN n_duplicates > 0 THEN 'duplicate_times'
            ELSE 'ok' END AS status
FROM all_rows WHERE pop IS NOT NULL GROUP BY pop
"""

CHECK_TIME_ORDER = f"""
WITH {READINGS},
steps AS (
    SELECT pop, lag(epoch_us(timestamp)) OVER arrival - epoch_us(timestamp) AS back
    FROM timed WINDOW arrival AS (PARTITION BY pop ORDER BY received_at, reading_id)
)
SELECT pop, count(*) AS n_rows, count(*) FILTER (back > 0) AS n_out_of_order,
       coalesce(max(back) FILTER (back > 0), 0) / 1e6 AS max_step_back_seconds,
       n_out_of_order = 0 AS is_ordered
FROM steps GROUP BY pop
"""

SERIES_CATALOG = f"""
WITH {READINGS}
SELECT pop, row_number() OVER (ORDER BY pop) AS sort_position, count(*) AS n_rows,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM all_rows WHERE pop IS NOT NULL GROUP BY pop
"""

_SAMPLING_CTES = f"""{READINGS},
gaps AS (
    SELECT pop, us, us - lag(us) OVER (PARTITION BY pop ORDER BY us) AS gap
    FROM (SELECT DISTINCT pop, epoch_us(timestamp) AS us FROM timed)
),
sampling AS (
    SELECT pop, count(*) AS n_timestamps, min(gap) AS least_gap, max(gap) AS greatest_gap,
           max(us) AS last_us, n_timestamps >= 3 AND least_gap = greatest_gap AS is_regular,
           if(is_regular, least_gap, 3600000000) AS period_us
    FROM gaps GROUP BY pop
)"""

INFER_FREQUENCY = f"""
WITH {_SAMPLING_CTES}
SELECT pop, n_timestamps, least_gap / 1e6 AS min_gap_seconds, greatest_gap / 1e6 AS max_gap_seconds,
       is_regular, period_us / 1e6 AS step_seconds
FROM sampling
"""

FUTURE_TIMESTAMPS = f"""
WITH {_SAMPLING_CTES}
SELECT pop, step::INT AS step, make_timestamp(last_us + step * period_us) AS timestamp
FROM (SELECT *, unnest(generate_series(1, 24)) AS step FROM sampling)
"""
