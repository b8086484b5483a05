"""DuckDB queries for the baseline forecasts."""

from peakwatch.plans.inputs_sql import SERIES, WEEKLY_GROWTH


def seasonal_naive_sql(horizon: int, season_length: int = 168) -> str:
    """Build the seasonal naive forecast query for series with at least one week of history."""
    return f"""
    SELECT f.pop, step::INT AS step, f.last_ts + to_hours(step) AS timestamp, s.y AS forecast
    FROM (SELECT *, unnest(generate_series(1, {horizon})) AS step
          FROM series WHERE pos = 0 AND n >= 168) f
    JOIN series s ON s.pop = f.pop AND s.pos = f.n - {season_length} + (step - 1) % {season_length}"""


CONFORMAL_MARGINS = """
margins AS (
    SELECT pop, list_sort(list(abs(y - week_ago)))[ceil(4 * (count(*) + 1) / 5)::INT] AS margin
    FROM series WHERE pos >= 168 AND n >= 192 GROUP BY pop
)"""

FORECAST_SEASONAL_NAIVE = f"WITH {SERIES} {seasonal_naive_sql(336)}"

HISTORY_WITH_FORECAST = f"""
WITH {SERIES}
SELECT pop, timestamp, y AS traffic_gbps, 'history' AS kind FROM series
UNION ALL
SELECT pop, timestamp, forecast, 'forecast' FROM ({seasonal_naive_sql(168)})
"""

FORECAST_TREND_ADJUSTED = f"""
WITH {SERIES}, {WEEKLY_GROWTH}
SELECT pop, step, timestamp, forecast * pow(w, ceil(step / 168)) AS forecast, w AS weekly_factor
FROM ({seasonal_naive_sql(672)}) JOIN growth USING (pop)
"""

FORECAST_CONFORMAL = f"""
WITH {SERIES}, {CONFORMAL_MARGINS}
SELECT pop, step, timestamp, forecast, forecast - margin AS lower_80, forecast + margin AS upper_80
FROM ({seasonal_naive_sql(168)}) JOIN margins USING (pop)
"""

FORECAST_BOTTOM_UP = f"""
WITH {SERIES},
targets AS (
    SELECT pop, origin + to_hours(unnest(generate_series(1, 168))) AS timestamp
    FROM (SELECT *, max(last_ts) OVER () AS origin FROM series WHERE pos = 0)
    WHERE n >= 168 AND last_ts >= origin - INTERVAL 24 HOUR
),
site_forecasts AS (
    SELECT t.pop, t.timestamp, arg_max(s.y, s.pos) AS forecast
    FROM targets t JOIN series s
      ON s.pop = t.pop AND isodow(s.timestamp) = isodow(t.timestamp)
     AND hour(s.timestamp) = hour(t.timestamp)
    GROUP BY 1, 2
)
SELECT 'region' AS level, coalesce(region_name, 'unknown') AS node, timestamp,
       sum(forecast) AS forecast, count(*) AS n_pops
FROM site_forecasts LEFT JOIN sites USING (pop) GROUP BY 2, 3
UNION ALL
SELECT 'national', 'all', timestamp, sum(forecast), count(*) FROM site_forecasts GROUP BY 3
"""

FORECAST_RECONCILED = f"""
WITH {SERIES},
members AS (
    SELECT * FROM series
    WHERE n >= 504 AND pos >= n - 504 AND last_ts = (SELECT max(last_ts) FROM series)
),
totals AS (SELECT timestamp, last_ts, sum(y) AS y FROM members GROUP BY 1, 2),
rules AS (
    SELECT 'site' AS level, pop AS node, timestamp, last_ts, y AS base, y - week_ago AS miss
    FROM members
    UNION ALL
    SELECT 'national', 'all', timestamp, last_ts, (y + lag(y, 168) OVER t) / 2,
           y - (lag(y, 168) OVER t + lag(y, 336) OVER t) / 2
    FROM totals WINDOW t AS (ORDER BY timestamp)
),
nodes AS (
    SELECT level, node, timestamp + INTERVAL 168 HOUR AS target, last_ts, base,
           avg(miss * miss) OVER (PARTITION BY level, node) AS v
    FROM rules WHERE timestamp > last_ts - INTERVAL 168 HOUR
),
adjusted AS (
    SELECT *, base + coalesce(
        sum(if(level = 'site', -base, base)) OVER h * v / nullif(sum(v) OVER h, 0), 0) AS moved
    FROM nodes WHERE target <= last_ts + INTERVAL 24 HOUR WINDOW h AS (PARTITION BY target)
)
SELECT level, node, target AS timestamp, base AS base_forecast,
       if(level = 'site', moved,
          sum(moved) FILTER (level = 'site') OVER (PARTITION BY target)) AS forecast
FROM adjusted
"""

FORECAST_COLD_START = f"""
WITH {SERIES},
recent AS (
    SELECT *, epoch(timestamp)::BIGINT // 3600 % 168 AS slot,
           avg(y) OVER (PARTITION BY pop) AS mean, (SELECT max(timestamp) FROM series) AS origin
    FROM series WHERE pos >= n - 168
),
shapes AS (
    SELECT slot, median(y / mean) AS shape
    FROM recent WHERE n >= 168 AND last_ts = origin AND mean > 1e-9 GROUP BY slot
),
levels AS (
    SELECT pop, origin, n AS n_hours,
           CASE WHEN sum(shape) > 1e-9 THEN sum(y) / sum(shape) END AS level_gbps
    FROM recent LEFT JOIN shapes USING (slot)
    WHERE n < 168 AND last_ts >= origin - to_hours(24) GROUP BY 1, 2, 3
),
ahead AS (SELECT *, origin + to_hours(unnest(range(1, 169))) AS timestamp FROM levels)
SELECT pop, timestamp, n_hours, level_gbps, level_gbps * shape AS forecast
FROM ahead LEFT JOIN shapes ON slot = epoch(timestamp)::BIGINT // 3600 % 168
"""
