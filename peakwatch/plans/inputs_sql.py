"""Common table expressions shared by the DuckDB queries. Timestamps are converted to naive UTC."""

READINGS = """
all_rows AS (
    SELECT reading_id, pop, timezone('UTC', timestamp) AS timestamp,
           timezone('UTC', received_at) AS received_at,
           CASE WHEN isfinite(traffic_gbps) THEN traffic_gbps END AS traffic_gbps
    FROM telemetry
),
timed AS (SELECT * FROM all_rows WHERE pop IS NOT NULL AND timestamp IS NOT NULL),
usable AS (SELECT * FROM timed WHERE traffic_gbps IS NOT NULL),
hourly AS (
    SELECT pop, date_trunc('hour', timestamp) AS timestamp,
           avg(traffic_gbps) AS y, count(*) AS n_readings
    FROM usable GROUP BY 1, 2
)"""

SERIES = f"""{READINGS},
grid AS (
    SELECT pop,
           unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
    FROM hourly GROUP BY pop
),
series AS MATERIALIZED (
    SELECT g.pop, g.timestamp, h.y,
           CASE WHEN h.timestamp = g.timestamp THEN h.n_readings ELSE 0 END AS n_readings,
           row_number() OVER (PARTITION BY g.pop ORDER BY g.timestamp) - 1 AS pos,
           lag(h.y, 168) OVER (PARTITION BY g.pop ORDER BY g.timestamp) AS week_ago,
           count(*) OVER (PARTITION BY g.pop) AS n,
           max(g.timestamp) OVER (PARTITION BY g.pop) AS last_ts
    FROM grid g ASOF JOIN hourly h ON g.pop = h.pop AND g.timestamp >= h.timestamp
)"""

WEEKLY_GROWTH = """
growth AS (
    SELECT pop, CASE WHEN isfinite(growth_rate_per_year) AND growth_rate_per_year > -1
                     THEN pow(1 + growth_rate_per_year, 7 / 365.25) ELSE 1 END AS w
    FROM (SELECT DISTINCT pop FROM series) LEFT JOIN sites USING (pop)
)"""

DELIVERED = """
delivered AS (
    SELECT DISTINCT * REPLACE (
        timezone('UTC', timestamp) AS timestamp, timezone('UTC', issued_at) AS issued_at,
        CASE WHEN isfinite(forecast) THEN forecast END AS forecast
    )
    FROM issued_forecasts
),
newest_forecasts AS (
    SELECT * FROM delivered WHERE forecast IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pop, forecaster_name, timestamp ORDER BY issued_at DESC, run_id DESC) = 1
)"""

MAE = "avg(abs(actual - forecast))"
RMSE = "sqrt(avg(pow(actual - forecast, 2)))"
MAPE = "100 * avg(abs(actual - forecast) / (abs(actual) + 1e-8))"
SMAPE = "200 * avg(coalesce(abs(actual - forecast) / nullif(abs(actual) + abs(forecast), 0), 0))"
METRICS = f"{MAE} AS mae, {RMSE} AS rmse, {MAPE} AS mape, {SMAPE} AS smape"

DAILY_STATISTICS = """
    pop, date_trunc('day', timestamp)::TIMESTAMP AS day, avg(traffic_gbps) AS mean_traffic_gbps,
    max(traffic_gbps) AS peak_traffic_gbps, quantile_cont(traffic_gbps, 0.95) AS p95_traffic_gbps,
    stddev_samp(traffic_gbps) AS std_traffic_gbps, count(*) AS n_observations"""

CALENDAR_FACTORS = """
    1 + 0.18 * exp(-pow(hour(timestamp) - 9, 2) / 8)
      + 0.42 * exp(-pow(hour(timestamp) - 21, 2) / 6) AS diurnal_factor,
    if(isodow(timestamp) > 5, 1 + coalesce(weekend_uplift, 0.15), 1) AS weekend_factor,
    if(timestamp::DATE IN (SELECT date FROM holidays), 1.25, 1)::DOUBLE AS holiday_factor"""


def subscribers_as_of_sql(pop_expr: str, date_expr: str) -> str:
    """Build a scalar subquery for a site's subscriber count as of a given date."""
    return f"""(
        SELECT c.subscribers FROM subscriber_counts c
        WHERE c.pop = {pop_expr} AND c.as_of <= {date_expr} AND c.subscribers IS NOT NULL
        ORDER BY c.as_of DESC, c.snapshot_id DESC LIMIT 1
    )"""
