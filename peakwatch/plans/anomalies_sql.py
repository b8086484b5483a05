"""DuckDB queries for detector calibration and anomaly detection."""

from peakwatch.plans.inputs_sql import DELIVERED, READINGS, SERIES, WEEKLY_GROWTH


def calibration(residuals_sql: str, keys: str = "pop") -> str:
    """Build the ``calibration`` CTE from a query returning the key columns and ``residual``."""
    return f"""
calibration AS (
    SELECT {keys}, n_residuals, m AS median,
           CASE WHEN mad >= 1e-9 THEN 1.4826 * mad WHEN sd >= 1e-9 THEN sd ELSE 1 END AS scale,
           CASE WHEN mad >= 1e-9 THEN 'mad' WHEN sd >= 1e-9 THEN 'std' ELSE 'unit' END
               AS scale_source
    FROM (SELECT {keys}, count(*) AS n_residuals, median(residual) AS m, mad(residual) AS mad,
                 stddev_pop(residual) AS sd
          FROM ({residuals_sql}) GROUP BY {keys})
    WHERE n_residuals >= 24
)"""


def scored_cte(keys: str = "pop") -> str:
    """Build the ``scored`` CTE by joining ``observations`` to ``calibration``."""
    return f"""
scored AS MATERIALIZED (
    SELECT *, observed - expected AS residual, (observed - expected - median) / scale AS z_score,
           abs(z_score) > 3.5 AS is_anomaly,
           CASE WHEN z_score < -3.5 THEN 'outage' WHEN z_score > 3.5 THEN 'surge' ELSE '' END
               AS anomaly_type
    FROM observations JOIN calibration USING ({keys})
)"""


_NO_GROWTH_CTE = "growth AS (SELECT DISTINCT pop, 1.0::DOUBLE AS w FROM series)"
_OBSERVATION_RESIDUALS = "SELECT *, observed - expected AS residual FROM observations"
WEEKLY_RESIDUALS = "SELECT pop, y - week_ago AS residual FROM series WHERE pos >= 168"
FLAG_COLUMNS = "pop, timestamp, observed, expected, z_score, anomaly_type"


def _holdout_ctes(hours: int, growth_cte: str) -> str:
    return f"""{SERIES}, {growth_cte},
observations AS (
    SELECT t.pop, t.timestamp, t.y AS observed,
           s.y * pow(w, 1 + (t.pos - t.n + {hours}) // 168) AS expected
    FROM series t JOIN growth USING (pop)
    JOIN series s ON s.pop = t.pop AND s.pos = t.n - {hours} - 168 + (t.pos - t.n + {hours}) % 168
    WHERE t.pos >= t.n - {hours} AND t.n >= {hours} + 168
)"""


def scored_holdout_ctes(hours: int, growth_cte: str = _NO_GROWTH_CTE) -> str:
    """Build the CTEs through ``scored`` for the holdout period, calibrating on earlier hours."""
    training_sql = f"""
        SELECT pop, y - w * week_ago AS residual FROM series JOIN growth USING (pop)
        WHERE pos >= 168 AND pos < n - {hours}"""
    return f"{_holdout_ctes(hours, growth_cte)}, {calibration(training_sql)}, {scored_cte()}"


_SELF_CALIBRATED_CTES = f"{_holdout_ctes(336, _NO_GROWTH_CTE)}, {calibration(_OBSERVATION_RESIDUALS)}, {scored_cte()}"

CALIBRATE_DETECTOR = (
    f"WITH {SERIES}, {calibration(WEEKLY_RESIDUALS)} SELECT * FROM calibration"
)

ANOMALY_SCORES = f"""
WITH {scored_holdout_ctes(336)}
SELECT pop, timestamp, observed, expected, residual, z_score, is_anomaly, anomaly_type FROM scored
"""

ANOMALY_SELF_CALIBRATED = f"""
WITH {_SELF_CALIBRATED_CTES}
SELECT pop, median, scale, count(*) FILTER (is_anomaly) AS n_anomalies,
       count(*) FILTER (anomaly_type = 'outage') AS n_outages,
       count(*) FILTER (anomaly_type = 'surge') AS n_surges
FROM scored GROUP BY 1, 2, 3
"""

FLAGGED_EVENTS = (
    f"WITH {_SELF_CALIBRATED_CTES} SELECT {FLAG_COLUMNS} FROM scored WHERE is_anomaly"
)

ANOMALY_TREND_ADJUSTED = f"""
WITH {scored_holdout_ctes(720, WEEKLY_GROWTH)} SELECT {FLAG_COLUMNS} FROM scored WHERE is_anomaly
"""

ANOMALY_ISSUED_BASELINE = f"""
WITH {READINGS}, {DELIVERED},
observations AS (
    SELECT pop, forecaster_name, timestamp, y AS observed, forecast AS expected
    FROM newest_forecasts JOIN hourly USING (pop, timestamp)
),
{calibration(_OBSERVATION_RESIDUALS, "pop, forecaster_name")}, {scored_cte("pop, forecaster_name")}
SELECT pop, forecaster_name, timestamp, observed, expected, residual, z_score, is_anomaly,
       anomaly_type
FROM scored
"""

ANOMALY_EPISODES = f"""
WITH {scored_holdout_ctes(720)},
changes AS (
    SELECT *, anomaly_type IS DISTINCT FROM
              lag(anomaly_type) OVER (PARTITION BY pop ORDER BY timestamp) AS changed
    FROM scored
),
runs AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY pop ORDER BY timestamp) AS run FROM changes
)
SELECT pop, min(timestamp) AS start_ts, max(timestamp) AS end_ts, anomaly_type, count(*) AS n_hours,
       max(abs(z_score)) AS peak_abs_z, sum(residual) AS excess_gbps_hours
FROM runs WHERE is_anomaly GROUP BY pop, run, anomaly_type
"""

REGIONAL_ANOMALY_HOURS = f"""
WITH {scored_holdout_ctes(720)}
SELECT region_name, timestamp, count(*) AS n_scored,
       count(*) FILTER (anomaly_type = 'outage') AS n_outages,
       count(*) FILTER (anomaly_type = 'surge') AS n_surges,
       (n_outages + n_surges) / n_scored AS affected_share
FROM scored JOIN sites USING (pop) WHERE region_name IS NOT NULL
GROUP BY 1, 2 HAVING n_outages >= 2 OR n_surges >= 2
"""

RESIDUAL_DRIFT = f"""
WITH {SERIES},
residuals AS (
    SELECT pop, timestamp, round(y - week_ago, 6) AS residual, pos >= n - 672 AS recent,
           unnest(if(pos >= n - 672, [(pos - n + 672) // 168 + 1], [1, 2, 3, 4]))::INT AS window_no
    FROM series WHERE n >= 864 AND pos >= 168
),
shares AS (
    SELECT *, sum(recent::INT) OVER up_to / 168 AS of_window,
           sum(1 - recent::INT) OVER up_to / sum(1 - recent::INT) OVER whole AS of_calibration
    FROM residuals
    WINDOW whole AS (PARTITION BY pop, window_no),
           up_to AS (PARTITION BY pop, window_no ORDER BY residual)
)
SELECT pop, window_no, min(timestamp) FILTER (recent) AS window_start,
       count(*) FILTER (NOT recent) AS n_calibration,
       max(abs(of_window - of_calibration)) AS ks_distance, ks_distance - 0.2 > 1e-9 AS is_drift
FROM shares GROUP BY 1, 2
"""
