"""DuckDB queries for detector recall and precision, and for incident replay."""

from peakwatch.plans.anomalies_sql import scored_holdout_ctes
from peakwatch.plans.inputs_sql import SERIES

_IN_MATCH_WINDOW = (
    "s.timestamp BETWEEN l.start_ts - INTERVAL 2 HOUR AND l.start_ts + INTERVAL 12 HOUR"
)

_INCIDENT_MATCH_CTES = f"""{scored_holdout_ctes(720)},
reported AS MATERIALIZED (
    SELECT row_number() OVER () AS label_no, incident_id, pop, type,
           timezone('UTC', start_ts) AS start_ts, type IN ('outage', 'surge') AS is_fault
    FROM incidents
),
scored_sites AS (
    SELECT pop, min(timestamp) AS first_ts, count(*) FILTER (is_anomaly) AS n_flagged
    FROM scored GROUP BY pop
),
answers AS (
    SELECT l.*, count(*) FILTER (s.is_anomaly) AS n_flags, max(abs(s.z_score)) AS peak,
           min(s.timestamp) FILTER (s.is_anomaly) AS first_flag_ts
    FROM reported l JOIN scored_sites p ON p.pop = l.pop AND l.start_ts >= p.first_ts
    LEFT JOIN scored s ON s.pop = l.pop AND {_IN_MATCH_WINDOW}
    GROUP BY ALL
)"""

DETECT_ANOMALIES = f"""
WITH {_INCIDENT_MATCH_CTES}
SELECT pop, count(label_no) AS n_truth, n_flagged,
       avg((n_flags > 0)::INT) FILTER (type = 'outage') AS outage_recall,
       avg((n_flags > 0)::INT) FILTER (type = 'surge') AS surge_recall,
       avg((n_flags > 0)::INT) FILTER (is_fault) AS overall_recall
FROM scored_sites LEFT JOIN answers USING (pop) GROUP BY pop, n_flagged
"""

MATCH_INCIDENTS = f"""
WITH {_INCIDENT_MATCH_CTES}
SELECT DISTINCT incident_id, pop, type, start_ts, n_flags, n_flags > 0 AS caught, first_flag_ts
FROM answers WHERE is_fault
"""

FALSE_ALARM_REPORT = f"""
WITH {_INCIDENT_MATCH_CTES},
classed AS (
    SELECT pop, CASE
        WHEN NOT is_anomaly THEN NULL
        WHEN EXISTS (FROM reported l WHERE l.pop = s.pop AND is_fault AND {_IN_MATCH_WINDOW})
            THEN 'matched'
        WHEN timestamp::DATE IN (SELECT date FROM holidays) THEN 'holiday'
        ELSE 'unexplained' END AS class
    FROM scored s
)
SELECT pop, count(class) AS n_flagged, count(*) FILTER (class = 'matched') AS n_matched,
       count(*) FILTER (class = 'holiday') AS n_holiday,
       count(*) FILTER (class = 'unexplained') AS n_unexplained,
       n_matched / nullif(n_flagged, 0) AS alert_precision
FROM classed GROUP BY pop
"""

DETECTOR_THRESHOLD_SWEEP = f"""
WITH {_INCIDENT_MATCH_CTES},
counts AS (
    SELECT tenths::INT AS threshold_tenths,
           (SELECT count(*) FROM scored WHERE abs(z_score) > tenths / 10) AS n_flagged,
           (SELECT count(*) FROM answers WHERE is_fault) AS n_truth,
           (SELECT count(*) FROM answers WHERE is_fault AND peak > tenths / 10) AS n_caught
    FROM generate_series(20, 50) AS thresholds(tenths)
)
SELECT *, n_caught / nullif(n_truth, 0) AS recall FROM counts
"""

APPLY_INCIDENTS = f"""
WITH {SERIES},
faults AS (
    SELECT DISTINCT incident_id, pop, start_idx, end_idx,
           CASE type WHEN 'outage' THEN severity WHEN 'surge' THEN magnitude END AS factor
    FROM incidents
)
SELECT s.pop, timestamp, y AS traffic_gbps, count(factor) AS n_incidents,
       y * coalesce(product(factor), 1) AS stressed_gbps
FROM series s LEFT JOIN faults f ON f.pop = s.pop AND pos >= start_idx AND pos < end_idx
GROUP BY 1, 2, 3
"""

FAULT_INJECTION_RECALL = f"""
WITH {scored_holdout_ctes(336)},
planted AS (
    SELECT pop, factor_percent,
           (observed * factor_percent / 100 - expected - median) / scale AS planted_z
    FROM (SELECT *, unnest([10, 30, 50, 80, 120, 150, 200]) AS factor_percent FROM scored)
)
SELECT pop, factor_percent,
       count(*) FILTER (if(factor_percent < 100, planted_z < -3.5, planted_z > 3.5)) AS n_caught,
       n_caught / 336 AS recall
FROM planted GROUP BY 1, 2
"""

HISTORY_REPAIR = f"""
WITH {SERIES},
faults AS (
    SELECT pop, timezone('UTC', start_ts) AS start_ts FROM incidents
    WHERE type IN ('outage', 'surge')
),
marked AS MATERIALIZED (
    SELECT pop, timestamp, y, isodow(timestamp) * 24 + hour(timestamp) AS slot,
           CASE WHEN n_readings = 0 THEN 'gap'
                WHEN EXISTS (FROM faults l WHERE l.pop = s.pop AND {_IN_MATCH_WINDOW}) THEN 'incident'
                ELSE 'clean' END AS status
    FROM series s
)
SELECT m.pop, m.timestamp, m.y AS traffic_gbps, m.status,
       nullif(c.timestamp, m.timestamp) AS source_ts, coalesce(c.y, m.y) AS repaired_gbps
FROM marked m ASOF LEFT JOIN (FROM marked WHERE status = 'clean') c
ON m.pop = c.pop AND m.slot = c.slot AND m.timestamp >= c.timestamp
"""
