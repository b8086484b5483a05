"""DuckDB query for the full analysis run summary."""

from peakwatch.plans.anomalies_sql import scored_holdout_ctes

FULL_ANALYSIS_RUN = f"""
WITH {scored_holdout_ctes(336)},
flags AS (SELECT pop, count(*) FILTER (is_anomaly) AS n_flagged FROM scored GROUP BY pop)
SELECT pop, count(*) AS n_hours,
       count(DISTINCT date_trunc('week', timestamp)) FILTER (n_readings > 0) AS n_weeks,
       avg(abs(y - week_ago)) FILTER (n >= 264 AND pos >= n - 96) AS mae_mean, n_flagged
FROM series LEFT JOIN flags USING (pop) GROUP BY pop, n_flagged
"""
