"""DuckDB queries for capacity planning."""

from peakwatch.plans.forecasts_sql import CONFORMAL_MARGINS
from peakwatch.plans.inputs_sql import (
    CALENDAR_FACTORS,
    READINGS,
    SERIES,
    subscribers_as_of_sql,
)

DEMAND_PROJECTION = f"""
WITH grid AS (
    SELECT *, unnest(generate_series(
        TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 HOUR)) AS timestamp
    FROM sites
    WHERE isfinite(base_traffic_gbps) AND isfinite(growth_rate_per_year)
      AND growth_rate_per_year > -1
),
factors AS (
    SELECT *, epoch(timestamp - TIMESTAMP '2026-01-01') / 86400 / 365.25 AS years,
           {CALENDAR_FACTORS}
    FROM grid
)
SELECT pop, timestamp, base_traffic_gbps * pow(1 + growth_rate_per_year, years) AS trend_gbps,
       trend_gbps * diurnal_factor * weekend_factor * holiday_factor AS demand_gbps
FROM factors
"""

_SITES_WITH_CAPACITY_CTE = "equipped AS (SELECT * FROM sites WHERE isfinite(capacity_gbps) AND capacity_gbps > 0)"

CAPACITY_HEADROOM = f"""
WITH {SERIES}, {CONFORMAL_MARGINS}, {_SITES_WITH_CAPACITY_CTE},
peaks AS (SELECT pop, max(y) AS peak_forecast_gbps FROM series WHERE pos >= n - 168 GROUP BY pop)
SELECT pop, peak_forecast_gbps, peak_forecast_gbps + margin AS needed_gbps, capacity_gbps,
       needed_gbps / capacity_gbps AS utilisation, utilisation > 1 AS is_short
FROM peaks JOIN margins USING (pop) LEFT JOIN equipped USING (pop)
"""

CAPACITY_UPGRADE_TIMING = f"""
WITH {READINGS}, {_SITES_WITH_CAPACITY_CTE},
busy AS (
    SELECT pop, newest, quantile_cont(traffic_gbps, 0.95) AS p95_gbps
    FROM (SELECT *, max(timestamp) OVER () AS newest FROM usable)
    WHERE timestamp >= newest - INTERVAL 720 HOUR GROUP BY pop, newest
),
weeks AS (
    SELECT *, unnest(generate_series(0, 260))::INT AS k FROM busy JOIN equipped USING (pop)
    WHERE isfinite(growth_rate_per_year) AND growth_rate_per_year > -1
)
SELECT pop, p95_gbps, capacity_gbps,
       min(k) FILTER (
           p95_gbps * pow(1 + growth_rate_per_year, 7 * k / 365.25) >= capacity_gbps) AS weeks_left,
       newest::DATE + 7 * weeks_left AS upgrade_by
FROM weeks GROUP BY pop, p95_gbps, capacity_gbps, newest
"""

SITE_GROWTH_FIT = f"""
WITH {READINGS},
points AS (
    SELECT pop, ln(y) AS v, (isodow(timestamp) > 5)::DOUBLE AS w,
           epoch(timestamp - min(timestamp) OVER (PARTITION BY pop)) / 86400 / 365.25 AS x
    FROM hourly WHERE y > 0 AND timestamp::DATE NOT IN (SELECT date FROM holidays)
),
moments AS (
    SELECT pop, count(*) AS n_hours, avg(v) AS mean_v, avg(x) AS mean_x, avg(w) AS mean_w,
           var_pop(x) AS xx, var_pop(w) AS ww, covar_pop(x, w) AS xw,
           covar_pop(x, v) AS xv, covar_pop(w, v) AS wv,
           (xv * ww - wv * xw) / (xx * ww - xw * xw) AS b,
           (wv * xx - xv * xw) / (xx * ww - xw * xw) AS c
    FROM points GROUP BY pop HAVING count(*) >= 336 AND min(w) < max(w)
)
SELECT pop, n_hours, exp(mean_v - b * mean_x - c * mean_w) AS level_gbps,
       exp(b) - 1 AS growth_rate_per_year, exp(c) - 1 AS weekend_uplift
FROM moments
"""

TRAFFIC_PER_SUBSCRIBER = f"""
WITH {READINGS},
peaks AS (
    SELECT pop, timestamp::DATE AS date, max(traffic_gbps) AS peak_gbps FROM usable GROUP BY 1, 2
)
SELECT *, if(subscribers > 0, 1000 * peak_gbps / subscribers, NULL) AS peak_mbps_per_subscriber
FROM (SELECT *, {subscribers_as_of_sql("p.pop", "p.date")} AS subscribers FROM peaks p)
"""

COINCIDENT_PEAKS = f"""
WITH {SERIES},
members AS (
    SELECT pop, timestamp, y, date_trunc('week', timestamp)::TIMESTAMP AS week,
           unnest(['region', 'national']) AS level,
           unnest([coalesce(region_name, 'unknown'), 'all']) AS node
    FROM series LEFT JOIN sites USING (pop)
),
loads AS (
    SELECT level, node, week, timestamp, sum(y) AS total,
           max(sum(y)) OVER (PARTITION BY level, node, week) AS peak_gbps
    FROM members GROUP BY level, node, week, timestamp
),
shared AS (
    SELECT level, node, week, peak_gbps, min(timestamp) AS peak_ts
    FROM loads WHERE peak_gbps - total <= 1e-9 * abs(peak_gbps) GROUP BY ALL
),
own AS (
    SELECT level, node, week, count(*) AS n_pops, sum(y) AS site_peaks_gbps
    FROM (SELECT level, node, week, pop, max(y) AS y FROM members GROUP BY ALL) GROUP BY ALL
)
SELECT level, node, week, n_pops, peak_ts, peak_gbps, site_peaks_gbps,
       if(site_peaks_gbps > 0, peak_gbps / site_peaks_gbps, NULL) AS coincidence_factor
FROM shared JOIN own USING (level, node, week)
"""

EVENT_CAPACITY_PLAN = f"""
WITH {READINGS}, {_SITES_WITH_CAPACITY_CTE},
observed AS MATERIALIZED (SELECT pop, epoch(timestamp)::BIGINT // 3600 AS h, y FROM hourly),
reach AS MATERIALIZED (
    SELECT demand_event_id, kind, pop, last_h, (SELECT max(h) FROM observed) AS newest,
           epoch(start_ts) / 3600 AS since, epoch(end_ts) / 3600 AS till
    FROM (SELECT pop, max(h) AS last_h FROM observed GROUP BY pop) LEFT JOIN sites s USING (pop)
    JOIN demand_events e ON e.region_name IS NULL OR e.region_name = s.region_name
    WHERE start_ts < end_ts
),
covered AS (
    SELECT DISTINCT kind, o.* FROM observed o JOIN reach r
    ON o.pop = r.pop AND h + 1 > since AND h < till
),
quiet AS (SELECT * FROM observed ANTI JOIN covered USING (pop, h)),
lifts AS (
    SELECT kind, if(sum(q.y) > 0, sum(c.y) / sum(q.y), NULL) AS learned
    FROM covered c ASOF JOIN quiet q ON c.pop = q.pop AND c.h % 168 = q.h % 168 AND c.h > q.h
    GROUP BY kind
),
coming AS (
    SELECT *, unnest(range(floor(since)::BIGINT, ceil(least(till, since + 168))::BIGINT)) AS h
    FROM reach WHERE since > newest AND last_h >= newest - 24
),
peaks AS (
    SELECT demand_event_id, c.pop, kind, max(q.y) AS baseline
    FROM coming c ASOF JOIN quiet q ON c.pop = q.pop AND c.h % 168 = q.h % 168 AND c.h > q.h
    GROUP BY ALL
)
SELECT demand_event_id, pop, kind, coalesce(learned, 1) AS lift, lift * baseline AS peak_gbps,
       capacity_gbps, peak_gbps > capacity_gbps AS is_short
FROM peaks LEFT JOIN lifts USING (kind) LEFT JOIN equipped USING (pop)
"""

LEVEL_SHIFTS = f"""
WITH {SERIES},
levels AS (
    SELECT pop, timestamp::DATE AS date, median(y) AS level
    FROM series GROUP BY ALL HAVING count(*) = 24
),
candidates AS MATERIALIZED (
    SELECT d.pop, d.date AS shift_date, avg(l.level) FILTER (l.date < d.date) AS before_gbps,
           avg(l.level) FILTER (l.date >= d.date) AS after_gbps, after_gbps / before_gbps AS ratio,
           round(greatest(ratio, 1 / ratio), 9) AS size
    FROM levels d JOIN levels l ON d.pop = l.pop AND l.date BETWEEN d.date - 7 AND d.date + 6
    GROUP BY d.pop, d.date HAVING count(*) = 14 AND before_gbps > 1e-9 AND after_gbps > 1e-9
),
shifts AS (
    SELECT *, {subscribers_as_of_sql("s.pop", "s.shift_date - 7")} AS earlier,
           {subscribers_as_of_sql("s.pop", "s.shift_date + 6")} AS later
    FROM candidates s
    WHERE size > 1.1 AND NOT EXISTS (
        FROM candidates o WHERE o.pop = s.pop AND abs(o.shift_date - s.shift_date) <= 6
        AND (o.size > s.size OR o.size = s.size AND o.shift_date < s.shift_date)
    )
)
SELECT pop, shift_date, before_gbps, after_gbps, ratio,
       if(earlier > 0, later / earlier, NULL) AS subscriber_ratio
FROM shifts
"""
