"""DuckDB queries for evaluating and blending issued forecasts."""

from peakwatch.plans.inputs_sql import DELIVERED, MAE, MAPE, READINGS, RMSE, SMAPE

_FORECAST_ACTUAL_CTES = f"""{READINGS}, {DELIVERED},
aligned AS (SELECT delivered.*, y AS actual FROM delivered LEFT JOIN hourly USING (pop, timestamp)),
pairs AS (SELECT * FROM aligned WHERE actual - forecast IS NOT NULL)"""

ALIGN_FORECAST = f"""
WITH {_FORECAST_ACTUAL_CTES}
SELECT run_id, timestamp, pop, forecaster_name, step, forecast, actual AS observed,
       actual - forecast AS residual,
       CASE WHEN forecast IS NULL THEN 'no_forecast' WHEN actual IS NULL THEN 'no_actual'
            ELSE 'matched' END AS status
FROM aligned
"""

FORECAST_ERROR_METRICS = f"""
WITH {_FORECAST_ACTUAL_CTES}
SELECT run_id, pop, forecaster_name, count(*) AS n_points,
       count(*) - count(actual - forecast) AS n_missing,
       if(n_missing = 0, {MAE}, NULL) AS mae, if(n_missing = 0, {RMSE}, NULL) AS rmse,
       if(n_missing = 0, {MAPE}, NULL) AS mape, if(n_missing = 0, {SMAPE}, NULL) AS smape
FROM aligned GROUP BY 1, 2, 3
"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {_FORECAST_ACTUAL_CTES},
marked AS (
    SELECT *, isfinite(lower_80) AND isfinite(upper_80) AND lower_80 <= upper_80 AS sound,
           actual BETWEEN lower_80 - 1e-9 AND upper_80 + 1e-9 AS inside
    FROM pairs
)
SELECT forecaster_name, step, count(*) AS n_pairs, {MAE} AS mae, avg(actual - forecast) AS bias,
       count(*) FILTER (sound) AS n_intervals, avg(inside::INT) FILTER (sound) AS coverage_80,
       avg(upper_80 - lower_80) FILTER (sound) AS mean_width
FROM marked GROUP BY 1, 2
"""

CHAMPION_MODEL = f"""
WITH {_FORECAST_ACTUAL_CTES},
runs AS (SELECT pop, forecaster_name, {MAE} AS mae FROM pairs GROUP BY 1, 2, run_id),
means AS (
    SELECT pop, forecaster_name, avg(mae) AS mae_mean,
           count(*) OVER (PARTITION BY pop) AS n_models
    FROM runs GROUP BY 1, 2
    QUALIFY mae_mean <= min(mae_mean) OVER (PARTITION BY pop) + 1e-9
)
SELECT * FROM means QUALIFY row_number() OVER (PARTITION BY pop ORDER BY forecaster_name) = 1
"""

FORECAST_BLEND = f"""
WITH {READINGS}, {DELIVERED},
judged AS (
    SELECT pop, timestamp, forecast AS own, y, 1 / (1e-8 + avg(pow(y - forecast, 2)) OVER (
        PARTITION BY pop, forecaster_name ORDER BY timestamp::DATE
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS weight
    FROM newest_forecasts LEFT JOIN hourly USING (pop, timestamp)
)
SELECT pop, timestamp, count(*) AS n_sources, count(weight) = count(*) AS is_weighted,
       if(is_weighted, sum(weight * own) / sum(weight), avg(own)) AS forecast, max(y) AS observed
FROM judged GROUP BY 1, 2
"""
