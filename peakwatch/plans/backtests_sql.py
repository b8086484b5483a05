"""DuckDB queries for backtesting the simple models."""

from peakwatch.plans.forecasts_sql import seasonal_naive_sql
from peakwatch.plans.inputs_sql import MAE, METRICS, SERIES

WALK_FORWARD_FOLDS = f"""
WITH {SERIES},
plans AS (
    SELECT pop, n, timestamp AS first_ts, unnest(['default', 'explicit']) AS plan,
           unnest([n - 96, 200]) AS first_size
    FROM series WHERE pos = 0
)
SELECT pop, plan, fold, first_size + 24 * fold AS n_train,
       first_ts + to_hours(n_train - 1) AS train_end_ts,
       first_ts + to_hours(n_train) AS test_start_ts,
       first_ts + to_hours(n_train + 23) AS test_end_ts
FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM plans WHERE first_size > 0)
WHERE n_train + 24 <= n
"""


def _fold_metrics_sql(forecaster_name: str, predictions_sql: str) -> str:
    return f"""
    SELECT pop, '{forecaster_name}' AS forecaster_name, fold::INT AS fold, {METRICS}, 24 AS horizon
    FROM ({predictions_sql}) GROUP BY pop, fold"""


_LAST_FOLDS_CTE = """
last_folds AS (
    SELECT *, y AS actual, (pos - n + 96) // 24 AS fold
    FROM (SELECT *, lag(y, 24) OVER (PARTITION BY pop ORDER BY pos) AS day_ago FROM series)
    WHERE n >= 264 AND pos >= n - 96
),
baselines AS (
    SELECT pop, fold, actual, unnest([week_ago, day_ago]) AS forecast,
           unnest(['seasonal_naive_168', 'seasonal_naive_24']) AS forecaster_name
    FROM last_folds
)"""

WALK_FORWARD_EVAL = f"""
WITH {SERIES}, {_LAST_FOLDS_CTE}
{_fold_metrics_sql("seasonal_naive", "SELECT *, week_ago AS forecast FROM last_folds")}
"""

WALK_FORWARD_FULL_HISTORY = f"""
WITH {SERIES},
pairs AS (
    SELECT pop, (pos - 168) // 24 AS fold, y AS actual, week_ago AS forecast
    FROM series WHERE pos >= 168 AND 168 + 24 * (fold + 1) <= n
)
{_fold_metrics_sql("seasonal_naive", "FROM pairs")}
"""

CUSTOM_FORECASTER = f"""
WITH {SERIES}, {_LAST_FOLDS_CTE},
levels AS (
    SELECT pop, fold,
           sum(y * if(pos = 0, 1, 0.3) * pow(0.7, n - 96 + 24 * fold - 1 - pos)) AS forecast
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM series)
    WHERE pos < n - 96 + 24 * fold GROUP BY pop, fold
)
{_fold_metrics_sql("exp_smoothing", "FROM last_folds JOIN levels USING (pop, fold)")}
"""

COMPARISON_SUMMARY = f"""
WITH {SERIES}, {_LAST_FOLDS_CTE}
SELECT pop, forecaster_name, avg(mae) AS mae_mean, avg(rmse) AS rmse_mean, avg(smape) AS smape_mean
FROM (SELECT pop, forecaster_name, {METRICS} FROM baselines GROUP BY pop, forecaster_name, fold)
GROUP BY pop, forecaster_name
"""

CHAMPION_FORECAST = f"""
WITH {SERIES}, {_LAST_FOLDS_CTE},
winners AS (
    SELECT pop, forecaster_name, {MAE} AS mae_mean FROM baselines GROUP BY pop, forecaster_name
    QUALIFY row_number() OVER (
        PARTITION BY pop ORDER BY mae_mean + if(forecaster_name = 'seasonal_naive_24', 1e-9, 0)) = 1
),
candidates AS (
    SELECT *, 'seasonal_naive_168' AS forecaster_name FROM ({seasonal_naive_sql(48, 168)})
    UNION ALL
    SELECT *, 'seasonal_naive_24' FROM ({seasonal_naive_sql(48, 24)})
)
SELECT pop, step, timestamp, forecaster_name, mae_mean, forecast
FROM candidates JOIN winners USING (pop, forecaster_name)
"""

HOLDOUT_REPORT = f"""
WITH {SERIES},
pairs AS (
    SELECT pop, (pos - n + 49)::INT AS step, timestamp, y AS actual, week_ago AS forecast
    FROM series WHERE n >= 216 AND pos >= n - 48
)
SELECT * EXCLUDE (mape) FROM pairs JOIN (SELECT pop, {METRICS} FROM pairs GROUP BY pop) USING (pop)
"""
