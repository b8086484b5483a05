"""Tests that an interrupted model comparison reruns only its incomplete steps."""

import pytest
from pyspark.sql import functions as F
from peakwatch.models.trees import ROWS_PER_TASK_SETTING, get_boosting_task_count
from peakwatch.sources.journal import Journal
from tests import awkward_network
from tests.support import at, generate_seasonal_traffic


def write_network_data(data_dir, seed=0):
    data_dir.mkdir()
    rows = [
        (hour, at(hour), "a", y, at(hour))
        for hour, y in enumerate(generate_seasonal_traffic(300, seed=seed))
    ]
    return awkward_network.write(data_dir, {"telemetry": rows})


def test_journal_key_depends_on_rows_and_settings_but_not_row_order(spark, tmp_path):
    df = spark.range(6).select(
        F.col("id").alias("a.b"), F.create_map("id", "id").alias("map")
    )
    inputs = [(df, 1), (df.repartition(3), 1), (df, 2), (df.union(df), 1), (df, 1)]
    results = [
        Journal(spark, str(tmp_path))
        .given("job", *step_inputs)
        .table("step", lambda: spark.range(i))
        for i, step_inputs in enumerate(inputs)
    ]
    assert [result.count() for result in results] == [0, 0, 2, 3, 0]


def test_journal_ignores_failed_and_killed_attempts(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    (tmp_path / "step.killed" / "_temporary").mkdir(parents=True)
    with pytest.raises(Exception, match="no luck"):
        journal.table(
            "step", lambda: spark.range(1).filter(F.raise_error("no luck").isNull())
        )
    assert [path.name for path in tmp_path.iterdir()] == ["step.killed"]
    assert journal.table("step", lambda: spark.range(3)).count() == 3


def test_boosting_rows_per_task_is_configurable(spark, configure):
    assert [
        get_boosting_task_count(spark, n_rows) for n_rows in (1, 2 * 10**6, 10**10)
    ] == [1, 10, 5000]
    configure({ROWS_PER_TASK_SETTING: 50_000})
    assert get_boosting_task_count(spark, 2 * 10**6) == 40
