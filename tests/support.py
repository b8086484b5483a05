"""Helpers that build small inputs and compare results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from peakwatch.operators.series import regular_series
from peakwatch.sources.tables import SCHEMAS

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after Monday 2024-01-01 00:00 UTC."""
    return MONDAY + timedelta(hours=hours)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the input table's declared schema."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def telemetry(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a telemetry DataFrame from ``(pop, hours, value)`` rows given in arrival order."""
    records = [
        (i, None if hours is None else at(hours), pop, value, at(i))
        for i, (pop, hours, value) in enumerate(rows)
    ]
    return make_input_df(spark, "telemetry", records)


def make_hourly_readings(
    spark: SparkSession, values_by_site: Mapping[str, Iterable[float]]
) -> DataFrame:
    """Build telemetry with one reading per site per hour, starting at ``MONDAY``."""
    rows = [
        (pop, hour, float(y))
        for pop, ys in values_by_site.items()
        for hour, y in enumerate(ys)
    ]
    return telemetry(spark, rows)


def make_series_df(spark: SparkSession, **values_by_site: Iterable[float]) -> DataFrame:
    """Build a time series DataFrame from each site's hourly values."""
    return regular_series(make_hourly_readings(spark, values_by_site))


def generate_seasonal_traffic(
    n_hours: int, level: float = 100, noise: float = 0.02, seed: int = 0
) -> np.ndarray:
    """Generate hourly traffic that peaks at 06:00 and rises by 10% of ``level`` at weekends."""
    hours = np.arange(n_hours)
    seasonality = (
        1 + 0.3 * np.sin(2 * np.pi * hours / 24) + 0.1 * (hours // 24 % 7 >= 5)
    )
    return level * (seasonality + np.random.default_rng(seed).normal(0, noise, n_hours))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    column_names = list(columns or df.columns)
    table = df.select(*column_names).orderBy(*column_names).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def run_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Return a ``run_job(name)`` future for each selected test that uses the requesting fixture.

    Jobs run concurrently because single-threaded query planning dominates on tiny inputs.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read a report's CSV part files into a single pandas DataFrame."""
    parts = [pd.read_csv(path) for path in sorted(report_dir.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalise_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort rows in an order robust to floating-point error."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    table = table.cast(pa.schema(fields))
    pdf = table.to_pandas()
    float_columns = [name for name, dtype in fields if pa.types.is_floating(dtype)]
    # An irrational offset keeps short decimals and their means away from rounding boundaries.
    pdf[float_columns] = (pdf[float_columns] + np.pi * 1e-7).round(6)
    exact_columns = [name for name in pdf if name not in float_columns]
    return table.take(
        pdf.sort_values([*exact_columns, *float_columns]).index.to_numpy(int)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point error."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null() == right.is_null(), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left == right, f"values differ in {name}"
