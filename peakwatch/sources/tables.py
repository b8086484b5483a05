"""Input table schemas and readers that validate against them."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions.numeric import integer_divide
from peakwatch.sources.folders import Folder

SCHEMAS = {
    "telemetry": {
        "reading_id": "bigint",
        "timestamp": "timestamp",
        "pop": "string",
        "traffic_gbps": "double",
        "received_at": "timestamp",
    },
    "sites": {
        "pop": "string",
        "base_traffic_gbps": "double",
        "growth_rate_per_year": "double",
        "weekend_uplift": "double",
        "capacity_gbps": "double",
        "region_name": "string",
        "tier": "string",
    },
    "incidents": {
        "incident_id": "bigint",
        "type": "string",
        "start_idx": "bigint",
        "end_idx": "bigint",
        "start_ts": "timestamp",
        "severity": "double",
        "pop": "string",
        "magnitude": "double",
    },
    "incident_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "issued_forecasts": {
        "run_id": "bigint",
        "pop": "string",
        "forecaster_name": "string",
        "issued_at": "timestamp",
        "step": "int",
        "timestamp": "timestamp",
        "forecast": "double",
        "lower_80": "double",
        "upper_80": "double",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "pop": "string",
        "forecaster_name": "string",
        "horizon": "int",
    },
    "subscriber_counts": {
        "snapshot_id": "bigint",
        "pop": "string",
        "as_of": "date",
        "subscribers": "bigint",
    },
    "holidays": {"date": "date"},
    "demand_events": {
        "region_name": "string",
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "demand_event_id": "bigint",
        "kind": "string",
    },
    "events": {"ts": "timestamp", "event_type": "string", "value": "double"},
}

# Telemetry columns required by the analysis jobs; the other two are ingestion metadata.
TRAFFIC_COLUMNS = ("timestamp", "pop", "traffic_gbps")

# Lossless coercions from stored to declared types. Timezone-naive timestamps are treated as UTC.
_TYPE_COERCIONS = {"timestamp_ntz": "timestamp", "int": "bigint", "float": "double"}

# pandas writes nanosecond timestamps, which Spark reads only as longs and only with this setting.
_NANOS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def declared_schema(table: str, *columns: str) -> str:
    """Return the DDL schema string for the given columns (default all) of a table."""
    types = SCHEMAS[table]
    return ", ".join(f"`{name}` {types[name]}" for name in columns or types)


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's path, ``<data_dir>/<table>.parquet``.

    Telemetry-only jobs may instead pass the telemetry Parquet file or folder as ``data_dir``.
    """
    table_folder = Folder(spark, data_dir) / f"{table}.parquet"
    return (
        str(data_dir)
        if table == "telemetry" and not table_folder.exists()
        else table_folder.path
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *columns: str,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema; see ``read_parquet``."""
    path = table_path(spark, data_dir, table)
    return read_parquet(spark, path, table, *columns, optional=optional)


def read_parquet(
    spark: SparkSession,
    path: str,
    table: str,
    *columns: str,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read the given columns (default all) of a table from any Parquet path.

    The stored schema is validated first, because Spark would read a missing column as nulls.
    ``optional`` columns are included when present in the files.
    """
    stored_types, has_nanos = _stored_types(spark, str(path))
    selected_columns = [
        *(columns or SCHEMAS[table]),
        *(name for name in optional if name in stored_types),
    ]
    read_types, nanos_conversions = {}, {}
    for name in selected_columns:
        read_types[name] = declared_type = SCHEMAS[table][name]
        if name not in stored_types:
            raise SchemaError(f"{path}: column {name} is missing")
        if has_nanos and (declared_type, stored_types[name]) == ("timestamp", "bigint"):
            read_types[name], nanos_conversions[name] = "bigint", F.timestamp_micros(
                integer_divide(name, 1000)
            )
        elif declared_type not in (
            stored_types[name],
            _TYPE_COERCIONS.get(stored_types[name]),
        ):
            raise SchemaError(
                f"{path}: column {name} is {stored_types[name]}, not {declared_type}"
            )
    if nanos_conversions:
        spark.conf.set(_NANOS_SETTING, True)
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in read_types.items())
    return spark.read.schema(schema).parquet(str(path)).withColumns(nanos_conversions)


def _stored_types(spark: SparkSession, path: str) -> tuple[dict[str, str], bool]:
    """Return the stored column types and whether any are nanosecond timestamps read as longs."""

    def infer_types(nanos_as_long: bool) -> dict[str, str]:
        session = spark
        if spark.conf.get(_NANOS_SETTING).lower() != str(nanos_as_long).lower():
            session = spark.newSession()
            session.conf.set(_NANOS_SETTING, nanos_as_long)
        return dict(session.read.parquet(path).dtypes)

    try:
        return infer_types(nanos_as_long=False), False
    except AnalysisException as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
        return infer_types(nanos_as_long=True), True


def read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read telemetry for analysis, including ``reading_id`` if the source has it."""
    return read_table(
        spark, data_dir, "telemetry", *TRAFFIC_COLUMNS, optional=("reading_id",)
    )
