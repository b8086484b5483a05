"""Writers for Parquet tables and for CSV reports that other tools can read losslessly."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peakwatch.sources.folders import Folder
from peakwatch.sources.workspace import materialize

# RFC 4180 quoting, whitespace preserved, and timestamps formatted as 2025-11-03 14:00:00+00:00.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
}

# Options for frequently read and rewritten Parquet. Spark packs files into tasks by size and count,
# so capping records per file bounds task memory regardless of the compression ratio.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "maxRecordsPerFile": 125_000,
}

# Matches entries created by a Spark write: part files, partition folders and committer files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS)|_temporary|\.spark-staging|\w+="
)


def require_source_outside_targets(
    spark: SparkSession, source: str, *targets: str
) -> None:
    """Raise ``ValueError`` if a job's input is inside a folder that the job will overwrite."""
    for target in targets:
        if Folder(spark, target).contains(source):
            raise ValueError(f"writing {target} would replace the job's own input")


def _safe_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path contains anything but Spark output."""
    for name in Folder(frame.sparkSession, path).names():
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier output"
            )
    return frame.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_parquet(
    frame: DataFrame, path: str, *partition_by: str, **options: object
) -> None:
    """Write a DataFrame as Parquet, overwriting any previous output."""
    _safe_overwrite_writer(frame, path).options(**options).parquet(
        str(path), partitionBy=list(partition_by)
    )


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files with headers, overwriting any previous output."""
    _safe_overwrite_writer(frame, path).options(header=True, **CSV_DIALECT).csv(
        str(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report, failing on any record that does not match the schema."""
    options = {"header": True, "multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options, **CSV_DIALECT).csv(str(path))


def publish_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV and return it, materializing it first to avoid recomputation."""
    result = materialize(frame)
    write_csv(result, path)
    return result


def round_for_display(frame: DataFrame, decimals: int = 2) -> DataFrame:
    """Round all double columns for display, using half-even rounding."""
    double_columns = [name for name, dtype in frame.dtypes if dtype == "double"]
    return frame.withColumns(
        {name: F.bround(name, decimals) for name in double_columns}
    )
