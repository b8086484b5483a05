"""Parse incident label CSV files with strict typing and quarantine malformed lines."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.functions.numeric import finite_or_null
from peakwatch.sources.outputs import read_csv, write_csv, write_parquet
from peakwatch.sources.tables import SCHEMAS
from peakwatch.sources.workspace import materialize

# Label fields in file order. Joined with commas, they form the header line.
LABEL_FIELDS = (
    "type",
    "start_idx",
    "end_idx",
    "start_ts",
    "severity",
    "pop",
    "magnitude",
)

# Stricter than Spark's casts, which also accept "NaN", "12d" and timestamps without an offset.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z",
    "timestamp": r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z",
}

# A field is either quoted, with inner quotes doubled, or extends to the next comma.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LABEL_FIELDS) - 1}}}\z"
)


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read label files into rows of ``line_id, file_name, line_number, line``.

    ``line_number`` is 1-based per file, even across input splits. ``line_id`` is unique.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(str(path)).select(
            F.monotonically_increasing_id().alias("line_id"),
            *(f"_metadata.{name}" for name in ("file_name", *block_keys)),
            F.col("value").alias("line"),
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        F.max("line_id").alias("last"), F.count("*").alias("size")
    )
    last_line_number = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_number - F.col("last")).alias("shift")
    )
    line_number = (F.col("line_id") + F.col("shift")).alias("line_number")
    return lines.join(offsets, block_keys).select(
        "line_id", "file_name", line_number, "line"
    )


def _split_csv_line(line: Column) -> Column:
    """Split a well-formed CSV record into unquoted fields, converting empty fields to null.

    Avoids ``from_csv``, which truncates a line at U+FFFF and leaks the rest into the next row.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(text != "", text)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.transform(fields, unquote)


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    value = F.when(text.rlike(_TYPE_PATTERNS[dtype]), text.try_cast(dtype))
    return finite_or_null(value) if dtype == "double" else value


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Add the typed label fields and a ``status`` of loaded, malformed or skipped to each line.

    Null, empty and header lines are skipped. A line is malformed unless it has exactly seven
    fields, each either empty or valid for its type.
    """
    line = F.col("line")
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(LABEL_FIELDS)
    }
    all_parsed = reduce(
        and_, (raw_fields[name].isNull() | F.isnotnull(name) for name in LABEL_FIELDS)
    )
    status = (
        F.when(line.isNull() | line.isin("", ",".join(LABEL_FIELDS)), "skipped")
        .when(line.rlike(_RECORD_PATTERN) & all_parsed, "loaded")
        .otherwise("malformed")
    )
    return (
        lines.withColumn("fields", _split_csv_line(line))
        .withColumns(
            {
                name: _cast_field(raw_fields[name], SCHEMAS["incidents"][name])
                for name in raw_fields
            }
        )
        .withColumn("status", status)
        .drop("fields")
    )


def load_labels(lines: DataFrame, labels_path: str, quarantine_path: str) -> DataFrame:
    """Write valid labels as CSV, quarantine malformed lines as Parquet and read the labels back."""
    # Cached because filtering on status would otherwise parse each line once per field.
    parsed = parse_label_lines(lines).persist()
    try:
        malformed = parsed.filter(F.col("status") == "malformed")
        source_columns = ["file_name", *lines.drop("file_name").columns]
        write_parquet(malformed.select(source_columns), quarantine_path)
        labels = parsed.filter(F.col("status") == "loaded").select(
            "line_id", *LABEL_FIELDS
        )
        write_csv(labels, labels_path)
    finally:
        parsed.unpersist()
    return read_csv(lines.sparkSession, labels_path, labels.schema)
