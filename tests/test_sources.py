"""Tests for schema-validated readers, reports, labels, the telemetry store and the workspace."""

import csv
import itertools
from datetime import UTC, datetime
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peakwatch.plans.incidents import detect_anomalies
from peakwatch.plans.loading import incident_labels_load, telemetry_store_load
from peakwatch.plans.traffic import daily_peak
from peakwatch.sources import labels, outputs, workspace
from peakwatch.sources.batches import split_by_arrival
from peakwatch.sources.tables import SchemaError, read_table, read_traffic
from tests.support import (
    INF,
    NAN,
    make_arrow_table,
    at,
    make_input_df,
    read_report,
    collect_sorted_rows,
    telemetry,
)

HEADER = "type,start_idx,end_idx,start_ts,severity,pop,magnitude"
START = "2025-11-03 14:00:00+05:30"
START_UTC = datetime(2025, 11, 3, 8, 30, tzinfo=UTC)

VALID_LINES = {
    f"outage,1,3,{START},0.2,A,": ("outage", 1, 3, START_UTC, 0.2, "A", None),
    f'"surge","-1",+3,"{START}",,"A, ""B""",.5': (
        "surge",
        -1,
        3,
        START_UTC,
        None,
        'A, "B"',
        0.5,
    ),
    " Upkeep ,,,,,\\ Ø\t,2": (" Upkeep ", None, None, None, None, "\\ Ø\t", 2.0),
    '#1,,,,1e-3,"two\r\nlines",': ("#1", None, None, None, 0.001, "two\r\nlines", None),
    '"",,,,,5" rack,': (None, None, None, None, None, '5" rack', None),
    "a\uffffb,,,,,,": ("a\uffffb", None, None, None, None, None, None),
    ",,,,,,": (None,) * 7,
}
# Synthetic records that are intentionally malformed.
MALFORMED_LINES = [
    f"outage,1,3,{START}",
    f"outage,1,3,{START},0.2,A,,checked",
    f"outage,1,3.5,{START},0.2,A,",
    f"outage,99999999999999999999,3,{START},0.2,A,",
    f"outage,1,3,{START},NaN,A,",
    f"outage,1,3,{START},2d,A,",
    f'outage,1,3,{START},0.2,"A,',
    "outage,1,3,2025-02-30 14:00:00+00:00,0.2,A,",
    "outage,1,3,2025-11-03 24:00:00+00:00,0.2,A,",
    "outage,1,3,2025-11-03 14:00:00,0.2,A,",
    " ",
    '"' + 'junk "" ' * 20_000,
]


def write_table(directory, name, table):
    directory.mkdir(exist_ok=True)
    pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def test_read_traffic_accepts_minimal_three_column_schema(spark, tmp_path):
    columns = {
        "timestamp": [datetime(2024, 1, 1, 23, 30)],
        "pop": ["a"],
        "traffic_gbps": pa.array([1.5], pa.float32()),
    }
    write_table(tmp_path, "o'clock", pa.table(columns))
    assert collect_sorted_rows(read_traffic(spark, f"{tmp_path}/o'clock.parquet")) == [
        (at(23.5), "a", 1.5)
    ]


def test_read_traffic_supports_pandas_nanosecond_timestamps(spark, configure, tmp_path):
    configure({"spark.sql.legacy.parquet.nanosAsLong": False})
    timestamps = pd.date_range(at(0), periods=2, freq="h", unit="ns")
    pd.DataFrame({"timestamp": timestamps, "pop": "a", "traffic_gbps": 1.0}).to_parquet(
        tmp_path / "a"
    )
    pd.DataFrame({"timestamp": [1], "pop": "a", "traffic_gbps": 1.0}).to_parquet(
        tmp_path / "b"
    )
    for _ in range(2):
        assert collect_sorted_rows(
            read_traffic(spark, tmp_path / "a"), "timestamp"
        ) == [(at(0),), (at(1),)]
    with pytest.raises(SchemaError, match="timestamp is bigint"):
        read_traffic(spark, tmp_path / "b")


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"timestamp": [at(0)], "pop": ["a"]}, "traffic_gbps is missing"),
        (
            {"timestamp": [1], "pop": ["a"], "traffic_gbps": [1.0]},
            "timestamp is bigint",
        ),
    ],
)
def test_telemetry_load_rejects_invalid_schema(spark, tmp_path, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        telemetry_store_load(
            spark, write_table(tmp_path, "telemetry", pa.table(columns))
        )


@pytest.mark.parametrize("by_date", [False, True])
def test_every_input_row_is_stored_or_quarantined(spark, tmp_path, by_date):
    valid_rows = [("a ", 0, -1.0), ("a ", 0, -1.0), ("b", 30, 0.0)]
    invalid_rows = [
        (None, None, NAN),
        ("a", None, None),
        ("a", 1, None),
        ("a", 1, NAN),
        ("a", 1, -INF),
    ]
    raw_dir = write_table(
        tmp_path / "raw",
        "telemetry",
        telemetry(spark, valid_rows + invalid_rows).toArrow(),
    )
    output_dir = str(tmp_path / "loaded")
    for _ in range(2):
        stored_df = telemetry_store_load(
            spark, raw_dir, output_dir=output_dir, by_date=by_date
        )
    assert collect_sorted_rows(stored_df) == [
        (at(hours), pop, value) for pop, hours, value in valid_rows
    ]
    reasons = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "reason"
    )
    assert reasons == [("no_pop",), ("no_timestamp",), *[("no_value",)] * 3]
    assert collect_sorted_rows(daily_peak(spark, output_dir), "pop", "peak_gbps") == [
        ("a ", -1.0),
        ("b", 0.0),
    ]


def test_loaders_refuse_to_overwrite_their_input(spark, tmp_path):
    raw_dir = write_table(
        tmp_path, "telemetry", telemetry(spark, [("a", 0, 1.0)]).toArrow()
    )
    with pytest.raises(ValueError, match="own input"):
        telemetry_store_load(spark, raw_dir, output_dir=f"file:{raw_dir}/")
    with pytest.raises(ValueError, match="own input"):
        incident_labels_load(
            spark, raw_dir, output_dir=raw_dir, label_files=f"{raw_dir}/labels/new.csv"
        )
    assert read_traffic(spark, raw_dir).count() == 1


def test_label_load_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [*VALID_LINES, *VALID_LINES, *MALFORMED_LINES, HEADER, "", None]
    table = make_arrow_table(
        "incident_lines", [(i, "a.csv", line) for i, line in enumerate(lines)]
    )
    data_dir = write_table(tmp_path, "incident_lines", table)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        loaded_df = incident_labels_load(spark, data_dir, output_dir=output_dir)
    assert collect_sorted_rows(loaded_df) == [
        (i, *row) for i, row in enumerate([*VALID_LINES.values()] * 2)
    ]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/malformed_labels")
    )
    assert quarantined_rows == [
        ("a.csv", lines.index(line), line) for line in MALFORMED_LINES
    ]


def test_malformed_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 200})
    (tmp_path / "in").mkdir()
    for file_name, malformed_line_number in (("a.csv", 2), ("b.csv", 37)):
        lines = [
            f"outage,1,2,,{'1e999' if number == malformed_line_number else 0.5},a,"
            for number in range(2, 50)
        ]
        (tmp_path / "in" / file_name).write_text("\n".join([HEADER, *lines]))
    loaded_df = incident_labels_load(
        spark, "", output_dir=tmp_path, label_files=str(tmp_path / "in")
    )
    malformed_df = spark.read.parquet(str(tmp_path / "malformed_labels"))
    assert collect_sorted_rows(malformed_df, "file_name", "line_number") == [
        ("a.csv", 2),
        ("b.csv", 37),
    ]
    assert loaded_df.select("line_id").distinct().count() == 94


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    pop_names = [
        "".join(chars) for chars in itertools.product('a ,"\\\r\n#\0￿', repeat=3)
    ]
    escaped_names = (name.replace('"', '""') for name in pop_names)
    lines = [
        (line_id, "a.csv", f',,,,,"{text}",')
        for line_id, text in enumerate(escaped_names)
    ]
    lines_df = make_input_df(spark, "incident_lines", lines)
    loaded_df = labels.load_labels(
        lines_df, tmp_path / "labels", tmp_path / "malformed"
    )
    assert collect_sorted_rows(loaded_df, "line_id", "pop") == list(
        enumerate(pop_names)
    )


def test_sample_labels_match_stdlib_csv_reader(spark, sample_dir):
    parsers = [str, int, int, datetime.fromisoformat, float, str, float]
    expected = []
    for line_id, _, line in collect_sorted_rows(
        read_table(spark, sample_dir, "incident_lines")
    ):
        try:
            fields = zip(parsers, next(csv.reader([line or ""])), strict=True)
            expected.append(
                (line_id, *(parse(text) if text else None for parse, text in fields))
            )
        except ValueError:
            continue
    assert collect_sorted_rows(incident_labels_load(spark, sample_dir)) == expected


def test_every_line_gets_exactly_one_status(spark):
    lines = [
        (1, "a", HEADER),
        (2, "a", None),
        (3, "a", ",,,,,,"),
        (4, "a", HEADER.upper()),
    ]
    parsed_df = labels.parse_label_lines(make_input_df(spark, "incident_lines", lines))
    statuses = [
        status for _, status in collect_sorted_rows(parsed_df, "line_id", "status")
    ]
    assert statuses == ["skipped", "skipped", "loaded", "malformed"]


def test_detect_anomalies_accepts_csv_label_files(spark, sample_dir, tmp_path):
    incidents_df = read_table(spark, sample_dir, "incidents", *labels.LABEL_FIELDS)
    outputs.write_csv(incidents_df, tmp_path / "delivered")
    result_df = detect_anomalies(
        spark, sample_dir, label_files=str(tmp_path / "delivered")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        detect_anomalies(spark, sample_dir)
    )


def test_reports_are_standard_csv_with_utc_timestamps(spark, tmp_path):
    df = telemetry(spark, [(' a,"b"\n', 1, 0.125)]).select(
        "pop", "timestamp", "traffic_gbps"
    )
    outputs.write_csv(outputs.round_for_display(df), tmp_path / "new" / "report")
    expected = {
        "pop": ' a,"b"\n',
        "timestamp": "2024-01-01 01:00:00+00:00",
        "traffic_gbps": 0.12,
    }
    assert read_report(tmp_path / "new" / "report").equals(pd.DataFrame([expected]))


@pytest.mark.parametrize("write", [outputs.write_csv, outputs.write_parquet])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), target)
    assert notes_path.read_text() == "keep me"


@pytest.mark.parametrize("n_batches", [1, 4])
def test_batches_contain_every_row_once_in_arrival_order(spark, n_batches):
    df = telemetry(
        spark, [("a", hours, 1.0) for hours in (None, 0, 0, 1, 2, 3, 4, 400)]
    )
    batches = split_by_arrival(df, "timestamp", n_batches)
    assert len(batches) == n_batches
    assert [
        row for batch_df in batches.values() for row in collect_sorted_rows(batch_df)
    ] == collect_sorted_rows(df)


def make_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_folder_path(session, "job").startswith("hdfs:///shared/job-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    session, _ = make_stub_session("yarn", {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
