"""Synthetic network test data in which nearly every site and row is an edge case."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from peakwatch.sources.tables import SCHEMAS
from tests.support import INF, NAN, make_arrow_table, generate_seasonal_traffic

END = datetime(2026, 1, 13, tzinfo=UTC)
SPECIAL_CHARS_NAME = ' "hall B",\n\\ 😀'

# Minimum series lengths, in hours, that the jobs require. Each is also generated one hour short.
THRESHOLD_LENGTHS = (
    73,
    97,
    168,
    169,
    192,
    216,
    217,
    224,
    264,
    265,
    504,
    505,
    528,
    864,
    912,
)


def hours_before_end(hours: float) -> datetime:
    """Return the timestamp the given number of hours before the network's last reading."""
    return END - timedelta(hours=hours)


def _hourly_rows(pop, values, ends_early=0):
    start_offset = ends_early + len(values) - 1
    return [
        (pop, hours_before_end(start_offset - i), round(float(y), 3))
        for i, y in enumerate(values)
    ]


def _readings():
    anomalous_values = generate_seasonal_traffic(1000, 300, seed=1)
    anomalous_values[[-720, -400, -399, -398, -101]] *= 0.2
    anomalous_values[[-397, -396, -100, -1]] *= 2
    gappy_rows = _hourly_rows("gappy", generate_seasonal_traffic(1100, 40, seed=2))
    sparse_values = np.where(np.arange(950) % 41 == 0, 7.0, 0.0)
    rows = [
        *_hourly_rows("alpha", anomalous_values),
        *_hourly_rows(SPECIAL_CHARS_NAME, anomalous_values / 3),
        *_hourly_rows("alpha ", generate_seasonal_traffic(30)),
        *_hourly_rows("", generate_seasonal_traffic(200, -5)),
        *_hourly_rows("～", [1.0]),
        *_hourly_rows("😀", [1.0, 2.0]),
        *_hourly_rows("stuck", [0.1] * 930),
        *_hourly_rows("stuck", [0.1] * 930)[::7] * 2,
        *_hourly_rows("sparse", sparse_values),
        *_hourly_rows("lagging", generate_seasonal_traffic(600, seed=3), ends_early=24),
        *_hourly_rows("retired", generate_seasonal_traffic(940, seed=4), ends_early=25),
        *gappy_rows[:300:3],
        *gappy_rows[420:500],
        *gappy_rows[1000:],
        *[
            ("blank", hours_before_end(i), y)
            for i, y in enumerate([None, NAN, INF, -INF])
        ],
        *[("alpha", hours_before_end(5), y) for y in (None, NAN, INF, 310.0)],
        *[("quarterly", hours_before_end(i / 4), 5.0 + i % 3) for i in range(200)],
        *[
            ("dense", hours_before_end(i / 3 + i % 7 / 3600), 900.0 + i % 50)
            for i in range(2000)
        ],
        *[("dense", hours_before_end(30), float(i)) for i in range(700)],
        *[
            ("ancient", datetime(1969, 12, 31, hour, 30, tzinfo=UTC), 1.0)
            for hour in (20, 23)
        ],
        *[
            ("on the edge", hours_before_end(hours), 1.0)
            for hours in (0, 1.5, 3 + 1e-9)
        ],
        ("timeless", None, 3.0),
        ("alpha", None, 3.0),
        (None, END, 4.0),
    ]
    for n_hours in sorted(
        {length - offset for length in THRESHOLD_LENGTHS for offset in (0, 1)}
    ):
        rows += _hourly_rows(
            f"length {n_hours}", generate_seasonal_traffic(n_hours, seed=n_hours)
        )
    return rows


def _telemetry_rows():
    rows = []
    for reading_id, (pop, event_time, value) in enumerate(_readings()):
        delay_hours = (0, 0, 0, 1, 0, 0, 0.5, 0, 0, 0, 400)[reading_id % 11]
        received_at = max(event_time or END, hours_before_end(1200)) + timedelta(
            hours=delay_hours
        )
        rows.append((reading_id, event_time, pop, value, received_at))
    duplicate_rows = [(-1, hours_before_end(50), "dense", 12.5, END)] * 1500
    rows += rows[::97] + duplicate_rows
    return [rows[index] for index in np.random.default_rng(0).permutation(len(rows))]


def _incident_rows():
    rows = [
        ("outage", 600, 603, hours_before_end(400), 0.2, "alpha", None),
        ("surge", 602, 605, hours_before_end(397.5), None, "alpha", 2.0),
        ("outage", -5, 2, hours_before_end(720), 0.0, "alpha", None),
        ("outage", 990, 2**62, hours_before_end(720.5), 0.5, "alpha", None),
        ("surge", 9, 3, hours_before_end(-2), None, "alpha", 1.5),
        ("surge", None, 3, hours_before_end(-2.001), None, "alpha", 1.5),
        ("surge", 1, 3, hours_before_end(113), 0.5, "alpha", None),
        ("surge", 5000, 5003, hours_before_end(113.001), None, "alpha", 1.5),
        ("maintenance", 1, 3, hours_before_end(10), 0.5, "alpha", None),
        ("Outage", 1, 3, hours_before_end(10), 0.5, "stuck", None),
        (None, 1, 3, hours_before_end(10), 0.5, "stuck", None),
        ("outage", 1, 3, None, 0.5, "sparse", None),
        ("outage", 1, 3, hours_before_end(-9000), 0.5, SPECIAL_CHARS_NAME, None),
        ("outage", 1, 3, hours_before_end(10), 0.5, None, None),
        ("outage", 1, 3, hours_before_end(10), 0.5, "nowhere", None),
    ]
    rows_with_ids = [(incident_id, *row) for incident_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[:2] * 3


def _issued_forecast_rows():
    rows = []
    runs = [
        ("alpha", "planners", 60),
        ("alpha", "planners", 50),
        ("alpha", "planners", 50),
        ("alpha", "supplier", 60),
        ("sparse", "supplier", 100),
        ("sparse", "Supplier", 100),
        ("gappy", "planners", 110),
        ("dense", "planners", 55),
        ("stuck", "planners", 10),
        ("nowhere", "planners", 60),
    ]
    for run_id, (pop, name, issue_offset) in enumerate(runs):
        for step in range(1, 31):
            value = 0.0 if pop == "sparse" else 280.0 + step + run_id
            bounds = [
                (value - 40, value + 40),
                (value + 1, value),
                (None, value),
                (-INF, value),
            ]
            if run_id == 2 and step < 4:
                value = (None, NAN, INF)[step - 1]
            target_time = hours_before_end(issue_offset - step)
            rows.append(
                (
                    run_id,
                    pop,
                    name,
                    hours_before_end(issue_offset),
                    step,
                    target_time,
                    value,
                    *bounds[step % 4],
                )
            )
    return rows + rows[::9]


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, in the column order of its declared schema."""
    return {
        "telemetry": _telemetry_rows(),
        "incidents": _incident_rows(),
        "issued_forecasts": _issued_forecast_rows(),
        "sites": [
            ("alpha", 300.0, 0.2, 0.1, 500.0, "north", "core"),
            (SPECIAL_CHARS_NAME, 100.0, 2.5, None, 100.0, "north", "core"),
            ("stuck", 1.0, -0.5, -1.0, 0.05, "unknown", "Core"),
            ("sparse", NAN, -1.0, 0.2, 10.0, None, None),
            ("gappy", 40.0, NAN, 0.2, 0.0, "all", "edge"),
            ("dense", None, 0.0, 0.0, 5000.0, "south", "core"),
            ("retired", 90.0, None, 0.3, INF, "south", "edge"),
            ("never built", 10.0, 0.1, 0.1, 20.0, "south", "core"),
        ],
        "subscriber_counts": [
            (1, "alpha", date(2025, 12, 10), 1000),
            (3, "alpha", date(2025, 12, 20), 1300),
            (2, "alpha", date(2025, 12, 20), 1200),
            (4, "alpha", date(2025, 12, 20), None),
            (5, "alpha", date(2026, 1, 2), 0),
            (6, "alpha", date(2027, 1, 1), 9000),
            (7, "nowhere", date(2025, 1, 1), 5),
        ],
        "holidays": [(date(2025, 12, 27),), (date(2025, 12, 27),), (date(2030, 1, 1),)],
        "demand_events": [
            (None, hours_before_end(10), hours_before_end(8), 1, "fixture"),
            ("north", hours_before_end(9.5), hours_before_end(7.25), 2, "fixture"),
            ("north", hours_before_end(20), None, 3, "fixture"),
            (
                "south",
                hours_before_end(3),
                datetime(9000, 1, 1, tzinfo=UTC),
                4,
                "release",
            ),
            ("south", hours_before_end(40), hours_before_end(45), 5, "release"),
            (None, hours_before_end(60.25), hours_before_end(60.75), 6, "release"),
            (None, hours_before_end(-158), hours_before_end(-160.5), 7, "fixture"),
            ("north", hours_before_end(-0.5), hours_before_end(-1), 8, "release"),
            (
                "south",
                hours_before_end(-9),
                datetime(9000, 1, 1, tzinfo=UTC),
                9,
                "unheard of",
            ),
            (None, hours_before_end(-9), None, 10, "release"),
        ],
        "forecast_requests": [
            (1, "alpha", "seasonal_naive", None),
            (2, "alpha", "sarima", 24),
            (3, "alpha", "sarima", 168),
            (4, "length 168", "sarima", 24),
            (5, "stuck", "gbt", 30),
            (6, "alpha", "gbt", 24),
            (7, "length 168", "gbt", 24),
            (8, "alpha", "SARIMA", 24),
            (9, "alpha", None, 24),
            (10, "alpha", "gbt", 23),
            (11, "alpha", "gbt", 2**31 - 1),
            (12, None, "gbt", 24),
            (13, "blank", "sarima", 24),
        ],
        "events": [
            (hours_before_end(5.5), "view", 1.5),
            (hours_before_end(5.5), "view", NAN),
            (hours_before_end(1), "View", None),
            (hours_before_end(90), None, 1.0),
            (None, "click", 1.0),
        ],
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet; tables without rows are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
