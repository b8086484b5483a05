"""Known-answer tests on inputs simple enough to compute the expected results by hand.

In the shared dataset, two sites report six weeks of constant traffic, 100 at a and 50 at b. Both
have an outage in hour 900. Site a also has a small spike in hour 400, and a surge in hour 1000,
during a sports fixture on a Sunday holiday.
"""

import math
from datetime import date

import numpy as np
import pytest

from peakwatch.catalog import JOBS
from peakwatch.functions import utc
from peakwatch.operators import (
    blending,
    capacity,
    cold_start,
    hierarchy,
    history,
    quality,
)
from peakwatch.operators.series import regular_series
from tests import awkward_network
from tests.support import (
    at,
    make_hourly_readings,
    make_input_df,
    collect_sorted_rows,
    make_series_df,
    telemetry,
)

ANOMALOUS_READINGS = {
    ("a", 400): 103.0,
    ("a", 900): 10.0,
    ("a", 1000): 150.0,
    ("b", 900): 20.0,
}
HOLIDAY = date(2024, 2, 11)

# Site b's planned growth rate doubles its traffic in a year.
WEEKLY_GROWTH = 2 ** (7 / 365.25)

TABLES = {
    "telemetry": [
        (
            hour + 10_000 * level,
            at(hour),
            pop,
            ANOMALOUS_READINGS.get((pop, hour), float(level)),
            at(hour),
        )
        for pop, level in (("a", 100), ("b", 50))
        for hour in range(1008)
    ],
    "sites": [
        ("a", 100.0, 0.0, 0.5, 120.0, "north"),
        ("b", 50.0, 1.0, 0.0, 100.0, "north"),
    ],
    "incidents": [
        (1, "outage", 900, 902, at(901), 0.5, "a", None),
        (2, "surge", 901, 903, at(400), None, "a", 3.0),
    ],
    "issued_forecasts": [
        *(
            (1, "a", "planners", at(889), n, at(889 + n), 98.0, 95.0, 105.0)
            for n in range(1, 25)
        ),
        *(
            (2, "b", "planners", at(1006), n, at(1006 + n), 54.0, 53.0, 55.0)
            for n in (1, 2)
        ),
    ],
    "subscriber_counts": [(1, "a", date(2024, 1, 2), 1000), (2, "a", HOLIDAY, 2000)],
    "holidays": [(HOLIDAY,)],
    "demand_events": [
        ("north", at(999.5), at(1000.5), 1, "fixture"),
        (None, at(1168), at(1169), 2, "fixture"),
    ],
}


def hours_predicate(*hours):
    return f"unix_seconds(timestamp) IN ({', '.join(str(at(hour).timestamp()) for hour in hours)})"


def assert_rows(actual, expected):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


@pytest.fixture(scope="module")
def simple_dir(tmp_path_factory):
    return awkward_network.write(tmp_path_factory.mktemp("simple"), TABLES)


def test_fit_growth_recovers_known_growth_and_weekend_uplift(spark):
    hours = np.arange(500)
    traffic = 80 * 1.3 ** (hours / 8766) * np.where(hours // 24 % 7 >= 5, 1.2, 1)
    traffic[24:48] *= 9
    holidays = make_input_df(spark, "holidays", [(date(2024, 1, 2),)])
    fitted = capacity.fit_growth(
        make_hourly_readings(spark, {"a": traffic}), holidays, min_hours=336
    )
    assert_rows(collect_sorted_rows(fitted), [("a", 476, 80.0, 0.3, 0.2)])


def test_staggered_site_peaks_reduce_coincidence_factor(spark):
    sites = make_input_df(spark, "sites", [("a", None, None, None, None, "north")])
    peaks = hierarchy.coincident_peaks(
        make_series_df(spark, a=[1, 6, 4], b=[2, 2, 4]), sites
    )
    assert collect_sorted_rows(
        peaks, "node", "n_pops", "peak_ts", "peak_gbps", "coincidence_factor"
    ) == [
        ("all", 2, at(1), 8, 0.8),
        ("north", 1, at(1), 6, 1),
        ("unknown", 1, at(2), 4, 1),
    ]


def test_detects_level_shift_date_and_ignores_transient_fault(spark):
    faulty = np.full(600, 100)
    faulty[250:258] = 0
    series = make_series_df(spark, stepped=[100] * 240 + [150] * 360, faulty=faulty)
    counts = [
        (1, "stepped", date(2024, 1, 4), 10),
        (2, "stepped", date(2024, 1, 17), 14),
    ]
    shifts = history.detect_level_shifts(
        series, make_input_df(spark, "subscriber_counts", counts), 7, 1.1
    )
    assert collect_sorted_rows(shifts) == [
        ("stepped", date(2024, 1, 11), 100, 150, 1.5, 1.4)
    ]


@pytest.mark.parametrize(
    ("threshold", "counts"), [(2.0, (3, 3)), (3.5, (2, 1)), (5.0, (1, 0))]
)
def test_self_calibrated_counts_at_each_threshold(spark, tmp_path, threshold, counts):
    # The residuals have median 10 and MAD 1, so a z-score of 3.5 is 5.1891 from the median.
    residuals = 10 + np.array([-1, 1] * 165 + [-8, -5.19, -5.18, 3, 5.18, 5.19])
    values = [100.0] * 168 + (100 + residuals).tolist()
    rows = [(n, at(n), "a", value, at(n)) for n, value in enumerate(values)]
    data_dir = awkward_network.write(tmp_path, {"telemetry": rows})
    result = JOBS["anomaly_self_calibrated"](spark, data_dir, threshold=threshold)
    actual = collect_sorted_rows(
        result, "median", "scale", "n_anomalies", "n_outages", "n_surges"
    )
    assert_rows(actual, [(10.0, 1.4826, sum(counts), *counts)])


def test_catalog_sorts_by_code_point_and_includes_sites_without_timestamps(spark):
    # UTF-16 order would put the emoji before the fullwidth z. NFC and NFD e-acute are distinct sites.
    names = ["", " a", "B", "a", "a ", "e\u0301", "z", "\u00e9", "ｚ", "😀"]
    rows = [(name, 1, 1.0) for name in reversed(names) if name != "z"]
    rows += [("a", 7, None), ("a", -2, 1.0), ("a", None, 1.0), (None, 9, 1.0)]
    rows += [("z", None, 1.0)] * 2
    extents = {"a": (4, at(-2), at(7)), "z": (2, None, None)}
    assert collect_sorted_rows(quality.series_catalog(telemetry(spark, rows))) == [
        (name, position, *extents.get(name, (1, at(1), at(1))))
        for position, name in enumerate(names, start=1)
    ]


def test_catalog_positions_are_contiguous_across_partitions(spark):
    names = [f"site {number}" for number in range(3000)]
    readings = telemetry(spark, [(name, 0, 1.0) for name in names]).repartition(7)
    catalog = quality.series_catalog(readings).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    pops, positions, partition_ids = zip(
        *collect_sorted_rows(catalog, "pop", "sort_position", "task")
    )
    assert list(pops) == sorted(names) and list(positions) == list(range(1, 3001))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


def test_infers_frequency_from_gaps_between_distinct_timestamps(spark):
    hours = {
        "even": [0.5, 0, 0.25, 0.25, None],
        "gappy": [0, 0.25, 2.25],
        "jittery": [0, 2, 4 + 1e-6 / 3600],
        "lone": [3, 3],
        "pair": [0, 0.5],
        "timeless": [None],
    }
    readings = telemetry(
        spark, [(pop, hour, None) for pop in hours for hour in hours[pop]]
    )
    assert collect_sorted_rows(quality.infer_frequency(readings)) == [
        ("even", 3, 900, 900, True, 900),
        ("gappy", 3, 900, 7200, False, 3600),
        ("jittery", 3, 7200, 7200.000001, False, 3600),
        ("lone", 1, None, None, False, 3600),
        ("pair", 2, 1800, 1800, False, 3600),
    ]


def test_blend_weights_sources_by_errors_on_prior_days(spark):
    # First-day absolute errors are 1 for the planners and 2 for the supplier, giving 4:1 weights.
    forecasts = {
        "planners": {22: 11, 23: 9, 24: 20, 25: 20, 25.5: 7},
        "supplier": {23: 12, 24: 30, 25: 30},
        "newcomer": {25: 70},
    }
    rows = [
        (2, "a", source, at(20), 1, at(hour), float(value))
        for source, values_by_hour in forecasts.items()
        for hour, value in values_by_hour.items()
    ]
    rows += [rows[0], (1, "a", "supplier", at(20), 1, at(24), 99.0)]
    rows += [(3, "a", "supplier", at(21), 1, at(24), math.nan)]
    observed = {22: 10.0, 23: 8.0, 23.5: 12.0, 24: 30.0}
    readings = telemetry(
        spark, [("a", hour, value) for hour, value in observed.items()]
    )
    assert_rows(
        collect_sorted_rows(
            blending.blend(
                make_input_df(spark, "issued_forecasts", rows), readings
            ).drop("pop")
        ),
        [
            (at(22), 1, False, 11.0, 10),
            (at(23), 2, False, 10.5, 10),
            (at(24), 2, True, 22.0, 30),
            (at(25), 3, False, 40.0, None),
            (at(25.5), 1, True, 7.0, None),
        ],
    )


def test_cold_start_scales_median_peer_profile_to_site_level(spark):
    # The four active peers' median normalised profile is 0.5 in even hours and 1.5 in odd hours.
    peers = {"a": [1, 3], "b": [40, 160], "c": [6, 14], "d": [5, 15], "idle": [0, 0]}
    existing = {pop: pattern * 100 for pop, pattern in peers.items()}
    existing |= {"retired": [9, 1] * 90, "closed": [1] * 100}
    rows = [
        (pop, hour, float(y))
        for pop in existing
        for hour, y in enumerate(existing[pop])
    ]
    new_site_rows = [
        ("night", 198, 4.0),
        ("lagging", 174, 1.0),
        ("lagging", 175, 5.0),
        ("gone", 174, 1.0),
    ]

    def forecast(rows):
        series = regular_series(telemetry(spark, rows))
        return collect_sorted_rows(
            cold_start.forecast_from_weekly_profile(
                series, utc.timestamp_literal(at(199)), horizon=2
            )
        )

    assert_rows(
        forecast(rows + new_site_rows),
        [
            ("lagging", at(200), 2, 3.0, 1.5),
            ("lagging", at(201), 2, 3.0, 4.5),
            ("night", at(200), 1, 8.0, 4.0),
            ("night", at(201), 1, 8.0, 12.0),
        ],
    )
    assert forecast(new_site_rows[:1]) == [
        ("night", at(hour), 1, None, None) for hour in (200, 201)
    ]
