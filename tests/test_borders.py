"""Boundary-condition tests for each job, with hand-computed expected rows."""

import json
import math
from datetime import date, timedelta

import pytest

from tests.support import (
    NOON,
    parse_utc,
    make_measurement,
    make_registration,
    rows,
    write_tables,
)
from weirline.plans import audits, balances, history, network, registry, sensors
from weirline.streaming import alerts, hours

DAY, NEXT_DAY = date(2024, 4, 1), date(2024, 4, 2)
ONE_MICROSECOND = timedelta(microseconds=1)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def hour(number: float):
    return parse_utc("2024-04-01") + timedelta(hours=number)


def make_flow_series(*points, code="A", label="Q") -> list[tuple]:
    return [(code, time, label, float(value)) for time, value in points]


def make_equator_registry(**metres_east: float) -> list[tuple]:
    locations = enumerate(metres_east.items())
    return [
        make_registration(n, code, "0", repr(metres / METRES_PER_DEGREE))
        for n, (code, metres) in locations
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job and return its rows with floats rounded. Readings get sequential IDs and are written twice."""

    def run(job, readings=(), **logs):
        history_rows = [
            (reading_id, *reading) for reading_id, reading in enumerate(readings)
        ]
        result = rows(
            job(
                spark,
                write_tables(tmp_path, measurement_history=history_rows * 2, **logs),
            )
        )
        return [
            tuple(round(v, 3) if isinstance(v, float) else v for v in row)
            for row in result
        ]

    return run


def test_daily_rollup(run):
    readings = make_flow_series(
        (hour(0), 1),
        (hour(24) - ONE_MICROSECOND, 3),
        (hour(24), 9),
        (hour(1), math.inf),
    )
    readings += make_flow_series((hour(0), 8), code="B")
    assert run(history.measurement_daily_rollup, readings) == [
        (DAY, "Q", "A", 2, 1, 3, 2, 1.414),
        (DAY, "Q", "B", 1, 8, 8, 8, None),
        (DAY, "Q", None, 3, 1, 8, 4, 3.606),
        (NEXT_DAY, "Q", "A", 1, 9, 9, 9, None),
        (NEXT_DAY, "Q", None, 1, 9, 9, 9, None),
    ]


def test_latest_readings(run):
    readings = make_flow_series((hour(2), 1), (hour(2), 2), (hour(1), 3))
    readings += [("A", hour(3), "Ph", 6.0), ("A", hour(9), "q", 5.0)]
    latest = run(history.station_latest_readings, readings)
    assert latest == [("A", 2, None, 6, *[None] * 5, hour(3))]


def test_top_flow_stations(run):
    readings = [(code, hour(n), "Q", 5.0) for code in "aABCDEFGHIJ" for n in (2, 1)]
    top = run(
        history.top_flow_stations,
        readings,
        registry_log=[make_registration(1, "A", "1", "2")],
    )
    assert top[:2] == [
        (DAY, 1, "A", 5, hour(1), "1", "2"),
        (DAY, 2, "B", 5, hour(1), None, None),
    ]
    assert "".join(row[2] for row in top) == "ABCDEFGHIJ"


def test_daily_volume_splits_twelve_hour_interval_at_midnight(run):
    readings = make_flow_series(
        (hour(18), 99), (hour(18), 0), (hour(30), 4), (hour(42) + ONE_MICROSECOND, 4)
    )
    assert run(history.flow_daily_volume, readings) == [
        ("A", DAY, 21_600, 21_600),
        ("A", NEXT_DAY, 21_600, 64_800),
    ]


def test_hourly_resample_interpolates_gaps_up_to_twelve_hours(run):
    readings = make_flow_series(
        (hour(0), 7), (hour(0), 0), (hour(12), 24), (hour(24) + ONE_MICROSECOND, 0)
    )
    assert run(history.flow_hourly_resample, readings) == [
        ("A", hour(n), 2 * n, 0 < n < 12) for n in range(13)
    ]


def test_moving_average_excludes_reading_exactly_one_day_old(run):
    readings = make_flow_series(
        (hour(0), 100), (hour(0) + ONE_MICROSECOND, 2), (hour(24), 3), (hour(24), 4)
    )
    assert [row[3:] for row in run(history.flow_moving_average, readings)] == [
        (1, 100),
        (2, 51),
        (3, 3),
        (3, 3),
    ]


def test_high_ph_episode_ends_when_ph_is_exactly_seven(run):
    points = (hour(0), 7.5), (hour(99), 9), (hour(99), 7), (hour(100), 7.01)
    readings = make_flow_series(*points, label="pH")
    assert run(sensors.high_ph_episodes, readings) == [
        (0, "A", hour(0), hour(99), 2, 9, hour(99)),
        (3, "A", hour(100), hour(100), 1, 7.01, None),
    ]


def test_flow_asof_join_tolerance_includes_exactly_six_hours(run):
    points = (hour(0), 8), (hour(6), 8), (hour(6) + ONE_MICROSECOND, 8), (hour(1), 7)
    readings = make_flow_series(*points, label="pH")
    assert run(
        sensors.high_ph_flow_asof,
        readings + make_flow_series((hour(0), 2), (hour(0), 1)),
    ) == [
        (0, "A", hour(0), 8, 5, hour(0), 1),
        (1, "A", hour(6), 8, 5, hour(0), 1),
        (2, "A", hour(6) + ONE_MICROSECOND, 8, None, None, None),
    ]


def test_reporting_gap_must_exceed_three_times_typical_interval(run):
    times = [*map(hour, (0, 1, 1, 2, 5)), hour(8) + ONE_MICROSECOND]
    assert run(
        sensors.reporting_gaps, make_flow_series(*((time, 1) for time in times))
    ) == [("A", "Q", hour(5), hour(8) + ONE_MICROSECOND, 3_600_000_000)]


def test_outlier_detection_requires_ten_readings(run):
    points = [
        (hour(n), value)
        for n, value in enumerate([4.45, -4.44, -1, -1, 0, 0, 0, 1, 1, 1])
    ]
    readings = make_flow_series(*points) + make_flow_series(*points[:9], code="B")
    assert run(sensors.measurement_outliers, readings) == [
        (0, "A", "Q", hour(0), 4.45, 0, 1)
    ]


def test_stuck_sensor_requires_six_equal_readings(run):
    values = [2] * 5 + [0.0, -0.0, math.nan, 0, 0, 0, 0]
    readings = make_flow_series(
        *((hour(n // 2), value) for n, value in enumerate(values))
    )
    assert run(sensors.stuck_sensors, readings) == [
        (5, "A", "Q", 0, hour(2), hour(5), 6)
    ]


def test_join_coverage(run):
    log = [make_measurement(n, code, 1) for n, code in enumerate("Aaa")] + [
        make_measurement(9, "B", 8, "pH")
    ]
    stations = [make_registration(n, code, None, None) for n, code in enumerate("ABB")]
    assert run(audits.join_coverage, measurement_log=log, registry_log=stations) == [
        ("B", "no_flow", 0, 2),
        ("a", "unregistered", 2, 0),
    ]


def test_precision_audit(run):
    log = [
        make_measurement(n, "A", value)
        for n, value in enumerate([2**31 - 0.5, 2**31, -1.25, "n/a"])
    ]
    assert run(audits.balance_precision_audit, measurement_log=log) == [
        ("A", 4, 1, 1, 2**32 - 3, -3, True, 0.75)
    ]


def balance_log(*counts) -> list[tuple]:
    payloads = (json.dumps({"code": "A", "count": count}) for count in counts)
    return [
        (offset, "other", payload, parse_utc(NOON))
        for offset, payload in enumerate(payloads)
    ]


def test_balance_log_continuity(run):
    log = balance_log(1, 2.9, "2", None, 6, "junk", 1)
    assert run(audits.balance_log_continuity, balance_log=log) == [
        ("A", 5, 1, 1, 1, 1, 3)
    ]


def test_latest_balance_uses_last_valid_record(run):
    log = balance_log(9, 1, 2**31)
    assert run(balances.balance_latest, balance_log=log) == [("A", 1, None, None, 1)]


def test_key_code_mismatch(run):
    messages = [
        ("A", "A", "Q"),
        ("A", "a", "Q"),
        (None, None, "Q"),
        ("A", "a", "T"),
        (None, "A", "Q"),
    ]
    log = [
        make_measurement(n, key, 1, label, code=code)
        for n, (key, code, label) in enumerate(messages)
    ]
    assert run(audits.key_code_mismatch, measurement_log=log) == [
        ("A", "a", 2, 1, 1, 3),
        (None, "A", 1, 1, 4, 4),
    ]


def test_label_census(run):
    messages = [
        ("A", 7, "Ph"),
        ("A", "7.1", "Ph"),
        (None, 8, " q "),
        ("A", 8, "pH"),
        ("B", 1, None),
    ]
    log = [make_measurement(n, *message) for n, message in enumerate(messages)]
    assert run(audits.label_census, measurement_log=log) == [
        (" q ", 1, 0, 1, "Q"),
        ("Ph", 2, 1, 1, "pH"),
        ("pH", 1, 1, 1, None),
        (None, 1, 1, 0, None),
    ]


@pytest.mark.parametrize("depth", [1, 1200, 20_000])
def test_payload_field_census_handles_deeply_nested_json(run, depth):
    note = "[" * depth + "]" * depth
    payload = f'{{"note":{note},"a":"0","b":-1e3,"c":null,"d":true,"e":{{"x":1}}}}'
    log = [
        (1, None, payload, parse_utc(NOON)),
        (2, None, payload[:-1], parse_utc(NOON)),
    ]
    field_types = dict(
        a="string", b="number", c="null", d="boolean", e="object", note="array"
    )
    assert run(audits.payload_field_census, registry_log=log) == [
        ("registry_log", *field, 1, 1, 1) for field in field_types.items()
    ]


def test_late_arrival_threshold_excludes_exactly_one_hour(run):
    times = ["11:00:00", "11:00:00", "10:59:59.999", "12:30:00"]
    log = [
        make_measurement(n, "A", 1, "T", f"2024-04-01T{time}Z")
        for n, time in enumerate(times)
    ]
    assert run(audits.late_arrivals, measurement_log=log) == [
        ("A", 4, 1, 1, 1, 3_600_001)
    ]


def test_registry_history_compares_coordinates_as_strings(run):
    latitudes = ["1.5", "1.5", "1.50", "1.5"]
    log = [
        make_registration(n, "A", latitude, None)
        for n, latitude in enumerate(latitudes)
    ]
    assert run(registry.registry_history, registry_log=log) == [
        ("A", 1, "1.5", None, 0, 2, parse_utc(NOON), 2),
        ("A", 2, "1.50", None, 2, 3, parse_utc(NOON), 1),
        ("A", 3, "1.5", None, 3, None, parse_utc(NOON), 1),
    ]


def test_location_check(run):
    locations = [("A", "1", "1"), ("A", None, "x"), ("B", "7,4", "999")]
    locations += [("C", 90.001, 0), ("D", " -90 ", 180)]
    log = [make_registration(n, *location) for n, location in enumerate(locations)]
    assert run(registry.registry_location_check, registry_log=log) == [
        ("A", "missing", None, None),
        ("B", "not_numeric", None, None),
        ("C", "out_of_range", None, None),
        ("D", "ok", -90, 180),
    ]


def test_location_asof_join_uses_highest_offset_already_received(run):
    registry_updates = [
        make_registration(n, "A", str(n), "0", f"2024-04-0{day}")
        for n, day in enumerate("325")
    ]
    log = [
        make_measurement(day, "A", 8, "pH", received=f"2024-04-0{day}")
        for day in (1, 4, 5)
    ]
    assert run(
        registry.high_ph_location_asof,
        measurement_log=log,
        registry_log=registry_updates,
    ) == [
        (1, "A", 8, None, None, None),
        (4, "A", 8, 1, "1", "0"),
        (5, "A", 8, 2, "2", "0"),
    ]


def test_balances_by_type(run):
    log = [
        make_measurement(n, "A", value, "T")
        for n, value in enumerate([-1.9, "x", None])
    ]
    log.append(make_measurement(4, "A", 5, "t", "1969-12-31T23:59:59Z"))
    assert run(balances.balance_by_type, measurement_log=log) == [
        ("A", "T", 2, -1, NOON),
        ("A", "t", 1, 5, "1970-01-01T00:00:00Z"),
    ]


def test_daily_snapshots_group_by_arrival_date(run):
    times = ["01T23:59:59.999999", "02T00:00", "02T12:00"]
    log = [
        make_measurement(-n, "A", 1.9, received=f"2024-04-{time}")
        for n, time in enumerate(times)
    ]
    assert run(balances.balance_daily_snapshots, measurement_log=log) == [
        ("A", DAY, 1, 1, 1, NOON),
        ("A", NEXT_DAY, 2, 3, 3, NOON),
    ]


def test_deduplicates_only_identical_payloads(run):
    log = [make_measurement(n, "A", value) for n, value in enumerate([5, 5, 5, 5.0])]
    assert run(balances.flow_balance_deduplicated, measurement_log=log) == [
        ("A", 2, 10, NOON, 2)
    ]


def test_registry_updates_precede_flow_on_timestamp_tie(run):
    log = [
        make_measurement(2, "A", 1, received="2024-03-01"),
        make_measurement(1, "A", 10),
    ]
    registry_updates = [
        make_registration(7, "A", "new", "0"),
        make_registration(6, "A", "old", "0", "2024-05-01"),
    ]
    assert run(
        balances.enriched_changelog, measurement_log=log, registry_log=registry_updates
    ) == [
        ("flow", 1, "A", 2, 11, NOON, "new", "0"),
        ("registry", 6, "A", 2, 11, NOON, "new", "0"),
        ("registry", 7, "A", 1, 1, NOON, "new", "0"),
    ]


def test_map_grid_floors_negative_coordinates(run):
    locations = [("A", "-0.25", "0.25"), ("B", "-0.01", "0.49"), ("C", "-0.26", "-0")]
    stations = [make_registration(n, *location) for n, location in enumerate(locations)]
    log = [make_measurement(n, code, 2**31 - 1) for n, code in enumerate("ABCC")]
    assert run(
        network.balance_map_grid, measurement_log=log, registry_log=stations
    ) == [
        (-2, 0, 1, 2, -2),
        (-1, 1, 2, 2, 2**32 - 2),
    ]


def test_nearest_stations_break_ties_by_code_within_ten_km_radius(run):
    stations = make_equator_registry(
        A=0, E=0, C=-500, B=500, D=500, Y=10_499.9, Z=20_500
    )
    nearest = run(network.nearest_stations, registry_log=stations)
    assert [row for row in nearest if row[0] in "AYZ"] == [
        ("A", 1, "E", 0),
        ("A", 2, "B", 500),
        ("A", 3, "C", 500),
        ("Y", 1, "B", 9999.9),
        ("Y", 2, "D", 9999.9),
    ]


def test_neighbour_correlation_requires_seven_overlapping_days(run):
    flows = {"A": [1, 2, 3, 4, 5, 6, 7], "B": [2, 1, 3, 4, 5, 7, 6], "C": [0.1] * 7}
    readings = [
        (code, hour(24 * day), "Q", float(flow))
        for code in flows
        for day, flow in enumerate(flows[code])
    ]
    readings += [("D", hour(24 * n), "Q", float(n)) for n in range(1, 8)]
    stations = make_equator_registry(A=0, B=4999, C=-2, D=0)
    assert run(network.neighbour_flow_correlation, readings, registry_log=stations) == [
        ("A", "B", 7, 0.929),
        ("A", "C", 7, None),
    ]


def test_high_ph_areas_are_connected_components_per_day(run):
    station_days = [("A", 1), ("B", 1), ("C", 1), ("A", 2), ("C", 2)]
    log = [
        make_measurement(n, code, 8, "pH", f"2024-04-0{day}T00:00:00Z")
        for n, (code, day) in enumerate(station_days)
    ]
    stations = make_equator_registry(A=0, B=9999, C=19_998)
    assert run(network.high_ph_areas, measurement_log=log, registry_log=stations) == [
        *((DAY, code, "A", 3) for code in "ABC"),
        *((NEXT_DAY, code, code, 1) for code in "AC"),
    ]


def make_hourly_log() -> list[tuple]:
    messages = [
        (-2.5, "Q", "00:59:59.9999"),
        ("x", "Q", "00:00:00"),
        (4.5, "Q", "01:00:00"),
    ]
    messages += [(7, "pH", "00:30:00"), (7.5, "pH", "01:59:59"), (9, "pH", "02:00:00")]
    return [
        make_measurement(n, "A", value, label, f"2024-04-01T{time}Z")
        for n, (value, label, time) in enumerate(messages)
    ]


def test_hourly_flow(run):
    assert run(hours.flow_hourly_stream, measurement_log=make_hourly_log()) == [
        ("A", hour(0), 2, -2, 0),
        ("A", hour(1), 1, 4, 4.5),
    ]


def test_hourly_alerts_require_both_high_ph_and_flow(run):
    assert run(hours.high_ph_flow_hours_stream, measurement_log=make_hourly_log()) == [
        ("A", hour(1), 1, 7.5, 1, 4)
    ]


def test_alerts_distinguish_unregistered_stations_from_missing_coordinates(run):
    log = [
        make_measurement(n, code, 7.01, "pH", "any date")
        for n, code in enumerate(["A", "B", None])
    ]
    stations = [
        make_registration(2, "A", None, "2"),
        make_registration(1, "A", "1", "1"),
    ]
    assert run(
        alerts.high_ph_alerts_stream, measurement_log=log, registry_log=stations
    ) == [
        (0, "A", 7.01, "any date", True, None, "2"),
        (1, "B", 7.01, "any date", False, None, None),
        (2, None, 7.01, "any date", False, None, None),
    ]
