"""End-to-end tests on a small dataset with hand-calculated expected outputs."""

import pytest

from tests.support import make_measurement, make_registration, rows, write_tables
from weirline.application import StationApp
from weirline.folders import Folder
from weirline.plans.balances import flow_balance
from weirline.plans.rebuild import station_app_rebuild
from weirline.streaming.station_app import station_app_stream

MEASUREMENTS = [
    make_measurement(0, "A", 10.9, date="2020-09-01T10:00:00.500Z"),
    make_measurement(1, "B", 7.0, "pH"),
    make_measurement(2, "A", "7.01", "pH"),
    make_measurement(3, "A", "5.99", date="2020-09-01T09:59:59Z"),
    make_measurement(4, "C", 9.0, "Ph"),
    make_measurement(5, "B", -3.7, date="2020-09-01T10:00:02.000999Z"),
    make_measurement(6, "Z", 1.0, date="1969-12-31T23:59:59Z", code="OTHER"),
    make_measurement(7, None, 4.0, code="A"),
    make_measurement(8, "B", "abc", date="2020-09-01T10:00:03.120Z"),
    make_measurement(9, "B", 1, date="2020-09-01"),
]
REGISTRY = [
    make_registration(0, "A", "40.5", "-1.5"),
    make_registration(1, "B", "41.25", "-2.75", extra=1),
    make_registration(2, "C", "42", "-3"),
    make_registration(3, "A", 43.0, None),
    make_registration(4, None, "1", "1"),
]


def make_balance_json(code, count, total, date, extra_fields=""):
    fields = (
        f'"code":"{code}","count":{count},"measuring":{total},"date_measuring":"{date}"'
    )
    return "{" + fields + extra_fields + "}"


@pytest.mark.parametrize("run", [station_app_rebuild, station_app_stream])
def test_application_writes_expected_outputs(spark, tmp_path, run):
    data_dir = write_tables(
        tmp_path / "in", measurement_log=MEASUREMENTS[::-1], registry_log=REGISTRY
    )
    run(spark, data_dir, str(tmp_path / "out"))
    app = StationApp.current(Folder(spark, tmp_path / "out"))

    def read_messages(feed):
        return rows(feed.read().select("log_offset", "record_key", "payload"))

    balance_a = ("A", 2, 15, "2020-09-01T10:00:00.500Z")
    balance_b = ("B", 2, -3, "2020-09-01T10:00:03.120Z")
    balance_z = ("Z", 1, 1, "1970-01-01T00:00:00Z")
    assert read_messages(app.flow_feed) == [
        MEASUREMENTS[n][:3] for n in (0, 3, 5, 6, 7, 8)
    ]
    assert read_messages(app.high_ph_feed) == [MEASUREMENTS[2][:3]]
    assert read_messages(app.balance_changelog) == [
        (0, "A", make_balance_json("A", 1, 10, "2020-09-01T10:00:00.500Z")),
        (3, "A", make_balance_json(*balance_a)),
        (5, "B", make_balance_json("B", 1, -3, "2020-09-01T10:00:02Z")),
        (6, "Z", make_balance_json(*balance_z)),
        (8, "B", make_balance_json(*balance_b)),
    ]
    assert rows(app.balances.read()) == [balance_a, balance_b, balance_z]
    assert rows(app.registry.read()) == [
        ("A", "43.0", None, 3),
        ("B", "41.25", "-2.75", 1),
        ("C", "42", "-3", 2),
    ]
    assert rows(app.enriched.read()) == [
        (*balance_a, {"lat": "43.0", "lon": None}),
        (*balance_b, {"lat": "41.25", "lon": "-2.75"}),
    ]
    assert rows(app.enriched_messages.read()) == [
        ("A", make_balance_json(*balance_a, ',"location":{"lat":"43.0","lon":null}')),
        (
            "B",
            make_balance_json(*balance_b, ',"location":{"lat":"41.25","lon":"-2.75"}'),
        ),
    ]
    assert rows(app.quarantine.read()) == [
        ("measurement_log", *MEASUREMENTS[9][:3], "bad_date"),
        ("registry_log", *REGISTRY[4][:3], "missing_code"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_clamp_to_int32_and_sums_wrap_on_overflow(spark, tmp_path, ansi):
    values_by_code = {
        "high": [1e10],
        "low": ["-1e999"],
        "up": [2**31 - 1, 1],
        "down": [-(2**31), -1.9],
    }
    readings = [
        (code, value) for code in values_by_code for value in values_by_code[code]
    ]
    data_dir = write_tables(
        tmp_path,
        measurement_log=[
            make_measurement(n, *reading) for n, reading in enumerate(readings)
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert dict(rows(flow_balance(session, data_dir).select("code", "measuring"))) == {
        "high": 2**31 - 1,
        "low": -(2**31),
        "up": -(2**31),
        "down": 2**31 - 1,
    }
