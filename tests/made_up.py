"""Dirty test data for a small station network, skewed so one station sends half of all records.

All data is synthetic, including the deliberately corrupted messages.
"""

import json
import math
import random
from datetime import timedelta

from tests.support import parse_utc

BUSY = "BUSY"
STATIONS = [
    BUSY,
    *(f"S{n:02}" for n in range(14)),
    "s01",
    " S01",
    "",
    "Ñ1",
    "😀",
    "￮",
    'a"b\\',
]
LABELS = [*["Q"] * 10, *["pH"] * 5, "H1", "H1", "Ph", "q", " pH ", "T", None]
EDGE_CASE_VALUES = [
    7,
    "7.01",
    " 5.99 ",
    "+.5e1",
    -3.7,
    3e9,
    -1e30,
    "NaN",
    "7,4",
    "1d",
    "",
    None,
]
EDGE_CASE_DATES = [
    "1969-12-31T23:59:59.9995Z",
    "2036-02-29T00:00:00.123456789Z",
    "2023-02-29T00:00:00Z",
    "2024-04-01T24:00:00Z",
    "2024-04-01T10:00:00+02:00",
    "2024-04-01T10:00:00Z\n",
    "2024-04-01",
    None,
]
START_TIME = parse_utc("2024-03-30T00:00")


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    chance = random.Random(seed)
    history = _generate_history(chance)
    return {
        "measurement_log": _generate_log(
            chance, 1500, _random_measurement, hours=(0, 100)
        ),
        "registry_log": _generate_log(
            chance, 200, _random_registration, hours=(-2000, 100)
        ),
        "balance_log": _generate_log(chance, 300, _random_balance, hours=(-100, 0)),
        "measurement_history": history,
        "reading_reviews": [
            (
                n,
                chance.randrange(len(history)),
                chance.choice([True, False, False, None]),
                START_TIME,
            )
            for n in range(400)
        ],
        "broker_records": _generate_topic_dump(chance),
    }


def _random_station(chance: random.Random) -> str | None:
    return BUSY if chance.random() < 0.5 else chance.choice([*STATIONS, None])


def _maybe_edge_case(
    chance: random.Random, default: object, edge_cases: list
) -> object:
    return default if chance.random() < 0.85 else chance.choice(edge_cases)


def _random_measurement(chance, code, received) -> dict:
    measured_at = received - timedelta(
        minutes=_maybe_edge_case(chance, 0, [60, 61, 200, 3000, -500])
    )
    return {
        "code": _maybe_edge_case(chance, code, ["S02", None]),
        "date_measuring": _maybe_edge_case(
            chance, f"{measured_at:%Y-%m-%dT%H:%M:%S}Z", EDGE_CASE_DATES
        ),
        "type_measuring": chance.choice(LABELS),
        "measuring": _maybe_edge_case(
            chance, round(chance.uniform(4, 9), 2), EDGE_CASE_VALUES
        ),
    }


def _random_registration(chance, code, _) -> dict:
    latitude = chance.choice(["43.0", "43.00", "43.04", "43.1"])
    return {
        "code": "never heard" if code == "S03" else code,
        "latitude": _maybe_edge_case(chance, latitude, [43.02, None, "91"]),
        "longitude": _maybe_edge_case(
            chance, chance.choice(["-3.0", "-3.05"]), ["-3,1", " -3.01 ", ""]
        ),
    }


def _random_balance(chance, code, received) -> dict:
    return {
        "code": "retired" if code == "S04" else code,
        "count": _maybe_edge_case(
            chance, chance.randrange(5), [2**31 - 1, -(2**31), 2**31, "5", "x", None]
        ),
        "measuring": _maybe_edge_case(
            chance, chance.randrange(999), [2147483647.9, *EDGE_CASE_VALUES]
        ),
        "date_measuring": _maybe_edge_case(
            chance, f"{received:%Y-%m-%dT%H:%M:%S}Z", EDGE_CASE_DATES
        ),
    }


def _random_enriched_balance(chance, code, received) -> dict:
    edge_cases = [
        None,
        "",
        "here",
        5,
        [],
        {},
        {"lat": 43.5, "lon": None},
        {"lat": "1", "alt": None},
    ]
    location = _maybe_edge_case(
        chance, {"lat": str(chance.randrange(9)), "lon": "-3"}, edge_cases
    )
    return _random_balance(chance, code, received) | {"location": location}


def _generate_topic_dump(chance: random.Random) -> list[tuple]:
    """Generate broker records with three partitions per topic. Offsets may repeat within a partition."""
    topics = {
        "measurements": _random_measurement,
        "registry": _random_registration,
        "enriched": _random_enriched_balance,
    }
    records = [
        (topic, chance.randrange(3), offset // 9, *message)
        for topic, generate_fields in topics.items()
        for offset, *message in _generate_log(
            chance, 500, generate_fields, hours=(0, 100)
        )
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _generate_log(
    chance: random.Random, size: int, generate_fields, hours: tuple[int, int]
) -> list[tuple]:
    records = []
    for offset in chance.sample(range(-50, 5 * size), size):
        code = _random_station(chance)
        last_hour = hours[1] - 40 if code == "S05" else hours[1]
        received = START_TIME + timedelta(
            minutes=30 * chance.randrange(2 * hours[0], 2 * last_hour)
        )
        if records and chance.random() < 0.1:
            records.append((offset, *chance.choice(records)[1:]))
        else:
            payload = _generate_payload(chance, generate_fields(chance, code, received))
            records.append((offset, code, payload, received))
    return records


def _generate_payload(chance: random.Random, fields: dict) -> str | None:
    text = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    edge_cases = [
        None,
        "",
        "null",
        text[:-1],
        text + "x",
        text + text,
        text[:-1] + ",}",
        f"[{text}]",
        f" {text}\n",
        text.replace('"', "'"),
        text.replace('"Q"', r'"\u0051"').replace('"pH"', r'"p\u0048"'),
        text.replace('"code"', r'"c\u006fde"'),
        json.dumps(dict(reversed(fields.items())), indent=1),
        json.dumps(
            {name: value for name, value in fields.items() if chance.random() < 0.7}
        ),
        json.dumps(
            {"inner": {"code": "X", "type_measuring": "Q"}, "tags": [1, "}"]} | fields
        ),
        json.dumps(fields | {"ok": True, "note": 'a "Q" } \\ ' * 4000}),
    ]
    return _maybe_edge_case(chance, text, edge_cases)


def _generate_history(chance: random.Random) -> list[tuple]:
    readings = []
    for reading_id in range(6000):
        label = chance.choice(LABELS)
        time = parse_utc("2024-02-26T00:00") + timedelta(
            minutes=20 * chance.randrange(11 * 72)
        )
        edge_case_times = [
            None,
            time + timedelta(microseconds=1),
            time.replace(year=1968),
        ]
        value = 5.0 if time.day == 28 else round(chance.uniform(5, 9), 2)
        edge_case_values = [None, math.nan, math.inf, 0.0, -4.0, 900.0]
        time = _maybe_edge_case(chance, time, edge_case_times)
        value = _maybe_edge_case(chance, value, edge_case_values)
        readings.append((reading_id, _random_station(chance), time, label, value))
    return readings + chance.choices(readings, k=300)
