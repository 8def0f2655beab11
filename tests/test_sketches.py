"""Test sketch estimates against exact results at cardinalities that exceed sketch capacity."""

import random
from datetime import date, timedelta

import pytest

from tests.support import parse_utc, rows, run_sql, write_tables
from weirline.plans import sketches, sketches_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(6)
    keys = [f"S{rng.randrange(60_000)}" for _ in range(90_000)]
    keys += ["flood"] * 8_000 + ["just in"] * 1_010 + ["just out"] * 490
    days = [parse_utc("2024-04-01") + timedelta(days=n) for n in (0, 1, 6, 7, 20)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        measurement_log=[
            (n, key, None, rng.choice(days)) for n, key in enumerate(keys)
        ],
        measurement_history=[
            (n, None, days[0], "Q", rng.expovariate(1)) for n in range(90_000)
        ],
    )


@pytest.fixture(params=["crowded_dir", "dirty_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles(spark, data_dir):
    estimates = rows(sketches.measuring_quantiles_approx(spark, data_dir))
    exact_rows = rows(run_sql(sketches_sql.DAILY_VALUES, data_dir))
    for estimate, (measurement_type, day, values) in zip(
        estimates, exact_rows, strict=True
    ):
        assert estimate[:3] == (measurement_type, day, len(values))
        for probability, quantile in zip(sketches.QUANTILES.values(), estimate[3:]):
            assert (
                sum(x < quantile for x in values)
                <= (probability + 0.002) * len(values) + 1
            )
            assert (
                sum(x <= quantile for x in values)
                >= (probability - 0.002) * len(values) - 1
            )


def test_active_stations(spark, data_dir):
    estimates = rows(sketches.active_stations_approx(spark, data_dir))
    exact_rows = rows(run_sql(sketches_sql.ACTIVE_STATIONS, data_dir))
    for estimate, expected in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_stored_sketches_estimate_distinct_count_over_date_range(
    spark, crowded_dir, tmp_path
):
    sketches.active_stations_approx(spark, crowded_dir, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "daily_stations"))
    [(estimate,)] = rows(
        sketches.estimate_distinct_stations(
            sketches_df, date(2024, 1, 1), date(2024, 12, 31)
        )
    )
    exact_count = run_sql(sketches_sql.RECORDS_PER_STATION, crowded_dir).num_rows
    assert estimate == pytest.approx(exact_count, rel=0.03)


def test_busiest_stations(spark, data_dir):
    exact_counts = dict(rows(run_sql(sketches_sql.RECORDS_PER_STATION, data_dir)))
    total = sum(exact_counts.values())
    heavy_hitters = rows(sketches.busiest_stations_approx(spark, data_dir))
    assert {code for code in exact_counts if exact_counts[code] > total / 100} <= {
        row[0] for row in heavy_hitters
    }
    for code, estimate, total_records in heavy_hitters:
        assert total_records == total
        assert exact_counts[code] >= total / 200 >= abs(estimate - exact_counts[code])
