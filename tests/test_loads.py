"""Test that loads are idempotent and can run incrementally."""

import os

import pytest

from tests.made_up import generate_dirty_tables
from tests.support import assert_matches_sql, make_measurement, rows, write_tables
from weirline import schemas
from weirline.folders import Folder
from weirline.plans import loads, loads_sql, registry_sql
from weirline.sinks.landing import LandingTable
from weirline.sinks.tables import KeyedTable

INPUT_TABLES = generate_dirty_tables()
MEASUREMENTS = INPUT_TABLES["measurement_log"]


@pytest.fixture
def load(spark, tmp_path):
    def run_load(job, **tables):
        return job(
            spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
        )

    return run_load


def test_balance_merge_applies_each_measurement_exactly_once(
    load, dirty_dir, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    job = loads.balance_merge
    load(
        job, measurement_log=MEASUREMENTS[:700], balance_log=INPUT_TABLES["balance_log"]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        load(job, measurement_log=MEASUREMENTS[700:900])
    load(job, measurement_log=MEASUREMENTS[900:])
    assert_matches_sql(load(job), loads_sql.BALANCE_MERGE, dirty_dir)


def test_balance_merge_accepts_out_of_order_offsets(load):
    load(
        loads.balance_merge,
        measurement_log=[make_measurement(10, "A", 1), make_measurement(30, "A", 1)],
    )
    late_records = [make_measurement(20, "B", 5), make_measurement(25, "A", 100)]
    for merged_df in (
        load(loads.balance_merge, measurement_log=late_records),
        load(loads.balance_merge),
    ):
        assert rows(merged_df.select("code", "count", "measuring")) == [
            ("A", 3, 102),
            ("B", 1, 5),
        ]


def test_balance_merge_skips_processed_files(load, tmp_path):
    load(loads.balance_merge, measurement_log=[make_measurement(1, "A", 1)])
    # Corrupt the file so that rereading it would fail, preserving its size and timestamps.
    path = tmp_path / "in" / "measurement_log.parquet" / "part-0.parquet"
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    merged_df = load(loads.balance_merge, measurement_log=[make_measurement(2, "A", 1)])
    assert rows(merged_df.select("count")) == [(2,)]


def test_registry_merge_is_idempotent(spark, load, tmp_path, dirty_dir):
    load(loads.registry_merge, registry_log=INPUT_TABLES["registry_log"])
    rerun_df = load(loads.registry_merge)
    assert set(rows(rerun_df.select("outcome"))) == {("stale",), ("unchanged",)}
    table = KeyedTable(
        Folder(spark, tmp_path / "out" / "stations"), schemas.REGISTRY_SCHEMA, ["code"]
    )
    assert_matches_sql(table.read(), registry_sql.REGISTRY_LATEST, dirty_dir)


def test_landing_writes_each_record_exactly_once(
    spark, load, tmp_path, monkeypatch, dirty_dir
):
    original_move_to = Folder.move_to
    move_targets = []

    def fail_on_third_partition(folder, target):
        move_targets.append(target)
        if len(move_targets) == 3:
            raise OSError("made-up crash")
        original_move_to(folder, target)

    load(loads.measurement_landing, measurement_log=MEASUREMENTS[:700])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "move_to", fail_on_third_partition)
        load(loads.measurement_landing, measurement_log=MEASUREMENTS[700:])
    load(loads.measurement_landing)
    assert_matches_sql(
        load(loads.measurement_landing), loads_sql.MEASUREMENT_LANDING, dirty_dir
    )
    table = LandingTable(Folder(spark, tmp_path / "out"))
    offsets_df = (
        table.read()
        .select("log_offset")
        .union(table.read_quarantine().select("log_offset"))
    )
    assert rows(offsets_df) == sorted(record[:1] for record in MEASUREMENTS)
