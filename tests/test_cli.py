"""Tests for the command-line interface."""

import os
import signal

import pytest

from tests.support import NOON, parse_utc, make_measurement, rows, write_tables
from weirline import cli
from weirline.sinks.tables import KeyedTable


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    log = [make_measurement(1, "A", 2.5), make_measurement(2, "A", None)]
    data_dir = write_tables(tmp_path / "in", measurement_log=log)
    return lambda *args: cli.main(
        [*args, "--input", data_dir, "--output", str(tmp_path / "out")]
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert "station_app_stream" in capsys.readouterr().out


def test_report_is_saved_under_job_name(spark, run, tmp_path):
    assert run("flow_balance") == 0
    saved_df = spark.read.parquet(str(tmp_path / "out" / "flow_balance" / "version=0"))
    assert rows(saved_df) == [("A", 1, 2, NOON)]


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_stream_finishes_current_batch_on_shutdown_signal(
    run, monkeypatch, capsys, number
):
    original_upsert = KeyedTable.upsert
    original_handler = signal.getsignal(number)

    def signal_then_upsert(*args):
        os.kill(os.getpid(), number)
        original_upsert(*args)

    monkeypatch.setattr(KeyedTable, "upsert", signal_then_upsert)
    assert (
        run("flow_balance_stream", "--interval", "100 milliseconds", "--show", "5") == 0
    )
    assert NOON in capsys.readouterr().out
    assert signal.getsignal(number) is original_handler


def test_job_parameters_are_exposed_as_cli_options(spark, run, tmp_path):
    history = [(day, "A", parse_utc(f"2020-01-0{day}"), "Q", 1.0) for day in (1, 2)]
    write_tables(tmp_path / "in", measurement_history=history)
    assert run("faulty_reading_classifier", "--cutoff", "2020-01-02") == 0
    saved_df = spark.read.parquet(str(tmp_path / "out" / "faulty_reading_classifier"))
    assert rows(saved_df.select("reading_id")) == [(2,)]


def test_failure_returns_nonzero_exit_code(run):
    assert run("record_quarantine") == 0
    assert run("record_quarantine", "--strict") == 1
