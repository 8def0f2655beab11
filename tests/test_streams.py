"""Test that streaming results are unaffected by batching, delivery order, restarts and crashes."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import partial
from threading import Event

import pytest

from tests.made_up import generate_dirty_tables
from tests.statements import REFERENCE_SQL_BY_JOB
from tests.support import (
    assert_matches_sql,
    parse_utc,
    make_measurement,
    get_physical_plan,
    make_registration,
    rows,
    write_tables,
)
from weirline import schemas
from weirline.application import StationApp
from weirline.folders import Folder
from weirline.plans.balances import flow_balance_changelog
from weirline.plans.messages import record_quarantine
from weirline.plans.rebuild import station_app_rebuild
from weirline.sinks.broker import TopicSink
from weirline.sinks.tables import Feed
from weirline.streaming import (
    alerts,
    changelogs,
    feeds,
    feeds_sql,
    hours,
    station_app,
    tables,
)
from weirline.streaming.job import StreamJob, StreamSettings

LOGS = {
    name: records
    for name, records in generate_dirty_tables().items()
    if name in schemas.LOGS
}
ORDER_INDEPENDENT_JOBS = [
    station_app.station_app_stream,
    station_app.stage_metrics_stream,
    feeds.flow_feed_stream,
    feeds.high_ph_feed_stream,
    tables.flow_balance_stream,
    tables.registry_table_stream,
    tables.balance_table_stream,
    tables.balance_registry_join_stream,
    hours.flow_hourly_stream,
    hours.high_ph_flow_hours_stream,
    alerts.high_ph_sessions_stream,
    alerts.silent_stations_stream,
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Append records to the input logs and run a job, resuming from its checkpoint."""

    def append_and_run(job, settings=None, **logs):
        return job(
            spark,
            write_tables(tmp_path / "in", **logs),
            str(tmp_path / "out"),
            settings,
        )

    return append_and_run


@pytest.fixture
def with_a_crash(deliver, monkeypatch):
    """Deliver logs in two batches, crash between the second write and its commit, then restart."""
    original_run = StreamJob.run

    def run_and_crash(job, stream, write_batch, *args, **kwargs):
        def write_and_crash(batch_df, version):
            write_batch(batch_df, version)
            raise OSError("made-up crash")

        original_run(job, stream, write_and_crash, *args, **kwargs)

    def crash_and_recover(job, logs):
        deliver(job, **{name: log[: len(log) // 2] for name, log in logs.items()})
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(StreamJob, "run", run_and_crash)
            deliver(job, **{name: log[len(log) // 2 :] for name, log in logs.items()})
        return deliver(job)

    return crash_and_recover


def read_outputs(spark, output_dir) -> dict[str, list]:
    app = StationApp.current(Folder(spark, output_dir))
    names = (
        "flow_feed high_ph_feed quarantine balance_changelog balances registry enriched"
    )
    return {name: rows(getattr(app, name).read()) for name in names.split()}


@pytest.fixture(scope="module")
def rebuilt(spark, dirty_dir, tmp_path_factory) -> dict[str, list]:
    output_dir = tmp_path_factory.mktemp("rebuilt")
    station_app_rebuild(spark, dirty_dir, str(output_dir))
    return read_outputs(spark, output_dir)


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_out_of_order_delivery_matches_sql_after_crash(with_a_crash, dirty_dir, job):
    assert_matches_sql(with_a_crash(job, LOGS), REFERENCE_SQL_BY_JOB[job], dirty_dir)


def test_alerts_match_sql_after_crash(with_a_crash, tmp_path, dirty_dir):
    job = alerts.high_ph_alerts_stream
    write_tables(tmp_path / "in", registry_log=LOGS["registry_log"])
    result_df = with_a_crash(job, {"measurement_log": LOGS["measurement_log"]})
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], dirty_dir)


def test_changelog_matches_sql_after_crash(with_a_crash, dirty_dir):
    job = changelogs.flow_balance_changelog_stream
    result_df = with_a_crash(job, {"measurement_log": sorted(LOGS["measurement_log"])})
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], dirty_dir)


def test_changelog_looks_up_opening_balances_once(deliver, monkeypatch, tiny_slices):
    original_append, plans = Feed.append, []

    def capture_plan(feed, messages_df, version):
        if feed.name == "balance_changelog" and version:
            plans.append(get_physical_plan(messages_df))
        original_append(feed, messages_df, version)

    monkeypatch.setattr(Feed, "append", capture_plan)
    log = [make_measurement(n, "A", 1) for n in range(60)]
    deliver(changelogs.flow_balance_changelog_stream, measurement_log=log)
    cached_plans = [plan.partition("InMemoryRelation")[2] for plan in plans]
    assert [set(re.findall(r"isFinalPlan=(\w+)", plan)) for plan in cached_plans] == [
        {"true"}
    ] * 2


def test_changelog_with_dirty_records_recovers_from_partial_write(
    spark, deliver, tmp_path, monkeypatch
):
    job = changelogs.flow_balance_changelog_stream
    original_move_to = Folder.move_to

    def fail_changelog_commit(folder, target):
        if target.path.endswith("balance_changelog/version=1"):
            raise OSError("made-up crash")
        original_move_to(folder, target)

    assert rows(deliver(job)) == []
    log = [
        make_measurement(n, code, 5)
        for n, code in enumerate(["A", None, "", "A", "A", ""])
    ]
    # The two malformed payloads are synthetic test data.
    log += [
        (6, "A", None, parse_utc("2024-04-01")),
        (7, "A", "", parse_utc("2024-04-01")),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Folder, "move_to", fail_changelog_commit)
        deliver(job, measurement_log=log)
    published = [row[:4] for row in rows(deliver(job))]
    assert published == [
        (0, "A", 1, 5),
        (2, "", 1, 5),
        (3, "A", 2, 10),
        (4, "A", 3, 15),
        (5, "", 2, 10),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine_df.select("log_offset")) == [(6,), (7,)]


def test_deduplicates_across_batches_and_crashes(with_a_crash, tmp_path):
    near_duplicates = [
        (None, "a"),
        ("", "a"),
        ("a", ""),
        ("a:", "b"),
        ("a", ":b"),
        (None, ""),
    ] * 2
    log = [
        (10**6 + n, *pair, parse_utc("2024-04-01"))
        for n, pair in enumerate(near_duplicates)
    ]
    log = log[:6] + LOGS["measurement_log"] + log[6:]
    result_df = with_a_crash(feeds.measurement_dedup_stream, {"measurement_log": log})
    assert_matches_sql(
        result_df.drop("log_offset"), feeds_sql.DISTINCT_MESSAGES, tmp_path / "in"
    )
    assert set(rows(result_df)) <= {
        (key, payload, offset) for offset, key, payload, _ in log
    }


def test_stream_quarantines_each_record_once(spark, with_a_crash, tmp_path, dirty_dir):
    with_a_crash(tables.balance_registry_join_stream, LOGS)
    expected_df = record_quarantine(spark, dirty_dir).filter(
        "source_log <> 'measurement_log'"
    )
    actual_df = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select(
        expected_df.columns
    )
    assert rows(actual_df) == rows(expected_df)


@pytest.mark.parametrize(
    "job",
    [job for job in ORDER_INDEPENDENT_JOBS if job.__module__ == tables.__name__],
    ids=lambda job: job.__name__,
)
def test_table_stream_uses_spark_state_store(spark, deliver, tmp_path, job):
    codes = set(rows(deliver(job, **LOGS).select("code")))
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "out" / "checkpoint")
    )
    assert codes and codes <= set(rows(state_df.select("key.code").dropna()))


def test_recomputed_batch_is_not_double_counted(with_a_crash, dirty_dir, monkeypatch):
    # Simulate losing all executors: with no cached rows, the second write recomputes the batch.
    monkeypatch.setattr("weirline.streaming.tables.cached", nullcontext)
    job = tables.flow_balance_stream
    assert_matches_sql(with_a_crash(job, LOGS), REFERENCE_SQL_BY_JOB[job], dirty_dir)


def test_partially_written_batch_completes_on_restart(
    spark, deliver, tmp_path, monkeypatch, rebuilt
):
    original_move_to = Folder.move_to

    def fail_changelog_commit(folder, target):
        if target.path.endswith("balance_changelog/version=2"):
            raise OSError("made-up crash")
        original_move_to(folder, target)

    settings = StreamSettings(replay_batches=3)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Folder, "move_to", fail_changelog_commit)
        deliver(station_app.station_app_stream, settings, **LOGS)
    deliver(station_app.station_app_stream)
    assert read_outputs(spark, tmp_path / "out") == rebuilt


def test_rebuild_replaces_previous_outputs_and_stream_resumes(
    spark, deliver, tmp_path, rebuilt
):
    other_dir = write_tables(
        tmp_path / "other", measurement_log=[make_measurement(1, "GONE", 1)]
    )
    station_app.station_app_stream(spark, other_dir, str(tmp_path / "out"))
    data_dir = write_tables(
        tmp_path / "in", **{name: sorted(log)[:100] for name, log in LOGS.items()}
    )
    station_app_rebuild(spark, data_dir, str(tmp_path / "out"))
    remaining_logs = {name: sorted(log)[100:] for name, log in LOGS.items()}
    deliver(station_app.station_app_stream, **remaining_logs)
    assert read_outputs(spark, tmp_path / "out") == rebuilt


def test_stream_processes_all_records_not_covered_by_rebuild(
    spark, deliver, tmp_path, rebuilt
):
    data_dir = write_tables(
        tmp_path / "in", **{name: log[::2] for name, log in LOGS.items()}
    )
    station_app_rebuild(spark, data_dir, str(tmp_path / "out"))
    deliver(
        station_app.station_app_stream,
        **{name: log[1::2] for name, log in LOGS.items()},
    )

    def drop_intermediate_balances(outputs):
        return outputs | {
            "balance_changelog": [row[:2] for row in outputs["balance_changelog"]]
        }

    resumed_outputs = read_outputs(spark, tmp_path / "out")
    assert drop_intermediate_balances(resumed_outputs) == drop_intermediate_balances(
        rebuilt
    )


def test_rebuild_is_idempotent(spark, dirty_dir, tmp_path, rebuilt):
    for _ in range(2):
        station_app_rebuild(spark, dirty_dir, str(tmp_path))
    assert read_outputs(spark, tmp_path) == rebuilt


def test_application_handles_empty_log_directories(spark, tmp_path):
    for name in schemas.LOGS:
        (tmp_path / f"{name}.parquet").mkdir()
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    assert [
        row[1:] for row in rows(station_app_rebuild(spark, data_dir, output_dir))
    ] == [(0, 0)] * 6
    assert rows(station_app.stage_metrics_stream(spark, data_dir, output_dir)) == [
        (0,) * 7
    ]


def test_strict_mode_fails_on_invalid_record(deliver):
    job = station_app.station_app_stream
    log = [make_measurement(1, "A", 5), make_measurement(2, "A", 5, date="yesterday")]
    registry = [make_registration(1, "A", "1", "2")]
    with pytest.raises(Exception, match="measurement_log at offset 2: bad_date"):
        deliver(partial(job, strict=True), measurement_log=log, registry_log=registry)
    assert rows(deliver(job).select("code", "count")) == [("A", 1)]


def test_update_on_either_join_side_republishes_enriched_balance(
    spark, deliver, tmp_path
):
    job = station_app.station_app_stream
    deliver(job, measurement_log=[make_measurement(1, "A", 5)])
    deliver(job, registry_log=[make_registration(7, "A", "1", "1")])
    stale_registration = make_registration(3, "A", "0", "0")
    deliver(
        job,
        measurement_log=[make_measurement(2, "A", 5)],
        registry_log=[stale_registration],
    )
    deliver(job, registry_log=[make_registration(8, "A", "2", "2")])
    feed = StationApp.current(Folder(spark, tmp_path / "out")).enriched_messages
    published = rows(feed.read_versions(feed.versions()).select("version", "payload"))
    messages = [(version, json.loads(payload)) for version, payload in published]
    actual = [
        (version, m["measuring"], m["location"]["lat"]) for version, m in messages
    ]
    assert actual == [(2, 5, "1"), (3, 10, "1"), (4, 10, "2")]


def test_every_intermediate_enriched_record_is_published(with_a_crash):
    flow_records = [
        make_measurement(n, "A", 10, received=f"2024-04-01T0{2 * n}:00")
        for n in range(4)
    ]
    position_updates = [
        make_registration(n, "A", str(n), "0", f"2024-04-01T0{n}:00") for n in (1, 5)
    ]
    logs = {"measurement_log": flow_records, "registry_log": position_updates}
    result_df = with_a_crash(changelogs.enriched_updates_stream, logs)
    assert rows(result_df.select("count", "lat", "side")) == [
        (1, "1", "registry"),
        (2, "1", "flow"),
        (3, "1", "flow"),
        (3, "5", "registry"),
        (4, "5", "flow"),
    ]


def test_late_record_merges_two_sessions(deliver):
    def make_ph_record(hour):
        return make_measurement(
            hour, "A", 8 + hour, "pH", f"2024-04-01T{hour:02}:00:00Z"
        )

    job = alerts.high_ph_sessions_stream
    assert (
        len(
            rows(
                deliver(
                    job,
                    measurement_log=[
                        make_ph_record(1),
                        make_ph_record(13),
                        make_ph_record(20),
                    ],
                )
            )
        )
        == 3
    )
    assert rows(
        deliver(job, measurement_log=[make_ph_record(7), make_ph_record(0)])
    ) == [
        ("A", parse_utc("2024-04-01T00:00"), parse_utc("2024-04-01T13:00"), 4, 21.0),
        ("A", parse_utc("2024-04-01T20:00"), parse_utc("2024-04-01T20:00"), 1, 28.0),
    ]


def test_new_record_clears_silent_station_alert(deliver):
    job = alerts.silent_stations_stream
    log = [
        make_measurement(1, "A", 1, received="2024-04-01"),
        (2, None, None, parse_utc("2024-04-03")),
    ]
    silent_df = deliver(
        job, measurement_log=log, registry_log=[make_registration(1, "A", "1", "1")]
    )
    assert rows(silent_df) == [("A", parse_utc("2024-04-01"), 2 * 86_400)]
    assert (
        rows(deliver(job, measurement_log=[(3, "A", None, parse_utc("2024-04-02"))]))
        == []
    )


def test_hourly_windows_close_once_and_late_records_are_diverted(
    spark, with_a_crash, tmp_path
):
    def make_flow_record(offset, code, event_time, arrival_time=None, day="2024-04-01"):
        timestamps = f"{day}T{event_time}:00Z", f"{day}T{arrival_time or event_time}"
        return make_measurement(offset, code, offset, "Q", *timestamps)

    log = [
        make_flow_record(1, "A", "00:10"),
        make_flow_record(2, "B", "00:20"),
        make_flow_record(3, "wrong clock", "00:30", day="2025-04-01"),
        make_flow_record(4, "A", "00:40", "02:59"),
        make_flow_record(5, "A", "00:50", "03:00"),
        make_flow_record(6, "A", "00:55"),
        make_flow_record(7, "B", "03:00"),
        make_flow_record(8, "A", "00:59"),
        make_flow_record(9, "A", "23:00", "03:10"),
        make_flow_record(10, "A", "01:00"),
    ]
    job = partial(hours.flow_hourly_closing_stream, quorum_stations=2)
    assert rows(with_a_crash(job, {"measurement_log": log})) == [
        ("A", parse_utc("2024-04-01T00:00"), 3, 11, 6.0),
        ("B", parse_utc("2024-04-01T00:00"), 1, 2, 2.0),
    ]
    diverted_df = spark.read.parquet(str(tmp_path / "out" / "diverted")).select(
        "log_offset", "reason"
    )
    assert rows(diverted_df) == [(3, "early"), (5, "late"), (8, "late"), (9, "early")]
    state_df = spark.read.parquet(str(tmp_path / "out" / "open_hours" / "version=1"))
    assert rows(state_df.select("code", "total")) == [("A", 10), ("B", 7)]


def test_live_stream_throttles_silent_station_scans(deliver, monkeypatch):
    monkeypatch.setattr(StreamSettings, "is_live", True)

    def get_silent_codes_after(offset, code, arrival_time, **logs):
        log = [(offset, code, None, parse_utc(f"2024-04-{arrival_time}"))]
        silent_df = deliver(alerts.silent_stations_stream, measurement_log=log, **logs)
        return "".join(code for code, *_ in rows(silent_df))

    registry = [make_registration(n, code, "1", "1") for n, code in enumerate("ABC")]
    assert get_silent_codes_after(1, "A", "01T00:00", registry_log=registry) == "BC"
    assert get_silent_codes_after(2, "B", "02T00:00") == "C"
    assert get_silent_codes_after(3, "C", "02T00:09") == ""
    assert get_silent_codes_after(4, "C", "02T00:10") == "A"


@pytest.mark.parametrize(
    "job, written",
    [
        (
            partial(station_app.station_app_stream, every_change=True),
            ["generation=0/balance_changelog", "generation=0/enriched_updates"],
        ),
        (changelogs.enriched_updates_stream, ["enriched_updates", "quarantine"]),
        (hours.flow_hourly_closing_stream, ["diverted"]),
    ],
    ids=["application", "enriched updates", "closing hours"],
)
def test_results_are_independent_of_batch_size(spark, tmp_path, job, written):
    for part in range(3):
        data_dir = write_tables(
            tmp_path / "in", **{name: log[part::3] for name, log in LOGS.items()}
        )
    log_bytes = Folder(spark, f"{data_dir}/measurement_log.parquet").size()

    def run_job(name, settings):
        result = rows(job(spark, data_dir, str(tmp_path / name), settings))
        feed_dfs = [
            spark.read.parquet(str(tmp_path / name / feed_path))
            for feed_path in written
        ]
        batch_count = feed_dfs[0].select("version").distinct().count()
        return batch_count, [
            result,
            *(rows(feed_df.drop("version")) for feed_df in feed_dfs),
        ]

    default_batch_count, default_outputs = run_job("whole", StreamSettings())
    split_batch_count, split_outputs = run_job(
        "in_parts", StreamSettings(max_batch_bytes=log_bytes // 3 + 1)
    )
    assert (default_batch_count, split_batch_count) == (1, 3)
    assert split_outputs == default_outputs and all(default_outputs)


@pytest.mark.parametrize("beginning", ["rebuild", "replay"])
def test_processes_late_file_with_lower_offsets(spark, deliver, tmp_path, beginning):
    initial_records = [make_measurement(10, "A", 1), make_measurement(30, "A", 1)]
    data_dir = write_tables(tmp_path / "in", measurement_log=initial_records)
    if beginning == "rebuild":
        station_app_rebuild(spark, data_dir, str(tmp_path / "out"))
        (tmp_path / "in" / "measurement_log.parquet" / "part-0.parquet").touch()
    else:
        deliver(station_app.station_app_stream, StreamSettings(replay_batches=2))
    late_records = [make_measurement(20, "B", 5), make_measurement(25, "A", 100)]
    for logs in ({"measurement_log": late_records}, {}):
        deliver(station_app.station_app_stream, **logs)
        balances_df = StationApp.current(
            Folder(spark, tmp_path / "out")
        ).balances.read()
        assert [row[:3] for row in rows(balances_df)] == [("A", 3, 102), ("B", 1, 5)]


def test_replay_counts_every_record_and_removes_staged_files(
    deliver, tmp_path, spark, dirty_dir
):
    job = changelogs.flow_balance_changelog_stream
    log = LOGS["measurement_log"]
    deliver(job, measurement_log=log[:700])
    actual_df = deliver(job, measurement_log=log[700:])
    expected_df = flow_balance_changelog(spark, dirty_dir)
    for columns in (["log_offset"], ["code", "count"]):
        assert rows(actual_df.select(columns)) == rows(expected_df.select(columns))
    assert not list((tmp_path / "out" / "inbox").glob("*/waiting/*"))


def test_each_batch_reports_enriched_message_count(spark, deliver, tmp_path):
    job = partial(station_app.station_app_stream, every_change=True)
    deliver(job, measurement_log=[make_measurement(1, "A", 5)])
    flow_records = [
        make_measurement(n, code, 5) for n, code in enumerate("AAB", start=2)
    ]
    deliver(
        job,
        measurement_log=flow_records,
        registry_log=[make_registration(7, "A", "1", "1")],
    )
    app = StationApp.current(Folder(spark, tmp_path / "out"))
    counts_df = app.stage_counts.read_versions([1, 2]).select(
        "version", "enriched_records"
    )
    assert rows(counts_df) == [(1, 0), (2, 3)]
    updates_df = app.enriched_updates.read().select(
        "flow_records", "side", "log_offset"
    )
    assert rows(updates_df) == [(1, "registry", 7), (2, "flow", 2), (3, "flow", 3)]


def test_stream_rejects_incompatible_output_dir_or_settings(deliver, tmp_path):
    deliver(feeds.flow_feed_stream, StreamSettings(replay_batches=2))
    with pytest.raises(ValueError, match="belongs to the stream flow_feed"):
        deliver(feeds.high_ph_feed_stream)
    with pytest.raises(ValueError, match="cannot go on live"):
        deliver(feeds.flow_feed_stream, StreamSettings(interval="1 second"))
    with pytest.raises(ValueError, match="no messages to publish"):
        deliver(hours.flow_hourly_stream, StreamSettings(sink=TopicSink("host:1")))


def test_stream_rejects_existing_outputs_without_checkpoint(deliver, tmp_path):
    (tmp_path / "out" / "stream=flow_feed").mkdir(parents=True)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        deliver(feeds.flow_feed_stream)


def test_live_stream_ingests_new_files_and_stops_gracefully(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", measurement_log=[make_measurement(1, "A", 1)]
    )
    settings = StreamSettings(interval="100 milliseconds")
    started = Event()
    job = StreamJob("offsets", spark, data_dir, str(tmp_path / "out"), settings)
    feed = job.feed("offsets", "log_offset bigint")

    def write_batch(batch_df, version):
        (settings.stop if version else started).set()
        feed.append(batch_df, version)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, job.log(schemas.MEASUREMENT_LOG), write_batch)
        try:
            assert started.wait(60)
            write_tables(tmp_path / "in", measurement_log=[make_measurement(2, "A", 1)])
            future.result(60)
        finally:
            settings.stop.set()
    assert rows(feed.read()) == [(1,), (2,)]
    assert (tmp_path / "out" / "checkpoint" / "commits" / "1").exists()
