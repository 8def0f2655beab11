"""Test that sinks tolerate repeated and failed writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import rows
from weirline.folders import Folder, get_shared_folder
from weirline.frames import materialize
from weirline.sinks.tables import Feed, KeyedTable, route_to_feeds


def test_feed_append_is_idempotent_and_atomic(spark, tmp_path):
    feed = Feed(Folder(spark, tmp_path / "feed"), "id bigint")
    assert rows(feed.read()) == []
    feed.append(spark.range(2), 0)
    feed.append(spark.range(5), 0)
    with pytest.raises(Exception, match="broken write"):
        feed.append(
            spark.range(9).filter("assert_true(id < 8, 'broken write') IS NULL"), 1
        )
    assert rows(feed.read()) == [(0,), (1,)]


def test_rows_are_routed_to_first_matching_feed(spark, tmp_path):
    low_feed, even_feed, empty_feed = (
        Feed(Folder(spark, tmp_path / name), "id bigint") for name in "abc"
    )
    id_col = col("id")
    for _ in range(2):
        route_to_feeds(
            spark.range(6),
            {low_feed: id_col < 2, even_feed: id_col % 2 == 0, empty_feed: id_col < 0},
            0,
        )
    assert [rows(feed.read()) for feed in (low_feed, even_feed, empty_feed)] == [
        [(0,), (1,)],
        [(2,), (4,)],
        [],
    ]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        Folder(spark, tmp_path), "id bigint, seen int", ["id"], compact_every=3
    )
    expected = [{}]
    for version in range(8):
        keys = range(version % 4, version % 4 + 3)
        columns = {"seen": lit(version), "deleted": col("id") == keys[0]}
        table.upsert(spark.range(keys.start, keys.stop).withColumns(columns), version)
        merged_state = expected[-1] | dict.fromkeys(keys, version)
        expected.append(
            {key: seen for key, seen in merged_state.items() if key != keys[0]}
        )
        assert [dict(rows(table.read(n))) for n in (version - 1, version)] == expected[
            -2:
        ]
    assert dict(rows(table.read(matching=spark.range(5, 9)))) == {5: 7}
    with pytest.raises(ValueError, match="may have expired"):
        table.read(1)


def test_small_upserts_to_large_table_keep_reads_and_versions_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("weirline.sinks.tables.BUCKET_BYTES", 50_000)
    table = KeyedTable(
        Folder(spark, tmp_path), "id bigint, seen int", ["id"], compact_every=4
    )
    table.upsert(spark.range(200_000).withColumn("seen", F.hash("id")), 0)
    input_file_counts, version_dir_counts = [], []
    for version in range(1, 40):
        key_df = spark.range(version, version + 1, 1, 1)
        table.upsert(
            key_df.withColumns({"seen": lit(0), "deleted": col("id") % 2 == 0}), version
        )
        input_file_counts.append(len(table.read(version, key_df).inputFiles()))
        version_dir_counts.append(len(list(tmp_path.glob("*/version=*"))))
    assert max(input_file_counts[4:]) <= 5 < 20 < len(table.read().inputFiles())
    assert max(version_dir_counts) <= 10
    assert rows(table.read(matching=spark.range(1, 40))) == [
        (n, 0) for n in range(1, 40, 2)
    ]
    assert table.read().count() == 200_000 - 19


def test_superseded_versions_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    for versions in (range(2), range(2, 6)):
        table = KeyedTable(
            Folder(spark, tmp_path), "id bigint", ["id"], compact_every=3
        )
        for version in versions:
            table.upsert(spark.range(3), version)
    assert table.superseded() == [
        str(tmp_path / "changes" / f"version={n}") for n in range(2)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
