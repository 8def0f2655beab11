"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import get_physical_plan
from weirline.frames import materialize
from weirline.plans import audits, balances, history, network, sketches


def test_flow_balance_parses_and_shuffles_once_with_partial_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(balances.flow_balance(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.partition("Exchange")[2]
    assert plan.count("from_json(StructField") == 1
    assert "ReadSchema: struct<record_key:string,payload:string>" in plan
    assert "Python" not in plan


def test_hot_key_window_is_partitioned_by_slice(spark, dirty_dir, tiny_slices):
    plan = get_physical_plan(balances.flow_balance_changelog(spark, dirty_dir))
    assert re.search(
        r"windowspecdefinition\(code#\d+, _slice#\d+, _is_hot#\d+, log_offset", plan
    )


def test_series_without_hot_keys_scans_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(history.flow_hourly_resample(spark, sample_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(history.top_flow_stations(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_station_counts_prune_payload_column(spark, sample_dir):
    plan = get_physical_plan(sketches.busiest_stations_approx(spark, sample_dir))
    assert "ReadSchema: struct<record_key:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        balances.flow_balance_changelog,
        balances.enriched_changelog,
        audits.late_arrivals,
    ],
)
def test_measurements_are_parsed_once_with_hot_keys(
    spark, dirty_dir, tiny_slices, monkeypatch, job
):
    materialized_plans = []

    def capture_plan(df, *partition_by):
        materialized_plans.append(get_physical_plan(df))
        return materialize(df, *partition_by)

    monkeypatch.setattr("weirline.operators.series.materialize", capture_plan)
    downstream_plan = get_physical_plan(job(spark, dirty_dir))
    assert [
        plan.count("record_key:string,payload:string") for plan in materialized_plans
    ] == [1]
    assert "payload" not in downstream_plan
    assert re.search(r"PartitionFilters: \[isnotnull\(_is_hot", downstream_plan)


def test_deduplication_does_not_shuffle_payloads(spark, sample_dir):
    plan = get_physical_plan(balances.flow_balance_deduplicated(spark, sample_dir))
    assert "payload" not in plan.rpartition("HashAggregate")[0]


def test_neighbour_correlation_does_not_shuffle_after_join(spark, sample_dir):
    plan = get_physical_plan(network.neighbour_flow_correlation(spark, sample_dir))
    assert "Exchange" not in plan.partition("Join")[0]
