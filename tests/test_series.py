"""Test window calculations and joins on hot keys against simple reference implementations."""

import random
import statistics
from bisect import bisect_right
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.support import rows
from weirline.operators import series
from weirline.operators.series import Series
from weirline.operators.skew import (
    Slices,
    blocked_join,
    salted_lookup_join,
    with_range_index,
)

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(5)
    keys = ["hot"] * 6 + [None] * 4 + ["a", "b"]
    values = [None, 1, 1, 1, 1, 2, 3, 50, -7]
    return [(rng.choice(keys), time, rng.choice(values)) for time in range(1200)]


@pytest.fixture(scope="module")
def table(spark, events, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("series") / "events")
    spark.createDataFrame(
        events, "key string, time bigint, value bigint"
    ).write.parquet(path)
    return spark.read.parquet(path)


def group_by_key(events) -> list[list[tuple]]:
    return [
        [event for event in events if event[0] == key] for key in {e[0] for e in events}
    ]


def aggregate_non_null(agg_fn, values):
    values = [value for value in values if value is not None]
    return agg_fn(values) if values else None


def test_slices_are_bounded_and_preserve_order(table):
    sliced_df = Slices.find(table, keys=["key"], order=["time"]).assign(table, "slice")
    assert max(row[-1] for row in rows(sliced_df.groupBy("key", "slice").count())) < 200
    slice_ids = [
        n for _, n in rows(sliced_df.filter("key = 'hot'").select("time", "slice"))
    ]
    assert slice_ids == sorted(slice_ids)


@pytest.mark.parametrize("size", [0, 1, 7, 8, 40_000])
def test_range_index_matches_bisect_right(spark, size):
    bounds = sorted(random.Random(size).choices(range(1, 99), k=size))
    indexed_df = with_range_index(spark.range(100), "number", col("id"), bounds)
    assert rows(indexed_df) == [
        (value, bisect_right(bounds, value)) for value in range(100)
    ]


def test_window_aggregates_span_slice_boundaries(table, events):
    value_col = col("value")
    result = Series.over(table, keys=["key"], order=["time"]).scan(
        so_far=series.running_sum(value_col),
        later=series.sum_after(value_col),
        whole=series.total(value_col),
        peak=series.running_max(value_col),
        before=series.lag_fold(col("time")),
        after=series.lead_fold(col("time")),
    )
    expected = set()
    for group in group_by_key(events):
        values = [event[2] for event in group]
        times = [None, *(event[1] for event in group), None]
        for n, event in enumerate(group, start=1):
            sums = (
                aggregate_non_null(sum, values[:n]),
                aggregate_non_null(sum, values[n:]),
                aggregate_non_null(sum, values),
            )
            expected.add(
                (
                    *event,
                    *sums,
                    aggregate_non_null(max, values[:n]),
                    times[n - 1],
                    times[n + 1],
                )
            )
    assert set(rows(result.rows)) == expected


def test_runs_span_slice_boundaries(table, events):
    runs = Series.over(table, keys=["key"], order=["time"]).with_runs(
        col("value"), col("time")
    )
    expected = [
        (event[1], run_no)
        for group in group_by_key(events)
        for run_no, (_, run) in enumerate(
            groupby(group, lambda event: event[2]), start=1
        )
        for event in run
    ]
    assert rows(runs.rows.select("time", "run_no")) == sorted(expected)


@pytest.mark.parametrize("place, column", [(1, "time"), (2, "value")])
def test_lower_medians_are_exact(table, events, place, column):
    medians = Series.over(table, keys=["key"], order=["time"]).with_lower_median(
        "middle", column
    )
    assert set(rows(medians.rows.select("key", "middle"))) == {
        (
            group[0][0],
            aggregate_non_null(
                statistics.median_low, [event[place] for event in group]
            ),
        )
        for group in group_by_key(events)
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, table, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3)], "key string, name int"
    )
    joined_df = salted_lookup_join(
        table, lookup_df, Slices.find(table, keys=["key"]), "time", how
    )
    assert rows(joined_df) == rows(table.join(lookup_df, "key", how))


def test_blocked_join_matches_standard_join(table):
    left_df = table.filter("time < 200").selectExpr("key", "time AS a")
    right_df = table.filter("time > 1100").selectExpr("key", "time AS b")
    joined_df = blocked_join(
        left_df, right_df, "key", ("a", "b"), block_rows=20
    ).select("key", "a", "b")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
