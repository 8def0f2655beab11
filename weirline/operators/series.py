"""Skew-tolerant window calculations over ordered rows per key.

A window partitioned by station sends all of a station's rows to one task. Here the rows of a hot
key are range-partitioned into slices, and the window runs per slice. Cross-slice state (a total,
a maximum, the adjacent row) comes from one summary row per slice. Every other key forms a single
slice, and without hot keys the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from weirline.frames import materialize
from weirline.operators.skew import PrepareFn, Slices

_SLICE, _HOT = "_slice", "_is_hot"


@dataclass
class _WindowFrames:
    """Window specs used by folds, over the rows of a slice or over the slices of a key."""

    keys: Sequence[str]
    order: Sequence[str]

    @cached_property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @cached_property
    def ordered(self) -> WindowSpec:
        return self.whole.orderBy(*self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @cached_property
    def before(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def after(self) -> WindowSpec:
        # Unbounded-following frames take quadratic time in Spark, so reverse the sort instead.
        descending = self.whole.orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Fold:
    """A window calculation, decomposed into steps so that it can run per slice.

    Attributes:
        within_slice: Computes the row's result using only its own slice.
        summary: Aggregates a slice to a single value, given the rows' sort key.
        from_other_slices: Computes a slice's carry-over from the key's other slice summaries.
        combine: Merges ``within_slice`` and ``from_other_slices`` into the final result.
    """

    within_slice: Callable[[_WindowFrames], Column]
    summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, _WindowFrames], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near + far, near, far)


def running_sum(value: Column) -> Fold:
    """Return a fold for the cumulative sum up to and including the current row."""
    return Fold(
        lambda frames: F.sum(value).over(frames.so_far),
        lambda sort_key: F.sum(value),
        lambda summary, frames: F.sum(summary).over(frames.before),
        _null_safe_add,
    )


def sum_after(value: Column) -> Fold:
    """Return a fold for the sum over all following rows."""
    return Fold(
        lambda frames: F.sum(value).over(frames.after),
        lambda sort_key: F.sum(value),
        lambda summary, frames: F.sum(summary).over(frames.after),
        _null_safe_add,
    )


def total(value: Column) -> Fold:
    """Return a fold for the sum over the whole series."""
    return Fold(
        lambda frames: F.sum(value).over(frames.whole),
        lambda sort_key: F.sum(value),
        lambda summary, frames: F.sum(summary).over(frames.whole),
        lambda near, far: coalesce(far, near),
    )


def running_max(value: Column) -> Fold:
    """Return a fold for the running maximum.

    For a struct whose leading fields are the sort key, this is the latest value so far.
    """
    return Fold(
        lambda frames: F.max(value).over(frames.so_far),
        lambda sort_key: F.max(value),
        lambda summary, frames: F.max(summary).over(frames.before),
        greatest,
    )


def lag_fold(value: Column) -> Fold:
    """Return a fold for the previous row's value, or null in the first row.

    Wrap nullable values in a struct.
    """
    return _shift_fold(value, lag, max_by)


def lead_fold(value: Column) -> Fold:
    """Return a fold for the next row's value, or null in the last row.

    Wrap nullable values in a struct.
    """
    return _shift_fold(value, lead, min_by)


def _shift_fold(value: Column, shift_fn: Callable, boundary_agg: Callable) -> Fold:
    return Fold(
        lambda frames: shift_fn(value).over(frames.ordered),
        lambda sort_key: boundary_agg(value, sort_key),
        lambda summary, frames: shift_fn(summary).over(frames.ordered),
        coalesce,
    )


class Series:
    """A DataFrame with one ordered series per key. ``scan`` requires an ordering without ties."""

    def __init__(self, df: DataFrame, slices: Slices, is_shuffled: bool = False):
        if slices.has_hot_keys and _SLICE not in df.columns:
            df = slices.assign(df, _SLICE).withColumn(_HOT, slices.is_hot())
        self._rows = df
        self._slices = slices
        self._is_shuffled = is_shuffled
        self._group = (
            [*slices.keys, _SLICE, _HOT] if slices.has_hot_keys else list(slices.keys)
        )

    @classmethod
    def of(cls, df: DataFrame, slices: Slices, is_costly: bool = False) -> "Series":
        """Create a series from ``df`` using precomputed slices.

        Every scan rereads the rows of hot keys to build their summaries. Set ``is_costly`` if
        recomputing them is expensive: ``df`` is then materialized first, with hot keys in a
        separate partition directory.
        """
        series = cls(df, slices)
        if is_costly and slices.has_hot_keys:
            return cls(materialize(series._rows, _HOT), slices)
        return series

    @classmethod
    def over(
        cls,
        *sources: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: PrepareFn = lambda df: df,
        is_costly: bool = False,
    ) -> "Series":
        """Create a series from ``prepare(*sources)``, sampling the sources to find hot keys."""
        slices = Slices.find(*sources, keys=keys, order=order, prepare=prepare)
        return cls.of(prepare(*sources), slices, is_costly)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _HOT)

    def with_columns(self, **columns: Column) -> "Series":
        return Series(self._rows.withColumns(columns), self._slices, self._is_shuffled)

    def distinct(self) -> "Series":
        return self._merged(lambda df: df.distinct())

    def merge_ties(self, *aggregates: Column) -> "Series":
        """Aggregate rows with the same key and sort key into a single row."""
        group_cols = [*self._group, *self._slices.order]
        return self._merged(lambda df: df.groupBy(group_cols).agg(*aggregates))

    def scan(self, **folds: Fold) -> "Series":
        """Add one new column per fold. Chained scans share a single shuffle."""
        frames = _WindowFrames(self._group, self._slices.order)
        partials = {name: fold.within_slice(frames) for name, fold in folds.items()}
        df = self._shuffled().withColumns(partials)
        if self._slices.has_hot_keys:
            combined = {
                n: fold.combine(col(n), col(f"_hot_{n}")) for n, fold in folds.items()
            }
            joined_df = self._attach(df, self._carried(folds), self._group)
            df = joined_df.withColumns(combined).select(df.columns)
        return Series(df, self._slices, is_shuffled=True)

    def with_runs(self, state: Column, ahead: Column) -> "Series":
        """Split each series into runs of consecutive rows with equal ``state`` (gaps and islands).

        Adds ``run_no`` (1-based), ``opens_run``, ``closes_run`` and ``after_run``. ``after_run``
        is set only on the last row of a run, and holds the next row's value of ``ahead``.
        """
        state = struct(state.alias("state"))
        with_neighbours = self.scan(
            _before=lag_fold(state),
            _after=lead_fold(struct(state.alias("state"), ahead.alias("ahead"))),
        )
        closes_run = ~state.eqNullSafe(col("_after.state"))
        flagged_df = with_neighbours._rows.select(
            *self._rows.columns,
            (~state.eqNullSafe(col("_before"))).alias("opens_run"),
            closes_run.alias("closes_run"),
            when(closes_run, col("_after.ahead")).alias("after_run"),
        )
        run_number = running_sum(col("opens_run").cast("int"))
        return Series(flagged_df, self._slices, is_shuffled=True).scan(
            run_no=run_number
        )

    def with_lower_median(self, name: str, value: str) -> "Series":
        """Add each series' exact lower median as ``name``, and its value count as ``<name>_of``.

        Nulls in the ``value`` column are ignored.
        """
        keys, count_col = self._slices.keys, f"{name}_of"
        by_value = Window.partitionBy(*self._group).orderBy(asc_nulls_last(value))
        unbounded = by_value.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranks = {
            "_place": row_number().over(by_value),
            count_col: count(value).over(unbounded),
        }
        median = when(col("_place") == _median_rank(col(count_col)), col(value))
        df = (
            self._shuffled()
            .withColumns(ranks)
            .withColumn(name, F.max(median).over(unbounded))
        )
        if self._slices.has_hot_keys:
            hot_df = self._rows.filter(col(_HOT) & col(value).isNotNull())
            df = self._attach(
                df, materialize(_medians_by_count(hot_df, keys, value)), keys
            )
            df = df.withColumns(
                {
                    name: coalesce(f"_hot_{value}", name),
                    count_col: coalesce("_hot_size", count_col),
                }
            )
        return Series(
            df.select(*self._rows.columns, name, count_col),
            self._slices,
            is_shuffled=True,
        )

    def middle_rows(self, weight: Column | None = None) -> DataFrame:
        """Return the row at rank ceil(size / 2) of each series, with the row count as ``size``.

        For a series ordered by value, this is the exact lower median. Unlike Spark's exact
        percentiles, it never holds all of a key's values in one task's memory. ``weight`` is an
        optional frequency weight per row.
        """
        weight = lit(1) if weight is None else weight
        ranked_df = self.scan(_place=running_sum(weight), size=total(weight)).rows
        rank = col("_place")
        median_rank = _median_rank(col("size"))
        return ranked_df.filter(
            (rank >= median_rank) & (rank - weight < median_rank)
        ).drop("_place")

    def _shuffled(self) -> DataFrame:
        # Without an explicit partition count, Spark sizes tasks by compressed bytes and would
        # coalesce the slices again.
        if self._is_shuffled:
            return self._rows
        return self._rows.repartition(self._slices.partitions, *self._group)

    def _merged(self, merge_fn: Callable[[DataFrame], DataFrame]) -> "Series":
        """Merge tied rows, reusing the window's shuffle to avoid a second one.

        Only very large groups of ties justify a separate shuffle with map-side partial aggregation.
        """
        if self._slices.has_hot_ties:
            return Series(merge_fn(self._rows), self._slices)
        return Series(merge_fn(self._shuffled()), self._slices, is_shuffled=True)

    def _carried(self, folds: dict[str, Fold]) -> DataFrame:
        """Compute the carry-over into each slice of a hot key from that key's other slices."""
        order = self._slices.order
        sort_key = struct(*order) if len(order) > 1 else col(order[0])
        summaries_df = (
            self._rows.filter(col(_HOT))
            .groupBy(self._group)
            .agg(*(fold.summary(sort_key).alias(name) for name, fold in folds.items()))
        )
        frames = _WindowFrames(self._slices.keys, [_SLICE])
        return summaries_df.withColumns(
            {
                name: fold.from_other_slices(col(name), frames)
                for name, fold in folds.items()
            }
        )

    @staticmethod
    def _attach(
        df: DataFrame, summaries_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        # Hot keys have fewer than 2 * MAX_SLICES slices in total, which bounds the broadcast size.
        summaries_df = summaries_df.toDF(
            *(f"_hot_{name}" for name in summaries_df.columns)
        )
        condition = reduce(
            and_, (col(key).eqNullSafe(col(f"_hot_{key}")) for key in join_keys)
        )
        return df.join(broadcast(summaries_df), condition, "left")


def _medians_by_count(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each key's lower median from its value counts, re-sliced by value range."""
    counts_df = materialize(df.groupBy(*keys, value).agg(count("*").alias("_rows")))
    return Series.over(counts_df, keys=keys, order=[value]).middle_rows(col("_rows"))


def _median_rank(size: Column) -> Column:
    return shiftright(size + 1, 1)
