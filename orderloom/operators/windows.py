"""Window functions that scale to groups of any size, up to a whole table.

A standard window sorts each group in a single task. This module samples the rows to split large
groups into slices, which are contiguous ranges of the sort order. The window runs within each
slice, and one summary row per slice carries running totals and lag/lead values across slice
boundaries. Sampling affects only how work is distributed, never the result. Any unpartitioned
window that Spark warns about contains only the sample or the summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.joins import get_shuffle_partitions
from orderloom.operators.search import count_at_most

# Slice boundaries and summaries are sent to every task. Their number depends on these values
# and the session's shuffle partitions, but does not grow with the table.
SLICES_PER_TASK = 4
MAX_SLICES = 20_000
MIN_SLICE_ROWS = 1_000
SAMPLES_PER_SLICE = 25


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into three phases so that it can be evaluated per slice."""

    summary: Callable[[Column], Column]
    """Aggregates one slice, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the summaries of its group's other slices."""
    result: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from the carry-over value and the window over its slice."""


def running_total(amount: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of `amount`, which must not be null, including the current row."""
    start = Window.unboundedPreceding
    return SlicedWindowFunction(
        summary=lambda place: F.sum(amount),
        carry=lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(start, -1)
        ),
        result=lambda carry, window: (
            F.sum(amount).over(window.rowsBetween(start, 0))
            + F.coalesce(carry, F.lit(0))
        ),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each group as a 64-bit integer."""
    return running_total(F.lit(1))


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    return _offset_function(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of `columns` from the next row, or null for a group's last row."""
    return _offset_function(F.struct(*columns), F.lead, F.min_by)


def _offset_function(
    row: Column, offset_func: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        summary=lambda place: boundary_agg(row, place),
        carry=lambda summary, summary_window: offset_func(summary).over(summary_window),
        result=lambda carry, window: F.coalesce(offset_func(row).over(window), carry),
    )


def apply_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: SlicedWindowFunction,
) -> DataFrame:
    """Apply window functions, partitioned by `keys` and ordered by `order` with nulls first.

    `order` should be unique within a group, since tied rows share a slice. The input is scanned up
    to four times, so pass a stored or materialized table.
    """
    boundaries = _sample_slice_boundaries(rows, keys, order)
    sort_key = F.struct(*keys, *order)
    slice_key = F.struct(*keys, "_slice")
    summaries = (
        boundaries.label(
            rows.filter(_group_hash(keys).isin(boundaries.group_hashes)), sort_key
        )
        .groupBy(*keys, "_slice")
        .agg(
            *(
                function.summary(sort_key).alias(name)
                for name, function in functions.items()
            )
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_columns = [
        functions[name].carry(F.col(name), summary_window).alias(name)
        for name in functions
    ]
    carry_lookup = summaries.select(
        slice_key.alias("_for"), F.struct(*carry_columns).alias("_carry")
    )

    # Round-robin assignment distributes a group's slices more evenly than hashing the slice index.
    num_partitions = (
        get_shuffle_partitions(rows)
        if keys
        else min(boundaries.count + 1, get_shuffle_partitions(rows))
    )
    partition_id = (
        F.pmod(_group_hash(keys), F.lit(num_partitions)) + F.col("_slice")
    ) % num_partitions
    sliced = boundaries.label(rows, sort_key).withColumn(
        "_task", partition_id.cast("int")
    )
    sliced = sliced.repartitionById(num_partitions, "_task")
    window = Window.partitionBy("_task", *keys, "_slice").orderBy(*order)
    result_columns = [
        function.result(F.col("_carry")[name], window).alias(name)
        for name, function in functions.items()
    ]
    with_carry = sliced.join(
        F.broadcast(carry_lookup), slice_key == F.col("_for"), "left"
    )
    return with_carry.select(*rows.columns, *result_columns)


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sort keys at which slices start, and the hashes of the groups they split.

    Boundaries are constants, so slice assignment is deterministic across task retries.
    """

    places: Column
    count: int
    group_hashes: list[int]

    def label(self, rows: DataFrame, place: Column) -> DataFrame:
        with_sort_key = rows.withColumn("_place", place)
        with_slice = count_at_most(
            with_sort_key, "_slice", self.places, F.col("_place"), self.count
        )
        return with_slice.drop("_place")


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries:
    """Select a slice boundary every `SAMPLES_PER_SLICE` sampled rows within each group."""
    row_count = rows.count()
    slice_count = min(SLICES_PER_TASK * get_shuffle_partitions(rows), MAX_SLICES)
    rows_per_slice = max(row_count / slice_count, MIN_SLICE_ROWS)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    boundaries = (
        rows.select(*keys, *order)
        .sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)
        .withColumn("_position", position)
        .filter(F.col("_position") % SAMPLES_PER_SLICE == 0)
        .agg(
            F.sort_array(F.collect_list(F.struct(*keys, *order))).alias("places"),
            F.collect_set(_group_hash(keys)).alias("hashes"),
        )
    )
    arrow_table = boundaries.toArrow()
    boundary_count = len(arrow_table["places"][0])
    # A scalar subquery's value is sent to tasks as flat bytes. A literal would take each task
    # seconds to deserialize.
    boundary_keys = (
        rows.sparkSession.createDataFrame(arrow_table, boundaries.schema)
        .select("places")
        .scalar()
    )
    return _SliceBoundaries(
        boundary_keys, boundary_count, arrow_table["hashes"][0].as_py()
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def assign_ids(
    rows: DataFrame, order: Sequence[str], name: str, last_id: Column | int = 0
) -> DataFrame:
    """Prepend a column of consecutive IDs, ordered by `order` and starting at `last_id + 1`."""
    numbered = apply_sliced_windows(rows, [], order, _position=row_number())
    return numbered.select((F.col("_position") + last_id).alias(name), *rows.columns)


def max_id(table: DataFrame, column: str) -> Column:
    """Return the maximum ID in a table, or 0 if it is empty."""
    return F.coalesce(table.agg(F.max(column)).scalar(), F.lit(0))
