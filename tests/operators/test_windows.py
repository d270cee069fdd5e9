"""Test that sliced windows match a sequential scan of each group for any slice boundaries."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.operators import windows
from orderloom.operators.windows import (
    assign_ids,
    max_id,
    next_row,
    apply_sliced_windows,
    previous_row,
    row_number,
    running_total,
)
from tests.support import (
    make_df,
    collect_rows,
    nulls_first,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    monkeypatch.setattr(windows, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(windows, "SAMPLES_PER_SLICE", 5)


def skewed_rows(seed, count=600):
    rng = Random(seed)
    groups = ["hot"] * 12 + [None] * 6 + ['zoë "🙂"'] * 4 + list("abcdefgh")
    return [
        (rng.choice(groups), step or None, rng.randint(-5, 9)) for step in range(count)
    ]


def reference_window_results(rows):
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        group_rows = list(group)
        steps = [None, *({"step": step} for _, step, _ in group_rows), None]
        for row_num, row in enumerate(group_rows, start=1):
            total = sum(amount for _, _, amount in group_rows[:row_num])
            yield *row, row_num, total, steps[row_num - 1], steps[row_num + 1]


@pytest.mark.parametrize("seed, partitions", [(1, 1), (2, 7)])
def test_window_functions_match_reference_across_slice_boundaries(
    spark, seed, partitions
):
    rows = skewed_rows(seed)
    result_df = apply_sliced_windows(
        make_df(spark, rows, name="string", step="bigint", amount="int").repartition(
            partitions
        ),
        ["name"],
        ["step"],
        number=row_number(),
        total=running_total(F.col("amount")),
        before=previous_row("step"),
        after=next_row("step"),
    )
    assert collect_sorted_rows(result_df) == list(reference_window_results(rows))


@pytest.mark.parametrize("partitions", [2, 4, 8])
@pytest.mark.parametrize("keys", [["name"], []])
def test_large_group_is_distributed_across_partitions(spark, keys, partitions):
    steps_df = spark.range(0, 2000, 1, partitions)
    df = steps_df.select(
        F.when(steps_df.id >= 0, "hot").alias("name"), steps_df.id.alias("step")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = apply_sliced_windows(df, keys, ["step"], number=row_number())
        rows_with_partition = collect_rows(
            numbered_df.select(F.spark_partition_id(), "number")
        )
    partition_ids = [partition_id for partition_id, _ in rows_with_partition]
    assert len(set(partition_ids)) == 4
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) * 0.4


def test_assigned_ids_are_consecutive_and_start_after_offset(spark):
    rows = [(name, amount) for name, _, amount in skewed_rows(3)]
    df = make_df(spark, rows, name="string", amount="int")
    expected = [
        (n, *row)
        for n, row in enumerate(sorted(rows, key=nulls_first), start=2**40 + 1)
    ]
    assert (
        collect_sorted_rows(assign_ids(df, ["name", "amount"], "id", 2**40)) == expected
    )


def test_empty_table_gets_no_ids_and_max_id_is_zero(spark):
    empty_df = make_df(spark, [], step="bigint")
    assert collect_sorted_rows(assign_ids(empty_df, ["step"], "id")) == []
    assert collect_sorted_rows(spark.range(1).select(max_id(empty_df, "step"))) == [
        (0,)
    ]
