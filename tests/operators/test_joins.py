from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom import session
from orderloom.operators import joins
from orderloom.operators.as_of import join_as_of_date
from orderloom.operators.search import count_at_most
from orderloom.operators.top import top_groups
from tests.support import (
    make_df,
    collect_rows,
    nulls_first,
    collect_sorted_rows,
    settings,
)

# Lower the thresholds so that Spark treats a few thousand rows as a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@pytest.mark.parametrize("how, expected", [("left", 30_000), ("left_semi", 10_066)])
def test_skew_aware_join_splits_skewed_partition(spark, how, expected):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    with settings(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    ):
        joined_df = joins.skew_aware_join(skewed_df, lookup_df, ["key"], how)
        assert len(joined_df.collect()) == expected
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_existence_joins_ignore_duplicate_matches_and_never_match_null_keys(spark):
    left_df = make_df(spark, [(1,), (1,), (2,), (None,)], key="int")
    right_df = make_df(spark, [(1,), (1,), (None,)], key="int")
    assert collect_sorted_rows(joins.semi_join(left_df, right_df, ["key"])) == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(
        joins.anti_join_table(left_df.distinct(), right_df, ["key"])
    ) == [(None,), (2,)]
    flagged_df = joins.flag_matching(left_df, right_df, ["key"], "found")
    assert collect_sorted_rows(flagged_df) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_except_distinct_treats_nulls_as_equal(spark):
    left_df = make_df(
        spark, [(1, None), (2, None), (2, None), (3, 3), (3, 3)], a="int", b="int"
    )
    right_df = make_df(spark, [(1, None), (3, 3), (4, 4)], a="int", b="int")
    assert collect_sorted_rows(joins.except_distinct(left_df, right_df)) == [(2, None)]


@pytest.mark.parametrize(
    "required, complete",
    [([1, 2, 2], ["all"]), ([], ["all", "extra", "nulls", "twice"])],
)
def test_relational_divide_returns_groups_with_all_required_items(
    spark, required, complete
):
    items_by_group = {
        "all": [1, 2, 3],
        "extra": [1, 3],
        "twice": [1, 1],
        "nulls": [None],
    }
    dividend_df = make_df(
        spark,
        [(group, item) for group in items_by_group for item in items_by_group[group]],
        who="string",
        item="int",
    )
    divisor_df = make_df(spark, [(item,) for item in required], item="int")
    assert collect_sorted_rows(
        joins.relational_divide(dividend_df, divisor_df, "who", "item")
    ) == [(group,) for group in complete]


def test_replicate_rows_across_chunk_boundaries(spark):
    counts = [None, -1, 0, 1, joins.FAN_OUT_CHUNK, 2 * joins.FAN_OUT_CHUNK + 1]
    replicated_df = joins.replicate_rows(
        make_df(spark, [(n,) for n in counts], n="int"), F.col("n"), "copy"
    )
    assert collect_sorted_rows(replicated_df) == [
        (n, copy_num) for n in counts[1:] for copy_num in range(1, n + 1)
    ]


def test_top_groups_breaks_ties_by_key_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        [("b", 5), ("a", 2), ("a", 3), ("c", None), ("d", 1)],
        k="string",
        n="int",
    )
    assert collect_rows(top_groups(df, "k", F.sum("n"), count=2)) == [
        ("a", 5),
        ("b", 5),
    ]
    assert collect_rows(top_groups(df, "k", F.sum("n"), lowest=True)) == [("c", None)]


def test_as_of_join_matches_linear_search(spark):
    rng = Random(5)
    days = [date(1969, 12, 1) + timedelta(days=n) for n in range(70)]
    changes = [(1, day, rng.choice([None, 3, 4])) for day in rng.sample(days, 32)]
    changes += [(2, None, 8), (2, days[9], 9), (None, days[0], 7)]
    probes = [(key, day) for key in (None, 1, 2, 3) for day in days]

    def get_value_as_of(key, day):
        candidates = [
            row for row in changes if key and row[0] == key and (row[1] or day) <= day
        ]
        return max(candidates, key=nulls_first)[2] if candidates else None

    joined_df = join_as_of_date(
        make_df(spark, probes, key="int", day="date"),
        make_df(spark, changes, key="int", since="date", value="int"),
        ["key"],
        on="day",
        since="since",
        name="change",
    )
    expected = [(key, day, get_value_as_of(key, day)) for key, day in probes]
    assert (
        collect_sorted_rows(joined_df.select("key", "day", "change.value")) == expected
    )


def test_filter_on_search_result_keeps_plan_size_bounded(spark):
    result_df = count_at_most(
        spark.range(9), "found", F.lit([2, 4, 4, 7]), F.col("id"), 2**20
    )
    filtered_df = result_df.filter(F.col("found") == 3)
    assert collect_sorted_rows(filtered_df, "id") == [(4,), (5,), (6,)]
    assert len(filtered_df._jdf.queryExecution().optimizedPlan().toString()) < 10_000


@pytest.mark.parametrize("grouped", [False, True])
def test_join_in_small_tasks_keeps_all_matches_and_splits_hot_key(
    spark, tmp_path, monkeypatch, grouped
):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 1 << 10)
    keys = [7] * 2000 + [None] * 500 + list(range(1000)) * 3
    lines_df = make_df(spark, list(enumerate(keys)), line="bigint", key="bigint")
    lines_df.repartition(8).write.parquet(str(tmp_path / "lines"))
    skewed_df = spark.read.parquet(str(tmp_path / "lines"))
    lookup_df = make_df(
        spark, list(enumerate([None, 7, 8, *range(900)])), tag="bigint", key="bigint"
    )
    if grouped:
        lookup_df = lookup_df.groupBy("key").count()
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = joins.join_in_small_tasks(
            skewed_df, lookup_df, ["key"], skewed_df, grouped
        )
        rows_with_partition = joined_df.withColumn(
            "task", F.spark_partition_id()
        ).toArrow()
        key_counts = collect_sorted_rows(joined_df.groupBy("key").count())
    expected_df = skewed_df.join(lookup_df, "key")
    assert collect_sorted_rows(
        rows_with_partition, *joined_df.columns
    ) == collect_sorted_rows(expected_df)
    assert key_counts == collect_sorted_rows(expected_df.groupBy("key").count())
    assert (
        max(Counter(rows_with_partition["task"].to_pylist()).values())
        < len(rows_with_partition) / 5
    )
