"""Skew-aware joins and set operations that spread hot keys across tasks.

Avoid consecutive joins on a key that may be skewed, as Spark may split the skewed partition only
in the first join. Combine the two other sides, then join once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import INITIAL_PARTITIONS_KEY, needs_more_tasks_than_cores

# Maximum copies of a row in each chunk that `replicate_rows` distributes across tasks.
FAN_OUT_CHUNK = 1024
# Bytes of a stored table to sample per task for hot key detection (over a hundred order lines).
SAMPLED_BYTES_PER_TASK = 1 << 10


def skew_aware_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a table that is already grouped by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, and a side already grouped by the join keys would skip its shuffle. Wrapping its
    keys in a no-op expression forces that shuffle. A small table is still broadcast once Spark
    knows its size.
    """
    rekeyed = table.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(rekeyed, list(keys), how)


def join_in_small_tasks(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    source_df: DataFrame,
    grouped: bool = False,
) -> DataFrame:
    """Inner join in small partitions, regardless of the session's target partition size.

    Each task sorts both sides, and buffers them again if an aggregation follows. So `df`, derived
    from the stored table `source_df`, is repartitioned to an explicit count, which Spark does not
    coalesce. Spark does not split those partitions either, so hot keys are joined separately under
    AQE. The whole join uses AQE if the input is small or `table` can be broadcast. For `grouped`,
    see `skew_aware_join`. The join keys must have the same types on both sides.
    """

    def join_with_aqe(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            skew_aware_join(left, right, keys, "inner")
            if grouped
            else left.join(right, list(keys))
        )

    source_bytes = _estimated_bytes(source_df)
    if not needs_more_tasks_than_cores(df.sparkSession, source_bytes) or _can_broadcast(
        table
    ):
        return join_with_aqe(df, table)
    num_partitions = get_shuffle_partitions(df)
    sample = source_df.select(*keys).sample(
        min(1.0, SAMPLED_BYTES_PER_TASK * num_partitions / source_bytes), seed=0
    )
    hot_hashes = _find_hot_key_hashes(sample, num_partitions)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    left, right = (
        side.filter(~is_hot).repartition(num_partitions, *keys) for side in (df, table)
    )
    joined = left.join(right, list(keys))
    return (
        joined.union(join_with_aqe(df.filter(is_hot), table.filter(is_hot)))
        if hot_hashes
        else joined
    )


def _find_hot_key_hashes(sample: DataFrame, num_partitions: int) -> list[int]:
    """Return the hashes of keys that exceed one partition's share of the sample.

    There are always fewer than `num_partitions` such keys.
    """
    hashed = sample.dropna().select(F.xxhash64(*sample.columns).alias("hash"))
    counts = dict(
        hashed.rollup("hash")
        .count()
        .orderBy(F.desc("count"), "hash")
        .take(num_partitions)
    )
    total = counts.pop(None, 0)
    return [
        key_hash for key_hash, count in counts.items() if count * num_partitions > total
    ]


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _can_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def semi_join(table: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `table` whose keys occur in `df`. If `df` is small, `table` is not shuffled."""
    return skew_aware_join(table, df.select(*keys).distinct(), keys, "left_semi")


def prefilter_for_join(
    table: DataFrame, df: DataFrame, keys: Sequence[str], feed: DataFrame
) -> DataFrame:
    """Prefilter a large table before joining it to `df`, which has no more rows than `feed`.

    If the feed is within the broadcast threshold, the table is filtered to the keys in `df` during
    the scan. An outer join would otherwise shuffle the whole table for a few rows.
    """
    size_proxy = feed.select(
        *(F.lit(None).cast(df.schema[key].dataType) for key in keys)
    )
    if not _can_broadcast(size_proxy):
        return table
    return table.join(F.broadcast(df.select(*keys)), list(keys), "left_semi")


def anti_join_table(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join a deduplicated `df` to a large table, which is not shuffled if `df` is small."""
    return df.join(table.join(df, list(keys), "left_semi"), list(keys), "left_anti")


def flag_matching(
    table: DataFrame, df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column to `table` indicating whether a row's keys occur in `df`."""
    key_flags = df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return skew_aware_join(table, key_flags, keys).select(
        *table.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def prune_log(log: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Keep log rows at or above the minimum of `column` in `df`. The column should grow over time.

    The predicate is pushed down to the Parquet scan, which skips older files by their statistics.
    """
    return log.filter(F.col(column) >= df.agg(F.min(column)).scalar())


def anti_join_log(df: DataFrame, log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that are not yet in the log. The first key should grow over time."""
    return df.join(prune_log(log.select(*keys), df, keys[0]), list(keys), "left_anti")


def except_distinct(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `other_df`, using null-safe equality.

    Unlike `DataFrame.subtract`, this takes one shuffle and deduplicates map-side before it.
    """
    tagged = df.withColumn("_other", F.lit(False)).unionByName(
        other_df.withColumn("_other", F.lit(True))
    )
    deduplicated = tagged.groupBy(*df.columns).agg(F.bool_or("_other").alias("_other"))
    return deduplicated.filter(~F.col("_other")).drop("_other")


def count_missing(
    pairs: DataFrame, required: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Count the `required` members missing from each group in `pairs`, as `missing_count`."""
    required_count = required.agg(F.count_distinct(member_col)).scalar()
    flagged = flag_matching(
        pairs.select(group_col, member_col), required, [member_col], "_required"
    )
    matched_count = F.count_distinct(F.when(F.col("_required"), F.col(member_col)))
    group_counts = flagged.groupBy(group_col).agg(matched_count.alias("_found"))
    return group_counts.select(
        group_col, (required_count - F.col("_found")).alias("missing_count")
    )


def relational_divide(
    pairs: DataFrame, required: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return the groups that contain every required member, or all groups if none is required."""
    missing_counts = count_missing(pairs, required, group_col, member_col)
    return missing_counts.filter(F.col("missing_count") == 0).select(group_col)


def replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, numbering its copies from 1 in `index_col`.

    Copies are generated in chunks distributed across all tasks, so `count` can be arbitrarily large.
    """
    with_counts = df.withColumn("_count", count.cast("bigint")).filter(
        F.col("_count") > 0
    )
    chunk_starts = F.sequence(F.lit(1), F.col("_count"), F.lit(FAN_OUT_CHUNK))
    chunks = with_counts.withColumn("_start", F.explode(chunk_starts)).repartition(
        get_shuffle_partitions(df)
    )
    chunk_end = F.least(F.col("_start") + (FAN_OUT_CHUNK - 1), F.col("_count"))
    return chunks.select(
        *df.columns, F.explode(F.sequence("_start", chunk_end)).alias(index_col)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    return int(
        conf.get(INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
