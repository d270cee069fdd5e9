"""As-of (point-in-time) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.search import count_at_most
from orderloom.sources.scratch import materialize


def join_as_of_date(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    on: str,
    since: str,
    name: str,
) -> DataFrame:
    """Join each row to its key's latest change on or before the row's date, as struct `name`.

    `on` is the date column of `df` and `since` is the effective date column of `changes`. A change
    with a null date is effective from the beginning. The struct is null where no change applies.

    `changes` must have at most one row per key and date. This bounds the size of each key's
    timeline, which is collected into one sorted array and searched per row. The join is therefore
    many-to-one, and `df`, the large side, is never sorted by date or grouped by key.
    """
    value_cols = [column for column in changes.columns if column not in (*keys, since)]
    timeline = F.sort_array(F.collect_list(F.struct(since, *value_cols)))
    timelines = materialize(
        changes.withColumn(since, F.coalesce(F.unix_date(since), F.lit(-(2**31))))
        .groupBy(*keys)
        .agg(timeline.alias("_timeline"))
        .withColumn("_days", F.col("_timeline")[since])
    )
    max_length = timelines.agg(F.max(F.size("_days"))).first()[0] or 0
    joined = df.join(timelines, list(keys), "left")
    indexed = count_at_most(
        joined, "_passed", F.col("_days"), F.unix_date(on), max_length
    )
    return indexed.select(
        *df.columns, F.get("_timeline", F.col("_passed") - 1).alias(name)
    )
