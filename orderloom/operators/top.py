"""Top-N and bottom-N groups by an aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_groups(
    df: DataFrame, key: str, measure: Column, count: int = 1, lowest: bool = False
) -> DataFrame:
    """Return the `count` keys with the highest (or lowest) `measure`, along with its value.

    Ties are broken by ascending key, and nulls sort lowest. No single task sorts all groups.
    """
    sort_direction = F.asc if lowest else F.desc
    aggregated = df.groupBy(key).agg(measure.alias("measure"))
    return aggregated.orderBy(sort_direction("measure"), key).limit(count)
