"""Binary search in a sorted array column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_at_most(
    df: DataFrame,
    output_column: str,
    sorted_array: Column,
    value: Column,
    max_size: int,
) -> DataFrame:
    """Add a column counting the elements <= `value` in an ascending array of up to `max_size`.

    Each binary search step is a separate projection. A higher-order function over the array would
    fall back from codegen and copy the whole array for every row.
    """
    index = F.col(output_column)
    df = df.withColumn(output_column, F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        step = 1 << bit
        can_advance = F.get(sorted_array, index + (step - 1)) <= value
        df = df.withColumn(
            output_column, index + F.when(can_advance, step).otherwise(0)
        )
    # Use explode to block predicate pushdown on this column. Spark would otherwise push a later
    # filter through every projection, doubling the size of its expression at each step.
    return df.withColumn(output_column, F.explode(F.array(index)))
