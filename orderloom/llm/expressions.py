"""Small helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once.

    Without this binding, the optimizer may inline a column used inside a lambda and re-evaluate
    it for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def split_words(text: Column, separator_pattern: str) -> Column:
    """Split text on a regex pattern and drop empty tokens."""
    return F.array_remove(F.split(text, separator_pattern), "")


def map_sliding_windows(
    values: Column, window_size: Column | int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to the zero-based start index of each full sliding window over an array."""
    last_start = F.size(values) - window_size
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda start: func(start))
