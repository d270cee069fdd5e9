"""Column expressions for range filters and for labeling rows by ordered rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule. A null condition is treated as false."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def in_range(column: str, lower: int | str | None, upper: int | str | None) -> Column:
    """Check whether a value is between `lower` and `upper` inclusive. None means unbounded."""
    meets_lower_bound = F.lit(True) if lower is None else F.col(column) >= lower
    return (
        meets_lower_bound
        if upper is None
        else meets_lower_bound & (F.col(column) <= upper)
    )
