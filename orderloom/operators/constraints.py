"""Constraint checks for primary keys, allowed values, column widths and numeric ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import first_matching_label
from orderloom.functions.text import normalize_code, concat_message, text_width


def has_null(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return F.greatest(F.lit(False), *(F.col(name).isNull() for name in columns))


def is_disallowed(column: str, allowed: Sequence[str]) -> Column:
    """Check whether the normalized code is not in `allowed`. A null input yields null."""
    return ~normalize_code(column).isin(*allowed)


def width_rules(widths: Mapping[str, int]) -> dict[str, Column]:
    """Build a `<column>_too_wide` rule for each column, in the order given."""
    return {
        f"{name}_too_wide": text_width(name) > width for name, width in widths.items()
    }


def enforce_allowed_values(
    df: DataFrame, allowed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a lazy check that fails the consuming job on a disallowed code. Nulls pass."""
    for column, codes in allowed.items():
        error = F.raise_error(
            concat_message(f"{column} must be one of {codes}, not ", F.col(column))
        )
        checked = F.when(is_disallowed(column, codes), error).otherwise(F.col(column))
        df = df.withColumn(column, checked)
    return df


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate primary key values, with `reason` and `row_count`."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    reason = first_matching_label(
        {"null_key": has_null(keys), "duplicate_key": F.col("row_count") > 1}
    )
    return key_counts.select(*keys, reason.alias("reason"), "row_count").dropna(
        subset="reason"
    )


def find_size_violations(
    df: DataFrame,
    keys: Sequence[str],
    widths: Mapping[str, int],
    ranges: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Return one row per width or range violation: its keys, `column_name` and the size `found`."""
    checks = {name: (text_width(name), 0, width) for name, width in widths.items()}
    checks |= {name: (F.col(name), low, high) for name, (low, high) in ranges.items()}
    violation_cols = [
        F.when(~size.between(low, high), size.cast("bigint")).alias(name)
        for name, (size, low, high) in checks.items()
    ]
    invalid_df = df.select(*keys, *violation_cols).dropna(
        how="all", subset=list(checks)
    )
    return invalid_df.unpivot(list(keys), list(checks), "column_name", "found").dropna(
        subset="found"
    )
