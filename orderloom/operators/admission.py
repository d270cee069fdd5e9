"""Validation that rejects invalid data at the row, group or run level.

Jobs validate before writing, so no rollback is ever needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import first_matching_label
from orderloom.operators.joins import flag_matching, prune_log
from orderloom.sources.scratch import materialize

# Rejection reason for a row that arrives after its batch was accepted or rejected.
LATE_FOR_BATCH = "late_for_batch"


class Refused(RuntimeError):
    """Raised when an entire run is rejected. The message identifies the invalid rows."""


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row appears in exactly one of the two."""

    accepted: DataFrame
    refused: DataFrame


def validate_rows(
    df: DataFrame, rejection_rules: Mapping[str, Column]
) -> ValidationResult:
    """Reject rows that match a rule, with the first match as `reason`, and accept the rest."""
    reason = first_matching_label(rejection_rules)
    rejected_df = df.filter(reason.isNotNull()).withColumn("reason", reason)
    return ValidationResult(df.filter(reason.isNull()), rejected_df)


def validate_groups(
    df: DataFrame, violations: DataFrame, group_cols: Sequence[str]
) -> ValidationResult:
    """Reject every group that has a violation. The grouping columns must not be null.

    The failed keys are materialized first, so Spark can avoid shuffling `df` if there are few.
    """
    keys = list(group_cols)
    failed_keys = materialize(violations.select(keys).distinct())
    return ValidationResult(
        df.join(failed_keys, keys, "left_anti"), df.join(failed_keys, keys, "left_semi")
    )


def filter_unprocessed_rows(
    df: DataFrame,
    feed: DataFrame,
    batch_results: DataFrame,
    *processed_tables: DataFrame,
) -> DataFrame:
    """Return the feed rows in `df` whose `seq` is in none of the `processed_tables`.

    Rows are flagged `late` if their batch already appears in `batch_results`. The raw `feed`
    provides the lower bounds used to prune these logs.
    """
    processed_seqs = reduce(
        DataFrame.union, (table.select("seq") for table in processed_tables)
    )
    closed_batches = prune_log(batch_results, feed, "batch_id").select(
        "batch_id", F.lit(True).alias("late")
    )
    unprocessed_df = df.join(prune_log(processed_seqs, feed, "seq"), "seq", "left_anti")
    return unprocessed_df.join(closed_batches, "batch_id", "left").fillna(
        {"late": False}
    )


def label_outcomes(validated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add an `outcome` column based on `reason`, which is non-null only for invalid rows.

    The outcome is 'offending' for an invalid row, 'held' for a valid row in a group with an
    invalid one, and 'accepted' otherwise. The grouping columns must not be null.
    """
    is_invalid = F.col("reason").isNotNull()
    outcome = first_matching_label(
        {"offending": is_invalid, "held": F.col("_refused")}, "accepted"
    )
    flagged = flag_matching(
        validated_df, validated_df.filter(is_invalid), group_cols, "_refused"
    )
    return flagged.withColumn("outcome", outcome).drop("_refused")


def build_rejection_error(violations: DataFrame, named: int = 5) -> Refused | None:
    """Return an error listing the first `named` violation messages, or None if there are none."""
    examples = violations.select("message").orderBy("message").take(named)
    if not examples:
        return None
    return Refused(
        f"{violations.count()} violation(s): "
        + "; ".join(row.message for row in examples)
    )
