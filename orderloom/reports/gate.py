"""Permission check results by line, batch, customer and missing permission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import total, total_line_value
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.schemas import PERMISSION_KEY
from orderloom.sources.tables import Tables


def line_outcomes(tables: Tables) -> DataFrame:
    """Return the outcome of each submitted line: 'accepted', 'offending', 'held' or 'late'."""
    id_columns = ["seq", "batch_id", "order_num"]
    accepted = tables["admitted_lines"].select(
        *id_columns, F.lit("accepted").alias("outcome")
    )
    return accepted.unionByName(
        tables["quarantined_lines"].select(*id_columns, "outcome")
    )


def batch_verdicts(tables: Tables) -> DataFrame:
    """Return each submitted batch's validation result and the number of lines actually stored."""
    line_counts = (
        tables["admitted_lines"]
        .groupBy("batch_id")
        .agg(F.count("*").alias("stored_lines"))
    )
    return (
        tables["line_batches"]
        .join(line_counts, "batch_id", "left")
        .fillna({"stored_lines": 0})
    )


def refused_batch_customers(tables: Tables) -> DataFrame:
    """Summarize rejected batches by customer, counting offending and held lines separately."""
    return (
        tables["quarantined_lines"]
        .groupBy("batch_id", "customer_num")
        .agg(
            F.count_if(F.col("outcome") == "offending").alias("offending_lines"),
            F.count_if(F.col("outcome") != "offending").alias("held_lines"),
            total_line_value().alias("refused_value"),
        )
    )


def blocking_permissions(tables: Tables) -> DataFrame:
    """Return the missing permissions that keep batches quarantined, to help decide which to grant.

    `blocked_batches` counts the batches that need a permission. `freed_batches` counts those
    with no other violations, and `freed_value` is the total value of their quarantined lines.
    """
    lines = tables["quarantined_lines"]
    batch_totals = lines.groupBy("batch_id").agg(
        F.count("reason").alias("violations"), total_line_value().alias("value")
    )
    missing_permissions = (
        lines.filter(F.col("reason") == "not_permitted")
        .dropna(subset=PERMISSION_KEY)
        .groupBy("batch_id", *PERMISSION_KEY)
        .agg(F.count("*").alias("lines"))
    )
    is_only_blocker = F.col("lines") == F.col("violations")
    return (
        skew_aware_join(missing_permissions, batch_totals, ["batch_id"], "inner")
        .groupBy(*PERMISSION_KEY)
        .agg(
            F.sum("lines").alias("offending_lines"),
            F.count("*").alias("blocked_batches"),
            F.count_if(is_only_blocker).alias("freed_batches"),
            total(F.when(is_only_blocker, F.col("value"))).alias("freed_value"),
        )
    )
