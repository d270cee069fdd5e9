"""Validate incoming order lines against purchase permissions before loading them.

A line is permitted if `purchase_permissions` has a row for its order's customer and exact product.
Lines arrive in batches. Each batch represents one insert and is accepted or rejected atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import first_matching_label
from orderloom.functions.text import format_composite_key, concat_message
from orderloom.operators.admission import (
    LATE_FOR_BATCH,
    label_outcomes,
    filter_unprocessed_rows,
)
from orderloom.operators.joins import (
    flag_matching,
    prefilter_for_join,
    anti_join_table,
    prune_log,
)
from orderloom.operators.merge import update_where, upsert
from orderloom.sources.schemas import PERMISSION_KEY, PRODUCT_KEY, get_column_types
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables, normalize_codes
from orderloom.sources.warehouse import Warehouse

# A line is 'held' if it is valid but rejected along with an invalid ('offending') one. It is 'late'
# if it arrives after its batch has been processed.
OUTCOME_TABLES = {
    "accepted": "admitted_lines",
    "held": "quarantined_lines",
    "offending": "quarantined_lines",
    "late": "quarantined_lines",
}


def join_order_customers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join lines to their orders, adding `customer_num` and a `known_order` flag."""
    order_customers = orders.select(
        "order_num", "customer_num", F.lit(True).alias("known_order")
    )
    enriched = lines.join(
        prefilter_for_join(order_customers, lines, ["order_num"], lines),
        "order_num",
        "left",
    )
    return enriched.fillna({"known_order": False})


def validate_lines(
    feed: DataFrame, tables: Tables, unknown_orders_pass: bool = False
) -> DataFrame:
    """Add `customer_num` to each line, plus a `reason` and `message` for invalid lines."""
    enriched = join_order_customers(normalize_codes(feed), tables["sales_orders"])
    permissions = prefilter_for_join(
        tables["purchase_permissions"], enriched, PERMISSION_KEY, feed
    )
    reason = first_matching_label(
        {
            "unknown_order": ~F.col("known_order"),
            "no_customer": F.col("customer_num").isNull(),
            "not_permitted": ~F.col("permitted"),
        }
    )
    if unknown_orders_pass:
        reason = F.when(F.col("known_order"), reason)
    message = concat_message(
        "Customer ",
        F.col("customer_num"),
        " may not buy product ",
        format_composite_key(*PRODUCT_KEY),
    )
    return flag_matching(
        enriched, permissions, PERMISSION_KEY, "permitted"
    ).withColumns({"reason": reason, "message": F.when(reason.isNotNull(), message)})


def check_line_feed(
    warehouse: Warehouse, feed: DataFrame, unknown_orders_pass: bool = False
) -> None:
    """Validate a feed without loading it, and overwrite `line_feed_check` with the violations."""
    with warehouse.atomic():
        validated = validate_lines(feed, warehouse, unknown_orders_pass)
        violations = validated.dropna(subset="reason").select(
            *get_column_types("line_violations")
        )
        warehouse.replace("line_feed_check", violations)


def admit_lines(
    warehouse: Warehouse,
    feed: DataFrame,
    unknown_orders_pass: bool = False,
    per_order: bool = False,
) -> DataFrame:
    """Append batches with no violations to `order_lines`, and return the accepted lines.

    One invalid line rejects its entire batch, across all customers. With `per_order`, it rejects
    only its order's lines in that batch. Lines with an unknown order are invalid unless
    `unknown_orders_pass` is set. Violations are logged to `line_violations`, and all rejected
    lines are written to `quarantined_lines`.

    Redelivered lines are identified by `seq` and skipped. A new line for an already processed
    batch does not inherit that batch's result and is quarantined for retry.
    """
    with warehouse.atomic():
        logs = (
            warehouse[name]
            for name in ("line_batches", "admitted_lines", "quarantined_lines")
        )
        validated = materialize(
            filter_unprocessed_rows(
                validate_lines(feed, warehouse, unknown_orders_pass), feed, *logs
            )
        )
        accepted, _ = warehouse.together(
            lambda: _write_outcomes(warehouse, validated, per_order),
            lambda: warehouse.append(
                "line_batches", _summarize_batch_results(validated.filter("NOT late"))
            ),
        )
    return accepted


def grant_permissions(warehouse: Warehouse, grants: DataFrame) -> None:
    """Append new grants to `purchase_permissions`, skipping duplicates and rows with null keys."""
    with warehouse.atomic():
        valid_grants = (
            normalize_codes(grants).select(*PERMISSION_KEY).dropna().distinct()
        )
        new_grants = anti_join_table(
            valid_grants, warehouse["purchase_permissions"], PERMISSION_KEY
        )
        warehouse.append("purchase_permissions", new_grants)


def retry_quarantined_lines(
    warehouse: Warehouse, unknown_orders_pass: bool = False, per_order: bool = False
) -> DataFrame:
    """Reprocess all quarantined lines, and return those that are now accepted.

    Run this after missing permissions, orders or late lines arrive. The quarantine, violations and
    batch results are updated to reflect only the remaining rejections, so no line is loaded twice.
    """
    with warehouse.atomic():
        quarantined = warehouse["quarantined_lines"].select(
            *get_column_types("incoming_lines")
        )
        validated = materialize(
            validate_lines(quarantined, warehouse, unknown_orders_pass)
        )
        validated = validated.withColumn("late", F.lit(False))
        warehouse.clear("quarantined_lines")
        warehouse.clear("line_violations")

        # A batch may already be partially loaded, either per order or before late lines arrived.
        already_accepted = prune_log(
            warehouse["admitted_lines"], validated, "batch_id"
        ).select("batch_id")
        updated_results = _summarize_batch_results(
            validated.unionByName(already_accepted, allowMissingColumns=True)
        )
        batch_results = warehouse["line_batches"]
        accepted, _ = warehouse.together(
            lambda: _write_outcomes(warehouse, validated, per_order),
            lambda: warehouse.replace(
                "line_batches", upsert(batch_results, updated_results, ["batch_id"])
            ),
        )
    return accepted


def _write_outcomes(
    warehouse: Warehouse, validated: DataFrame, per_order: bool
) -> DataFrame:
    """Route each line to the tables for its outcome, and return the accepted lines."""
    group_keys = ["batch_id"]
    if per_order:
        # Format the order number as a string so that null behaves like any other key value.
        validated = validated.withColumn("order_key", format_composite_key("order_num"))
        group_keys = [*group_keys, "order_key"]
    late_updates = {"outcome": F.lit("late"), "reason": F.lit(LATE_FOR_BATCH)}
    routed = warehouse.route(
        update_where(
            label_outcomes(validated, group_keys), F.col("late"), **late_updates
        ),
        "outcome",
        OUTCOME_TABLES,
        also_to={"accepted": "order_lines", "offending": "line_violations"},
    )
    return routed.filter(F.col("outcome") == "accepted").select(
        *get_column_types("admitted_lines")
    )


def _summarize_batch_results(validated: DataFrame) -> DataFrame:
    batch_counts = validated.groupBy("batch_id").agg(
        F.count("*").alias("line_count"), F.count("reason").alias("violation_count")
    )
    return batch_counts.withColumn("accepted", F.col("violation_count") == 0)
