"""Pipelines that ingest order lines and update their downstream tables.

The lines and derived tables are committed atomically, so readers never see one without the
other. Rerunning a completed pipeline with the same `run_id` is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.customer_stats import customer_stats
from orderloom.jobs.line_gate import (
    admit_lines,
    grant_permissions,
    retry_quarantined_lines,
)
from orderloom.jobs.product_ranking import refresh_product_ranking
from orderloom.operators.joins import join_in_small_tasks
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse


def gate_then_rank_products(warehouse: Warehouse, feed: DataFrame, run_id: str) -> None:
    """Ingest the permitted batches and refresh `product_ranking`.

    Also writes the ranking to `ranking_after_intake`, with the number of lines added per product.
    """

    def ingest_and_rank() -> None:
        new_lines = admit_lines(warehouse, feed)
        new_line_counts = new_lines.groupBy(*PRODUCT_KEY).agg(
            F.count("*").alias("added_lines")
        )
        refresh_product_ranking(warehouse)
        ranking_with_counts = warehouse["product_ranking"].join(
            new_line_counts, PRODUCT_KEY, "left"
        )
        warehouse.replace(
            "ranking_after_intake", ranking_with_counts.fillna({"added_lines": 0})
        )

    warehouse.once(f"{run_id}/gate_then_rank_products", ingest_and_rank)


def gate_then_refresh_stats(warehouse: Warehouse, feed: DataFrame, run_id: str) -> None:
    """Ingest the permitted batches and refresh `customer_stats` for the affected customers.

    Also writes their statistics to `stats_after_intake`, with new line and product type counts.
    """

    def ingest_and_refresh() -> None:
        existing_lines = warehouse["order_lines"]
        new_lines = admit_lines(warehouse, feed)
        updated_stats = _affected_customer_stats(
            warehouse["customers"], warehouse["sales_orders"], existing_lines, new_lines
        )
        warehouse.upsert(
            "customer_stats", warehouse.replace("stats_after_intake", updated_stats)
        )

    warehouse.once(f"{run_id}/gate_then_refresh_stats", ingest_and_refresh)


def grant_then_retry_lines(
    warehouse: Warehouse, grants: DataFrame, run_id: str
) -> None:
    """Apply permission grants, then ingest the quarantined batches that now pass validation.

    Writes the newly ingested lines to `lines_freed_by_grants`.
    """

    def grant_and_retry() -> None:
        grant_permissions(warehouse, grants)
        warehouse.replace("lines_freed_by_grants", retry_quarantined_lines(warehouse))

    warehouse.once(f"{run_id}/grant_then_retry_lines", grant_and_retry)


def _affected_customer_stats(
    customers: DataFrame,
    orders: DataFrame,
    existing_lines: DataFrame,
    new_lines: DataFrame,
) -> DataFrame:
    affected_customers = materialize(
        new_lines.join(orders, "order_num")
        .groupBy("customer_num")
        .agg(F.count("*").alias("added_lines"))
        .join(customers.select("customer_num"), "customer_num")
    )
    # If there are few affected orders, Spark broadcasts them and avoids shuffling the stored lines.
    affected_orders = materialize(
        orders.join(affected_customers, "customer_num", "left_semi")
    )
    lines = existing_lines.select(
        "order_num", "stock_num", F.lit(False).alias("is_new")
    ).union(new_lines.select("order_num", "stock_num", F.lit(True)))
    customer_product_types = materialize(
        join_in_small_tasks(lines, affected_orders, ["order_num"], lines)
        .dropna(subset="stock_num")
        .groupBy("customer_num", "stock_num")
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    new_type_counts = customer_product_types.groupBy("customer_num").agg(
        F.count_if("is_new").alias("new_types")
    )
    return (
        customer_stats(affected_customers, affected_orders, customer_product_types)
        .join(affected_customers, "customer_num")
        .join(new_type_counts, "customer_num", "left")
        .fillna({"new_types": 0})
    )
