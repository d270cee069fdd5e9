"""Merge duplicate customer records and update the rows that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.reports.customers import find_duplicate_customers
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Warehouse


def merge_duplicate_customers(warehouse: Warehouse) -> None:
    """Deduplicate customers, keeping the record with the lowest `customer_num` for each company.

    Duplicates are matched as in `duplicate_customer_groups`. Their orders and permissions move to
    the surviving record, and permissions are then deduplicated. `customer_merges` logs each removed
    customer number with its survivor and reassigned order count. The merge is idempotent.
    """
    with warehouse.atomic():
        customers = warehouse.stored("customers")
        orders = warehouse["sales_orders"]
        survivor_map = find_duplicate_customers(customers).toDF(
            "customer_num", "survivor_num"
        )
        order_counts = orders.groupBy("customer_num").agg(
            F.count("*").alias("moved_orders")
        )
        merge_log = survivor_map.join(order_counts, "customer_num", "left").fillna(
            {"moved_orders": 0}
        )
        survivors = customers.join(survivor_map, "customer_num", "left_anti")
        permissions = _remap_customer_nums(
            warehouse["purchase_permissions"], survivor_map
        ).distinct()
        warehouse.together(
            lambda: warehouse.replace("customers", survivors),
            lambda: warehouse.replace(
                "sales_orders", _remap_customer_nums(orders, survivor_map)
            ),
            lambda: warehouse.replace("purchase_permissions", permissions),
            lambda: warehouse.append("customer_merges", merge_log),
        )


def merge_outcomes(tables: Tables) -> DataFrame:
    """Count merged records, reassigned orders, total orders and permissions per customer."""
    one = F.lit(1)
    metric_rows = tables["customer_merges"].select(
        F.col("survivor_num").alias("customer_num"),
        one.alias("merged_customers"),
        "moved_orders",
    )
    metric_by_table = {
        "sales_orders": "order_count",
        "purchase_permissions": "permission_count",
    }
    for table, metric in metric_by_table.items():
        rows = tables[table].select("customer_num", one.alias(metric))
        metric_rows = metric_rows.unionByName(rows, allowMissingColumns=True)
    metrics = ["merged_customers", "order_count", "moved_orders", "permission_count"]
    totals = metric_rows.groupBy("customer_num").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return (
        tables["customers"]
        .select("customer_num")
        .join(totals, "customer_num", "left")
        .fillna(0)
    )


def _remap_customer_nums(df: DataFrame, survivor_map: DataFrame) -> DataFrame:
    resolved_num = F.coalesce("survivor_num", "customer_num")
    remapped = df.join(survivor_map, "customer_num", "left").withColumn(
        "customer_num", resolved_num
    )
    return remapped.select(*df.columns)
