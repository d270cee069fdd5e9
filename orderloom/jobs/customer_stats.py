"""Maintain `customer_stats`: order count, last order date and product types bought per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import get_orders_in_customer_range, count_distinct_product_types
from orderloom.functions.rules import in_range
from orderloom.sources.warehouse import Warehouse


def customer_stats(
    customers: DataFrame, orders: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return one row of statistics per customer, including customers with no orders.

    `purchases` holds (`customer_num`, `stock_num`) rows and may contain duplicates. Orders are
    aggregated separately, so each counts once whether it has no lines or many.
    """
    order_stats = orders.groupBy("customer_num").agg(
        F.count("*").alias("order_count"), F.max("order_date").alias("last_order_date")
    )
    return (
        customers.select("customer_num")
        .join(order_stats, "customer_num", "left")
        .join(count_distinct_product_types(purchases), "customer_num", "left")
        .fillna(0, ["order_count", "distinct_types"])
    )


def refresh_customer_stats(
    warehouse: Warehouse,
    first_customer: int | None = None,
    last_customer: int | None = None,
) -> None:
    """Upsert statistics for an inclusive range of customer numbers.

    Rows outside the range are unchanged, and no rows are deleted. The refresh is idempotent.
    """
    range_filter = in_range("customer_num", first_customer, last_customer)
    with warehouse.atomic():
        customers = warehouse["customers"].filter(range_filter)
        orders = get_orders_in_customer_range(warehouse, first_customer, last_customer)
        purchases = warehouse["order_lines"].join(orders, "order_num")
        warehouse.upsert("customer_stats", customer_stats(customers, orders, purchases))
