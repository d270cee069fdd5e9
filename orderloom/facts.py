"""Sales facts and aggregates shared by reports, jobs and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import cents_to_amount, line_cents, total_line_value
from orderloom.functions.rules import in_range
from orderloom.operators.joins import join_in_small_tasks
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables


def join_orders(tables: Tables, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join order lines from `tables` to orders. Bucketed tables are joined without a shuffle."""
    if tables.may_be_bucketed:
        return lines.join(orders, "order_num")
    return join_in_small_tasks(
        lines, orders, ["order_num"], tables.stored("order_lines")
    )


def get_sales(tables: Tables) -> DataFrame:
    """Return order lines that have a matching order, with that order's customer and date."""
    return join_orders(tables, tables["order_lines"], tables["sales_orders"])


def get_sales_with_state(tables: Tables) -> DataFrame:
    """Return sales to known customers, enriched with the customer's `state`.

    The state is joined to the orders rather than the lines, so the lines are shuffled only once.
    """
    states = tables["customers"].select("customer_num", "state")
    orders = tables["sales_orders"].join(states, "customer_num")
    return join_orders(tables, tables["order_lines"], orders)


def get_orders_in_customer_range(
    tables: Tables, first_customer: int | None, last_customer: int | None
) -> DataFrame:
    """Return the orders for an inclusive customer range, or all orders if it is unbounded.

    Spark cannot estimate the filter's selectivity, so the filtered orders are materialized first.
    For a narrow range, other customers' order lines are then scanned but not shuffled.
    """
    orders = tables["sales_orders"]
    if first_customer is None and last_customer is None:
        return orders
    return materialize(
        orders.filter(in_range("customer_num", first_customer, last_customer))
    )


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Sum the line values in `cents` per order number."""
    return lines.groupBy("order_num").agg(F.sum(line_cents()).alias("cents"))


def compute_customer_spend(
    tables: Tables, first_customer: int | None = None, last_customer: int | None = None
) -> DataFrame:
    """Compute `order_count` and `spend` per customer number, using only orders that have lines."""
    orders = get_orders_in_customer_range(tables, first_customer, last_customer)
    lines = tables["order_lines"]
    if first_customer is not None or last_customer is not None:
        lines = lines.join(orders, "order_num", "left_semi")
    return (
        compute_order_totals(lines)
        .join(orders, "order_num")
        .groupBy("customer_num")
        .agg(
            F.count("*").alias("order_count"),
            cents_to_amount(F.sum("cents")).alias("spend"),
        )
    )


def count_distinct_product_types(purchases: DataFrame) -> DataFrame:
    """Count `distinct_types` per customer number from (customer, product type) rows."""
    distinct_types = F.count_distinct("stock_num").alias("distinct_types")
    return purchases.groupBy("customer_num").agg(distinct_types)


def product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate `revenue` and `units` per product from batch or streaming order lines."""
    return lines.groupBy(*PRODUCT_KEY).agg(
        total_line_value().alias("revenue"), F.sum("quantity").alias("units")
    )
