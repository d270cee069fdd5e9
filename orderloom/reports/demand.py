"""Monthly demand reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import get_sales_with_state, join_orders
from orderloom.functions.money import cents_to_amount, line_cents, total_line_value
from orderloom.functions.text import concat_message
from orderloom.operators.top import top_groups
from orderloom.reports.products import ranked_products
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables


def monthly_demand_top_state(
    tables: Tables, ranking: DataFrame | None = None
) -> DataFrame:
    """Aggregate demand for ranked products in the state with the most customers.

    Results are grouped by product type, month and customer, with months combined across years.
    Pass a materialized `ranking` of the same tables to avoid recomputing it.
    """
    ranking = ranked_products(tables) if ranking is None else ranking
    # Every product of a ranked manufacturer is ranked if its type exists, which the join to
    # `product_types` below enforces. This avoids shuffling the lines by product.
    manufacturers = materialize(ranking.select("manu_code").distinct())
    customers = tables["customers"]
    top_state = top_groups(
        customers.dropna(subset="state"), "state", F.count("*")
    ).select("state")
    state_customers = customers.filter(F.col("state") == top_state.scalar()).select(
        "customer_num",
        concat_message(F.col("lname"), ", ", F.col("fname")).alias("customer_name"),
    )
    orders = tables["sales_orders"].join(state_customers, "customer_num", "left_semi")
    lines = tables["order_lines"].join(manufacturers, "manu_code", "left_semi")
    demand = (
        join_orders(tables, lines, orders)
        .groupBy("stock_num", F.month("order_date").alias("month"), "customer_num")
        .agg(
            F.count_distinct("order_num").alias("order_count"),
            F.sum("quantity").alias("units"),
            total_line_value().alias("revenue"),
        )
    )
    enriched = demand.join(tables["product_types"], "stock_num").join(
        state_customers, "customer_num"
    )
    return enriched.select(
        "stock_num",
        "description",
        "month",
        "customer_num",
        "customer_name",
        "order_count",
        "units",
        "revenue",
    ).orderBy("month", "description", F.desc("units"), "customer_num", "stock_num")


def monthly_demand_all_states(tables: Tables) -> DataFrame:
    """Aggregate customers, orders, units and revenue by product type, state and calendar month."""
    group_keys = ["stock_num", "state", "month_start"]
    # The join already co-locates each order's lines, so this pre-aggregation needs no shuffle. It
    # avoids a second distinct count, for which Spark would expand every line into three rows.
    per_order = (
        get_sales_with_state(tables)
        .dropna(subset=["stock_num", "order_date"])
        .withColumn("month_start", F.trunc("order_date", "month"))
        .groupBy(*group_keys, "customer_num", "order_num")
        .agg(F.sum("quantity").alias("units"), F.sum(line_cents()).alias("cents"))
    )
    return per_order.groupBy(*group_keys).agg(
        F.count_distinct("customer_num").alias("customer_count"),
        F.count("*").alias("order_count"),
        F.sum("units").alias("units"),
        cents_to_amount(F.sum("cents")).alias("revenue"),
    )
