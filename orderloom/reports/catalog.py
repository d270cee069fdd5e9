"""Reports for the product catalog, changes between catalog versions, and enriched order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import cents_to_amount, line_cents
from orderloom.operators.merge import diff_snapshots
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.tables import Tables


def product_catalog(tables: Tables) -> DataFrame:
    """Join products to their type description and manufacturer name, dropping unmatched rows."""
    return (
        tables["products"]
        .join(tables["product_types"], "stock_num")
        .join(tables["manufacturers"], "manu_code")
        .select("stock_num", "description", "manu_code", "manu_name", "unit_price")
    )


def catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return inserts, deletes and price or unit code updates between two `products` snapshots."""
    diff_columns = [*PRODUCT_KEY, "unit_price", "unit_code"]
    return diff_snapshots(
        before.select(diff_columns), after.select(diff_columns), PRODUCT_KEY
    ).select(
        *PRODUCT_KEY,
        "change_type",
        F.col("old.unit_price").alias("old_price"),
        F.col("old.unit_code").alias("old_unit_code"),
        F.col("new.unit_price").alias("new_price"),
        F.col("new.unit_code").alias("new_unit_code"),
    )


def order_line_details(tables: Tables) -> DataFrame:
    """Return one row per line with any matching order, customer, type, manufacturer and price."""
    lines = tables["order_lines"]
    customer_states = tables["customers"].select("customer_num", "state")
    orders = tables["sales_orders"].join(customer_states, "customer_num", "left")
    prices = tables["products"].select(
        *PRODUCT_KEY, F.col("unit_price").alias("catalog_price")
    )
    # Take the lookup keys from the lines, since a type or manufacturer may exist without a product.
    product_lookup = (
        lines.select(*PRODUCT_KEY)
        .distinct()
        .join(prices, PRODUCT_KEY, "left")
        .join(tables["product_types"], "stock_num", "left")
        .join(tables["manufacturers"], "manu_code", "left")
        .withColumnsRenamed({name: f"described_{name}" for name in PRODUCT_KEY})
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"described_{name}")) for name in PRODUCT_KEY
    ]
    return (
        lines.join(orders, "order_num", "left")
        .join(product_lookup, join_condition, "left")
        .select(
            *lines.columns,
            "order_date",
            "customer_num",
            "state",
            "description",
            "manu_name",
            "catalog_price",
            cents_to_amount(line_cents()).alias("line_value"),
        )
    )
