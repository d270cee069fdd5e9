"""Product sales reports: the revenue ranking and related analyses."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import product_totals, get_sales
from orderloom.functions.money import AMOUNT_TYPE
from orderloom.functions.rules import first_matching_label
from orderloom.operators.itemsets import frequent_itemsets
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.windows import apply_sliced_windows, row_number, running_total
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

MIN_RANKED_PRODUCTS = 10


def rank_totals(
    totals: DataFrame, tables: Tables, min_products: int = MIN_RANKED_PRODUCTS
) -> DataFrame:
    """Filter product totals to those eligible for ranking, and add type and manufacturer names.

    The type and manufacturer must exist, and the manufacturer must list at least `min_products`
    products, sold or not. The product itself does not have to be in the catalog.
    """
    product_counts = tables["products"].groupBy("manu_code").count()
    eligible_manufacturers = tables["manufacturers"].join(
        product_counts.filter(F.col("count") >= min_products), "manu_code", "left_semi"
    )
    totals_with_type = totals.join(tables["product_types"], "stock_num")
    metric_columns = [name for name in totals.columns if name not in PRODUCT_KEY]
    enriched = skew_aware_join(
        totals_with_type, eligible_manufacturers, ["manu_code"], "inner"
    )
    return enriched.select(*PRODUCT_KEY, "description", "manu_name", *metric_columns)


def ranked_products(
    tables: Tables, min_products: int = MIN_RANKED_PRODUCTS
) -> DataFrame:
    """Return the rows of the product ranking, unsorted."""
    return rank_totals(product_totals(tables["order_lines"]), tables, min_products)


def product_sales_ranking(
    tables: Tables, min_products: int = MIN_RANKED_PRODUCTS
) -> DataFrame:
    """Return revenue and units per sold product, sorted by descending revenue.

    Only manufacturers that list at least `min_products` products are included.
    """
    return sort_by_revenue_desc(ranked_products(tables, min_products))


def sort_by_revenue_desc(ranking: DataFrame) -> DataFrame:
    """Sort by descending revenue, then by product key so ties can be split across partitions."""
    return ranking.orderBy(F.desc("revenue"), *PRODUCT_KEY)


def product_abc_classes(
    tables: Tables,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Assign ABC classes to ranked products with positive revenue, by cumulative revenue share.

    A product is 'A' if higher-ranked products account for less than `a_share` of total revenue,
    'B' if they account for less than `b_share`, and 'C' otherwise.
    """
    product_revenue = materialize(
        ranked_products(tables)
        .filter(F.col("revenue") > 0)
        .select(*PRODUCT_KEY, "revenue")
    )
    ranked = apply_sliced_windows(
        product_revenue.withColumn("falling_revenue", -F.col("revenue")),
        keys=[],
        order=["falling_revenue", *PRODUCT_KEY],
        revenue_rank=row_number(),
        cumulative=running_total(F.col("revenue")),
    )
    total_revenue = product_revenue.agg(F.sum("revenue")).scalar()
    prior_revenue = F.col("cumulative") - F.col("revenue")
    rules = {
        "A": prior_revenue < total_revenue * a_share,
        "B": prior_revenue < total_revenue * b_share,
    }
    return ranked.select(
        *PRODUCT_KEY,
        "revenue",
        "revenue_rank",
        F.col("cumulative").cast(AMOUNT_TYPE).alias("cumulative_revenue"),
        first_matching_label(rules, "C").alias("abc_class"),
    )


def first_and_last_sale(tables: Tables) -> DataFrame:
    """Return the date, customer and price of each product's first and last dated sale."""
    sale = F.struct("order_date", "order_num", "item_num", "unit_price", "customer_num")
    first_last_sales = (
        get_sales(tables)
        .dropna(subset=[*PRODUCT_KEY, "order_date"])
        .groupBy(*PRODUCT_KEY)
        .agg(F.min(sale).alias("first"), F.max(sale).alias("last"))
    )
    fields = {"date": "order_date", "customer": "customer_num", "price": "unit_price"}
    sale_columns = [
        F.col(prefix)[field].alias(f"{prefix}_{suffix}")
        for prefix in ("first", "last")
        for suffix, field in fields.items()
    ]
    return first_last_sales.select(*PRODUCT_KEY, *sale_columns)


def frequent_type_bundles(
    tables: Tables, min_share: Decimal = Decimal("0.005"), max_types: int = 4
) -> DataFrame:
    """Return itemsets of 2 to `max_types` product types found in at least `min_share` of orders."""
    order_items = tables["order_lines"].select("order_num", "stock_num").dropna()
    order_count = order_items.select("order_num").distinct().count()
    return frequent_itemsets(
        order_items, math.ceil(min_share * order_count), max_types
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("bundle"),
        F.size("items").alias("type_count"),
        F.col("baskets").alias("order_count"),
    )
