"""Entry points that run each report with default parameters on a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import (
    catalog,
    cohorts,
    customers,
    demand,
    makers,
    permissions,
    prices,
    products,
)
from orderloom.sources.tables import Tables
from orderloom.sources.views import register_materialized_view, register_temp_view
from orderloom.sources.warehouse import Warehouse


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat customers in zip area 94 with an above-average order value."""
    return customers.above_average_customers(Tables(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that belong to the same company."""
    return customers.duplicate_customer_groups(Tables(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers and spend for each monthly cohort in each subsequent month."""
    return cohorts.customer_cohort_retention(Tables(spark, data_dir))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, materializing the session view `product_ranking` for reuse."""
    ranking = register_materialized_view(
        products.ranked_products(Tables(spark, data_dir)), "product_ranking"
    )
    return products.sort_by_revenue_desc(ranking)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to ranked products, with cutoffs at 80% and 95% of cumulative revenue."""
    return products.product_abc_classes(Tables(spark, data_dir))


def first_and_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first and last sale."""
    return products.first_and_last_sale(Tables(spark, data_dir))


def frequent_type_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four product types found in at least 0.5% of orders."""
    return products.frequent_type_bundles(Tables(spark, data_dir))


def monthly_demand_top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand for `product_ranking` products in the state with the most customers."""
    tables = Tables(spark, data_dir)
    ranking = register_materialized_view(
        products.ranked_products(tables), "product_ranking"
    )
    return demand.monthly_demand_top_state(tables, ranking)


def monthly_demand_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by product type, state and calendar month."""
    return demand.monthly_demand_all_states(Tables(spark, data_dir))


def extreme_maker_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per product for the best-selling and worst-selling manufacturers."""
    return makers.extreme_maker_sales(Tables(spark, data_dir))


def extreme_makers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling and worst-selling manufacturers per state and year."""
    return makers.extreme_makers_by_state(Tables(spark, data_dir))


def makers_covering_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten manufacturers by greedy maximum coverage of order lines."""
    return makers.makers_covering_demand(Tables(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the product catalog as the temporary view `product_catalog` and return it."""
    return register_temp_view(
        catalog.product_catalog(Tables(spark, data_dir)), "product_catalog"
    )


def order_line_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all denormalized order lines to the table `order_line_details` and return it."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return warehouse.replace(
        "order_line_details", catalog.order_line_details(warehouse)
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each logged price."""
    return prices.price_periods(Tables(spark, data_dir))


def price_history_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history entries that follow an unlogged price change."""
    return prices.price_history_breaks(Tables(spark, data_dir))


def unlogged_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose current price differs from the latest logged price."""
    return prices.unlogged_catalog_prices(Tables(spark, data_dir))


def catalog_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return catalog prices as of `moment`, alongside current prices."""
    return prices.catalog_as_of(Tables(spark, data_dir), moment)


def order_line_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with the list price on its order date and the discount given."""
    return prices.order_line_list_prices(Tables(spark, data_dir))


def unused_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase permissions that no order has used."""
    return permissions.unused_permissions(Tables(spark, data_dir))


def unpermitted_past_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize historical sales that violate current permissions, by customer."""
    return permissions.unpermitted_past_sales(Tables(spark, data_dir))
