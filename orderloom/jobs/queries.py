"""Entry points that run each job with standard parameters on a directory of Parquet tables.

The input directory is read-only. Each job writes to the warehouse at `out_dir` and returns its main
table, read back from there. Without `out_dir` it is a dry run, whose tables last until the run ends.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import (
    catalog_feed,
    customer_feed,
    customer_merge,
    customer_stats,
    line_gate,
    loading,
    price_history,
    product_feed,
    product_ranking,
    repricing,
    repricing_trials,
    segments,
    snapshot_feed,
)
from orderloom.operators.admission import Refused
from orderloom.quality.checks import profile_columns
from orderloom.reports import gate
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Warehouse

# Standard runs use a fixed ID, timestamp and user so that results are reproducible.
RUN_ID = "standard"
RUN_TIME = datetime(2026, 4, 1)
RUN_USER = "loader"

_log = logging.getLogger(__name__)


def load_base_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the base tables, and return row, null and distinct counts for each column."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    loading.load_base_tables(warehouse)
    return profile_columns(warehouse)


def refresh_customer_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh and return the statistics for all customers."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    customer_stats.refresh_customer_stats(warehouse)
    return warehouse["customer_stats"]


def segment_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate all customers, and return the segment tables. A rejection is logged and adds no rows."""
    return segments.union_segment_tables(
        _ensure_migrated(Warehouse.over(spark, data_dir, out_dir))
    )


def mark_customers_processed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate all customers, and return the updated `customers`. A rejection leaves them unmarked."""
    return _ensure_migrated(Warehouse.over(spark, data_dir, out_dir)).stored(
        "customers"
    )


def _ensure_migrated(warehouse: Warehouse) -> Warehouse:
    try:
        segments.segment_customers(warehouse)
    except Refused as error:
        _log.error("No customer was migrated. %s", error)
    return warehouse


def apply_customer_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the customer feed, and return the updated `customers`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    customer_feed.apply_customer_changes(
        warehouse, warehouse.verified("customer_changes")
    )
    return warehouse.stored("customers")


def customer_change_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the customer feed, and return the audit log."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    customer_feed.apply_customer_changes(
        warehouse, warehouse.verified("customer_changes")
    )
    return warehouse["customer_audit"]


def customer_change_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid rows of the customer feed, without applying the feed."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    customer_feed.quarantine_invalid_changes(
        warehouse, warehouse.verified("customer_changes")
    )
    return warehouse["customer_change_rejects"]


def customer_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each customer's version history from the feed, and write it to `customer_versions`."""
    versions = customer_feed.customer_versions(Tables(spark, data_dir))
    return Warehouse.over(spark, data_dir, out_dir).replace(
        "customer_versions", versions
    )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate customers, and return merge, order and permission counts per survivor."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    customer_merge.merge_duplicate_customers(warehouse)
    return customer_merge.merge_outcomes(warehouse)


def append_by_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the product totals for `order_lines` and `incoming_lines`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    product_ranking.store_totals_by_source(warehouse)
    return warehouse["totals_by_source"]


def reprice_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprice all manufacturers by 10%, and return the rows added to both price lists."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    repricing.reprice_products(warehouse, RUN_ID)
    return repricing.get_price_list_rows_for_run(warehouse, RUN_ID)


def reprice_maker_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprice manufacturers HSK through NRG by 10%, and return all products with their list price."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    maker_range = {"first_maker": "HSK", "last_maker": "NRG"}
    repricing.reprice_products(warehouse, RUN_ID, **maker_range)
    list_prices = repricing.get_price_list_rows_for_run(
        warehouse, RUN_ID, **maker_range
    )
    list_prices = list_prices.withColumnRenamed("unit_price", "list_price")
    return warehouse["products"].join(
        list_prices.select(*PRODUCT_KEY, "list_price"), PRODUCT_KEY, "left"
    )


def reprice_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprice all manufacturers by 10%, and return the products of rejected manufacturers."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    repricing.reprice_products(warehouse, RUN_ID)
    return warehouse["reprice_rejects"]


def repeated_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate twelve 10% repricings, and return the resulting prices without writing them."""
    return repricing_trials.repeated_repricing(Tables(spark, data_dir))


def repricing_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected impact of a 10% repricing and the maximum valid rate per manufacturer."""
    return repricing_trials.repricing_outlook(Tables(spark, data_dir))


def publish_prices_with_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise catalog prices by 10%, and return the new price history entries."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    repricing.publish_prices(warehouse, RUN_ID, at=RUN_TIME, user=RUN_USER)
    return price_history.get_appended_entries(warehouse)


def capture_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the price changes in the product feed, and return the resulting history entries."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    price_history.capture_price_changes(
        warehouse, warehouse.verified("product_updates")
    )
    return warehouse["statement_price_changes"].drop("statement_id")


def replay_product_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the product feed, and return the updated `products`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    product_feed.replay_product_updates(
        warehouse, warehouse.verified("product_updates")
    )
    return warehouse["products"]


def adopt_catalog_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the valid catalog snapshots, and return the new price history entries."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    snapshot_feed.adopt_snapshots(
        warehouse, warehouse.verified("catalog_snapshots"), RUN_USER
    )
    return price_history.get_appended_entries(warehouse)


def open_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add an initial entry for each product without history, and return the full history."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    price_history.open_price_history(warehouse, at=RUN_TIME, user=RUN_USER)
    return warehouse["price_history"]


def soft_delete_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Soft-delete the entries from before 2023, and return the full history."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    price_history.soft_delete_entries_before(warehouse, datetime(2023, 1, 1))
    return warehouse.stored("price_history")


def ingest_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the catalog feed, and return the updated `products`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    catalog_feed.ingest_catalog(warehouse, warehouse.verified("catalog_inserts"))
    return warehouse["products"]


def ingest_catalog_makers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the catalog feed, and return the updated `manufacturers`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    catalog_feed.ingest_catalog(warehouse, warehouse.verified("catalog_inserts"))
    return warehouse["manufacturers"]


def ingest_catalog_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the catalog feed without loading it, and return the rows that would fail a batch."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    catalog_feed.check_catalog_feed(warehouse, warehouse.verified("catalog_inserts"))
    return warehouse["catalog_feed_check"]


def permission_gate_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load incoming lines, rejecting unknown orders, and return the accepted lines."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    line_gate.admit_lines(warehouse, warehouse.verified("incoming_lines"))
    return warehouse["admitted_lines"]


def permission_gate_known_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load incoming lines, allowing unknown orders, and return the accepted lines."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    line_gate.admit_lines(
        warehouse, warehouse.verified("incoming_lines"), unknown_orders_pass=True
    )
    return warehouse["admitted_lines"]


def permission_gate_by_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load incoming lines per order, and return the outcome of each line."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    line_gate.admit_lines(
        warehouse, warehouse.verified("incoming_lines"), per_order=True
    )
    return gate.line_outcomes(warehouse)


def permission_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming lines without loading them, and return the violations."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    line_gate.check_line_feed(warehouse, warehouse.verified("incoming_lines"))
    return warehouse["line_feed_check"]


def permission_violations_known_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming lines, allowing unknown orders, and return the violations."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    lines = warehouse.verified("incoming_lines")
    line_gate.check_line_feed(warehouse, lines, unknown_orders_pass=True)
    return warehouse["line_feed_check"]


def refused_batch_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load incoming lines, and return a per-customer summary of each rejected batch."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    line_gate.admit_lines(warehouse, warehouse.verified("incoming_lines"))
    return gate.refused_batch_customers(warehouse)


def blocking_permissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load incoming lines, and summarize the quarantine by missing permission."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    line_gate.admit_lines(warehouse, warehouse.verified("incoming_lines"))
    return gate.blocking_permissions(warehouse)


def number_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the order lines with sequential IDs starting at 1."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    loading.number_order_lines(warehouse)
    return warehouse.stored("numbered_order_lines")
