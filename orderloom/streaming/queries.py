"""Entry points that run each streaming query until all available input files are processed.

Each query writes to the warehouse at `out_dir`. Later calls with the same `out_dir` process only
new files. Without `out_dir`, the query is a trial run that starts from the first file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.reports.gate import batch_verdicts
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import buyers, feeds, totals


def _run_until_caught_up(
    warehouse: Warehouse, start_query: Callable[..., StreamingQuery], *sources: str
) -> Warehouse:
    start_query(
        warehouse, *(warehouse.stream(name) for name in sources)
    ).awaitTermination()
    return warehouse.latest()


def stream_customer_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the customer feed and return the updated `customers` table."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    snapshot = _run_until_caught_up(
        warehouse, feeds.stream_customer_changes, "customer_changes"
    )
    return snapshot.stored("customers")


def stream_customer_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the customer feed and return its audit log."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return _run_until_caught_up(
        warehouse, feeds.stream_customer_changes, "customer_changes"
    )["customer_audit"]


def stream_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the product feed and return each logged price change with its source statement."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    snapshot = _run_until_caught_up(
        warehouse, feeds.stream_price_history, "product_updates"
    )
    return snapshot["statement_price_changes"]


def stream_product_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the product feed and return the updated `products` table."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return _run_until_caught_up(
        warehouse, feeds.stream_product_updates, "product_updates"
    )["products"]


def stream_catalog_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the catalog feed and return the validation result for each batch."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return _run_until_caught_up(
        warehouse, feeds.stream_catalog_ingest, "catalog_inserts"
    )["catalog_batches"]


def stream_permission_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream incoming lines through the permission check and return the result for each batch."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return batch_verdicts(
        _run_until_caught_up(warehouse, feeds.stream_permission_gate, "incoming_lines")
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream incoming lines and return their totals per day and manufacturer."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return _run_until_caught_up(
        warehouse, totals.stream_daily_intake, "incoming_lines"
    )["daily_intake"]


def stream_product_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream order lines and return revenue and units per ranked product."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return _run_until_caught_up(warehouse, totals.stream_product_sales, "order_lines")[
        "product_ranking"
    ]


def stream_customer_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream orders and order lines and return statistics for all customers."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    snapshot = _run_until_caught_up(
        warehouse, buyers.stream_customer_stats, "sales_orders", "order_lines"
    )
    return snapshot["customer_stats"]


def stream_full_range_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream order lines and return the customers who bought the full HSK and NRG product range."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    snapshot = _run_until_caught_up(
        warehouse, buyers.stream_full_range_buyers, "order_lines"
    )
    return snapshot["range_announcements"]
