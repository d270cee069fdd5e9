"""Entry points that run each pipeline with default parameters on a directory of Parquet tables.

Each run commits to the warehouse at `out_dir` and resumes from there if interrupted. Without
`out_dir` it is a dry run, whose tables exist only until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.catalog_feed import ingest_catalog
from orderloom.jobs.line_gate import admit_lines
from orderloom.jobs.queries import RUN_ID
from orderloom.plans import intake, nightly
from orderloom.quality.reconciliation import reconcile_feeds
from orderloom.reports.catalog import product_catalog
from orderloom.sources.tables import Tables
from orderloom.sources.views import register_temp_view
from orderloom.sources.warehouse import Warehouse


def ingest_then_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the catalog feed and register the `product_catalog` view over the updated tables."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    ingest_catalog(warehouse, warehouse.verified("catalog_inserts"))
    return register_temp_view(product_catalog(warehouse), "product_catalog")


def gate_then_rank_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest incoming lines, and return the new ranking with added line counts."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    intake.gate_then_rank_products(
        warehouse, warehouse.verified("incoming_lines"), RUN_ID
    )
    return warehouse["ranking_after_intake"]


def gate_then_refresh_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest incoming lines, and return the affected customers' new statistics."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    intake.gate_then_refresh_stats(
        warehouse, warehouse.verified("incoming_lines"), RUN_ID
    )
    return warehouse["stats_after_intake"]


def grant_then_retry_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming lines, apply the grants feed, and return lines released from quarantine."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    admit_lines(warehouse, warehouse.verified("incoming_lines"))
    intake.grant_then_retry_lines(
        warehouse, warehouse.verified("permission_grants"), RUN_ID
    )
    return warehouse["lines_freed_by_grants"]


def apply_then_reconcile_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the four feeds and return their reconciliation row counts by disposition."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    feeds = Tables(spark, data_dir)
    nightly.apply_feeds(warehouse, feeds)
    return reconcile_feeds(warehouse, feeds)


def nightly_customer_maintenance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the three customer jobs and return each customer's names, statistics and segment."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    nightly.nightly_customer_maintenance(
        warehouse, warehouse.verified("customer_changes"), RUN_ID
    )
    return nightly.customer_overview(warehouse)


def nightly_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full nightly close and return the row count of each output table."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    nightly.nightly_close(warehouse, Tables(spark, data_dir), RUN_ID)
    return nightly.last_close(warehouse)["close_summary"]
