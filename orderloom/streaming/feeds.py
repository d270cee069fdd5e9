"""Streaming ingestion for the four feeds.

The batch jobs already track processed records and handle late and duplicate rows. Each micro-batch
is therefore one run of the job, and a feed can switch between streaming and nightly batch runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.catalog_feed import ingest_catalog
from orderloom.jobs.customer_feed import apply_customer_changes
from orderloom.jobs.line_gate import admit_lines
from orderloom.jobs.price_history import capture_price_changes
from orderloom.jobs.product_feed import replay_product_updates
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import start_stream


def stream_customer_changes(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply changes to `customers` and the audit log. Late changes never overwrite newer ones."""
    return start_stream(
        warehouse, "customer_changes", feed, apply_customer_changes, every
    )


def stream_price_history(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Log each price change once its before and after images have arrived, regardless of delay."""
    return start_stream(warehouse, "price_history", feed, capture_price_changes, every)


def stream_product_updates(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply CDC row images from update statements to `products` and log the price changes."""
    return start_stream(
        warehouse, "product_updates", feed, replay_product_updates, every
    )


def stream_catalog_ingest(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load catalog batches with `ingest_catalog`. Batches should arrive complete and in order."""
    return start_stream(warehouse, "catalog_ingest", feed, ingest_catalog, every)


def stream_permission_gate(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    unknown_orders_pass: bool = False,
    per_order: bool = False,
) -> StreamingQuery:
    """Accept or quarantine order line batches with `admit_lines`. Batches should arrive complete."""
    process_batch = partial(
        admit_lines, unknown_orders_pass=unknown_orders_pass, per_order=per_order
    )
    return start_stream(warehouse, "permission_gate", feed, process_batch, every)
