"""The nightly runs.

Each step publishes its tables together with a mark under the run's id. A run that is started
again under the same id therefore skips its finished steps and resumes with the first open one.
If another job has changed the warehouse in the meantime, it starts over, so that its tables still
agree with each other. No step has a second effect when it is repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.catalog_feed import ingest_catalog
from orderloom.jobs.customer_feed import CHANGED_COLUMNS, apply_customer_changes
from orderloom.jobs.customer_stats import refresh_customer_stats
from orderloom.jobs.line_gate import admit_lines
from orderloom.jobs.product_feed import replay_product_updates
from orderloom.jobs.product_ranking import refresh_product_ranking
from orderloom.jobs.repricing import PRICE_LISTS, STANDARD_RATE, merge_price_lists
from orderloom.jobs.segments import (
    SEGMENT_TABLES,
    check_customers,
    segment_customers,
    union_segment_tables,
)
from orderloom.quality.reconciliation import reconcile_feeds
from orderloom.reports.catalog import product_catalog
from orderloom.reports.customers import above_average_customers
from orderloom.reports.demand import monthly_demand_top_state
from orderloom.reports.makers import extreme_maker_sales
from orderloom.reports.ranges import full_range_buyers
from orderloom.sources.schemas import FEEDS
from orderloom.sources.scratch import scratch_block
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import ConcurrentWrite, Warehouse

_log = logging.getLogger(__name__)

# The mark that holds the warehouse version at which the latest close finished.
_LAST_CLOSE = "last_close"

# The tables that the summary of a close accounts for, by the job that changes them.
CLOSE_OUTPUTS = {
    "catalog_feed": (
        "products",
        "manufacturers",
        "catalog_batches",
        "quarantined_catalog_rows",
    ),
    "product_feed": ("price_history", "statement_price_changes", "image_pairs"),
    "customer_feed": ("customers", "customer_audit", "customer_change_rejects"),
    "line_feed": ("order_lines", "line_batches", "admitted_lines", "quarantined_lines"),
    "customer_stats": ("customer_stats",),
    "segments": tuple(SEGMENT_TABLES.values()),
    "price_lists": (*PRICE_LISTS.values(), "reprice_rejects"),
    "product_ranking": ("product_totals", "product_ranking"),
    "reports": (
        "monthly_demand_top_state",
        "above_average_customers",
        "full_range_buyers",
        "extreme_maker_sales",
        "product_catalog",
    ),
}


def nightly_customer_maintenance(
    warehouse: Warehouse, feed: DataFrame, run_id: str
) -> None:
    """Apply the customer feed, refresh all statistics, and migrate all customers to segments.

    The first step keeps too wide a value from getting in, so the migration checks only keys.
    """
    steps = {
        "customer_feed": lambda: apply_customer_changes(warehouse, feed),
        "customer_stats": lambda: refresh_customer_stats(warehouse),
        "segments": lambda: segment_customers(warehouse, checked=()),
    }
    _run_steps(warehouse, f"{run_id}/customer_maintenance", steps)


def customer_overview(warehouse: Warehouse) -> DataFrame:
    """Each migrated customer's names, statistics and segment."""
    stats = warehouse["customer_stats"]
    figures = [name for name in stats.columns if name != "customer_num"]
    joined = union_segment_tables(warehouse).join(stats, "customer_num")
    return joined.select("customer_num", *CHANGED_COLUMNS, *figures, "segment")


def apply_feeds(warehouse: Warehouse, feeds: Tables) -> None:
    """Apply the four feeds of a folder side by side, and publish all of them or none.

    New products are added before updates are replayed, as an update may be to one of them.
    """
    offered = {name: feeds.verified(name) for name in FEEDS}

    def add_then_update_products() -> None:
        ingest_catalog(warehouse, offered["catalog_inserts"])
        replay_product_updates(warehouse, offered["product_updates"])

    warehouse.together(
        add_then_update_products,
        lambda: apply_customer_changes(warehouse, offered["customer_changes"]),
        lambda: admit_lines(warehouse, offered["incoming_lines"]),
    )


def nightly_close(
    warehouse: Warehouse, feeds: Tables, run_id: str, rate: Decimal = STANDARD_RATE
) -> None:
    """Apply the four feeds, run the maintenance jobs, and store the six reports and a summary.

    The feeds come first, then what is derived from them. Jobs within a step change different
    tables and run side by side. Readers that go through `last_close` see none of it until the
    last step has finished. That step stores the size of each table as `close_summary`, and what
    became of the night's feed rows as `feed_reconciliation`.

    A stored customer with too wide a value stops the close after the feeds, with `Refused`.
    `segment_violations` then lists all of them.
    """
    steps = {
        "feeds": lambda: apply_feeds(warehouse, feeds),
        "customer_check": lambda: check_customers(warehouse),
        "maintenance": lambda: warehouse.together(
            lambda: refresh_customer_stats(warehouse),
            lambda: segment_customers(warehouse),
            lambda: refresh_product_ranking(warehouse),
            lambda: merge_price_lists(warehouse, rate),
        ),
        "reports": lambda: _write_reports(warehouse),
        "summary": lambda: _finalize_close(warehouse, feeds),
    }
    _run_steps(warehouse, f"{run_id}/close", steps)


def last_close(warehouse: Warehouse) -> Warehouse:
    """The tables exactly as the latest finished close left them, whatever has run since."""
    version = warehouse.latest().position(_LAST_CLOSE)
    if version is None:
        raise LookupError(f"No close has finished in {warehouse.root}")
    return Warehouse(warehouse.spark, warehouse.root, version=version)


def _run_steps(
    warehouse: Warehouse, run: str, steps: Mapping[str, Callable[[], object]]
) -> None:
    """Do the open steps of a run. Each step's mark is the version that it published."""
    latest = warehouse.latest()
    published = [latest.position(f"{run}/{name}") for name in steps]
    if published[-1] is not None:
        return
    finished = published.index(latest.version) + 1 if latest.version in published else 0
    for version, name in enumerate(list(steps)[finished:], start=latest.version):
        with scratch_block(warehouse.spark), warehouse.atomic():
            if warehouse.version != version:
                raise ConcurrentWrite(f"{warehouse.root} was changed during {run}")
            _log.info("%s: starting step %s", run, name)
            steps[name]()
            warehouse.mark(f"{run}/{name}", version + 1)


def _write_reports(warehouse: Warehouse) -> None:
    def store(
        report: Callable[..., DataFrame], **stored: DataFrame
    ) -> Callable[[], object]:
        return lambda: warehouse.replace(report.__name__, report(warehouse, **stored))

    warehouse.together(
        store(monthly_demand_top_state, ranking=warehouse["product_ranking"]),
        store(extreme_maker_sales, totals=warehouse["product_totals"]),
        store(above_average_customers),
        store(full_range_buyers),
        store(product_catalog),
    )


def _finalize_close(warehouse: Warehouse, feeds: Tables) -> None:
    """Store the control totals of the close, and point readers to the version that holds them."""
    counts = [
        warehouse.stored(table).agg(
            F.lit(job).alias("job"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for job, tables in CLOSE_OUTPUTS.items()
        for table in tables
    ]
    summary = reduce(DataFrame.union, counts).hint("rebalance")
    warehouse.together(
        lambda: warehouse.replace("close_summary", summary),
        lambda: warehouse.replace(
            "feed_reconciliation", reconcile_feeds(warehouse, feeds)
        ),
    )
    warehouse.mark(_LAST_CLOSE, warehouse.version + 1)
