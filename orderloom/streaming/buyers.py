"""Streaming jobs that track purchases per customer.

State is kept in tables instead of the state store. A stream-stream join without a watermark would
retain every order line indefinitely, whereas only lines that precede their order are buffered here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.line_gate import join_order_customers
from orderloom.operators.joins import (
    relational_divide,
    semi_join,
    anti_join_log,
    anti_join_table,
)
from orderloom.reports.ranges import RANGE_MAKERS, range_types
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import filter_by_makers
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import start_stream

_CUSTOMER_KEY = ["customer_num"]
_PURCHASE_KEY = ["customer_num", "stock_num"]
_PENDING_LINE_KEY = ["order_num", "stock_num"]


def stream_customer_stats(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `customer_stats` from streams of all orders and all order lines.

    A line may arrive any time before or after its order.
    """
    warehouse.once(
        "stream/customer_stats/start", partial(_initialize_customer_stats, warehouse)
    )
    arrivals = orders.withColumn("is_order", F.lit(True)).unionByName(
        lines.select("order_num", "stock_num", F.lit(False).alias("is_order")).dropna(),
        allowMissingColumns=True,
    )
    return start_stream(warehouse, "customer_stats", arrivals, _update_stats, every)


def _initialize_customer_stats(warehouse: Warehouse) -> None:
    """Initialize `customer_stats` with zero counts for every customer."""
    zero_counts = {"order_count": F.lit(0), "distinct_types": F.lit(0)}
    warehouse.upsert("customer_stats", warehouse["customers"].withColumns(zero_counts))


def _update_stats(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Add new records to the stream's running totals and upsert the stats of known customers.

    The totals are stored separately because a batch refresh may have advanced `customer_stats`.
    """
    unseen_orders = anti_join_log(
        arrivals.filter("is_order"), warehouse["arrived_orders"], ["order_num"]
    )
    new_orders = warehouse.append("arrived_orders", unseen_orders.distinct())
    purchases = _match_lines_to_orders(
        warehouse, arrivals.filter(~F.col("is_order")), new_orders
    )
    new_types = _insert_new_purchases(warehouse, "customer_types", purchases)

    order_deltas = new_orders.select(
        "customer_num",
        F.lit(1).alias("order_count"),
        F.col("order_date").alias("last_order_date"),
    )
    type_deltas = new_types.select("customer_num", F.lit(1).alias("distinct_types"))
    deltas = order_deltas.unionByName(type_deltas, allowMissingColumns=True).dropna(
        subset=_CUSTOMER_KEY
    )
    totals = warehouse.upsert(
        "arrived_stats",
        semi_join(warehouse["arrived_stats"], deltas, _CUSTOMER_KEY)
        .unionByName(deltas)
        .groupBy("customer_num")
        .agg(
            F.zeroifnull(F.sum("order_count")).alias("order_count"),
            F.max("last_order_date").alias("last_order_date"),
            F.zeroifnull(F.sum("distinct_types")).alias("distinct_types"),
        ),
    )
    warehouse.upsert(
        "customer_stats", totals.join(warehouse["customers"], "customer_num")
    )


def _match_lines_to_orders(
    warehouse: Warehouse, new_lines: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return purchases from lines newly matched to an order, and buffer unmatched new lines.

    `waiting_lines` is append-only here, so buffered lines are joined only to the new orders.
    """
    pending_lines = warehouse["waiting_lines"]
    enriched_lines = join_order_customers(
        new_lines.select(*_PENDING_LINE_KEY), warehouse["arrived_orders"]
    )
    unmatched_order_num = F.when(~F.col("known_order"), F.col("order_num")).alias(
        "order_num"
    )
    resolved_lines = pending_lines.join(new_orders, "order_num").select(
        F.lit(None), *_PURCHASE_KEY
    )
    combined = materialize(
        enriched_lines.select(unmatched_order_num, *_PURCHASE_KEY)
        .union(resolved_lines)
        .distinct()
    )
    unmatched_lines = combined.dropna(subset="order_num")
    warehouse.append(
        "waiting_lines",
        anti_join_table(unmatched_lines, pending_lines, _PENDING_LINE_KEY),
    )
    return combined.select(*_PURCHASE_KEY).dropna()


def forget_settled_lines(warehouse: Warehouse) -> None:
    """Prune lines whose order has arrived from `waiting_lines`. This only reduces state size."""
    with warehouse.atomic():
        pending_lines = warehouse["waiting_lines"]
        orders = warehouse["arrived_orders"]
        warehouse.replace(
            "waiting_lines", pending_lines.join(orders, "order_num", "left_anti")
        )


def stream_full_range_buyers(
    warehouse: Warehouse,
    lines: DataFrame,
    makers: Sequence[str] = RANGE_MAKERS,
    every: str | None = None,
) -> StreamingQuery:
    """Add each customer who has bought the full range of `makers` to `range_announcements` once."""
    maker_lines = filter_by_makers(lines, makers)
    process_batch = partial(_emit_full_range_buyers, makers=makers)
    line_keys = maker_lines.select("order_num", "stock_num")
    return start_stream(warehouse, "full_range_buyers", line_keys, process_batch, every)


def _emit_full_range_buyers(
    warehouse: Warehouse, lines: DataFrame, makers: Sequence[str]
) -> None:
    """Emit this micro-batch's new full-range buyers and record its purchases in `range_progress`."""
    purchases = materialize(
        lines.join(warehouse["sales_orders"].dropna(subset="customer_num"), "order_num")
        .select(*_PURCHASE_KEY)
        .distinct()
    )
    prior_purchases = semi_join(warehouse["range_progress"], purchases, _CUSTOMER_KEY)
    required_types = range_types(warehouse, makers)
    announcements = (
        relational_divide(
            prior_purchases.unionByName(purchases),
            required_types,
            "customer_num",
            "stock_num",
        )
        .join(warehouse["range_announcements"], "customer_num", "left_anti")
        .join(
            semi_join(warehouse["customers"], purchases, _CUSTOMER_KEY), "customer_num"
        )
        .select(
            "customer_num",
            "lname",
            required_types.agg(F.count("*")).scalar().alias("range_size"),
        )
    )
    warehouse.together(
        lambda: warehouse.append("range_announcements", announcements),
        lambda: _insert_new_purchases(warehouse, "range_progress", purchases.dropna()),
    )


def _insert_new_purchases(
    warehouse: Warehouse, table_name: str, purchases: DataFrame
) -> DataFrame:
    """Append and return the purchases not yet in the table. The input must be deduplicated."""
    return warehouse.append(
        table_name, anti_join_table(purchases, warehouse[table_name], _PURCHASE_KEY)
    )
