"""Price history reports.

Entries can arrive late, so they are ordered by event time, with the id only as a tiebreaker.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import get_sales
from orderloom.functions.money import AMOUNT_TYPE
from orderloom.functions.stamps import timestamp_ntz_or_now
from orderloom.operators.as_of import join_as_of_date
from orderloom.operators.merge import deduplicate_by_key
from orderloom.operators.windows import next_row, apply_sliced_windows, previous_row
from orderloom.sources.schemas import PRODUCT_KEY, get_column_types
from orderloom.sources.tables import Tables

TIME_ORDER = ["changed_at", "history_id"]


def price_periods(tables: Tables) -> DataFrame:
    """Return the validity interval `[valid_from, valid_to)` of each logged price.

    If a product's entries share a timestamp, only the last is kept; the others never took effect.
    """
    entries = apply_sliced_windows(
        _active_entries(tables), PRODUCT_KEY, TIME_ORDER, next=next_row("changed_at")
    )
    periods = entries.select(
        "history_id",
        *PRODUCT_KEY,
        F.col("new_price").alias("unit_price"),
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
    )
    return periods.filter(~F.col("valid_from").eqNullSafe(F.col("valid_to")))


def price_history_breaks(tables: Tables) -> DataFrame:
    """Detect unlogged changes: entries whose `old_price` differs from the previous `new_price`."""
    entries = apply_sliced_windows(
        _dated_entries(tables),
        PRODUCT_KEY,
        TIME_ORDER,
        before=previous_row("history_id", "new_price"),
    )
    matches_previous = F.col("old_price").eqNullSafe(F.col("before.new_price"))
    return entries.filter(F.col("before").isNotNull() & ~matches_previous).select(
        "history_id",
        *PRODUCT_KEY,
        "changed_at",
        "old_price",
        F.col("before.history_id").alias("previous_id"),
        F.col("before.new_price").alias("expected_price"),
    )


def unlogged_catalog_prices(tables: Tables) -> DataFrame:
    """Return products whose price differs from their latest history entry, whatever its status.

    These unlogged changes follow the latest entry, so comparing consecutive entries misses them.
    """
    entries = _dated_entries(tables).select(*PRODUCT_KEY, *TIME_ORDER, "new_price")
    return (
        deduplicate_by_key(entries, PRODUCT_KEY, TIME_ORDER, last=True)
        .join(tables["products"], PRODUCT_KEY)
        .filter(~F.col("unit_price").eqNullSafe(F.col("new_price")))
        .select(
            *PRODUCT_KEY,
            "unit_price",
            *TIME_ORDER,
            F.col("new_price").alias("logged_price"),
        )
    )


def catalog_as_of(tables: Tables, moment: datetime) -> DataFrame:
    """Return each product's price as of `moment`, with the id of the source history entry.

    Uses `new_price` from the latest entry at or before `moment`, falling back to `old_price` from
    the first entry after it, and then to the current price.
    """
    has_occurred = F.col("changed_at") <= timestamp_ntz_or_now(moment)
    latest = F.max(
        F.when(has_occurred, F.struct(*TIME_ORDER, F.col("new_price").alias("price")))
    )
    earliest = F.min(F.struct(*TIME_ORDER, F.col("old_price").alias("price")))
    as_of_entries = (
        _active_entries(tables)
        .groupBy(*PRODUCT_KEY)
        .agg(F.coalesce(latest, earliest).alias("entry"))
    )
    products = tables["products"].join(as_of_entries, PRODUCT_KEY, "left")
    return products.select(
        *PRODUCT_KEY,
        F.col("unit_price").alias("current_price"),
        F.nvl2("entry", "entry.price", "unit_price").alias("past_price"),
        "entry.history_id",
    )


def order_line_list_prices(tables: Tables) -> DataFrame:
    """Return each line of a dated order with its start-of-day list price and the discount given."""
    lines = get_sales(tables).dropna(subset="order_date")
    priced_lines = join_as_of_date(
        lines, _daily_prices(tables), PRODUCT_KEY, "order_date", "since", "listed"
    )
    list_price = F.col("listed.price")
    return priced_lines.select(
        *get_column_types("order_lines"),
        "order_date",
        list_price.alias("list_price"),
        ((list_price - F.col("unit_price")) * F.col("quantity"))
        .cast(AMOUNT_TYPE)
        .alias("discount"),
    )


def _daily_prices(tables: Tables) -> DataFrame:
    """Return each product's start-of-day `price` by effective date `since`.

    A null `since` marks the initial price, before any logged change.
    """
    entries = _active_entries(tables)
    effective_date = F.date_add(
        F.to_date(F.col("changed_at") - F.expr("INTERVAL 1 MICROSECOND")), 1
    )
    changes = entries.select(
        *PRODUCT_KEY,
        *TIME_ORDER,
        effective_date.alias("since"),
        F.col("new_price").alias("price"),
    )
    daily_prices = deduplicate_by_key(
        changes, [*PRODUCT_KEY, "since"], TIME_ORDER, last=True
    ).drop(*TIME_ORDER)

    first_entries = deduplicate_by_key(
        entries.select(*PRODUCT_KEY, *TIME_ORDER, "old_price"), PRODUCT_KEY, TIME_ORDER
    )
    initial_prices = first_entries.join(tables["products"], PRODUCT_KEY, "full").select(
        *PRODUCT_KEY, F.nvl2("history_id", "old_price", "unit_price").alias("price")
    )
    return daily_prices.unionByName(initial_prices, allowMissingColumns=True)


def _dated_entries(tables: Tables) -> DataFrame:
    return tables["price_history"].dropna(subset=[*PRODUCT_KEY, "changed_at"])


def _active_entries(tables: Tables) -> DataFrame:
    return _dated_entries(tables).filter(~F.upper("status").eqNullSafe("I"))
