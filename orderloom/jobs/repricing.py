"""Raise product prices based on sales volume, isolating failures per manufacturer.

High-volume products receive only a fraction of the rate. If any of a manufacturer's new prices
overflows the catalogue price limit, all of its products are rejected. Other manufacturers are
unaffected.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.facts import product_totals
from orderloom.functions.money import (
    LINE_PRICE_TYPE,
    exceeds_max_catalog_price,
    apply_price_increase,
)
from orderloom.functions.rules import first_matching_label, in_range
from orderloom.jobs.price_history import log_price_changes
from orderloom.operators.admission import ValidationResult, validate_groups
from orderloom.operators.merge import replace_where, upsert
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables, filter_by_maker_range
from orderloom.sources.warehouse import Warehouse

PRICE_LISTS = {"high": "price_list_high", "low": "price_list_low"}
STANDARD_RATE = Decimal("0.100")
HIGH_VOLUME_UNITS = 500
HIGH_VOLUME_SHARE_OF_RATE = Decimal("0.80")
REPRICED = "A"


def assign_tiers(
    products: DataFrame, totals: DataFrame, min_units: int = HIGH_VOLUME_UNITS
) -> DataFrame:
    """Add each product's `units` sold and `tier`: 'high' if at least `min_units`, else 'low'."""
    tier = first_matching_label({"high": F.col("units") >= min_units}, "low")
    with_units = products.join(totals, PRODUCT_KEY, "left")
    return with_units.select(*products.columns, "units", tier.alias("tier"))


def tier_rate(rate: Decimal) -> Column:
    """Return the effective rate of increase for a product's `tier`, given the base `rate`."""
    return F.when(F.col("tier") == "high", rate * HIGH_VOLUME_SHARE_OF_RATE).otherwise(
        rate
    )


def propose_prices(tiered: DataFrame, rate: Decimal) -> ValidationResult:
    """Add each product's `new_price` and reject manufacturers with any `overflowed` price."""
    new_price = apply_price_increase(F.col("unit_price"), tier_rate(rate))
    proposed = materialize(
        tiered.withColumns(
            {"new_price": new_price, "overflowed": exceeds_max_catalog_price(new_price)}
        )
    )
    return validate_groups(proposed, proposed.filter("overflowed"), ["manu_code"])


def reprice_products(
    warehouse: Warehouse,
    run_id: str,
    rate: Decimal = STANDARD_RATE,
    first_maker: str | None = None,
    last_maker: str | None = None,
) -> None:
    """Append new prices for an inclusive range of manufacturers to the two price lists.

    Products are marked as repriced but keep their catalogue price. Rerunning the same range with
    the same `run_id` is a no-op, or raises an error if the rate differs.
    """
    run_name = _build_run_name(run_id, "reprice", first_maker, last_maker)

    def append_to_price_lists(accepted: DataFrame) -> None:
        repriced = apply_proposed_prices(accepted).withColumn("run", F.lit(run_name))
        warehouse.route(
            repriced,
            "tier",
            PRICE_LISTS,
            dict.fromkeys(PRICE_LISTS, "repriced_products"),
        )

    job = partial(
        _reprice, warehouse, rate, first_maker, last_maker, append_to_price_lists
    )
    warehouse.once(run_name, job, arguments=_format_rate(rate))


def get_price_list_rows_for_run(
    tables: Tables,
    run_id: str,
    first_maker: str | None = None,
    last_maker: str | None = None,
) -> DataFrame:
    """Return the price list rows appended by one `reprice_products` run, with their `tier`."""
    run_name = _build_run_name(run_id, "reprice", first_maker, last_maker)
    return tables["repriced_products"].filter(F.col("run") == run_name).drop("run")


def merge_price_lists(
    warehouse: Warehouse,
    rate: Decimal = STANDARD_RATE,
    first_maker: str | None = None,
    last_maker: str | None = None,
) -> None:
    """Reprice like `reprice_products`, but upsert into the price lists instead of appending.

    Rows are never deleted, so a product that changes tier appears in both lists. Idempotent.
    """

    def upsert_price_lists(accepted: DataFrame) -> None:
        for tier, table_name in PRICE_LISTS.items():
            existing = warehouse[table_name]
            updates = (
                apply_proposed_prices(accepted)
                .filter(F.col("tier") == tier)
                .select(*existing.columns)
            )
            warehouse.replace(table_name, upsert(existing, updates, PRODUCT_KEY))

    _reprice(warehouse, rate, first_maker, last_maker, upsert_price_lists)


def publish_prices(
    warehouse: Warehouse,
    run_id: str,
    rate: Decimal = STANDARD_RATE,
    first_maker: str | None = None,
    last_maker: str | None = None,
    at: datetime | None = None,
    user: str | None = None,
) -> None:
    """Write the new prices to the catalogue and log those that changed.

    Rerunning the same range with the same `run_id` is a no-op, so an increase is never applied
    twice. Rerunning it with a different rate raises an error.
    """

    def log_changes(accepted: DataFrame) -> None:
        prices = accepted.withColumnRenamed("unit_price", "old_price")
        log_price_changes(warehouse, prices, at, user)

    run_name = _build_run_name(run_id, "publish_prices", first_maker, last_maker)
    job = partial(_reprice, warehouse, rate, first_maker, last_maker, log_changes, True)
    warehouse.once(run_name, job, arguments=_format_rate(rate))


def price_lists(warehouse: Warehouse) -> DataFrame:
    """Return the union of both price lists, with a `tier` column."""
    return warehouse.routed("tier", PRICE_LISTS)


def apply_proposed_prices(proposed: DataFrame) -> DataFrame:
    """Overwrite `unit_price` with the proposed `new_price`."""
    return proposed.withColumn("unit_price", F.col("new_price"))


def _build_run_name(
    run_id: str, job_name: str, first_maker: str | None, last_maker: str | None
) -> str:
    return f"{run_id}/{job_name}/{first_maker}-{last_maker}"


def _format_rate(rate: Decimal) -> str:
    return f"rate {rate.normalize():f}"


def _reprice(
    warehouse: Warehouse,
    rate: Decimal,
    first_maker: str | None,
    last_maker: str | None,
    store_prices: Callable[[DataFrame], None],
    into_catalog: bool = False,
) -> None:
    """Mark accepted products as repriced, pass them to `store_prices` and record the rejects."""
    with warehouse.atomic():
        products = warehouse["products"]
        maker_filter = in_range("manu_code", first_maker, last_maker)
        order_lines = filter_by_maker_range(
            warehouse.stored("order_lines"), first_maker, last_maker
        )
        tiered = assign_tiers(
            products.filter(maker_filter), product_totals(order_lines)
        )
        accepted, rejected = propose_prices(tiered, rate)

        repriced = apply_proposed_prices(accepted) if into_catalog else accepted
        updates = repriced.withColumn("status", F.lit(REPRICED)).unionByName(rejected)
        reject_records = rejected.withColumn(
            "attempted_price", F.col("new_price").try_cast(LINE_PRICE_TYPE)
        )
        warehouse.together(
            lambda: store_prices(accepted),
            lambda: warehouse.replace(
                "products", replace_where(products, maker_filter, updates)
            ),
            lambda: warehouse.replace(
                "reprice_rejects",
                replace_where(
                    warehouse["reprice_rejects"], maker_filter, reject_records
                ),
            ),
        )
