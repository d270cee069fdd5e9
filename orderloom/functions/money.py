"""Price arithmetic that is exact to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
CATALOG_PRICE_TYPE = "decimal(6,2)"
LINE_PRICE_TYPE = "decimal(8,2)"
MAX_CATALOG_PRICE = Decimal("9999.99")
CENT = Decimal("0.01")


def line_cents() -> Column:
    """Return an order line's value (quantity times unit price) in integer cents.

    Spark sums integers about twice as fast as high-precision decimals. A price has at most eight
    digits and a double has fifteen digits of precision, so rounding recovers the exact cents.
    """
    return F.col("quantity") * F.rint(F.col("unit_price").cast("double") * 100).cast(
        "bigint"
    )


def cents_to_amount(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * CENT).cast(AMOUNT_TYPE)


def total_line_value() -> Column:
    """Sum the order line values in a group. Return null if all of them are null."""
    return cents_to_amount(F.sum(line_cents()))


def total(amount: Column | str) -> Column:
    """Sum an amount column, ignoring nulls. Return null if there are no non-null values."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def apply_price_increase(price: Column, rate: Column) -> Column:
    """Increase a price by a fractional rate and round to cents, with ties away from zero."""
    return (price * (rate + 1)).cast(AMOUNT_TYPE)


def exceeds_max_catalog_price(price: Column) -> Column:
    """Check whether a price overflows the catalog price type. Return false for a null price."""
    return F.coalesce(F.abs(price) > MAX_CATALOG_PRICE, F.lit(False))
