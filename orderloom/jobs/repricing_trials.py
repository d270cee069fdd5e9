"""Repricing dry runs that apply the job's rules without modifying any table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.facts import product_totals
from orderloom.functions.money import (
    CATALOG_PRICE_TYPE,
    CENT,
    MAX_CATALOG_PRICE,
    exceeds_max_catalog_price,
    apply_price_increase,
    total,
)
from orderloom.jobs.repricing import STANDARD_RATE, assign_tiers, tier_rate
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

RATE_STEP = Decimal("0.001")


def repricing_outlook(tables: Tables, rate: Decimal = STANDARD_RATE) -> DataFrame:
    """Report whether each manufacturer would be rejected at `rate`, and its highest valid rate.

    `highest_rate` is null if no price limits it. `extra_revenue` is the revenue the increase would
    have added across all units sold to date, whether or not the manufacturer is rejected.
    """
    tiered = assign_tiers(tables["products"], product_totals(tables["order_lines"]))
    new_price = apply_price_increase(F.col("unit_price"), tier_rate(rate))
    return tiered.groupBy("manu_code").agg(
        F.count("*").alias("product_count"),
        F.count_if(F.col("tier") == "high").alias("high_tier_count"),
        F.bool_or(exceeds_max_catalog_price(new_price)).alias("refused"),
        F.min(_max_rate_without_overflow()).cast("decimal(18,3)").alias("highest_rate"),
        total((new_price - F.col("unit_price")) * F.col("units")).alias(
            "extra_revenue"
        ),
    )


def _max_rate_without_overflow() -> Column:
    """Return the largest multiple of `RATE_STEP` at which the rounded price does not overflow."""
    price = F.abs("unit_price")
    headroom = F.lit(MAX_CATALOG_PRICE + CENT / 2) - price
    return (
        F.ceil(F.try_divide(headroom, price * tier_rate(RATE_STEP))) - 1
    ) * RATE_STEP


def repeated_repricing(
    tables: Tables, rate: Decimal = STANDARD_RATE, times: int = 12
) -> DataFrame:
    """Project prices after several repricing rounds, rounding to cents after each one.

    A manufacturer stops permanently at the first round in which any of its prices overflows.
    `rounds_applied` counts its successful rounds. No table is modified.
    """
    projected = assign_tiers(tables["products"], product_totals(tables["order_lines"]))
    price_columns = ["unit_price"]
    for round_index in range(times):
        new_price = apply_price_increase(F.col(price_columns[-1]), tier_rate(rate))
        price_columns.append(f"price_{round_index}")
        projected = projected.withColumn(
            price_columns[-1], new_price.try_cast(CATALOG_PRICE_TYPE)
        )
    projected = materialize(
        projected.select(*PRODUCT_KEY, "tier", F.array(*price_columns).alias("prices"))
    )

    # A price is null from the round in which it overflows. An initial null is not an overflow.
    valid_rounds = F.when(
        F.col("prices")[0].isNotNull(), F.size(F.array_compact("prices")) - 1
    )
    rounds_by_maker = projected.groupBy("manu_code").agg(
        F.coalesce(F.min(valid_rounds), F.lit(times)).alias("rounds_applied")
    )
    final_price = F.get("prices", "rounds_applied").alias("final_price")
    return skew_aware_join(projected, rounds_by_maker, ["manu_code"]).select(
        *PRODUCT_KEY, "tier", final_price, "rounds_applied"
    )
