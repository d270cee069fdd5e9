"""Maintain product aggregates: the product ranking and totals by source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from orderloom.facts import product_totals
from orderloom.reports.products import MIN_RANKED_PRODUCTS, rank_totals
from orderloom.sources.warehouse import Warehouse


def refresh_product_ranking(
    warehouse: Warehouse, min_products: int = MIN_RANKED_PRODUCTS
) -> None:
    """Write revenue and units to `product_totals`, and rebuild `product_ranking` from them."""
    with warehouse.atomic():
        totals = warehouse.replace(
            "product_totals", product_totals(warehouse["order_lines"])
        )
        warehouse.replace(
            "product_ranking", rank_totals(totals, warehouse, min_products)
        )


def store_totals_by_source(
    warehouse: Warehouse, names: Sequence[str] = ("order_lines", "incoming_lines")
) -> None:
    """Rebuild `totals_by_source` with revenue and units per product from each line-item table.

    Columns are matched to the declared schema by position. If any result is incompatible with the
    schema, the table is left unchanged.
    """
    with warehouse.atomic():
        warehouse.clear("totals_by_source")
        for name in names:
            totals = product_totals(warehouse[name]).select(F.lit(name), "*")
            warehouse.append_by_position("totals_by_source", totals)
