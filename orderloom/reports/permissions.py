"""Reports that check historical sales against current purchase permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import get_sales
from orderloom.functions.money import cents_to_amount, line_cents
from orderloom.operators.joins import except_distinct, flag_matching
from orderloom.sources.schemas import PERMISSION_KEY
from orderloom.sources.tables import Tables


def unused_permissions(tables: Tables) -> DataFrame:
    """Return the distinct permissions that no order has used."""
    return except_distinct(
        tables["purchase_permissions"].select(*PERMISSION_KEY),
        get_sales(tables).select(*PERMISSION_KEY),
    )


def unpermitted_past_sales(tables: Tables) -> DataFrame:
    """Summarize stored lines that violate current permissions, for each affected customer."""
    lines = get_sales(tables).dropna(subset="customer_num")
    flagged = flag_matching(
        lines, tables["purchase_permissions"], PERMISSION_KEY, "permitted"
    )
    is_unpermitted = ~F.col("permitted")
    per_customer = flagged.groupBy("customer_num").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_unpermitted).alias("unpermitted_lines"),
        F.count_distinct(F.when(is_unpermitted, F.col("order_num"))).alias(
            "unpermitted_orders"
        ),
        cents_to_amount(F.sum(F.when(is_unpermitted, line_cents()))).alias(
            "unpermitted_value"
        ),
    )
    return per_customer.filter(F.col("unpermitted_lines") > 0)
