"""Approximate distributions of spend per customer and order lines per product."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import compute_customer_spend
from orderloom.functions.text import format_composite_key
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Per-partition sketches are merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 1_000


def approx_spend_quantiles(
    tables: Tables, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate customer spend percentiles per state. Values are observed, not interpolated."""
    probabilities = [percent / 100 for percent in percents]
    state_stats = (
        compute_customer_spend(tables)
        .dropna(subset="spend")
        .join(tables["customers"], "customer_num")
        .groupBy("state")
        .agg(
            F.count("*").alias("customer_count"),
            F.percentile_approx("spend", probabilities, QUANTILE_ACCURACY).alias(
                "spend"
            ),
        )
        .withColumn("percent", F.lit(list(percents)))
    )
    quantiles = state_stats.select(
        "state", "customer_count", F.inline(F.arrays_zip("percent", "spend"))
    )
    return quantiles.select("state", "percent", "customer_count", "spend")


def approx_heavy_products(
    tables: Tables, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products on at least `min_share` of all order lines (heavy hitters) in a single pass.

    There are no false negatives, and no product below `min_share - tolerance` is reported. The
    error of each estimate is less than `tolerance` times the total line count.
    """
    # Within a group, the sketch error is below 3.5 / max_tracked of the lines, and a product
    # outside the top k has at most 1 / top_k of them. The combined error is below tolerance / 2.
    top_k = math.ceil(4 / tolerance)
    max_tracked = math.ceil(14 / tolerance)
    top_products = F.call_function(
        "approx_top_k",
        format_composite_key(*PRODUCT_KEY),
        F.lit(top_k),
        F.lit(max_tracked),
    )
    group_counts = materialize(
        tables["order_lines"]
        .dropna(subset=PRODUCT_KEY)
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("lines"), top_products.alias("heaviest"))
    )
    cutoff = group_counts.agg(F.sum("lines")).scalar() * (min_share - tolerance / 2)
    key_parts = F.split("item", r"\|", 2)
    return (
        group_counts.select(F.inline("heaviest"))
        .groupBy(
            key_parts[0].cast("bigint").alias("stock_num"),
            key_parts[1].alias("manu_code"),
        )
        .agg(F.sum("count").alias("line_estimate"))
        .filter(F.col("line_estimate") >= cutoff)
    )
