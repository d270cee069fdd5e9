"""Approximate distinct buyer counts per maker and buyer overlap between makers.

Each task pre-aggregates its order lines into one sketch per group, which avoids shuffling
(maker, customer) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import get_sales
from orderloom.functions.rules import in_range
from orderloom.operators.joins import replicate_rows
from orderloom.operators.windows import assign_ids
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

# HyperLogLog with 2^13 registers has a standard error of 1.2%.
HLL_LOG_REGISTERS = 13
# A theta sketch with 2^12 entries estimates an intersection with a standard error below 1.6% of
# the union size.
THETA_LOG_ENTRIES = 12
THETA_MAX_BYTES = 16 << THETA_LOG_ENTRIES
MAX_BROADCAST_BYTES = 128 << 20


def buyer_sketches(tables: Tables) -> DataFrame:
    """Return the exact `line_count` and a HyperLogLog `sketch` of buyers per maker and year."""
    return (
        get_sales(tables)
        .dropna(subset=["manu_code", "customer_num", "order_date"])
        .groupBy("manu_code", F.year("order_date").alias("year"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_num", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_buyers_between_years(
    sketches: DataFrame, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Merge sketches over a year range into each maker's line count and distinct buyer estimate."""
    return (
        sketches.filter(in_range("year", first_year, last_year))
        .groupBy("manu_code")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Return each maker's line count and distinct buyer estimate per year and overall ('all')."""
    yearly = sketches.select(
        "manu_code",
        F.col("year").cast("string").alias("period"),
        "line_count",
        F.hll_sketch_estimate("sketch").alias("buyers"),
    )
    return yearly.unionByName(
        estimate_buyers_between_years(sketches).withColumn("period", F.lit("all"))
    )


def approx_distinct_buyers(tables: Tables) -> DataFrame:
    """Estimate each maker's distinct buyers per year and overall, without saving the sketches."""
    return estimate_buyers_by_period(materialize(buyer_sketches(tables)))


def approx_shared_buyers(tables: Tables) -> DataFrame:
    """Estimate the number of shared customers for each pair of known makers that have buyers.

    The output inherently has one row per pair. Pairs are generated only after the order lines are
    aggregated into one sketch per maker, so their cost depends only on the number of makers.
    """
    sketches = materialize(
        get_sales(tables)
        .dropna(subset="customer_num")
        .groupBy("manu_code")
        .agg(F.theta_sketch_agg("customer_num", THETA_LOG_ENTRIES).alias("buyers"))
        .join(tables["manufacturers"].select("manu_code"), "manu_code")
    )
    makers = assign_ids(sketches, ["manu_code"], "position")
    pairs = replicate_rows(
        makers.select(F.col("position").alias("b")), F.col("b") - 1, "a"
    )
    if sketches.count() * THETA_MAX_BYTES <= MAX_BROADCAST_BYTES:
        makers = F.broadcast(makers)
    shared_buyers = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    return (
        pairs.join(makers.toDF("a", "maker_a", "buyers_a"), "a")
        .join(makers.toDF("b", "maker_b", "buyers_b"), "b")
        .select("maker_a", "maker_b", shared_buyers.alias("shared_buyers"))
    )
