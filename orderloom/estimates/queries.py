"""Entry points that run each estimate with default parameters on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.estimates import buyers, distributions
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Warehouse


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `buyer_sketches` and use it to estimate each maker's buyers per year and overall."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    sketches = warehouse.replace("buyer_sketches", buyers.buyer_sketches(warehouse))
    return buyers.estimate_buyers_by_period(sketches)


def approx_shared_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared customers for each pair of makers."""
    return buyers.approx_shared_buyers(Tables(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantiles of customer spend per state."""
    return distributions.approx_spend_quantiles(Tables(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5% of all order lines."""
    return distributions.approx_heavy_products(Tables(spark, data_dir))
