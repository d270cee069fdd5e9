"""Entry points that run each model with default parameters on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import customers, demand, recommendations
from orderloom.sources.tables import Tables


def forecast_maker_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each maker's monthly units in the latest year from the preceding years."""
    return demand.forecast_maker_demand(Tables(spark, data_dir))


def maker_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each maker."""
    return demand.maker_price_sensitivity(Tables(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count, distinct product types and spend."""
    return customers.cluster_customers(Tables(spark, data_dir))


def predict_customer_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of reordering within 180 days."""
    return customers.predict_customer_reorder(Tables(spark, data_dir))


def recommend_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new product types per customer, based on purchases before 2025."""
    return recommendations.recommend_product_types(
        Tables(spark, data_dir), date(2025, 1, 1)
    )
