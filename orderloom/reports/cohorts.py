"""Customer retention by monthly first-order cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.facts import compute_order_totals
from orderloom.functions.money import cents_to_amount
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

_COHORT_MONTH_KEY = ["cohort_month", "month"]


def customer_cohort_retention(tables: Tables) -> DataFrame:
    """Return monthly retention and revenue per cohort, through the last month in the data.

    Cohorts group known customers by the month of their first dated order, even if it has no lines.
    """
    activity = materialize(_monthly_cohort_activity(tables))
    last_month = activity.agg(F.max("month")).scalar()
    month_spine = (
        activity.filter(F.col("month") == F.col("cohort_month"))
        .withColumn(
            "months", F.sequence("month", last_month, F.expr("INTERVAL 1 MONTH"))
        )
        .select(
            "cohort_month",
            F.explode("months").alias("month"),
            F.col("active_customers").alias("cohort_size"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        month_spine.join(activity, _COHORT_MONTH_KEY, "left")
        .fillna(0)
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            "order_count",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            cents_to_amount(F.col("cents")).alias("revenue"),
            cents_to_amount(F.sum("cents").over(cumulative_window)).alias(
                "cumulative_revenue"
            ),
        )
    )


def _monthly_cohort_activity(tables: Tables) -> DataFrame:
    """Aggregate active customers, orders and revenue per cohort for each month with orders."""
    # Pre-aggregate by month to keep window partitions small, even for high-volume customers.
    return (
        tables["sales_orders"]
        .dropna(subset=["customer_num", "order_date"])
        .join(compute_order_totals(tables["order_lines"]), "order_num", "left")
        .groupBy("customer_num", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
        .join(tables["customers"].select("customer_num"), "customer_num")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_num"))
        )
        .groupBy(*_COHORT_MONTH_KEY)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            F.sum("cents").alias("cents"),
        )
    )
