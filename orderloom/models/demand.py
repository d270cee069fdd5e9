"""Demand forecasting and price elasticity by maker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import get_sales
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

# Yearly decay factor applied to past sales when computing a maker's market share.
YEAR_DISCOUNT = 0.6
# Fraction of the market's historical yearly growth that is expected to continue.
TREND_DAMPING = 0.8


def forecast_maker_demand(tables: Tables, ahead: bool = False) -> DataFrame:
    """Forecast each maker's monthly units in the latest year from the preceding years.

    A single maker's series is too noisy to estimate seasonality or trend, so the total market is
    forecast and then allocated by recent market share. The latest year is held out, and its
    actual units are returned alongside the forecast. With `ahead`, the model is fitted on all
    years and forecasts the next one, so the data should end with a complete month.
    """
    monthly_units = materialize(
        get_sales(tables)
        .dropna(subset=["manu_code", "order_date"])
        .withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
        .groupBy("manu_code", "year", "month")
        .agg(F.zeroifnull(F.sum("quantity")).alias("units"))
    )
    latest_year = F.lit(monthly_units.agg(F.max("year")).first()[0]).cast("int")
    target_year = latest_year + 1 if ahead else latest_year
    units_with_age = monthly_units.withColumn("age", target_year - F.col("year"))
    history = units_with_age.filter(F.col("age") > 0)

    maker_months = _market_shares(history).withColumn(
        "month", F.explode(F.lit(list(range(1, 13))))
    )
    forecast = F.greatest(F.col("share") * F.col("market_units"), F.lit(0.0))
    predictions = (
        maker_months.join(_forecast_market_demand(history), "month", "left")
        .join(units_with_age.filter(F.col("age") == 0), ["manu_code", "month"], "left")
        .select(
            "manu_code",
            F.make_date(target_year, "month", F.lit(1)).alias("month_start"),
            F.zeroifnull("units").alias("actual_units"),
            forecast.alias("forecast_units"),
        )
    )
    return predictions.drop("actual_units") if ahead else predictions


def _market_shares(history: DataFrame) -> DataFrame:
    weighted_units = F.sum(F.col("units") * F.pow(F.lit(YEAR_DISCOUNT), "age"))
    weights = history.groupBy("manu_code").agg(
        F.greatest(weighted_units, F.lit(0.0)).alias("weight")
    )
    total_weight = weights.agg(F.sum("weight")).scalar()
    return weights.select(
        "manu_code", F.try_divide("weight", total_weight).alias("share")
    )


def _forecast_market_demand(history: DataFrame) -> DataFrame:
    """Forecast market units by least squares, with per-month intercepts and one yearly slope."""
    market = history.groupBy("age", "month").agg(F.sum("units").alias("units"))
    monthly_stats = market.groupBy("month").agg(
        F.avg("units").alias("level"),
        F.avg("age").alias("mean_age"),
        F.regr_sxy("units", "age").alias("sxy"),
        F.regr_sxx("units", "age").alias("sxx"),
    )
    growth = -F.zeroifnull(
        monthly_stats.agg(F.try_divide(F.sum("sxy"), F.sum("sxx"))).scalar()
    )
    forecast = F.col("level") + growth * F.col("mean_age") * TREND_DAMPING
    return monthly_stats.select("month", forecast.alias("market_units"))


def maker_price_sensitivity(tables: Tables) -> DataFrame:
    """Estimate each maker's `elasticity` as the least-squares slope of log quantity on log price.

    Each product has its own intercept (fixed effect), so only within-product price variation
    contributes. The slope has a closed form, a ratio of sums over products, and needs no solver.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    product_stats = (
        tables["order_lines"]
        .dropna(subset=PRODUCT_KEY)
        .filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxy(log_quantity, log_price).alias("sxy"),
            F.regr_sxx(log_quantity, log_price).alias("sxx"),
            (F.min("unit_price") < F.max("unit_price")).alias("varied"),
        )
    )
    # Exclude single-price products by exact comparison, as their sums may contain rounding error.
    sxy, sxx = (F.sum(F.when(F.col("varied"), F.col(name))) for name in ("sxy", "sxx"))
    return product_stats.groupBy("manu_code").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("product_count"),
        F.try_divide(sxy, sxx).alias("elasticity"),
    )
