"""Streaming aggregations that maintain running totals.

No watermark is set, because late rows must always be counted. State is limited to one row per
result row, and each micro-batch upserts only the totals that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.facts import product_totals
from orderloom.functions.money import cents_to_amount, line_cents, total
from orderloom.jobs.line_gate import validate_lines
from orderloom.operators.joins import semi_join
from orderloom.reports.products import rank_totals
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import normalize_codes
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import start_stream


def stream_product_sales(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `product_ranking` with a stateful aggregation over a stream of all order lines."""
    totals = product_totals(normalize_codes(lines))
    return start_stream(
        warehouse, "product_sales", totals, _upsert_ranking, every, "update"
    )


def _upsert_ranking(warehouse: Warehouse, changed: DataFrame) -> None:
    # Materialize first: a join may skip its input, and the state store commits only when its
    # output is fully consumed.
    warehouse.upsert("product_ranking", rank_totals(materialize(changed), warehouse))


def stream_daily_intake(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_intake`: line count, violation count and value per day and manufacturer.

    Lines are validated against orders and permissions as of processing time. Totals accumulate in
    the table rather than the state store, because stateful queries run without adaptive query
    execution (AQE) and so could not split a skewed order key in these joins.
    """
    dated_lines = feed.dropna(subset="entered_at")
    return start_stream(
        warehouse, "daily_intake", dated_lines, _update_daily_intake, every
    )


def _update_daily_intake(warehouse: Warehouse, lines: DataFrame) -> None:
    lines = lines.withColumn("entry_date", F.to_date("entered_at"))
    increments = validate_lines(lines, warehouse).select(
        "entry_date",
        "manu_code",
        F.lit(1).alias("line_count"),
        F.col("reason").isNotNull().cast("int").alias("violation_count"),
        cents_to_amount(line_cents()).alias("offered_value"),
    )
    existing_totals = semi_join(warehouse["daily_intake"], lines, ["entry_date"])
    updated_totals = (
        increments.unionByName(existing_totals)
        .groupBy("entry_date", "manu_code")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("violation_count").alias("violation_count"),
            total("offered_value").alias("offered_value"),
        )
    )
    warehouse.upsert("daily_intake", updated_totals)
