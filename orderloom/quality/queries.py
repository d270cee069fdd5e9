"""Run checks on a directory of Parquet tables. Violations are written to `out_dir` and returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.text import NUMBER_WIDTH
from orderloom.quality import checks, error_log
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Warehouse


def check_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write null and duplicate keys to `key_violations`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return warehouse.replace("key_violations", checks.check_keys(warehouse))


def check_status_domains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write statuses outside the allowed values to `status_violations`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return warehouse.replace(
        "status_violations", checks.check_status_domains(warehouse)
    )


def check_feed_widths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write feed values that exceed their column's width or range to `width_violations`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return warehouse.replace("width_violations", checks.check_feed_widths(warehouse))


def feed_error_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    width: int = NUMBER_WIDTH,
) -> DataFrame:
    """Write validation errors in customer changes and incoming lines to `feed_error_log`."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    errors = error_log.feed_error_log(warehouse, Tables(spark, data_dir), width)
    return warehouse.replace("feed_error_log", errors)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan row counts for each foreign key."""
    return checks.check_references(Tables(spark, data_dir))
