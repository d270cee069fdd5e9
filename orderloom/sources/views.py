"""Register temporary views for use with `spark.sql` and `spark.table`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables


def register_views(tables: Tables) -> None:
    """Register each table, with normalized codes, as a temporary view of the same name."""
    for name in tables.names():
        tables[name].createOrReplaceTempView(name)


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as a temporary view, which is recomputed by every query that reads it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def register_materialized_view(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` and register the result as a temporary view."""
    return register_temp_view(materialize(rows), name)
