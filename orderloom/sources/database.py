"""Tables in a Spark catalog database, where they can be bucketed by join key.

Joining order lines to orders is the largest shuffle in most reports. If both tables are bucketed
by order number, Spark joins them without a shuffle. It cannot split a bucket, though, so plain
directories are still better for skewed data in which one order has a large share of the lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import run_concurrently
from orderloom.sources.schemas import BASE_TABLES, SCHEMAS, get_column_types
from orderloom.sources.tables import Tables, validate_schema

REPORTING_TABLES = (*BASE_TABLES, "purchase_permissions", "price_history")
BUCKET_COLUMN = "order_num"


class DatabaseTables(Tables):
    """Tables backed by a catalog database, usable by any report in place of a directory."""

    may_be_bucketed = True

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, spark.catalog.getDatabase(database).locationUri)
        self.database = database

    def stored(self, name: str) -> DataFrame:
        """Validate a table's schema and return its declared columns with their raw values."""
        df = self.spark.table(f"{self.database}.{name}")
        validate_schema(df, name)
        return df.select(*get_column_types(name))

    def names(self) -> list[str]:
        """List the tables in the database that have a declared schema."""
        tables = self.spark.catalog.listTables(self.database)
        return sorted(
            SCHEMAS.keys() & {table.name for table in tables if not table.isTemporary}
        )


def copy_to_database(tables: Tables, database: str, buckets: int) -> None:
    """Copy the reporting tables into a new database, bucketing orders and order lines."""

    def copy_table(name: str) -> None:
        df = tables[name]
        writer = df.write
        if BUCKET_COLUMN in df.columns:
            # Repartition to one task per bucket so that each bucket is written as a single file.
            writer = df.repartition(buckets, BUCKET_COLUMN).write
            writer = writer.bucketBy(buckets, BUCKET_COLUMN).sortBy(BUCKET_COLUMN)
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    tables.spark.sql("CREATE DATABASE IDENTIFIER(:name)", {"name": database})
    run_concurrently(
        tables.spark, *(partial(copy_table, name) for name in REPORTING_TABLES)
    )
