"""Checks for keys, allowed values, widths and foreign keys, none of which Parquet enforces."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import format_composite_key
from orderloom.operators.constraints import (
    has_null,
    key_violations,
    is_disallowed,
    find_size_violations,
)
from orderloom.sources.schemas import (
    BASE_TABLES,
    FEEDS,
    PERMISSION_KEY,
    PRODUCT_KEY,
    SCHEMAS,
)
from orderloom.sources.tables import Tables

# Keys that are expected, but not guaranteed, to be unique and non-null.
CANDIDATE_KEYS = {
    "order_lines": ["order_num", "item_num"],
    "purchase_permissions": PERMISSION_KEY,
    "catalog_inserts": PRODUCT_KEY,
}

STATUS_TABLES = ("customers", "products", "price_history")

# (child, parent): the child table references the parent's declared key.
FOREIGN_KEYS = (
    ("sales_orders", "customers"),
    ("purchase_permissions", "customers"),
    ("order_lines", "sales_orders"),
    ("products", "product_types"),
    ("products", "manufacturers"),
    ("order_lines", "products"),
    ("purchase_permissions", "products"),
    ("price_history", "products"),
)


def check_keys(tables: Tables) -> DataFrame:
    """Return the null and duplicate key values for each of the `CANDIDATE_KEYS`."""
    return _union_all(
        key_violations(tables[name], key).select(
            F.lit(name).alias("table_name"),
            format_composite_key(*key).alias("key_value"),
            "reason",
            "row_count",
        )
        for name, key in CANDIDATE_KEYS.items()
    )


def check_status_domains(tables: Tables) -> DataFrame:
    """Return rows whose status is not allowed for their table. Nulls pass and blanks fail."""
    return _union_all(
        tables.stored(name)
        .filter(is_disallowed("status", SCHEMAS[name].allowed["status"]))
        .select(
            F.lit(name).alias("table_name"),
            format_composite_key(*SCHEMAS[name].key).alias("row_key"),
            "status",
        )
        for name in STATUS_TABLES
    )


def check_feed_widths(tables: Tables) -> DataFrame:
    """Return feed values outside their declared width or numeric range, deduplicated per `seq`."""
    violations = _union_all(
        find_size_violations(
            tables.stored(name), ["seq"], schema.widths, schema.ranges
        ).select(F.lit(name).alias("table_name"), "seq", "column_name", "found")
        for name, schema in FEEDS.items()
        if schema.widths or schema.ranges
    )
    return violations.distinct()


def check_references(tables: Tables) -> DataFrame:
    """Count the rows that an inner join would silently drop for each of the `FOREIGN_KEYS`."""
    return _union_all(
        _count_orphans(tables, child, parent) for child, parent in FOREIGN_KEYS
    )


def _count_orphans(tables: Tables, child: str, parent: str) -> DataFrame:
    key = list(SCHEMAS[parent].key)
    child_key_counts = tables[child].groupBy(*key).agg(F.count("*").alias("rows"))
    parent_keys = tables[parent].select(*key, F.lit(True).alias("found"))
    is_orphan = ~has_null(key) & F.col("found").isNull()
    return child_key_counts.join(parent_keys, key, "left").agg(
        F.lit(child).alias("child_table"),
        F.lit(parent).alias("parent_table"),
        _count_rows_where(F.lit(True)).alias("row_count"),
        _count_rows_where(has_null(key)).alias("null_rows"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def profile_columns(
    tables: Tables, names: Sequence[str] = tuple(BASE_TABLES)
) -> DataFrame:
    """Return row, null and exact distinct counts for each column of the named tables, as stored."""
    stored_tables = {name: tables.stored(name) for name in names}
    return _union_all(
        _profile_column(df, name, column)
        for name, df in stored_tables.items()
        for column in df.columns
    )


def _profile_column(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Profile one column per scan, since multiple distinct counts would replicate every row."""
    value_counts = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("rows")
    )
    return value_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        _count_rows_where(F.lit(True)).alias("row_count"),
        _count_rows_where(F.col("value").isNull()).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("rows"))))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
