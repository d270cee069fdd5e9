"""Merge operations on DataFrames: inserts, updates, upserts and snapshot diffs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import first_matching_label
from orderloom.functions.text import concat_message


def apply_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {name: defaults[name] for name in defaults if name not in existing_columns}
    )


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with null."""
    existing_columns = set(rows.columns)
    expressions = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return rows.selectExpr(
        *(
            f"CAST({expr} AS {schema[name]}) AS `{name}`"
            for name, expr in expressions.items()
        )
    )


def conform_by_position(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Rename and cast columns by position to match `schema`.

    Raises `ValueError` if the column counts differ. A value that cannot be cast fails the job.
    """
    if len(rows.columns) != len(schema):
        raise ValueError(
            f"{len(rows.columns)} columns cannot fill the {len(schema)} of the table"
        )

    def cast_or_raise(name: str) -> Column:
        value = F.col(name).try_cast(schema[name])
        error = F.raise_error(
            concat_message(F.col(name), f" does not fit {name} {schema[name]}")
        )
        return F.when(F.col(name).isNotNull() & value.isNull(), error).otherwise(value)

    return rows.toDF(*schema).select(
        *(cast_or_raise(name).alias(name) for name in schema)
    )


def update_where(rows: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Update columns where `condition` is true, evaluating all values against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def replace_where(target: DataFrame, condition: Column, rows: DataFrame) -> DataFrame:
    """Replace the target rows that match `condition` with `rows`."""
    retained_rows = target.filter(~F.coalesce(condition, F.lit(False)))
    return retained_rows.union(rows.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target`, replacing rows that match on `keys` and inserting the rest.

    Whole rows are replaced, so a null overwrites an existing value. Key matching is null-safe.
    """
    source_keys = source.select(*(F.col(key).alias(f"_source_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_source_{key}")) for key in keys]
    return target.join(source_keys, join_condition, "left_anti").unionByName(source)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool = False
) -> DataFrame:
    """Keep the first or last row per key. Nulls sort lowest, and the other columns break ties.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    agg_func = F.max if last else F.min
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two snapshots, using null-safe value comparison.

    Each row has its keys, a `change_type` ('insert', 'update' or 'delete') and the structs `old`
    and `new`. A struct is null if the key is missing from that snapshot.
    """
    row_image = F.struct(*(name for name in before.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    joined = before.select(*keys, row_image.alias("old")).join(
        after.select(*keys, row_image.alias("new")), list(keys), "full"
    )
    change_type = first_matching_label(
        {"insert": old.isNull(), "delete": new.isNull()}, "update"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys, change_type.alias("change_type"), old, new
    )
