"""Read tables and feeds using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import in_range
from orderloom.functions.text import (
    normalize_code,
    code_pushdown_filter,
    code_range_pushdown_filter,
)
from orderloom.operators.merge import conform_to_schema
from orderloom.session import (
    TASK_SETTINGS,
    apply_plan_settings,
    tune_shuffle_partitions,
)
from orderloom.sources import files
from orderloom.sources.schemas import (
    BATCH_FEEDS,
    CODE_COLUMNS,
    DERIVED_TABLES,
    SCHEMAS,
    get_column_types,
    to_ddl,
)

# Some sessions infer every Parquet timestamp as time zone aware. It is still read as timestamp_ntz.
_READ_TYPE_OVERRIDES = {"timestamp": "timestamp_ntz"}


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def normalize_codes(rows: DataFrame) -> DataFrame:
    """Normalize manufacturer and state codes to their canonical form."""
    code_columns = [name for name in rows.columns if name in CODE_COLUMNS]
    return (
        rows.withColumns({name: normalize_code(name) for name in code_columns})
        if code_columns
        else rows
    )


def filter_by_makers(raw_df: DataFrame, makers: Sequence[str]) -> DataFrame:
    """Filter to the given manufacturers using Parquet predicate pushdown, and normalize codes."""
    # Check the exact match first, so non-matching rows are not compared with every code variant.
    predicate = normalize_code("manu_code").isin(*makers) & code_pushdown_filter(
        "manu_code", makers
    )
    return normalize_codes(raw_df.filter(predicate))


def filter_by_maker_range(
    raw_df: DataFrame, min_code: str | None, max_code: str | None
) -> DataFrame:
    """Filter to an inclusive manufacturer code range and normalize codes. None means unbounded."""
    if min_code is not None or max_code is not None:
        raw_df = raw_df.filter(
            code_range_pushdown_filter("manu_code", min_code, max_code)
        )
    return normalize_codes(raw_df).filter(in_range("manu_code", min_code, max_code))


def validate_schema(rows: DataFrame, name: str) -> None:
    """Raise `SchemaMismatch` listing any missing or mistyped columns of table `name`."""
    actual_types = {
        column: _READ_TYPE_OVERRIDES.get(data_type, data_type)
        for column, data_type in rows.dtypes
    }
    mismatches = [
        f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in get_column_types(name).items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def read_parquet(
    spark: SparkSession, columns: Mapping[str, str], paths: Sequence[str]
) -> DataFrame:
    """Read `paths` as one DataFrame and tune the session's shuffle partitions to its size.

    If there are no paths, return a DataFrame that the planner knows is empty.
    """
    if not paths:
        return conform_to_schema(spark.range(1), columns).limit(0)
    rows = spark.read.schema(to_ddl(columns)).parquet(*paths)
    tune_shuffle_partitions(
        spark, rows._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    return rows


def write_parquet(
    rows: DataFrame, path: str, *partition_columns: str, **options: object
) -> None:
    """Write Parquet without a `_SUCCESS` marker, as readers only get the path once it is complete."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**options).parquet(path, partitionBy=list(partition_columns) or None)


class Tables:
    """Reader for a directory of tables, each a Parquet file or directory named `<name>.parquet`.

    `tables[name]` normalizes code columns, while `tables.stored(name)` returns the raw values.
    """

    file_format = "parquet"
    read_options: Mapping[str, object] = {}
    may_be_bucketed = False

    def __init__(self, spark: SparkSession, folder: str):
        apply_plan_settings(spark, TASK_SETTINGS)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return normalize_codes(self.stored(name))

    def names(self) -> list[str]:
        """List the declared tables in the directory, plus derived tables, which default to empty."""
        return sorted(
            name for name in SCHEMAS if name in DERIVED_TABLES or self._holds(name)
        )

    def stored(self, name: str) -> DataFrame:
        """Read a table without normalizing its codes."""
        return read_parquet(
            self.spark, get_column_types(name), self._supplied_paths(name)
        )

    def verified(self, name: str) -> DataFrame:
        """Validate a table's source files against the declared schema, then read them."""
        path = self._path(name)
        validate_schema(self.spark.read.option("mergeSchema", True).parquet(path), name)
        return read_parquet(self.spark, get_column_types(name), [path])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly added files as a stream, oldest first.

        `files_per_batch` is not allowed for `BATCH_FEEDS`, as a feed batch may span several files.
        """
        if files_per_batch is not None and name in BATCH_FEEDS:
            raise ValueError(
                f"{name} must be read in whole batches, not so many files at a time"
            )
        # A stream's settings are fixed at startup, and one micro-batch may include all existing files.
        if self._holds(name):
            tune_shuffle_partitions(
                self.spark, files.size(self.spark, self._path(name))
            )
        reader = self.spark.readStream.schema(to_ddl(get_column_types(name)))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a plain path to be a directory. A glob can also match a single file.
        pattern = f"{self.folder}/{{{name}.{self.file_format}}}"
        return reader.load(pattern, self.file_format, **self.read_options)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def _holds(self, name: str) -> bool:
        return files.exists(self.spark, self._path(name))

    def _supplied_paths(self, name: str) -> list[str]:
        return (
            []
            if name in DERIVED_TABLES and not self._holds(name)
            else [self._path(name)]
        )
