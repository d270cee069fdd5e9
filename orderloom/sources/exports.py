"""Lossless table import and export as CSV, JSON Lines or ORC.

CSV follows RFC 4180 and has a header. An empty field is null, and `""` is an empty string. Fields
may contain line breaks, so each CSV file is read by a single task and a large table should be
supplied as multiple files. JSON Lines and ORC are splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.schemas import get_column_types, to_ddl
from orderloom.sources.tables import Tables, validate_schema

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {"header": True, "escape": '"'}
# Without a separate null sentinel, Spark also reads `""` as null.
_CSV_NULL = "\0"

WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": _CSV_NULL,
    },
}
FORMATS = tuple(READ_OPTIONS)
_TYPED_FORMATS = ("parquet", "orc")


def export(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new directory in one of the `FORMATS`.

    A CSV export fails if a string is a single NUL character, which is the null sentinel.
    """
    if file_format == "csv":
        for name in (name for name, data_type in df.dtypes if data_type == "string"):
            column = F.col(f"`{name}`")
            error = F.raise_error(f"CSV cannot hold the NUL in {name}")
            df = df.withColumn(
                name, F.when(column == _CSV_NULL, error).otherwise(column)
            )
    df.write.save(path, file_format, **WRITE_OPTIONS[file_format])


class ExportedTables(Tables):
    """Tables or feeds in a directory, each a file or subdirectory named `<name>.<file_format>`.

    Text formats have no embedded schema, so they are validated on read: the job fails if a value
    does not match its declared type or a CSV header does not match the declared columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str, file_format: str):
        super().__init__(spark, data_dir)
        self.file_format = file_format
        self.read_options = READ_OPTIONS[file_format]

    def stored(self, name: str) -> DataFrame:
        """Read a table with its raw values."""
        paths = self._supplied_paths(name)
        if not paths:
            return super().stored(name)
        reader = self.spark.read.schema(to_ddl(get_column_types(name)))
        return reader.load(paths, self.file_format, **self.read_options)

    def verified(self, name: str) -> DataFrame:
        """Read a table after validating its file schema, if any, against the declared schema."""
        if self.file_format in _TYPED_FORMATS:
            df = self.spark.read.load(
                self._path(name), self.file_format, mergeSchema=True
            )
            validate_schema(df, name)
        return self.stored(name)
