"""Helpers for writing test tables and collecting Spark and DuckDB results in a common format."""

import inspect
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom import Warehouse
from orderloom.sources.schemas import INPUT_TABLES, SCHEMAS, to_ddl

SOURCE_TABLES = tuple(INPUT_TABLES)

# The tables are tiny, so the JVM's slower optimising compiler would never pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def _to_arrow_array(values, data_type):
    if data_type.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(
            decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
        )
    parse = _STRING_PARSERS.get(data_type, str)
    parsed = [parse(value) if isinstance(value, str) else value for value in values]
    return pa.array(parsed, _ARROW_TYPES[data_type])


def arrow_table(columns, rows):
    """Build an Arrow table from dicts or tuples in column order. Missing values become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.table(
        {
            name: _to_arrow_array([row.get(name) for row in records], data_type)
            for name, data_type in columns.items()
        }
    )


def make_df(spark, rows, **columns):
    """Create a DataFrame with the given column types."""
    return spark.createDataFrame(arrow_table(columns, rows), to_ddl(columns))


def feed(spark, table_name, rows):
    """Create a DataFrame with the named table's declared schema."""
    return make_df(spark, rows, **SCHEMAS[table_name].columns)


def add_parquet_file(data_dir, table_name, rows):
    """Add one Parquet file to a table's directory and return its path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table(SCHEMAS[table_name].columns, rows), path)
    return path


def write_tables(data_dir, tables):
    """Write the given tables and return the directory. Omitted source tables are written empty."""
    for table_name in {*SOURCE_TABLES, *tables}:
        add_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_path(query):
    """Return the path to a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def collect_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving their order."""
    table = _to_arrow(result)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_sorted_rows(result, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(result, *columns), key=nulls_first)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def assert_matches_sql(result, data_dir, query):
    """Assert that column names, types and rows match the query's reference SQL on `data_dir`."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql_path(query).read_text())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert _to_multiset(actual) == _to_multiset(expected)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_multiset(table):
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in collect_rows(table)
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_after_writing(table):
    """Inject a `Stopped` after a table's files are written and assert the block raises it."""
    original_write = Warehouse._write

    def write_then_crash(self, name, *args):
        path = original_write(self, name, *args)
        if name == table:
            raise Stopped(table)
        return path

    with patch.object(Warehouse, "_write", write_then_crash), pytest.raises(Stopped):
        yield
