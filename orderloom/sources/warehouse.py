"""A Parquet warehouse with atomic multi-table commits.

Spark commits one Parquet write at a time, but jobs here update several tables. Each write therefore
goes to a new directory, and a single small manifest maps tables to their directories. If a job
stops before writing its manifest, none of its changes are visible to readers. Files are never
overwritten or deleted, and reading a table is a plain scan of its directories.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy, deepcopy
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_code
from orderloom.operators.constraints import enforce_allowed_values
from orderloom.operators.merge import conform_to_schema, conform_by_position, upsert
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.manifest import (
    Manifest,
    TableFolders,
    refresh_manifest,
    read_manifest,
    write_manifest,
)
from orderloom.sources.schemas import CODE_COLUMNS, SCHEMAS, get_column_types
from orderloom.sources.scratch import materialize, scratch_path
from orderloom.sources.tables import Tables, read_parquet, write_parquet

# Target partition size for upserted tables, which are hash-partitioned by key.
PARTITION_BYTES = 256 << 20

_PARTITION_PATTERN = re.compile(r"/key_hash=(\d+)of(\d+)$")
_log = logging.getLogger(__name__)


class ConcurrentWrite(RuntimeError):
    """Another job committed first. This job committed nothing and is safe to retry."""


class WrongSource(ValueError):
    """A warehouse was opened with a different source directory than it was created with."""


class ChangedArguments(ValueError):
    """A completed step was requested again with different arguments."""


class Warehouse(Tables):
    """Source tables combined with all changes that jobs have committed to `root`.

    The source is read in place and never modified, so appending to a large table writes only the
    new rows. Its path is saved in the manifest and is only needed for a new warehouse. Only one job
    may write at a time. Readers see a fixed snapshot: `version`, or the latest when opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        version: int | None = None,
    ):
        self.root = files.qualify_path(spark, str(root))
        self._changing = self._half_done = False
        requested_source = (
            self.root if source is None else files.qualify_path(spark, str(source))
        )
        self._manifest = read_manifest(spark, self.root, version) or Manifest(
            requested_source
        )
        self._published = self._manifest
        super().__init__(spark, self._manifest.source)
        if source is not None and requested_source != self.folder:
            raise WrongSource(
                f"{self.root} started from {self.folder}, not from {source}"
            )

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> Warehouse:
        """Open a warehouse with `data_dir` as its source. Without `out_dir`, it is temporary."""
        return cls(spark, out_dir or scratch_path(spark), data_dir)

    def latest(self) -> Warehouse:
        """Return a copy of this warehouse at the latest committed version."""
        reopened = copy(self)
        reopened._published = reopened._manifest = refresh_manifest(
            self.spark, self.root, self._published
        )
        reopened._changing = False
        return reopened

    @property
    def version(self) -> int:
        """The number of commits as of this warehouse's snapshot."""
        return self._manifest.version

    def names(self) -> list[str]:
        """List all readable tables, both from the source and written by jobs."""
        return sorted({*super().names(), *self._manifest.tables})

    def stored(self, name: str) -> DataFrame:
        """Read a table's raw values, including uncommitted changes from an open `atomic` block."""
        table = self._table(name)
        return read_parquet(self.spark, table.columns, table.parts)

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Run the block as a transaction that commits all changes on exit.

        A nested block joins the outer transaction. If it fails, the whole transaction is aborted,
        even if the outer block catches the exception.
        """
        if self._changing:
            try:
                yield
            except BaseException:
                self._half_done = True
                raise
            return
        self._published = refresh_manifest(self.spark, self.root, self._published)
        self._manifest, self._changing, self._half_done = (
            deepcopy(self._published),
            True,
            False,
        )
        try:
            yield
            if self._half_done:
                raise RuntimeError(
                    "A part of this change failed, so none of it is published."
                )
            if self._manifest != self._published:
                self._publish()
                self._published = self._manifest
        finally:
            self._manifest, self._changing = self._published, False

    def together(self, *operations: Callable[[], object]) -> list:
        """Run operations on different tables concurrently and commit them atomically."""
        with self.atomic():
            return run_concurrently(self.spark, *operations)

    def once(
        self,
        step: str,
        operation: Callable[[], object],
        position: int = 0,
        arguments: str | None = None,
    ) -> bool:
        """Run `operation` unless `step` has already reached `position`, and return whether it ran.

        Progress is committed in the same manifest as the output, so a restart can neither lose nor
        repeat the step. Requesting it again with different `arguments` raises `ChangedArguments`.
        """
        with self.atomic():
            last_position = self.position(step)
            last_arguments = self._manifest.arguments.get(step)
            if last_position is not None and last_position >= position:
                if arguments != last_arguments:
                    raise ChangedArguments(
                        f"{step} was done with {last_arguments}, not {arguments}"
                    )
                _log.info("skipping %s, which is already published", step)
                return False
            operation()
            self.mark(step, position)
            if arguments is not None:
                self._manifest.arguments[step] = arguments
        return True

    def mark(self, step: str, position: int) -> None:
        """Record the position that a step has reached."""
        with self.atomic():
            self._manifest.marks[step] = position

    def position(self, step: str) -> int | None:
        """Return a step's last recorded position, or None if it has never completed."""
        return self._manifest.marks.get(step)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and return the written rows.

        A table without a declared schema uses the schema of `rows`.
        """
        with self.atomic():
            columns = (
                self._writable_table(name).columns
                if name in SCHEMAS
                else dict(rows.dtypes)
            )
            path = self._write(name, conform_to_schema(rows, columns))
            self._manifest.tables[name] = TableFolders(columns, [path])
        return read_parquet(self.spark, columns, [path])

    def start(self, name: str) -> None:
        """Initialize a table, leaving it empty if it does not exist in the source."""
        with self.atomic():
            self._writable_table(name)

    def clear(self, name: str) -> None:
        """Truncate a table. DataFrames previously read from it are unaffected."""
        with self.atomic():
            self._manifest.tables[name] = TableFolders(self._table(name).columns, [])

    def append(
        self, name: str, rows: DataFrame, also_to: str | None = None
    ) -> DataFrame:
        """Append rows by column name, filling missing columns with null, and return the written rows.

        `also_to` names a second table, with a subset of the columns, that shares the appended files.
        """
        names = [name] if also_to is None else [name, also_to]
        with self.atomic():
            columns = self._table(name).columns
            path = self._write(
                name, _enforce_allowed_codes(conform_to_schema(rows, columns), names)
            )
            for target in names:
                self._writable_table(target).parts.append(path)
        return read_parquet(self.spark, columns, [path])

    def append_by_position(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows by column position, ignoring names. The column count must match the table's."""
        with self.atomic():
            return self.append(
                name, conform_by_position(rows, self._table(name).columns)
            )

    def route(
        self,
        rows: DataFrame,
        label_column: str,
        targets: Mapping[str, str],
        also_to: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append each row to the table that `targets` maps its label to, in one partitioned write.

        `also_to` maps some labels to a second table. Return all written rows.
        """
        routes = [*targets.items(), *(also_to or {}).items()]
        names = dict.fromkeys(name for _, name in routes)
        invalid_label_error = F.raise_error(
            f"{label_column} must be one of {tuple(targets)}"
        )
        partition = F.when(
            F.col(label_column).isin(*targets), F.col(label_column)
        ).otherwise(invalid_label_error)
        with self.atomic():
            columns = {label_column: "string"}
            for name in names:
                columns |= self._table(name).columns
            rows = _enforce_allowed_codes(
                conform_to_schema(rows, columns), names
            ).withColumn("route", partition)
            path = self._write(f"by_{label_column}", rows, "route")
            parts = {label: f"{path}/route={label}" for label in targets}
            parts = {
                label: part
                for label, part in parts.items()
                if files.exists(self.spark, part)
            }
            for label, name in routes:
                if label in parts:
                    self._writable_table(name).parts.append(parts[label])
        return read_parquet(self.spark, columns, list(parts.values()))

    def routed(self, label_column: str, targets: Mapping[str, str]) -> DataFrame:
        """Union the target tables of `route`, adding each row's label as `label_column`."""
        labeled_dfs = [
            self[name].withColumn(label_column, F.lit(label))
            for label, name in targets.items()
        ]
        return reduce(DataFrame.unionByName, labeled_dfs)

    def upsert(
        self, name: str, rows: DataFrame, removed: Column | None = None
    ) -> DataFrame:
        """Upsert one complete row per primary key and return the applied changes.

        Rows matching `removed` delete their key instead. Hash partitions without changed keys are
        left in place, and all other rows are rewritten.
        """
        if name not in SCHEMAS or not SCHEMAS[name].key:
            raise ValueError(f"{name} has no declared key")
        key = SCHEMAS[name].key
        with self.atomic():
            table = self._writable_table(name)
            if not table.parts and removed is None:
                return self.append(name, _with_normalized_key(rows, key))
            flagged = rows.withColumn(
                "_removed", F.lit(False) if removed is None else removed
            )
            columns = table.columns | {"_removed": "boolean"}
            changes = materialize(
                _with_normalized_key(conform_to_schema(flagged, columns), key)
            )
            untouched_paths, num_partitions = _untouched_partitions(
                table.parts, changes, key
            )
            paths_to_rewrite = sorted(set(table.parts) - set(untouched_paths))
            if not untouched_paths:
                total_bytes = sum(
                    files.size(self.spark, part) for part in paths_to_rewrite
                )
                num_partitions = 1 + total_bytes // PARTITION_BYTES

            existing = _with_normalized_key(
                read_parquet(self.spark, table.columns, paths_to_rewrite), key
            )
            merged = upsert(existing.withColumn("_removed", F.lit(False)), changes, key)
            partition = F.concat(
                _key_hash(key, num_partitions).cast("string"),
                F.lit(f"of{num_partitions}"),
            )
            output_rows = merged.filter("NOT _removed").select(
                *table.columns, partition.alias("key_hash")
            )
            path = self._write(
                name, output_rows.hint("rebalance", "key_hash"), "key_hash"
            )
            table.parts = untouched_paths + files.list_subfolders(self.spark, path)
        return changes.drop("_removed")

    def add_column(self, name: str, column: str, data_type: str) -> None:
        """Add a column that is null for all existing rows.

        Data is rewritten only if files shared with a wider table already contain that column.
        """
        with self.atomic():
            table = self._writable_table(name)
            if column in table.columns:
                raise ValueError(f"{name} already has a column {column}")
            reader = self.spark.read.option("mergeSchema", True)
            if table.parts and column in reader.parquet(*table.parts).columns:
                self.compact(name)
            self._writable_table(name).columns[column] = data_type

    def compact(self, name: str) -> None:
        """Rewrite a table into a single directory to consolidate many small appends."""
        with self.atomic():
            self.replace(name, self.stored(name))

    def folders_in_use(self) -> set[str]:
        """Return the data paths in this version's manifest. Other output is stale or uncommitted."""
        tables = self._manifest.tables.values()
        return {path for table in tables for path in table.parts}

    def _table(self, name: str) -> TableFolders:
        if name in self._manifest.tables:
            return self._manifest.tables[name]
        return TableFolders(get_column_types(name), self._supplied_paths(name))

    def _writable_table(self, name: str) -> TableFolders:
        if name not in self._manifest.tables:
            source_paths = [self._path(name)] if self._holds(name) else []
            self._manifest.tables[name] = TableFolders(
                get_column_types(name), source_paths
            )
        return self._manifest.tables[name]

    def _write(self, name: str, rows: DataFrame, *partition_columns: str) -> str:
        path = f"{self.root}/{name}/{self.version + 1:08d}-{uuid4().hex}"
        start_time = time.monotonic()
        write_parquet(rows, path, *partition_columns)
        _log.info("wrote %s in %.1f s", name, time.monotonic() - start_time)
        return path

    def _publish(self) -> None:
        self._manifest.version += 1
        try:
            write_manifest(self.spark, self.root, self._manifest)
        except FileExistsError as error:
            raise ConcurrentWrite(f"{self.root} was changed by another job") from error
        _log.info("published version %d of %s", self.version, self.root)


def _enforce_allowed_codes(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add checks that fail the write if a code is not allowed by one of the given tables."""
    for name in names:
        if name in SCHEMAS:
            rows = enforce_allowed_values(rows, SCHEMAS[name].allowed)
    return rows


def _untouched_partitions(
    paths: list[str], changes: DataFrame, key: tuple[str, ...]
) -> tuple[list[str], int]:
    """Return the paths of hash partitions with no changed keys, and the total partition count."""
    matches = [match for match in map(_PARTITION_PATTERN.search, paths) if match]
    num_partitions = int(matches[0][2]) if matches else 1
    if num_partitions == 1:
        return [], num_partitions
    changed_hashes = {
        key_hash
        for (key_hash,) in changes.select(_key_hash(key, num_partitions))
        .distinct()
        .collect()
    }
    return [
        match.string for match in matches if int(match[1]) not in changed_hashes
    ], num_partitions


def _key_hash(key: tuple[str, ...], count: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(count))


def _with_normalized_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return rows.withColumns(
        {name: normalize_code(name) for name in key if name in CODE_COLUMNS}
    )
