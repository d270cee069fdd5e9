"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import TemporaryFolder
from orderloom.sources.tables import write_parquet

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")

_run_folders: dict[str, TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on one machine may do without, and then uses that machine's own
    temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def application_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that remains valid until the application exits."""
    scratch_root = get_scratch_root(spark)
    if scratch_root not in _run_folders:
        _run_folders[scratch_root] = TemporaryFolder(spark, scratch_root)
    return f"{_run_folders[scratch_root].path}/{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path scoped to the enclosing `scratch_block`, or else to the application."""
    folder = _block_folder.get()
    return (
        application_scratch_path(spark)
        if folder is None
        else f"{folder.path}/{uuid4().hex}"
    )


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in long runs."""
    with closing(TemporaryFolder(spark, get_scratch_root(spark))) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write `rows` to scratch storage and read them back. `options` are passed to the writer.

    This truncates the lineage, allows column pruning downstream, and gives the planner accurate
    size statistics for choosing between a broadcast and a shuffle.
    """
    return _write_and_read_back(scratch_path(rows.sparkSession), rows, **options)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch data."""
    path = scratch_path(spark)
    with scratch_block(spark):
        return _write_and_read_back(path, compute())


def _write_and_read_back(path: str, rows: DataFrame, **options: object) -> DataFrame:
    write_parquet(rows, path, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
