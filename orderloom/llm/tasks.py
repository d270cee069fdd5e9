"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.settings import apply_corpus_settings
from orderloom.sources import files
from orderloom.sources.scratch import application_scratch_path

_PACKAGE_DIR = Path(__file__).parent.parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()

Columns = Sequence[object]
"""The columns of one output batch, each an Arrow array, a NumPy array or a list."""


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of non-empty Arrow batches."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch to produce the output columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply `func` to a column as a vectorized Arrow UDF."""
    _prepare_session(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        _release_memory()

    return F.arrow_udf(process_batches, data_type)(column)


def regroup_batches_by_key(
    batches: Iterable[pa.RecordBatch],
    key_func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with the same key."""
    buffer, current_key = [], None
    for batch in batches:
        keys = np.stack(key_func(batch), axis=1)
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            key = keys[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def _release_memory() -> None:
    """Release unused memory after a task so the idle Python worker doesn't compete with the JVM."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Set batch size limits unless already configured, and ship the package to the executors."""
    apply_corpus_settings(spark)
    # If the package is not a directory, it came from an archive spark-submit already distributes.
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{application_scratch_path(spark)}.zip"
    files.create(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
