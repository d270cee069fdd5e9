"""Spark session settings that the corpus operators are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderloom.session import apply_plan_settings

# A text batch needs about 20x its size in working memory. An oversized row gets its own batch.
BATCH_BYTES = 2 << 20

CORPUS_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    # Every step materializes its result, so shuffle file cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def apply_corpus_settings(spark: SparkSession) -> None:
    """Apply the library defaults and `CORPUS_SETTINGS` without overriding explicit session settings."""
    apply_plan_settings(spark, CORPUS_SETTINGS)
