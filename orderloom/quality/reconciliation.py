"""Control totals that verify no feed row was lost or processed twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.price_history import (
    IMAGE_PAIR_KEY,
    is_paired,
    price_changed,
    get_unpaired_images,
)
from orderloom.operators.joins import prune_log
from orderloom.sources.tables import Tables

_ROW_DISPOSITIONS = ("offered", "applied", "set_aside")
# The (applied, rejected or quarantined) tables for each feed that has sequence numbers.
_FEED_TARGET_TABLES = {
    "customer_changes": ("customer_audit", "customer_change_rejects"),
    "catalog_inserts": ("admitted_catalog_rows", "quarantined_catalog_rows"),
    "incoming_lines": ("admitted_lines", "quarantined_lines"),
}


def reconcile_feeds(tables: Tables, feeds: Tables) -> DataFrame:
    """Reconcile each feed against the rows stored in the warehouse, counting rows by disposition.

    Each `offered` row should be either `applied` or `set_aside` exactly once. A before/after image
    in the product feed is `set_aside` until its matching image arrives, and a price change is
    `applied` once it is logged. A row is `unaccounted` if its job has not run yet. Any other
    `unaccounted` row, or any `counted_twice` row, means tables were modified outside the jobs.
    """
    feed_totals = [
        _reconcile_feed(
            name,
            ["seq"],
            feeds[name],
            *(
                prune_log(tables[log_table], feeds[name], "seq")
                for log_table in log_tables
            ),
        )
        for name, log_tables in _FEED_TARGET_TABLES.items()
    ]
    return reduce(
        DataFrame.union,
        feed_totals,
        _reconcile_change_images(tables, feeds["product_updates"]),
    )


def _reconcile_change_images(tables: Tables, images: DataFrame) -> DataFrame:
    pairs, logged_changes = (
        prune_log(tables[log_table], images, "statement_id")
        for log_table in ("image_pairs", "statement_price_changes")
    )
    unchanged = pairs.filter(is_paired() & ~price_changed().eqNullSafe(True))
    processed_keys = logged_changes.select(*IMAGE_PAIR_KEY).union(
        unchanged.select(*IMAGE_PAIR_KEY)
    )
    applied = processed_keys.withColumn("side", F.explode(F.lit(["before", "after"])))
    return _reconcile_feed(
        "product_updates",
        [*IMAGE_PAIR_KEY, "side"],
        images,
        applied,
        get_unpaired_images(pairs),
    )


def _reconcile_feed(
    feed_name: str, key: list[str], *disposition_dfs: DataFrame
) -> DataFrame:
    """Count a feed's rows by disposition, using a single shuffle of only the tagged keys."""
    tagged_keys = [
        df.select(*key, F.lit(disposition).alias("fate"))
        for df, disposition in zip(disposition_dfs, _ROW_DISPOSITIONS)
    ]
    counts_by_key = (
        reduce(DataFrame.union, tagged_keys)
        .groupBy(*key)
        .agg(
            *(
                F.count_if(F.col("fate") == disposition).alias(disposition)
                for disposition in _ROW_DISPOSITIONS
            )
        )
        .filter(F.col("offered") > 0)
    )
    processed_count = F.col("applied") + F.col("set_aside")
    return counts_by_key.agg(
        F.lit(feed_name).alias("feed"),
        *(
            F.count_if(F.col(disposition) > 0).alias(disposition)
            for disposition in _ROW_DISPOSITIONS
        ),
        F.count_if(processed_count == 0).alias("unaccounted"),
        F.count_if(processed_count > 1).alias("counted_twice"),
    )
