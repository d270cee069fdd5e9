"""Maintain `price_history`, the audit log of who changed each catalog price and when.

Entries have gapless IDs and are never physically removed. A soft delete marks them inactive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.stamps import user_or_current, timestamp_ntz_or_now
from orderloom.jobs.ids import last_id
from orderloom.operators.joins import prefilter_for_join, prune_log
from orderloom.operators.merge import apply_defaults, update_where
from orderloom.operators.windows import assign_ids, max_id
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables, normalize_codes
from orderloom.sources.warehouse import Warehouse

ACTIVE = "A"
INACTIVE = "I"

# The key that pairs the before and after images of an updated row.
IMAGE_PAIR_KEY = ["statement_id", *PRODUCT_KEY]


def price_changed() -> Column:
    """Return a predicate matching price changes to log, excluding changes to or from null."""
    return F.col("old_price") != F.col("new_price")


def build_history_entries(
    warehouse: Warehouse,
    changes: DataFrame,
    order_by: Sequence[str] = tuple(PRODUCT_KEY),
    at: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Build history entries from changes, assigning the next IDs in `order_by` order.

    Missing columns default to the run time, the acting user and the active status.
    Initializes `price_history` if the warehouse's source has none.
    """
    warehouse.start("price_history")
    return apply_defaults(
        assign_ids(
            changes,
            order_by,
            "history_id",
            last_id(warehouse, "price_history", "history_id"),
        ),
        {
            "changed_at": timestamp_ntz_or_now(at),
            "changed_by": user_or_current(user),
            "status": F.lit(ACTIVE),
        },
    )


def log_price_changes(
    warehouse: Warehouse,
    prices: DataFrame,
    at: datetime | None = None,
    user: str | None = None,
) -> None:
    """Append a `price_history` entry for each product whose `old_price` and `new_price` differ."""
    changes = materialize(
        prices.select(*PRODUCT_KEY, "old_price", "new_price").filter(price_changed())
    )
    with warehouse.atomic():
        warehouse.append(
            "price_history", build_history_entries(warehouse, changes, at=at, user=user)
        )


def get_appended_entries(warehouse: Warehouse) -> DataFrame:
    """Return the history entries appended by jobs, excluding those from the source table."""
    source = Tables(warehouse.spark, warehouse.folder)
    entries = warehouse["price_history"]
    if "price_history" not in source.names():
        return entries
    return entries.filter(
        F.col("history_id") > max_id(source["price_history"], "history_id")
    )


def capture_price_changes(warehouse: Warehouse, feed: DataFrame) -> None:
    """Log each price change in a CDC feed of before and after product images exactly once.

    A run appends a row to `image_pairs` for each pair that receives a new image. Later runs look up
    only the pairs in their feed, so images are matched however late they arrive, and redelivered
    images are ignored. New entries are also written to `statement_price_changes`, which records
    the originating statement.
    """
    with warehouse.atomic():
        incoming = _to_partial_changes(normalize_codes(feed))
        existing = prune_log(warehouse["image_pairs"], feed, "statement_id")
        image_count = F.col("has_before").cast("int") + F.col("has_after").cast("int")
        existing = prefilter_for_join(
            existing, incoming, IMAGE_PAIR_KEY, feed
        ).withColumn("known_images", image_count)
        agg_exprs = [
            F.max(name).alias(name)
            for name in existing.columns
            if name not in IMAGE_PAIR_KEY
        ]
        pairs = warehouse.append(
            "image_pairs",
            incoming.withColumn("known_images", F.lit(0))
            .unionByName(existing)
            .groupBy(*IMAGE_PAIR_KEY)
            .agg(*agg_exprs)
            .filter(image_count > F.col("known_images")),
        )
        entries = build_history_entries(
            warehouse, pairs.filter(price_changed()), IMAGE_PAIR_KEY
        )
        warehouse.append("statement_price_changes", entries, also_to="price_history")


def is_paired() -> Column:
    """Return a predicate matching `image_pairs` rows that have both images."""
    return F.col("has_before") & F.col("has_after")


def get_unpaired_images(pairs: DataFrame) -> DataFrame:
    """Return the unmatched images in the given `image_pairs` rows, each with its `side`."""
    side = F.when(F.col("has_before"), "before").otherwise("after").alias("side")
    side_flags = (F.max(name).alias(name) for name in ("has_before", "has_after"))
    return (
        pairs.groupBy(*IMAGE_PAIR_KEY)
        .agg(*side_flags)
        .filter(~is_paired())
        .select(*IMAGE_PAIR_KEY, side)
    )


def unpaired_images(tables: Tables) -> DataFrame:
    """Return the unmatched product images. Images from a product key change are never matched."""
    return get_unpaired_images(tables["image_pairs"])


def _to_partial_changes(images: DataFrame) -> DataFrame:
    """Convert each image to a change row with only its side set, so one aggregation pairs them."""
    is_before = F.col("side") == "before"
    is_after = F.col("side") == "after"
    return images.select(
        *IMAGE_PAIR_KEY,
        F.when(is_after, F.col("updated_at")).alias("changed_at"),
        F.when(is_after, F.col("updated_by")).alias("changed_by"),
        F.when(is_before, F.col("unit_price")).alias("old_price"),
        F.when(is_after, F.col("unit_price")).alias("new_price"),
        is_before.alias("has_before"),
        is_after.alias("has_after"),
    )


def open_price_history(
    warehouse: Warehouse, at: datetime | None = None, user: str | None = None
) -> None:
    """Add an initial entry with the current price for each product that has no history."""
    with warehouse.atomic():
        warehouse.start("price_history")
        logged_keys = warehouse["price_history"].select(*PRODUCT_KEY).distinct()
        unlogged = warehouse["products"].join(logged_keys, PRODUCT_KEY, "left_anti")
        prices = materialize(
            unlogged.select(*PRODUCT_KEY, F.col("unit_price").alias("new_price"))
        )
        warehouse.append(
            "price_history", build_history_entries(warehouse, prices, at=at, user=user)
        )


def soft_delete_entries(warehouse: Warehouse, ids: DataFrame) -> None:
    """Soft-delete the entries with the given `history_id` values by marking them inactive.

    Duplicate and unknown IDs are ignored.
    """
    with warehouse.atomic():
        ids_to_delete = ids.select(
            "history_id", F.lit(True).alias("deleted")
        ).distinct()
        flagged = warehouse.stored("price_history").join(
            ids_to_delete, "history_id", "left"
        )
        updated_history = update_where(
            flagged, F.col("deleted"), status=F.lit(INACTIVE)
        )
        warehouse.replace("price_history", updated_history)


def soft_delete_entries_before(warehouse: Warehouse, moment: datetime) -> None:
    """Soft-delete entries older than `moment`. Entries with a null `changed_at` are unchanged."""
    with warehouse.atomic():
        expired = warehouse["price_history"].filter(
            F.col("changed_at") < timestamp_ntz_or_now(moment)
        )
        soft_delete_entries(warehouse, expired.select("history_id"))
