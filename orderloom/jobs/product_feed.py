"""Update the product catalog from CDC row images or from a full snapshot.

In both cases, every change between non-null prices is logged along with the update.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import format_composite_key, concat_message
from orderloom.jobs.price_history import capture_price_changes, log_price_changes
from orderloom.operators.admission import build_rejection_error
from orderloom.operators.constraints import key_violations
from orderloom.operators.joins import prefilter_for_join
from orderloom.operators.merge import conform_to_schema, deduplicate_by_key, upsert
from orderloom.reports.catalog import catalog_changes
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.tables import normalize_codes
from orderloom.sources.warehouse import Warehouse

# Later statements take precedence. Within a statement, the after image supersedes the before image.
_IMAGE_ORDER = ["statement_id", "listed"]


def get_latest_images(feed: DataFrame) -> DataFrame:
    """Return the latest row image for each product.

    If it is a before image, the product's key changed and `listed` is false for the old key.
    """
    is_listed = (F.col("side") == "after").alias("listed")
    images = normalize_codes(feed).select(
        *PRODUCT_KEY, "unit_price", "unit_code", "statement_id", is_listed
    )
    return deduplicate_by_key(images, PRODUCT_KEY, _IMAGE_ORDER, last=True)


def apply_images(products: DataFrame, images: DataFrame) -> DataFrame:
    """Return `products` with the latest images upserted and delisted products removed."""
    unchanged = products.join(images, PRODUCT_KEY, "left_anti")
    return unchanged.unionByName(
        conform_to_schema(images.filter("listed"), dict(products.dtypes))
    )


def replay_product_updates(warehouse: Warehouse, feed: DataFrame) -> None:
    """Apply a CDC feed of update statements to `products`, and log the price changes.

    `latest_product_images` tracks the last image applied to each product, so a late or redelivered
    image cannot overwrite a newer change.
    """
    warehouse.together(
        lambda: _upsert_products(warehouse, feed),
        lambda: capture_price_changes(warehouse, feed),
    )


def replace_catalog(
    warehouse: Warehouse,
    snapshot: DataFrame,
    at: datetime | None = None,
    user: str | None = None,
) -> None:
    """Overwrite `products` with a snapshot, and log the resulting price changes.

    Use this for any update without row images: compute the new catalog and pass it as `snapshot`.
    A null or duplicate product key raises `Refused` and leaves all tables unchanged.
    """
    message = concat_message(
        "product ", format_composite_key(*PRODUCT_KEY), ": ", F.col("reason")
    )
    with warehouse.atomic():
        old_products = warehouse["products"]
        new_products = warehouse.replace("products", normalize_codes(snapshot))
        error = build_rejection_error(
            key_violations(new_products, PRODUCT_KEY).withColumn("message", message)
        )
        if error is not None:
            raise error
        log_price_changes(
            warehouse, catalog_changes(old_products, new_products), at, user
        )


def _upsert_products(warehouse: Warehouse, feed: DataFrame) -> None:
    products, stored_images = (
        prefilter_for_join(warehouse[name], normalize_codes(feed), PRODUCT_KEY, feed)
        for name in ("products", "latest_product_images")
    )
    rank = F.struct(*_IMAGE_ORDER)
    newer_images = (
        get_latest_images(feed)
        .join(
            stored_images.select(*PRODUCT_KEY, rank.alias("seen_rank")),
            PRODUCT_KEY,
            "left",
        )
        .filter(F.col("seen_rank").isNull() | (rank > F.col("seen_rank")))
    )
    # Images have no status. Preserve it for delisted products, since the after image may arrive late.
    delisted = stored_images.filter(~F.col("listed")).select(*PRODUCT_KEY, "status")
    statuses = upsert(delisted, products.select(*PRODUCT_KEY, "status"), PRODUCT_KEY)
    applied_images = warehouse.upsert(
        "latest_product_images", newer_images.join(statuses, PRODUCT_KEY, "left")
    )
    warehouse.upsert("products", applied_images, removed=~F.col("listed"))
