"""Ingest full catalogue snapshots from a source that does not provide CDC row images."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.rules import first_matching_label
from orderloom.functions.text import concat_message
from orderloom.jobs.price_history import build_history_entries, price_changed
from orderloom.operators.admission import build_rejection_error
from orderloom.operators.constraints import has_null
from orderloom.operators.windows import assign_ids
from orderloom.sources.schemas import PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import normalize_codes
from orderloom.sources.warehouse import Warehouse


def adopt_snapshots(
    warehouse: Warehouse, feed: DataFrame, user: str | None = None
) -> None:
    """Overwrite `products` with the latest valid snapshot and log price changes between snapshots.

    A snapshot with a null or duplicate key is 'refused', and one older than a previously adopted
    snapshot is 'overtaken'. Both are skipped and recorded in `snapshot_verdicts`. A redelivered
    snapshot is ignored, but raises `Refused` if its row count has changed. All snapshots in a run
    are compared in a single pass.
    """
    with warehouse.atomic():
        snapshot_rows = normalize_codes(feed)
        results = warehouse.append(
            "snapshot_verdicts", _validate_new_snapshots(snapshot_rows, warehouse)
        )
        adopted = results.filter(F.col("outcome") == "adopted").select("taken_at")
        last_sequence_num = adopted.count()
        if last_sequence_num == 0:
            return
        sequenced_rows = snapshot_rows.join(
            materialize(assign_ids(adopted, ["taken_at"], "turn")), "taken_at"
        )
        changes = materialize(
            _detect_price_changes(warehouse["products"], sequenced_rows)
        )
        entries = build_history_entries(
            warehouse, changes, ["changed_at", *PRODUCT_KEY], user=user
        )
        warehouse.together(
            lambda: warehouse.append("price_history", entries),
            lambda: warehouse.replace(
                "products", sequenced_rows.filter(F.col("turn") == last_sequence_num)
            ),
        )


def _validate_new_snapshots(
    snapshot_rows: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return validation results for snapshots not yet recorded in `snapshot_verdicts`."""
    previous_results = warehouse["snapshot_verdicts"]
    is_invalid_key = has_null(PRODUCT_KEY) | (F.col("count") > 1)
    snapshots = materialize(
        snapshot_rows.groupBy("taken_at", *PRODUCT_KEY)
        .count()
        .groupBy("taken_at")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if(is_invalid_key).alias("bad_keys"),
        )
        .join(
            previous_results.select("taken_at", F.col("row_count").alias("judged")),
            "taken_at",
            "left",
        )
    )
    message = concat_message(
        *("snapshot ", F.col("taken_at"), " had ", F.col("judged")),
        *(" rows when it was judged, and now has ", F.col("row_count")),
    )
    count_mismatches = snapshots.filter(F.col("judged") != F.col("row_count"))
    if error := build_rejection_error(count_mismatches.withColumn("message", message)):
        raise error

    high_watermark = (
        previous_results.filter(F.col("outcome") == "adopted")
        .agg(F.max("taken_at"))
        .scalar()
    )
    skip_rules = {
        "refused": F.col("bad_keys") > 0,
        "overtaken": F.col("taken_at") < high_watermark,
    }
    new_snapshots = snapshots.filter(F.col("judged").isNull())
    return new_snapshots.withColumn(
        "outcome", first_matching_label(skip_rules, "adopted")
    )


def _detect_price_changes(products: DataFrame, sequenced_rows: DataFrame) -> DataFrame:
    """Return price changes relative to the previous snapshot, ignoring products absent from it."""
    # Each window partition has at most one row per snapshot, as adopted snapshots have unique keys.
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("turn")
    is_consecutive = F.lag("turn").over(product_window) == F.col("turn") - 1
    return (
        sequenced_rows.unionByName(
            products.withColumn("turn", F.lit(0)), allowMissingColumns=True
        )
        .select(
            *PRODUCT_KEY,
            F.col("taken_at").alias("changed_at"),
            F.when(is_consecutive, F.lag("unit_price").over(product_window)).alias(
                "old_price"
            ),
            F.col("unit_price").alias("new_price"),
        )
        .filter(price_changed())
    )
