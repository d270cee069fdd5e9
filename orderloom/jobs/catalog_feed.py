"""Ingest batches of catalog rows and create any new makers they reference.

Batches are evaluated in `batch_id` order. An entire batch is rejected if any of its product keys
contains a null, is duplicated within the batch, or already exists, including keys inserted by an
earlier accepted batch. A rejected batch does not block later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import first_matching_label
from orderloom.operators.admission import LATE_FOR_BATCH, filter_unprocessed_rows
from orderloom.operators.claims import find_losing_claimants
from orderloom.operators.constraints import has_null
from orderloom.operators.joins import skew_aware_join, prefilter_for_join, prune_log
from orderloom.operators.merge import deduplicate_by_key
from orderloom.sources.schemas import PRODUCT_KEY, get_column_types
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables, normalize_codes
from orderloom.sources.warehouse import Warehouse

NEW_MAKER_LEAD_TIME = 1

# A row is 'held' if it is valid but its batch contains an invalid ('offending') row. It is 'late'
# if it arrives after its batch was accepted or rejected.
OUTCOME_TABLES = {
    "accepted": "admitted_catalog_rows",
    "held": "quarantined_catalog_rows",
    "offending": "quarantined_catalog_rows",
    "late": "quarantined_catalog_rows",
}

_BATCH_PRODUCT_KEY = ["batch_id", *PRODUCT_KEY]


def validate_catalog_rows(feed: DataFrame, tables: Tables) -> DataFrame:
    """Return the unprocessed feed rows with their validation `outcome` and `reason`, if any.

    Most violations can be detected directly. Key conflicts between the remaining batches are
    resolved afterwards, because whether a key is taken depends on the outcomes of all earlier
    batches.
    """
    log_tables = (
        "catalog_batches",
        "admitted_catalog_rows",
        "quarantined_catalog_rows",
    )
    new_rows = filter_unprocessed_rows(
        normalize_codes(feed), feed, *(tables[name] for name in log_tables)
    )
    existing_products = prefilter_for_join(
        tables["products"], normalize_codes(feed), PRODUCT_KEY, feed
    )
    candidates = materialize(
        _find_conflict_candidates(new_rows.filter("NOT late"), existing_products)
    )
    invalid_keys = candidates.filter(
        has_null(PRODUCT_KEY) | F.col("in_products") | F.col("repeated")
    )
    invalid_batches = materialize(invalid_keys.select("batch_id").distinct())
    conflicting_batches = find_losing_claimants(
        candidates.join(invalid_batches, "batch_id", "left_anti"),
        "batch_id",
        PRODUCT_KEY,
    )

    rejected_batches = invalid_batches.union(conflicting_batches).withColumn(
        "refused", F.lit(True)
    )
    accepted_keys = candidates.join(rejected_batches, "batch_id", "left_anti")
    accepted_keys = accepted_keys.select(
        *PRODUCT_KEY, F.col("batch_id").alias("added_by")
    )
    key_exists = F.col("in_products") | (F.col("added_by") < F.col("batch_id"))
    violation_type = first_matching_label(
        {"already_listed": key_exists, "repeated_in_batch": F.col("repeated")}
    )
    violations = (
        candidates.join(accepted_keys, PRODUCT_KEY, "left")
        .select(*_BATCH_PRODUCT_KEY, violation_type.alias("fault"))
        .dropna()
    )

    reason = F.coalesce(
        first_matching_label(
            {LATE_FOR_BATCH: F.col("late"), "null_key": has_null(PRODUCT_KEY)}
        ),
        "fault",
    )
    outcome_rules = {
        "late": F.col("late"),
        "offending": reason.isNotNull(),
        "held": F.col("refused"),
    }
    return (
        new_rows.join(rejected_batches, "batch_id", "left")
        .join(violations, _BATCH_PRODUCT_KEY, "left")
        .withColumns(
            {
                "reason": reason,
                "outcome": first_matching_label(outcome_rules, "accepted"),
            }
        )
    )


def _find_conflict_candidates(feed_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Return each batch's keys that contain a null, are `in_products` or repeat in the feed.

    Other rows cannot cause a violation, so they are excluded from batch validation.
    """
    key_occurrences = feed_rows.select(
        *PRODUCT_KEY, F.lit(False).alias("in_products")
    ).union(products.select(*PRODUCT_KEY, F.lit(True)))
    duplicate_keys = (
        key_occurrences.groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("sightings"),
            F.bool_or("in_products").alias("in_products"),
        )
        .filter(F.col("sightings") > 1)
    )
    return (
        skew_aware_join(feed_rows, duplicate_keys, PRODUCT_KEY)
        .filter(F.col("sightings").isNotNull() | has_null(PRODUCT_KEY))
        .groupBy(*_BATCH_PRODUCT_KEY, "in_products")
        .agg((F.count("*") > 1).alias("repeated"))
    )


def check_catalog_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Write rows that cause a batch rejection to `catalog_feed_check`, without loading the feed.

    Already processed batches keep their original violations, regardless of data added since.
    """
    with warehouse.atomic():
        new_violations = validate_catalog_rows(feed, warehouse).filter(
            F.col("outcome") == "offending"
        )
        logged_violations = prune_log(warehouse["catalog_violations"], feed, "seq")
        violations = logged_violations.join(feed, "seq", "left_semi")
        violations = violations.unionByName(
            new_violations.select(*get_column_types("catalog_violations"))
        )
        warehouse.replace("catalog_feed_check", violations)


def ingest_catalog(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append accepted batches to `products` and their new makers to `manufacturers`.

    A new maker takes its name from its first accepted row, and existing makers are never renamed.
    Feed descriptions are ignored because a description belongs to the product type. Rejected
    batches are written to `quarantined_catalog_rows`, and their invalid rows also to
    `catalog_violations`. Each batch's outcome is recorded in `catalog_batches`.

    Redelivered rows are identified by `seq` and skipped. Late-arriving rows for an already
    processed batch do not inherit its outcome and are quarantined.
    """
    with warehouse.atomic():
        routed_rows = warehouse.route(
            validate_catalog_rows(feed, warehouse),
            "outcome",
            OUTCOME_TABLES,
            also_to={"accepted": "products", "offending": "catalog_violations"},
        ).withColumn("accepted", F.col("outcome") == "accepted")
        new_makers = _build_new_makers(
            routed_rows.filter("accepted"), warehouse["manufacturers"]
        )
        new_makers = warehouse.append(
            "created_makers", new_makers, also_to="manufacturers"
        )
        warehouse.append(
            "catalog_batches",
            _summarize_batch_results(
                routed_rows.filter("outcome != 'late'"), new_makers
            ),
        )


def _build_new_makers(accepted_rows: DataFrame, makers: DataFrame) -> DataFrame:
    maker_names = accepted_rows.select("manu_code", "batch_id", "seq", "manu_name")
    first_per_maker = deduplicate_by_key(
        maker_names, ["manu_code"], ["batch_id", "seq"]
    )
    # Avoid an anti join: Spark may push it below the aggregation, where the maker key can be skewed.
    existing_makers = makers.select("manu_code", F.lit(True).alias("known"))
    new_makers = first_per_maker.join(existing_makers, "manu_code", "left").filter(
        F.col("known").isNull()
    )
    return new_makers.withColumn("lead_time", F.lit(NEW_MAKER_LEAD_TIME))


def _summarize_batch_results(
    validated_rows: DataFrame, new_makers: DataFrame
) -> DataFrame:
    new_maker_codes = new_makers.select(
        "batch_id", F.col("manu_code").alias("new_maker")
    )
    return (
        validated_rows.unionByName(new_maker_codes, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count("accepted").alias("row_count"),
            F.bool_and("accepted").alias("accepted"),
            F.count("new_maker").alias("new_makers"),
        )
    )
