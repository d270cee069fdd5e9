"""Process the customer change feed (inserts and updates).

Changes take effect in `seq` order, as if applied one at a time. Late and duplicate changes are
handled across runs, because the audit log and the rejects table record every processed `seq`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.ids import last_id
from orderloom.operators.admission import ValidationResult, validate_rows
from orderloom.operators.constraints import width_rules
from orderloom.operators.joins import anti_join_log, prune_log
from orderloom.operators.merge import deduplicate_by_key
from orderloom.operators.windows import (
    assign_ids,
    next_row,
    apply_sliced_windows,
    previous_row,
    row_number,
)
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Warehouse

# The columns that a change overwrites, even with nulls.
CHANGED_COLUMNS = ("lname", "fname", "company")


def change_validation_rules() -> dict[str, Column]:
    """Return the rules that reject a change: a null key or a string exceeding its column width."""
    length_rules = width_rules(SCHEMAS["customer_changes"].widths)
    return {"null_key": F.col("customer_num").isNull(), **length_rules}


def validate_changes(feed: DataFrame) -> ValidationResult:
    """Deduplicate the feed and validate it against `change_validation_rules`."""
    return validate_rows(feed.distinct(), change_validation_rules())


def quarantine_invalid_changes(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append invalid changes to `customer_change_rejects` with their rejection reason."""
    with warehouse.atomic():
        existing_rejects = warehouse["customer_change_rejects"]
        new_rejects = anti_join_log(
            validate_changes(feed).refused, existing_rejects, ["seq"]
        )
        warehouse.append("customer_change_rejects", new_rejects)


def apply_customer_changes(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert customers, audit each valid change, and quarantine the invalid ones."""
    with warehouse.atomic():
        customers = warehouse.stored("customers")
        audit = warehouse["customer_audit"]
        changes = materialize(
            anti_join_log(validate_changes(feed).accepted, audit, ["seq"])
        )
        changed_keys = changes.select("customer_num").distinct()
        existing = customers.join(changed_keys, "customer_num", "left_semi")
        last_audit_id = last_id(warehouse, "customer_audit", "audit_id")
        warehouse.together(
            lambda: warehouse.append(
                "customer_audit", build_audit_entries(changes, existing, last_audit_id)
            ),
            lambda: warehouse.upsert(
                "customers", build_customer_upserts(changes, existing, audit)
            ),
            lambda: quarantine_invalid_changes(warehouse, feed),
        )


def build_audit_entries(
    changes: DataFrame, customers: DataFrame, after_id: int = 0
) -> DataFrame:
    """Build one audit entry per valid change: 'I' for a new customer's first change, else 'M'.

    The audit log has a `company` column, but it is not populated.
    """
    # Avoid an anti join: Spark may push it below the aggregation, where customer keys can be skewed.
    inserts = (
        changes.groupBy("customer_num")
        .agg(F.min("seq").alias("seq"))
        .join(
            customers.select("customer_num", F.lit(True).alias("known")),
            "customer_num",
            "left",
        )
        .filter(F.col("known").isNull())
        .select("seq", F.lit("I").alias("operation"))
    )
    entries = assign_ids(changes.drop("company"), ["seq"], "audit_id", after_id)
    return entries.join(inserts, "seq", "left").fillna({"operation": "M"})


def build_customer_upserts(
    changes: DataFrame, customers: DataFrame, audit: DataFrame
) -> DataFrame:
    """Build upsert rows from each customer's latest change, unless a newer one is already audited."""
    latest_changes = deduplicate_by_key(changes, ["customer_num"], ["seq"], last=True)
    last_applied = (
        prune_log(audit, changes, "seq")
        .groupBy("customer_num")
        .agg(F.max("seq").alias("applied_seq"))
    )
    return (
        latest_changes.join(last_applied, "customer_num", "left")
        .filter(F.col("applied_seq").isNull() | (F.col("seq") > F.col("applied_seq")))
        .join(customers.drop(*CHANGED_COLUMNS), "customer_num", "left")
        .select(*customers.columns)
    )


def customer_versions(tables: Tables) -> DataFrame:
    """Build the SCD Type 2 history of customer names and company, with `seq` validity ranges.

    The stored row is the first version, so the feed must not have been applied to it yet.
    No-op changes do not create a version.
    """
    initial_states = tables["customers"].select("customer_num", *CHANGED_COLUMNS)
    changes = validate_changes(tables["customer_changes"]).accepted
    states = materialize(changes.unionByName(initial_states, allowMissingColumns=True))
    with_previous = apply_sliced_windows(
        states, ["customer_num"], ["seq"], before=previous_row(*CHANGED_COLUMNS)
    )
    version_starts = with_previous.filter(
        ~F.struct(*CHANGED_COLUMNS).eqNullSafe(F.col("before"))
    )
    versions = apply_sliced_windows(
        materialize(version_starts.drop("before")),
        ["customer_num"],
        ["seq"],
        version_num=row_number(),
        next=next_row("seq"),
    )
    return versions.select(
        "customer_num",
        "version_num",
        *CHANGED_COLUMNS,
        F.col("seq").alias("from_seq"),
        F.col("next.seq").alias("to_seq"),
    )
