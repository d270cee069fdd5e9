"""Migrate customers into the home-state, high-spend and low-spend segment tables.

Home-state customers form one segment regardless of spend. All others are segmented by the total
value of their order lines. Migrated customers remain in `customers` and are marked as processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.facts import compute_customer_spend
from orderloom.functions.rules import first_matching_label, in_range
from orderloom.functions.text import (
    NUMBER_WIDTH,
    pad_number,
    format_composite_key,
    concat_message,
)
from orderloom.operators.admission import validate_rows, build_rejection_error
from orderloom.operators.constraints import key_violations, width_rules
from orderloom.operators.joins import flag_matching
from orderloom.operators.merge import update_where
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.tables import normalize_codes
from orderloom.sources.warehouse import Warehouse

SEGMENT_TABLES = {
    "home": "customers_home",
    "high": "customers_high",
    "low": "customers_low",
}
HOME_STATE = "CA"
HIGH_SPEND_THRESHOLD = Decimal(999)
PROCESSED = "P"

_COLUMN_WIDTHS = SCHEMAS["customers"].widths


def segment_rule(
    home_state: str = HOME_STATE, spend_above: Decimal = HIGH_SPEND_THRESHOLD
) -> Column:
    """Derive the segment from `state` and `spend`. Null state is not home; null spend is low."""
    rules = {"home": F.col("state") == home_state, "high": F.col("spend") > spend_above}
    return first_matching_label(rules, "low")


def find_customer_violations(customers: DataFrame, checked: Sequence[str]) -> DataFrame:
    """Return customer key violations, plus width violations in the `checked` columns."""
    width_result = validate_rows(
        customers, width_rules({name: _COLUMN_WIDTHS[name] for name in checked})
    )
    invalid_keys = key_violations(customers, ["customer_num"]).drop("row_count")
    padded_key = pad_number(format_composite_key("customer_num"), NUMBER_WIDTH)
    message = concat_message("customer ", padded_key, ": ", F.col("reason"))
    return invalid_keys.union(
        width_result.refused.select(invalid_keys.columns)
    ).withColumn("message", message)


def check_customers(warehouse: Warehouse) -> None:
    """Validate all customers for migration and write any violations to `segment_violations`."""
    with warehouse.atomic():
        violations = find_customer_violations(
            warehouse["customers"], tuple(_COLUMN_WIDTHS)
        )
        warehouse.replace("segment_violations", violations)


def segment_customers(
    warehouse: Warehouse,
    first_customer: int | None = None,
    last_customer: int | None = None,
    home_state: str = HOME_STATE,
    spend_above: Decimal = HIGH_SPEND_THRESHOLD,
    checked: Sequence[str] = tuple(_COLUMN_WIDTHS),
) -> None:
    """Atomically migrate an inclusive range of customers and mark them as processed.

    Any invalid row fails the run. In that case only `segment_violations` is updated, and `Refused`
    is raised with the first invalid customer numbers.
    """
    customer_filter = in_range("customer_num", first_customer, last_customer)
    with warehouse.atomic():
        violations = find_customer_violations(
            warehouse["customers"].filter(customer_filter), checked
        )
        error = build_rejection_error(
            warehouse.replace("segment_violations", violations)
        )
        if error is None:
            spend = compute_customer_spend(warehouse, first_customer, last_customer)
            segment = segment_rule(home_state, spend_above)
            _migrate(
                warehouse,
                warehouse.stored("customers"),
                customer_filter,
                spend,
                segment,
            )
    if error is not None:
        raise error


def segment_customers_by_range(
    warehouse: Warehouse,
    range_size: int = 50,
    home_state: str = HOME_STATE,
    spend_above: Decimal = HIGH_SPEND_THRESHOLD,
    checked: Sequence[str] = tuple(_COLUMN_WIDTHS),
) -> None:
    """Migrate all customers in key ranges of `range_size`, skipping ranges with an invalid row.

    All ranges are validated in a single pass and committed together.
    """
    range_start = {
        "range_start": F.col("customer_num") - F.pmod("customer_num", F.lit(range_size))
    }
    with warehouse.atomic():
        raw_violations = find_customer_violations(warehouse["customers"], checked)
        violations = warehouse.replace(
            "segment_violations", raw_violations
        ).withColumns(range_start)
        customers = warehouse.stored("customers").withColumns(range_start)
        flagged = flag_matching(customers, violations, ["range_start"], "refused")
        segment = segment_rule(home_state, spend_above)
        _migrate(
            warehouse,
            flagged,
            ~F.col("refused"),
            compute_customer_spend(warehouse),
            segment,
        )


def union_segment_tables(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three segment tables, with a `segment` column."""
    return warehouse.routed("segment", SEGMENT_TABLES)


def get_migration_status(warehouse: Warehouse) -> DataFrame:
    """Return each customer's violation flag from the last migration, segment and status."""
    violations = warehouse["segment_violations"]
    segments = union_segment_tables(warehouse).select("customer_num", "segment")
    return (
        flag_matching(warehouse["customers"], violations, ["customer_num"], "offending")
        .join(segments, "customer_num", "left")
        .select("customer_num", "offending", "segment", "status")
    )


def _migrate(
    warehouse: Warehouse,
    all_customers: DataFrame,
    condition: Column,
    spend: DataFrame,
    segment: Column,
) -> None:
    """Route customers matching `condition` to their segment tables and mark them as processed."""
    customers = normalize_codes(all_customers.filter(condition))
    warehouse.together(
        *(
            partial(_remove_from_segment, warehouse, name, customers)
            for name in SEGMENT_TABLES.values()
        )
    )

    segmented = customers.join(spend, "customer_num", "left").withColumn(
        "segment", segment
    )
    updated = update_where(all_customers, condition, status=F.lit(PROCESSED))
    warehouse.together(
        lambda: warehouse.route(segmented, "segment", SEGMENT_TABLES),
        lambda: warehouse.replace("customers", updated),
    )


def _remove_from_segment(warehouse: Warehouse, name: str, customers: DataFrame) -> None:
    """Delete `customers` from a segment table, so re-migration leaves each in exactly one table."""
    existing = warehouse.stored(name)
    if not existing.join(customers, "customer_num", "left_semi").isEmpty():
        warehouse.replace(name, existing.join(customers, "customer_num", "left_anti"))
