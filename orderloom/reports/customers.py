"""Customer reports: above-average order value and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import compute_order_totals
from orderloom.functions.money import AMOUNT_TYPE, cents_to_amount
from orderloom.functions.text import digits_only, normalize_text
from orderloom.operators.components import connected_components
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables


def above_average_customers(
    tables: Tables, zip_prefix: str = "94", min_orders: int = 2
) -> DataFrame:
    """Return repeat customers in a zip area whose average order value exceeds the overall average.

    Both averages exclude orders with no lines. The overall average covers every line, including
    those with no matching order. `all_orders` also counts orders with no lines.
    """
    orders = tables["sales_orders"]
    area_customers = tables["customers"].filter(F.col("zipcode").startswith(zip_prefix))
    area_orders = orders.join(area_customers, "customer_num", "left_semi")

    # Orders from outside the area aggregate into one row with a null customer, so a single scan
    # of the lines yields both the per-customer and the overall totals.
    customer_spend = materialize(
        compute_order_totals(tables["order_lines"])
        .join(area_orders, "order_num", "left")
        .groupBy("customer_num")
        .agg(
            F.sum(cents_to_amount(F.col("cents"))).alias("spend"),
            F.count("order_num").alias("order_count"),
        )
    )
    overall_spend = customer_spend.agg(F.sum("spend")).scalar()
    overall_order_count = customer_spend.agg(F.sum("order_count")).scalar()
    # Cross-multiply to compare the two averages without rounding.
    is_above_average = F.col("spend") * overall_order_count > overall_spend * F.col(
        "order_count"
    )

    qualifying = customer_spend.filter(
        (F.col("order_count") >= min_orders) & is_above_average
    )
    return area_customers.join(qualifying, "customer_num").select(
        "customer_num",
        "lname",
        "fname",
        F.col("spend").cast(AMOUNT_TYPE).alias("total_spend"),
        "order_count",
        orders.agg(F.count("*")).scalar().alias("all_orders"),
    )


def duplicate_customer_groups(tables: Tables) -> DataFrame:
    """Group duplicate customers that match on phone or address, directly or transitively.

    Each customer is returned with its group's lowest customer number and the group size.
    """
    customers = tables["customers"]
    duplicates = find_duplicate_customers(customers)
    duplicate_counts = duplicates.groupBy("group_num").agg(F.count("*").alias("others"))
    customer_groups = customers.join(duplicates, "customer_num", "left").select(
        "customer_num", F.coalesce("group_num", "customer_num").alias("group_num")
    )
    return skew_aware_join(customer_groups, duplicate_counts, ["group_num"]).select(
        "customer_num", "group_num", (F.zeroifnull("others") + 1).alias("group_size")
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate customer to the lowest customer number in its group, as `group_num`.

    The lowest-numbered customer itself is excluded.
    """
    return connected_components(_build_match_edges(customers)).toDF(
        "customer_num", "group_num"
    )


def _build_match_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to its lowest-numbered match per phone or address, avoiding all pairs."""
    phone = digits_only("phone")
    address = F.array(
        *(normalize_text(name) for name in ("company", "address1", "zipcode"))
    )
    # `array_contains` returns null if an element is null, so those addresses are dropped too.
    match_keys = F.array(
        F.when(phone.rlike("[1-9]"), F.array(phone)),
        F.when(~F.array_contains(address, ""), address),
    )
    contacts = customers.select(
        "customer_num", F.explode(match_keys).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_num").alias("lowest"), F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )
    return skew_aware_join(contacts, shared_contacts, ["contact"], "inner").select(
        "customer_num", "lowest"
    )
