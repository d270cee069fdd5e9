"""Tests for the customer jobs. All names are fictitious."""

from datetime import date

import pytest

from orderloom.jobs import queries, segments
from orderloom.jobs.customer_feed import apply_customer_changes, customer_versions
from orderloom.jobs.customer_merge import merge_duplicate_customers
from orderloom.jobs.customer_stats import refresh_customer_stats
from orderloom.operators.admission import Refused
from tests.support import feed, collect_sorted_rows, stopped_after_writing

TOO_WIDE = "x" * 21


def make_customer_changes(spark, *rows):
    return feed(spark, "customer_changes", rows)


def collect_segments(warehouse):
    return collect_sorted_rows(
        segments.union_segment_tables(warehouse.latest()), "customer_num", "segment"
    )


def test_first_valid_change_inserts_new_customer(spark, make_warehouse):
    warehouse = make_warehouse(
        customers=[{"customer_num": 1, "company": "Oar Co", "state": "ca "}]
    )
    changes = [
        (4, 9, "Third"),
        (3, 9, "Second", None, "Co"),
        (2, 9, TOO_WIDE),
        (5, 1),
        (5, 1),
        (6,),
    ]
    apply_customer_changes(warehouse, make_customer_changes(spark, *changes))

    stored = collect_sorted_rows(
        warehouse.stored("customers"), "customer_num", "lname", "company", "state"
    )
    assert stored == [(1, None, None, "ca "), (9, "Third", None, None)]
    audit = collect_sorted_rows(
        warehouse["customer_audit"], "audit_id", "seq", "operation", "company"
    )
    assert audit == [(1, 3, "I", None), (2, 4, "M", None), (3, 5, "M", None)]
    rejects = collect_sorted_rows(warehouse["customer_change_rejects"], "seq", "reason")
    assert rejects == [(2, "lname_too_wide"), (6, "null_key")]


def test_late_changes_are_audited_once_without_overwriting_newer_ones(
    spark, make_warehouse
):
    warehouse = make_warehouse()
    first_batch = [(5, 1, "Newer"), (6, None)]
    apply_customer_changes(warehouse, make_customer_changes(spark, *first_batch))
    apply_customer_changes(
        warehouse,
        make_customer_changes(spark, *first_batch, (2, 1, "Late"), (7, 2, "Other")),
    )

    assert collect_sorted_rows(warehouse["customers"], "customer_num", "lname") == [
        (1, "Newer"),
        (2, "Other"),
    ]
    audit = collect_sorted_rows(
        warehouse["customer_audit"], "audit_id", "seq", "operation"
    )
    assert audit == [(1, 5, "I"), (2, 2, "M"), (3, 7, "I")]
    assert collect_sorted_rows(warehouse["customer_change_rejects"], "seq") == [(6,)]


def test_changes_and_audit_rows_commit_atomically(spark, make_warehouse):
    warehouse = make_warehouse()
    with stopped_after_writing("customer_audit"):
        apply_customer_changes(warehouse, make_customer_changes(spark, (1, 1, "Name")))
    assert warehouse.latest().version == 0


def test_new_version_is_created_only_when_values_change(make_tables):
    tables = make_tables(
        customers=[{"customer_num": 1, "lname": "A"}],
        customer_changes=[
            (1, 1, "A"),
            (2, 1, "A "),
            (3, 1, "A"),
            (4, 2, None),
            (5, 2, None),
        ],
    )
    versions = customer_versions(tables)
    assert collect_sorted_rows(
        versions, "customer_num", "version_num", "lname", "from_seq", "to_seq"
    ) == [
        (1, 1, "A", None, 2),
        (1, 2, "A ", 2, 3),
        (1, 3, "A", 3, None),
        (2, 1, None, 4, None),
    ]


def test_stats_refresh_updates_only_known_customers_in_range(make_warehouse):
    warehouse = make_warehouse(
        customers=[(1,), (3,), (4,)],
        sales_orders=[(10, 1, "2024-05-01"), (11, 1, None), (12, 4, "2024-06-01")],
        order_lines=[(10, 1, 7, "AAA"), (10, 2, 7, "BBB"), (10, 3, None)],
        customer_stats=[(1, 9, None, 9), (2, 9, None, 9), (4, 9, None, 9)],
    )
    expected = [
        (1, 2, date(2024, 5, 1), 1),
        (2, 9, None, 9),
        (3, 0, None, 0),
        (4, 9, None, 9),
    ]
    for _ in range(2):
        refresh_customer_stats(warehouse, 1, 3)
        assert collect_sorted_rows(warehouse["customer_stats"]) == expected


def test_segmentation_applies_spend_threshold_and_reassigns_on_rerun(make_warehouse):
    states = {1: "ca ", 2: "OR", 3: None, 4: "OR", 5: "OR"}
    spend = {1: "5000", 2: "999.00", 3: "999.01"}
    warehouse = make_warehouse(
        customers=[
            {"customer_num": customer_num, "state": state}
            for customer_num, state in states.items()
        ],
        sales_orders=[(customer_num, customer_num) for customer_num in spend],
        order_lines=[
            (order_num, 1, 1, "AAA", 1, amount) for order_num, amount in spend.items()
        ],
    )
    segments.segment_customers(warehouse, 1, 4)
    assert collect_segments(warehouse) == [
        (1, "home"),
        (2, "low"),
        (3, "high"),
        (4, "low"),
    ]
    assert collect_sorted_rows(warehouse["customers"], "status") == [
        (None,),
        *[("P",)] * 4,
    ]

    segments.segment_customers(warehouse, 2, 2, home_state="OR")
    assert collect_segments(warehouse) == [
        (1, "home"),
        (2, "home"),
        (3, "high"),
        (4, "low"),
    ]


def test_invalid_customer_aborts_entire_migration(spark, make_warehouse):
    warehouse = make_warehouse(
        customers=[(1,), {"customer_num": 2, "city": TOO_WIDE}, (3,), (3,)]
    )
    with pytest.raises(
        Refused, match="2    : city_too_wide; customer 3    : duplicate_key"
    ):
        segments.segment_customers(warehouse)
    assert collect_segments(warehouse) == []
    assert (
        collect_sorted_rows(warehouse.latest()["customers"], "status") == [(None,)] * 4
    )
    assert collect_sorted_rows(
        warehouse.latest()["segment_violations"], "customer_num"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(queries.segment_customers(spark, warehouse.folder)) == []


def test_invalid_customer_blocks_only_its_key_range(make_warehouse):
    customers = [(-50,), (-1, TOO_WIDE), (0,), (49,), (50,), (99, TOO_WIDE)]
    warehouse = make_warehouse(customers=customers)
    with stopped_after_writing("customers"):
        segments.segment_customers_by_range(warehouse)
    for _ in range(2):
        segments.segment_customers_by_range(warehouse)
    assert collect_sorted_rows(segments.get_migration_status(warehouse)) == [
        (-50, False, None, None),
        (-1, True, None, None),
        (0, False, "low", "P"),
        (49, False, "low", "P"),
        (50, False, None, None),
        (99, True, None, None),
    ]


def test_merge_reassigns_orders_and_permissions_atomically(make_warehouse):
    phones = {1: "555-01", 2: "(555) 01", 3: "000"}
    warehouse = make_warehouse(
        customers=[
            {"customer_num": customer_num, "phone": phone}
            for customer_num, phone in phones.items()
        ],
        sales_orders=[(10, 1), (11, 2), (12, None), (13, 99)],
        purchase_permissions=[(1, "AAA", None), (2, "aaa ", None), (99, "AAA", 1)],
    )
    with stopped_after_writing("sales_orders"):
        merge_duplicate_customers(warehouse)
    assert warehouse.latest().version == 0

    for _ in range(2):
        merge_duplicate_customers(warehouse)
        assert collect_sorted_rows(warehouse["customers"], "customer_num") == [
            (1,),
            (3,),
        ]
        orders = collect_sorted_rows(
            warehouse["sales_orders"], "order_num", "customer_num"
        )
        assert orders == [(10, 1), (11, 1), (12, None), (13, 99)]
        assert collect_sorted_rows(warehouse["purchase_permissions"]) == [
            (1, "AAA", None),
            (99, "AAA", 1),
        ]
        assert collect_sorted_rows(warehouse["customer_merges"]) == [(2, 1, 1)]
