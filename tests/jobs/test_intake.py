"""Tests for ingesting base tables, catalog rows and order lines."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.jobs import catalog_feed, line_gate, loading
from orderloom.jobs.product_ranking import refresh_product_ranking
from orderloom.reports import gate
from orderloom.sources.tables import SchemaMismatch
from tests.support import feed, collect_sorted_rows, stopped_after_writing


def test_base_table_load_is_atomic_and_idempotent(make_warehouse):
    warehouse = make_warehouse(order_lines=[(1, 1, 1, "ab "), (1, 1, 1, "ab "), ()])
    with stopped_after_writing("products"):
        loading.load_base_tables(warehouse)
    assert warehouse.latest().version == 0
    for _ in range(2):
        loading.load_base_tables(warehouse)
    assert collect_sorted_rows(warehouse.stored("order_lines"), "manu_code") == [
        (None,),
        ("AB",),
        ("AB",),
    ]


def test_schema_mismatch_fails_load_before_any_write(make_warehouse, tmp_path):
    warehouse = make_warehouse()
    (path,) = tmp_path.glob("*/product_types.parquet/*.parquet")
    pq.write_table(pa.table({"stock_num": ["1"], "description": ["oar"]}), path)
    with pytest.raises(SchemaMismatch, match="product_types.stock_num"):
        loading.load_base_tables(warehouse)
    assert list(tmp_path.glob("*-warehouse")) == []


def test_compaction_merges_directories_and_preserves_rows(spark, make_warehouse):
    warehouse = make_warehouse(manufacturers=[("aaa",)])
    for code in ("BBB", "CCC"):
        warehouse.append("manufacturers", feed(spark, "manufacturers", [(code,)]))
    assert len(warehouse.folders_in_use()) == 3
    loading.compact_tables(warehouse, ["manufacturers"])
    assert len(warehouse.folders_in_use()) == 1
    assert collect_sorted_rows(warehouse.stored("manufacturers"), "manu_code") == [
        ("BBB",),
        ("CCC",),
        ("aaa",),
    ]


def test_thousands_of_duplicate_lines_get_consecutive_ids(make_warehouse):
    order_nums = [None] + [5] * 3000 + list(range(6, 3000))
    warehouse = make_warehouse(
        order_lines=[(order_num,) for order_num in reversed(order_nums)]
    )
    loading.number_order_lines(warehouse, last_id=100)
    numbered_lines = collect_sorted_rows(
        warehouse["numbered_order_lines"], "line_id", "order_num"
    )
    assert numbered_lines == list(enumerate(order_nums, start=101))


def make_catalog_inserts(spark, *rows):
    feed_rows = [
        (seq, batch, stock_num, "text", code, name)
        for seq, (batch, stock_num, code, name) in enumerate(rows)
    ]
    return feed(spark, "catalog_inserts", feed_rows)


def test_rejected_catalog_batch_does_not_reserve_keys_or_create_manufacturers(
    spark, make_warehouse
):
    warehouse = make_warehouse(
        products=[(9, "old")], manufacturers=[("OLD", None, None)]
    )
    inserts = make_catalog_inserts(
        spark,
        (1, 1, "OLD", "Renamed"),
        (2, 1, "OLD", None),
        (2, 2, "NEW", "Refused"),
        (3, 2, "new ", "First"),
        (3, 3, "NEW", "Second"),
        (4, 4, "OLD", None),
        (4, 4, "old", None),
        (5, 9, "OLD", None),
        (5, None, "OLD", None),
    )
    with stopped_after_writing("created_makers"):
        catalog_feed.ingest_catalog(warehouse, inserts)
    for _ in range(2):
        catalog_feed.ingest_catalog(warehouse, inserts)

    products = collect_sorted_rows(warehouse["products"], "stock_num", "manu_code")
    assert products == [(1, "OLD"), (2, "NEW"), (3, "NEW"), (9, "OLD")]
    assert collect_sorted_rows(warehouse["manufacturers"]) == [
        ("NEW", "First", 1),
        ("OLD", None, None),
    ]
    assert collect_sorted_rows(
        warehouse["quarantined_catalog_rows"], "seq", "reason"
    ) == [
        (1, "already_listed"),
        (2, None),
        (5, "repeated_in_batch"),
        (6, "repeated_in_batch"),
        (7, "already_listed"),
        (8, "null_key"),
    ]


@pytest.fixture
def gated(make_warehouse):
    """Warehouse in which customers 1 and 2 may buy only product type 1.

    Order 3 has no customer, and order 9 does not exist.
    """
    lines = [
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 2),
        (2, 2, 1),
        (3, 9, 1),
        (3, None, 1),
        (4, 3, 1),
    ]
    return make_warehouse(
        sales_orders=[(1, 1), (2, 2), (3, None)],
        purchase_permissions=[
            (1, "aaa", 1),
            (1, "AAA", 1),
            (2, "AAA", 1),
            (None, "AAA", 1),
        ],
        order_lines=[(77,)],
        incoming_lines=[
            (seq, batch, None, order_num, 1, stock_num, "AAA")
            for seq, (batch, order_num, stock_num) in enumerate(lines)
        ],
    )


@pytest.mark.parametrize(
    "policy, outcomes",
    [
        ({}, "accepted held offending held offending offending offending"),
        (
            {"unknown_orders_pass": True},
            "accepted held offending held accepted accepted offending",
        ),
        (
            {"per_order": True},
            "accepted held offending accepted offending offending offending",
        ),
    ],
)
def test_policy_determines_which_lines_are_rejected(gated, policy, outcomes):
    line_gate.admit_lines(gated, gated["incoming_lines"], **policy)
    actual = collect_sorted_rows(gate.line_outcomes(gated), "seq", "outcome")
    assert actual == list(enumerate(outcomes.split()))
    assert gated["order_lines"].count() == 1 + outcomes.count("accepted")


def test_admit_lines_is_idempotent(gated):
    with stopped_after_writing("line_batches"):
        line_gate.admit_lines(gated, gated["incoming_lines"])
    for _ in range(2):
        line_gate.admit_lines(gated, gated["incoming_lines"])
    assert collect_sorted_rows(gated["order_lines"], "order_num") == [(1,), (77,)]
    assert collect_sorted_rows(
        gated["line_violations"], "seq", "reason", "message"
    ) == [
        (2, "not_permitted", "Customer 1 may not buy product 2|AAA"),
        (4, "unknown_order", None),
        (5, "unknown_order", None),
        (6, "no_customer", None),
    ]


@pytest.mark.parametrize("per_order, freed", [(False, [1, 2, 3]), (True, [1, 2])])
def test_retry_after_permission_grant_releases_quarantined_lines_once(
    spark, gated, per_order, freed
):
    line_gate.admit_lines(gated, gated["incoming_lines"], per_order=per_order)
    assert collect_sorted_rows(gate.blocking_permissions(gated)) == [
        (1, "AAA", 2, 1, 1, 1, None)
    ]
    grants = [(1, "aaa ", 2), (1, "AAA", 2), (2, "AAA", 1), (None, "AAA", 2)]
    line_gate.grant_permissions(gated, feed(spark, "purchase_permissions", grants))
    assert gated["purchase_permissions"].count() == 5

    with stopped_after_writing("line_batches"):
        line_gate.retry_quarantined_lines(gated)
    assert collect_sorted_rows(line_gate.retry_quarantined_lines(gated), "seq") == [
        (seq,) for seq in freed
    ]
    assert collect_sorted_rows(line_gate.retry_quarantined_lines(gated)) == []

    assert gated["order_lines"].count() == 5
    assert collect_sorted_rows(gated["line_violations"], "seq") == [(4,), (5,), (6,)]
    assert collect_sorted_rows(gate.batch_verdicts(gated)) == [
        (1, 1, 0, True, 1),
        (2, 3, 0, True, 3),
        (3, 2, 2, False, 0),
        (4, 1, 1, False, 0),
    ]


def test_ranking_reflects_appended_and_overwritten_lines(spark, make_warehouse):
    warehouse = make_warehouse(
        products=[(stock_num, "AAA") for stock_num in range(9)],
        product_types=[(1,), (2,)],
        manufacturers=[("AAA",)],
        order_lines=[(1, 1, 1, "AAA", 2, 10), (1, 2, 2, "AAA", None, 10)],
    )

    def refresh_and_collect():
        refresh_product_ranking(warehouse)
        return collect_sorted_rows(
            warehouse["product_ranking"], "stock_num", "revenue", "units"
        )

    assert refresh_and_collect() == []
    warehouse.append("products", feed(spark, "products", [(9, "AAA")]))
    warehouse.append(
        "order_lines", feed(spark, "order_lines", [(2, 1, 1, "aaa ", 1, 5)])
    )
    assert (
        refresh_and_collect() == refresh_and_collect() == [(1, 25, 3), (2, None, None)]
    )

    warehouse.replace(
        "order_lines", feed(spark, "order_lines", [(3, 1, 2, "AAA", 7, 1)])
    )
    assert refresh_and_collect() == [(2, 7, 7)]
