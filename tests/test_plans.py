"""Tests for multi-step pipelines: state after a crash and recovery on restart."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from orderloom import Tables, Warehouse
from orderloom.jobs import queries as jobs
from orderloom.jobs.customer_feed import apply_customer_changes
from orderloom.jobs.repricing import price_lists
from orderloom.jobs.segments import SEGMENT_TABLES, union_segment_tables
from orderloom.operators.admission import Refused
from orderloom.plans import nightly, queries
from orderloom.quality.reconciliation import reconcile_feeds
from orderloom.reports import queries as reports
from orderloom.sources.schemas import FEEDS, DERIVED_TABLES
from tests.odd_rows import split_into_deliveries, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    feed,
    collect_sorted_rows,
    stopped_after_writing,
)


@pytest.fixture(scope="module")
def closed(spark, odd_dir, tmp_path_factory):
    """Snapshot of a nightly close that crashed while writing reports and was restarted."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("close"), odd_dir)
    with stopped_after_writing("product_catalog"):
        nightly.nightly_close(warehouse, Tables(spark, odd_dir), jobs.RUN_ID)
    with pytest.raises(LookupError):
        nightly.last_close(warehouse)

    with patch.object(nightly, "apply_feeds") as mock_apply_feeds:
        queries.nightly_close(spark, odd_dir, warehouse.root)
    mock_apply_feeds.assert_not_called()
    return nightly.last_close(warehouse)


def test_close_summary_has_row_count_for_every_published_table(closed):
    row_counts = dict(
        collect_sorted_rows(closed["close_summary"], "table_name", "row_count")
    )
    table_names = [name for tables in nightly.CLOSE_OUTPUTS.values() for name in tables]
    assert row_counts == {name: closed[name].count() for name in table_names}


def test_reconciliation_detects_deleted_rows(spark, closed, odd_dir, tmp_path):
    corrupted_tables = (
        "admitted_catalog_rows",
        "admitted_lines",
        "statement_price_changes",
    )
    for name in DERIVED_TABLES:
        arrow_table = closed.stored(name).toArrow()
        pq.write_table(
            arrow_table[1:] if name in corrupted_tables else arrow_table,
            tmp_path / f"{name}.parquet",
        )
    reconciliation_df = reconcile_feeds(Tables(spark, tmp_path), Tables(spark, odd_dir))
    assert collect_sorted_rows(reconciliation_df, "feed", "unaccounted") == [
        ("catalog_inserts", 1),
        ("customer_changes", 0),
        ("incoming_lines", 1),
        ("product_updates", 2),
    ]


def test_close_rejects_stored_value_exceeding_column_width(make_warehouse):
    warehouse = make_warehouse(customers=[{"customer_num": 7, "city": "x" * 16}])
    with pytest.raises(Refused, match="city_too_wide"):
        nightly.nightly_close(warehouse, warehouse, "night")
    assert collect_sorted_rows(
        warehouse.latest()["segment_violations"], "customer_num"
    ) == [(7,)]


def test_reconciliation_detects_missing_and_double_counted_rows(make_warehouse):
    warehouse = make_warehouse(
        customer_changes=[(seq, 1) for seq in (5, 5, 6, 7, 8, 9)],
        customer_audit=list(enumerate([1, 5, 6, 6, 7, 99])),
        customer_change_rejects=[(7,), (8,)],
    )
    assert ("customer_changes", 5, 3, 2, 1, 2) in collect_sorted_rows(
        reconcile_feeds(warehouse, warehouse)
    )


def test_two_closes_with_overlapping_feeds_match_single_close(
    spark, closed, odd_dir, make_tables, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", odd_dir)
    deliveries = {
        name: split_into_deliveries(name, generate_edge_case_tables()[name])
        for name in FEEDS
    }
    for night in (0, 1):
        nightly_feeds = {
            name: parts[night] + parts[night + 1] for name, parts in deliveries.items()
        }
        nightly.nightly_close(warehouse, make_tables(**nightly_feeds), f"night {night}")

    compared_tables = (
        "customers",
        "customer_stats",
        "order_lines",
        "line_batches",
        "product_totals",
    )
    for name in (*compared_tables, *SEGMENT_TABLES.values()):
        assert collect_sorted_rows(warehouse[name]) == collect_sorted_rows(closed[name])
    for log_table, id_column in (
        ("customer_audit", "audit_id"),
        ("price_history", "history_id"),
    ):
        assert collect_sorted_rows(
            warehouse[log_table], id_column
        ) == collect_sorted_rows(closed[log_table], id_column)
    discrepancies = collect_sorted_rows(
        warehouse["feed_reconciliation"], "unaccounted", "counted_twice"
    )
    assert discrepancies == [(0, 0)] * 4


def test_last_close_snapshot_is_isolated_from_later_writes(closed):
    warehouse = closed.latest()
    warehouse.replace("product_types", warehouse["product_types"].limit(0))
    assert nightly.last_close(warehouse)["product_types"].count() > 0


@pytest.mark.parametrize(
    "query, last_table",
    [
        (queries.gate_then_rank_products, "ranking_after_intake"),
        (queries.gate_then_refresh_stats, "customer_stats"),
        (queries.nightly_customer_maintenance, "customer_stats"),
    ],
)
def test_restarted_run_is_idempotent(spark, odd_dir, tmp_path, query, last_table):
    with stopped_after_writing(last_table):
        query(spark, odd_dir, tmp_path)
    query(spark, odd_dir, tmp_path)
    completed_version = Warehouse(spark, tmp_path).version
    assert_matches_sql(query(spark, odd_dir, tmp_path), odd_dir, query)
    assert Warehouse(spark, tmp_path).version == completed_version


def test_run_restarts_from_first_step_after_intervening_write(spark, make_warehouse):
    warehouse = make_warehouse(customer_changes=[(1, 1)])
    with stopped_after_writing("by_segment"):
        nightly.nightly_customer_maintenance(
            warehouse, warehouse["customer_changes"], "night"
        )
    apply_customer_changes(warehouse, feed(spark, "customer_changes", [(2, 2)]))
    nightly.nightly_customer_maintenance(
        warehouse, warehouse["customer_changes"], "night"
    )

    overview = collect_sorted_rows(
        nightly.customer_overview(warehouse), "customer_num", "order_count"
    )
    assert overview == [(1, 0), (2, 0)]
    assert collect_sorted_rows(warehouse["customer_audit"], "audit_id", "seq") == [
        (1, 1),
        (2, 2),
    ]
