"""Tests that successive runs against one warehouse lose no rows and give consistent results."""

import pytest

from orderloom import Warehouse
from orderloom.jobs import queries as jobs
from orderloom.jobs.catalog_feed import ingest_catalog
from orderloom.jobs.line_gate import admit_lines, retry_quarantined_lines
from orderloom.reports.gate import batch_verdicts
from tests.odd_rows import generate_edge_case_tables
from tests.support import feed, collect_sorted_rows


@pytest.mark.parametrize(
    "job, name, admitted, quarantined",
    [
        (admit_lines, "incoming_lines", "admitted_lines", "quarantined_lines"),
        (
            ingest_catalog,
            "catalog_inserts",
            "admitted_catalog_rows",
            "quarantined_catalog_rows",
        ),
    ],
)
def test_batches_split_across_runs_lose_no_rows(
    spark, odd_dir, tmp_path, job, name, admitted, quarantined
):
    warehouse = Warehouse(spark, tmp_path, odd_dir)
    rows = generate_edge_case_tables()[name]
    for input_rows in (rows[::2], rows[1::2], rows):
        job(warehouse, feed(spark, name, input_rows))

    stored = collect_sorted_rows(warehouse[admitted], "seq") + collect_sorted_rows(
        warehouse[quarantined], "seq"
    )
    assert sorted(stored) == sorted(row[:1] for row in rows)
    first_run_batch_ids = {row[1] for row in rows[::2]}
    late_rows = warehouse[quarantined].filter("reason = 'late_for_batch'")
    assert collect_sorted_rows(late_rows, "seq") == [
        row[:1] for row in rows[1::2] if row[1] in first_run_batch_ids
    ]


def test_retry_accepts_permitted_late_line(spark, make_warehouse):
    warehouse = make_warehouse(
        sales_orders=[(1, 1)], purchase_permissions=[(1, "AAA", 1)]
    )
    for seq in (1, 2):
        admit_lines(
            warehouse, feed(spark, "incoming_lines", [(seq, 7, None, 1, seq, 1, "AAA")])
        )
    assert collect_sorted_rows(batch_verdicts(warehouse)) == [(7, 1, 0, True, 1)]
    assert collect_sorted_rows(retry_quarantined_lines(warehouse), "seq") == [(2,)]
    assert collect_sorted_rows(batch_verdicts(warehouse)) == [(7, 2, 0, True, 2)]


def test_range_repricing_excludes_list_prices_from_earlier_runs(
    spark, odd_dir, tmp_path
):
    columns = ("stock_num", "manu_code", "list_price")
    jobs.reprice_products(spark, odd_dir, tmp_path)
    reused_warehouse_rows = collect_sorted_rows(
        jobs.reprice_maker_range(spark, odd_dir, tmp_path), *columns
    )
    assert reused_warehouse_rows == collect_sorted_rows(
        jobs.reprice_maker_range(spark, odd_dir), *columns
    )
