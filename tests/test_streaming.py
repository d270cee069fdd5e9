"""Streaming results must match batch results regardless of input splits, crashes and replays."""

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Tables, Warehouse
from orderloom.jobs import queries as jobs
from orderloom.streaming import queries as streams
from orderloom.streaming.buyers import forget_settled_lines
from orderloom.streaming.runner import start_stream
from tests.odd_rows import split_into_deliveries, generate_edge_case_tables
from tests.support import (
    Stopped,
    add_parquet_file,
    collect_sorted_rows,
    run_sql,
    sql_path,
    write_tables,
)


@pytest.fixture
def delivered_in_parts(spark, tmp_path, monkeypatch):
    """Run a stream once per delivery of the edge-case data and return its final result.

    The second run crashes after committing its micro-batch but before Spark checkpoints the commit.
    """

    def run_stream(query, *sources):
        tables = generate_edge_case_tables()
        deliveries = {
            name: split_into_deliveries(name, tables.pop(name)) for name in sources
        }
        dirs = write_tables(tmp_path / "data", tables), str(tmp_path / "warehouse")
        original_publish = Warehouse._publish

        def publish_then_crash(warehouse):
            original_publish(warehouse)
            raise Stopped

        def process_delivery(turn):
            for name in sources:
                add_parquet_file(dirs[0], name, deliveries[name][turn])
            return query(spark, *dirs)

        process_delivery(0)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patched.setattr(Warehouse, "_publish", publish_then_crash)
            process_delivery(1)
        return process_delivery(2)

    return run_stream


def test_audit_log_has_one_entry_per_change_with_contiguous_ids(
    delivered_in_parts, odd_dir
):
    audit_log = delivered_in_parts(
        streams.stream_customer_audit, "customer_changes"
    ).toArrow()
    expected = run_sql(odd_dir, sql_path(jobs.customer_change_audit).read_text())
    for columns in (
        ["audit_id"],
        ["customer_num", "operation"],
        ["seq", "lname", "company"],
    ):
        assert collect_sorted_rows(audit_log, *columns) == collect_sorted_rows(
            expected, *columns
        )

    seen = set()
    for _, customer_num, operation in collect_sorted_rows(
        audit_log, "audit_id", "customer_num", "operation"
    ):
        assert operation == "M" or customer_num not in seen
        seen.add(customer_num)


def test_before_and_after_images_are_paired_across_deliveries(
    delivered_in_parts, odd_dir
):
    price_history = delivered_in_parts(
        streams.stream_price_history, "product_updates"
    ).toArrow()
    expected = run_sql(odd_dir, sql_path(jobs.capture_price_changes).read_text())
    for columns in (["history_id"], expected.column_names[1:]):
        assert collect_sorted_rows(price_history, *columns) == collect_sorted_rows(
            expected, *columns
        )


def test_batch_refresh_between_deliveries_does_not_double_count(spark, make_warehouse):
    warehouse = make_warehouse(
        customers=[(1,)], sales_orders=[(10, 1)], order_lines=[(10, 1, 7)]
    )
    dirs = urlparse(warehouse.folder).path, warehouse.root
    streams.stream_customer_stats(spark, *dirs)
    add_parquet_file(dirs[0], "sales_orders", [(11, 1), (10, 1)])
    add_parquet_file(dirs[0], "order_lines", [(11, 1, 7), (11, 2, 8)])
    jobs.refresh_customer_stats(spark, *dirs)
    assert collect_sorted_rows(streams.stream_customer_stats(spark, *dirs)) == [
        (1, 2, None, 2)
    ]


def half_paired_images(turn):
    images = [("before", stock_num) for stock_num in range(20)] + [
        ("after", n) for n in range(10)
    ]
    return [
        (turn, image_type, stock_num, "AAA", stock_num % 2 * len(image_type))
        for image_type, stock_num in images
    ]


def lines_without_orders(turn):
    return [(100 * turn + offset, 1, 7) for offset in range(20)]


@pytest.mark.parametrize(
    "query, source, delivery",
    [
        (streams.stream_price_history, "product_updates", half_paired_images),
        (streams.stream_customer_stats, "order_lines", lines_without_orders),
    ],
)
def test_rows_written_per_micro_batch_stay_constant_as_backlog_grows(
    spark, tmp_path, query, source, delivery
):
    data_dir = write_tables(tmp_path / "data", {})
    warehouse_dir = tmp_path / "warehouse"
    cumulative_row_counts = [0]
    for turn in [*range(10), 3]:
        add_parquet_file(data_dir, source, delivery(turn))
        query(spark, data_dir, warehouse_dir)
        cumulative_row_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in warehouse_dir.rglob("*.parquet")
            )
        )
    *rows_per_batch, rows_on_redelivery = (
        after - before for before, after in pairwise(cumulative_row_counts)
    )
    assert rows_per_batch == [rows_per_batch[0]] * 10 and rows_per_batch[0] > 0
    assert rows_on_redelivery == 0


def test_forget_settled_lines_retains_pending_lines(make_warehouse):
    warehouse = make_warehouse(arrived_orders=[(1,)], waiting_lines=[(1, 7), (2, 7)])
    forget_settled_lines(warehouse)
    assert collect_sorted_rows(warehouse["waiting_lines"]) == [(2, 7)]


def test_concurrent_streams_write_to_same_warehouse(spark, make_warehouse, tmp_path):
    warehouse = make_warehouse()
    input_dir = tmp_path / "inbox"
    for stock_num in range(2):
        add_parquet_file(input_dir, "product_types", [(stock_num,)])

    def start_append_stream(name):
        stream_df = Tables(spark, input_dir).stream("product_types", files_per_batch=1)
        return start_stream(
            warehouse,
            name,
            stream_df,
            lambda target, batch_df: target.append("product_types", batch_df),
            "1 second",
        )

    for stream in [start_append_stream("one"), start_append_stream("other")]:
        stream.processAllAvailable()
        stream.stop()
    assert warehouse.latest().version == 4
    assert collect_sorted_rows(warehouse.latest()["product_types"], "stock_num") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
