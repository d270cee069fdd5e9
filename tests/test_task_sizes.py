"""Larger tables get more tasks and not larger ones, however few partitions the session has.

The queries run in a process of their own, in which a few kilobytes count as a task's fill.
"""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from orderloom import Tables, build_session, session
from orderloom.models import queries as models
from orderloom.operators.joins import get_shuffle_partitions
from orderloom.plans import queries as plans
from orderloom.reports import queries as reports
from orderloom.streaming import queries as streams
from tests.support import FAST_STARTUP_JVM_OPTIONS, add_parquet_file, write_tables

QUERIES = [
    reports.monthly_demand_all_states,
    reports.unused_permissions,
    models.recommend_product_types,
    reports.monthly_demand_top_state,
    plans.gate_then_refresh_stats,
    streams.stream_customer_stats,
]

# How often each of these queries joins all lines by their order.
JOINS_BY_ORDER = {
    reports.monthly_demand_all_states: 1,
    reports.unused_permissions: 1,
    models.recommend_product_types: 2,
    reports.monthly_demand_top_state: 1,
    plans.gate_then_refresh_stats: 1,
}

CUSTOMERS = 300
ORDERS = 5000
LINES = 20_000
TYPES = 200
NUM_LINE_FILES = 16
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    ADVISORY_PARTITION_SIZE_KEY: "32KB",
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    pick = Random(0).randrange
    owners = [pick(CUSTOMERS) for _ in range(ORDERS)]
    lines = [
        {
            "order_num": pick(ORDERS),
            "stock_num": pick(TYPES),
            "manu_code": "AAA",
            "quantity": pick(50),
            "unit_price": pick(1000),
        }
        for _ in range(LINES)
    ]
    tables = {
        "customers": [
            {"customer_num": n, "state": ("CA", "NY", "TX")[n % 3]}
            for n in range(CUSTOMERS)
        ],
        "sales_orders": [
            {
                "order_num": n,
                "customer_num": owner,
                "order_date": f"2024-{1 + n % 12:02d}-01",
            }
            for n, owner in enumerate(owners)
        ],
        "manufacturers": [{"manu_code": "AAA"}],
        "product_types": [
            {"stock_num": n, "description": f"type {n}"} for n in range(TYPES)
        ],
        "products": [{"stock_num": n, "manu_code": "AAA"} for n in range(TYPES)],
        "purchase_permissions": [
            {
                "customer_num": pick(CUSTOMERS),
                "manu_code": "AAA",
                "stock_num": pick(TYPES),
            }
            for _ in range(ORDERS)
        ],
        "incoming_lines": [
            {"seq": n, "batch_id": n, **line} for n, line in enumerate(lines[:900])
        ],
    }
    folder = write_tables(tmp_path_factory.mktemp("shop"), tables)
    for number in range(NUM_LINE_FILES):
        add_parquet_file(folder, "order_lines", lines[number::NUM_LINE_FILES])
    return folder


def run_with_event_log(shop_dir, scratch, queries, sizes):
    session.STORED_BYTES_PER_PARTITION = 12 << 10
    settings = {
        **sizes,
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(scratch),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    with build_session("local[4]", settings) as spark:

        def run(query):
            spark.sparkContext.setLocalProperty("query", query.__name__)
            return query(spark.newSession(), shop_dir).toArrow()

        with ThreadPoolExecutor(len(queries)) as pool:
            return dict(zip(queries, pool.map(run, queries)))


def test_a_stream_is_fitted_to_the_files_that_wait_for_it(spark, shop_dir, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 1 << 10)
    lines = Tables(spark.newSession(), shop_dir).stream("order_lines")
    stored = Tables(spark.newSession(), shop_dir).stored("order_lines")
    assert get_shuffle_partitions(lines) == get_shuffle_partitions(stored) > 100


def test_opening_tables_bounds_tasks_unless_the_session_sizes_them(spark, shop_dir):
    plain = spark.newSession()
    tuned = spark.newSession()
    tuned.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1GB")
    Tables(plain, shop_dir)
    Tables(tuned, shop_dir)
    assert (
        plain.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        tuned.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("16MB", "1GB")


def test_partitions_follow_the_largest_table_unless_the_session_sets_them(spark):
    plain = spark.newSession()
    tuned = spark.newSession()
    tuned.conf.set(session.INITIAL_PARTITIONS_KEY, 7)
    for gigabytes, expected in ((0, None), (1, "257"), (6, "1537"), (1, "1537")):
        for own in (plain, tuned):
            session.tune_shuffle_partitions(own, gigabytes << 30)
        assert plain.conf.get(session.INITIAL_PARTITIONS_KEY, None) == expected
        assert tuned.conf.get(session.INITIAL_PARTITIONS_KEY) == "7"


def test_rows_are_dealt_out_over_the_fitted_partitions(spark):
    own = spark.newSession()
    session.tune_shuffle_partitions(own, 1 << 30)
    assert get_shuffle_partitions(own.range(1)) == 257
