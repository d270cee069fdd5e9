"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from orderloom import Tables
from orderloom.facts import (
    compute_customer_spend,
    get_orders_in_customer_range,
    get_sales,
)
from orderloom.functions.rules import in_range
from orderloom.jobs.catalog_feed import validate_catalog_rows
from orderloom.jobs.customer_stats import customer_stats
from orderloom.jobs.line_gate import validate_lines
from orderloom.operators.joins import semi_join, anti_join_log
from orderloom.reports import catalog, demand, makers, permissions, prices, products
from orderloom.sources.database import (
    REPORTING_TABLES,
    DatabaseTables,
    copy_to_database,
)
from orderloom.sources.tables import filter_by_maker_range, filter_by_makers
from tests.support import feed, collect_sorted_rows, settings


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return [
        node for node in plan.split("\n\n") if re.search(rf"Location.*/{table}\.", node)
    ]


@pytest.mark.parametrize(
    "report",
    [
        catalog.order_line_details,
        demand.monthly_demand_all_states,
        demand.monthly_demand_top_state,
        makers.extreme_makers_by_state,
        permissions.unpermitted_past_sales,
        permissions.unused_permissions,
        prices.order_line_list_prices,
        products.first_and_last_sale,
        products.product_sales_ranking,
    ],
)
def test_line_reports_avoid_forced_broadcasts_and_expensive_operators(
    spark, tables, plan_of, report
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(report(tables))
    assert not re.search("Broadcast|Cartesian|Window|Expand|Python|Pandas", plan)


def test_customer_range_filter_is_pushed_down_to_order_scans(tables, plan_of):
    customers = tables["customers"].where(in_range("customer_num", 100, 200))
    plan = plan_of(customer_stats(customers, tables["sales_orders"], get_sales(tables)))
    order_scans = find_table_scans(plan, "sales_orders")
    assert len(order_scans) == 2
    assert all("LessThanOrEqual(customer_num,200)" in scan for scan in order_scans)
    (line_scan,) = find_table_scans(plan, "order_lines")
    assert "ReadSchema: struct<order_num:bigint,stock_num:bigint>" in line_scan


def test_narrow_customer_range_filters_lines_before_shuffle(spark, tables, plan_of):
    (customer_num,) = tables["sales_orders"].select("customer_num").dropna().first()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3KB"}):
        orders = get_orders_in_customer_range(tables, customer_num, customer_num)
        assert "hashpartitioning" not in plan_of(
            tables["order_lines"].join(orders, "order_num")
        )
        assert "BroadcastHashJoin LeftSemi" in plan_of(
            compute_customer_spend(tables, customer_num, customer_num)
        )
        assert "hashpartitioning" in plan_of(
            get_sales(tables).where(f"customer_num = {customer_num}")
        )


def test_customer_spend_prunes_unused_line_columns(tables, plan_of):
    (scan,) = find_table_scans(plan_of(compute_customer_spend(tables)), "order_lines")
    assert "struct<order_num:bigint,quantity:int,unit_price:decimal(8,2)>" in scan


def test_maker_filters_are_pushed_down_to_scan(tables, plan_of):
    lines = tables.stored("order_lines")
    for filtered_df, condition, pushed_filter in (
        (
            filter_by_makers(lines, ["HSK", "NRG"]),
            "IN ('HSK', 'NRG')",
            "StringStartsWith(manu_code,H",
        ),
        (
            filter_by_maker_range(lines, "HSK", "NRG"),
            "BETWEEN 'HSK' AND 'NRG'",
            "OrEqual(manu_code,",
        ),
    ):
        (scan,) = find_table_scans(plan_of(filtered_df), "order_lines")
        assert pushed_filter in scan
        assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
            tables["order_lines"].where(f"manu_code {condition}")
        )


def test_maker_filter_evaluates_in_predicate_before_prefix_predicates(tables, plan_of):
    nodes = plan_of(
        filter_by_makers(tables.stored("order_lines"), ["HSK", "NRG"])
    ).split("\n\n")
    (condition,) = (node for node in nodes if "Condition :" in node)
    assert condition.index("IN (HSK,NRG)") < condition.index("StartsWith")


def test_line_validation_shuffles_each_side_once_and_broadcasts_small_feeds(
    spark, tables, plan_of
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(validate_lines(tables.stored("incoming_lines"), tables))
    assert plan.count("hashpartitioning") == 5 and "Broadcast" not in plan

    single_line_df = feed(spark, "incoming_lines", [(1, 1, None, 1, 1, 1, "AAA")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        plan = plan_of(validate_lines(single_line_df, tables))
    assert plan.count("BroadcastHashJoin LeftSemi") == 3


def test_catalog_validation_shuffles_feed_rows_twice(spark, tables, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(validate_catalog_rows(tables.stored("catalog_inserts"), tables))
    shuffles = [node for node in plan.split("\n\n") if "hashpartitioning" in node]
    assert sum("manu_name" in node for node in shuffles) == 2
    assert len(shuffles) <= 8 and not find_table_scans(plan, "products")


def test_order_line_details_shuffles_lines_twice(spark, tables, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = plan_of(catalog.order_line_details(tables)).split("\n\n")
    assert sum("hashpartitioning" in node and "item_num" in node for node in nodes) == 2


def test_anti_join_log_pushes_down_feed_lower_bound(spark, tables, plan_of):
    incoming_df = feed(spark, "history_deletes", [(7,)])
    plan = plan_of(anti_join_log(incoming_df, tables["price_history"], ["history_id"]))
    (scan,) = find_table_scans(plan, "price_history")
    assert "GreaterThanOrEqual(history_id," in scan


def test_semi_join_broadcasts_small_key_set(spark, tables, plan_of):
    lines = feed(spark, "order_lines", [(1,), (2,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        plan = plan_of(semi_join(tables["sales_orders"], lines, ["order_num"]))
    assert "BroadcastHashJoin LeftSemi" in plan


def test_bucketed_join_of_lines_and_orders_avoids_shuffle(spark, tables, plan_of):
    copy_to_database(tables, "bucketed", buckets=3)
    bucketed = DatabaseTables(spark, "bucketed")
    assert bucketed.names() == sorted(REPORTING_TABLES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in plan_of(get_sales(bucketed))
        assert "Exchange" in plan_of(get_sales(tables))
    report = demand.monthly_demand_all_states
    assert collect_sorted_rows(report(bucketed)) == collect_sorted_rows(report(tables))
