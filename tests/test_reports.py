"""Tests for report edge cases and row ordering, with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal
from orderloom.reports import catalog, customers, makers, prices, products, queries
from tests.support import feed, collect_rows, collect_sorted_rows


def line(order_num, stock_num=1, manu_code="AAA", quantity=1, unit_price=1):
    return order_num, 1, stock_num, manu_code, quantity, unit_price


def test_above_average_requires_two_orders_with_lines_and_strictly_higher_average(
    make_tables,
):
    order_values = {10: 10, 11: 10, 20: 12, 30: 10, 31: 11, 99: 7}
    tables = make_tables(
        customers=[
            {"customer_num": customer_num, "zipcode": "94000"}
            for customer_num in (1, 2, 3)
        ],
        sales_orders=[(10, 1), (11, 1), (20, 2), (21, 2), (30, 3), (31, 3)],
        order_lines=[
            line(order_num, unit_price=value)
            for order_num, value in order_values.items()
        ],
    )
    assert collect_sorted_rows(customers.above_average_customers(tables)) == [
        (3, None, None, 21, 2, 6)
    ]
    min_one_order_df = customers.above_average_customers(tables, min_orders=1)
    assert collect_sorted_rows(min_one_order_df, "customer_num") == [(2,), (3,)]


def test_duplicate_customer_matching_is_transitive_and_ignores_blanks_and_zeros(
    make_tables,
):
    # These phone numbers and addresses are synthetic test data.
    contacts = [
        (1, "555-0100", None, "1 Mill Rd"),
        (2, "(555) 0100", "Oar Co", "1 Mill Rd"),
        (3, "000", " OAR CO ", "1 mill rd"),
        (4, "0-0-0", " ", "1 Mill Rd"),
        (5, None, " ", "1 Mill Rd"),
        (6, None, None, "1 Mill Rd"),
    ]
    columns = ("customer_num", "phone", "company", "address1")
    tables = make_tables(
        customers=[dict(zip(columns, row), zipcode="1") for row in contacts]
    )
    groups = collect_sorted_rows(customers.duplicate_customer_groups(tables))
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_ranking_counts_listed_rather_than_sold_products(make_tables):
    tables = make_tables(
        products=[(n, "NIN") for n in range(9)] + [(n, "ten ") for n in range(10)],
        product_types=[(50, "oar")],
        manufacturers=[("NIN", "Nine"), ("Ten", "Ten")],
        order_lines=[line(1, 50, "NIN"), line(None, 50, "TEN", 3, "2.50")],
    )
    ranking = collect_sorted_rows(products.product_sales_ranking(tables))
    assert ranking == [(50, "TEN", "oar", "Ten", Decimal("7.50"), 3)]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(make_tables):
    tables = make_tables(
        products=[(n, "AAA") for n in range(10)],
        product_types=[(n,) for n in range(10)],
        manufacturers=[("AAA",)],
        order_lines=[
            line(1, n, unit_price=price) for n, price in enumerate([40, 40, 15, 5, 0])
        ],
    )
    classes = products.product_abc_classes(tables).select(
        "stock_num", "revenue_rank", "abc_class"
    )
    assert collect_sorted_rows(classes) == [
        (0, 1, "A"),
        (1, 2, "A"),
        (2, 3, "B"),
        (3, 4, "C"),
    ]


def test_maker_ranked_both_top_and_bottom_appears_once(make_tables):
    tables = make_tables(
        manufacturers=[("AAA", "Only"), ("BBB", "Unsold")],
        product_types=[(1, "oar"), (2, "rope")],
        order_lines=[line(1, 1, quantity=2), line(1, 2, quantity=3)],
    )
    assert collect_sorted_rows(makers.extreme_maker_sales(tables)) == [
        ("AAA", "Only", 2, "rope", 3)
    ]


def test_demand_coverage_stops_at_zero_marginal_gain(make_tables):
    tables = make_tables(
        products=[
            (1, "BBB"),
            (2, "BBB"),
            (1, "AAA"),
            (2, "AAA"),
            (3, "CCC"),
            (4, "DDD"),
        ],
        order_lines=[line(1, stock_num) for stock_num in (1, 1, 2, 3, 9)],
    )
    assert collect_rows(makers.makers_covering_demand(tables)) == [
        (1, "AAA", 3, 3),
        (2, "CCC", 1, 4),
    ]


def test_price_takes_effect_at_first_midnight_on_or_after_change(make_tables):
    tables = make_tables(
        products=[(1, "AAA", 99)],
        price_history=[
            (9, 1, "AAA", "2024-01-02 00:00:00", None, 10, 20, None),
            (2, 1, "AAA", "2024-01-03 00:00:00.000001", None, 20, 25, "A"),
            (3, 1, "aaa", "2024-01-03 00:00:00.000001", None, 25, None, "A"),
            (4, 1, "AAA", "2024-01-04 00:00:00", None, 30, 40, "i"),
        ],
        sales_orders=[(day, 1, f"2024-01-0{day}") for day in (1, 2, 3, 4)],
        order_lines=[line(day) for day in (1, 2, 3, 4)],
    )
    list_prices = collect_sorted_rows(
        prices.order_line_list_prices(tables), "order_num", "list_price"
    )
    assert list_prices == [(1, 10), (2, 20), (3, 20), (4, None)]
    assert collect_sorted_rows(prices.catalog_as_of(tables, datetime(2024, 1, 1))) == [
        (1, "AAA", 99, 10, 9)
    ]
    assert collect_sorted_rows(prices.price_periods(tables), "history_id") == [
        (3,),
        (9,),
    ]
    assert collect_sorted_rows(
        prices.price_history_breaks(tables), "history_id", "previous_id"
    ) == [(4, 3)]


def test_catalog_changes_ignore_status(spark):
    before = feed(
        spark, "products", [(1, "AAA", 5, 1, None), (2, "AAA", 5, 1), (3, "AAA", 5, 1)]
    )
    after = feed(
        spark,
        "products",
        [(1, "AAA", 5, 1, "A"), (2, "AAA", 5, None), (4, "AAA", 6, 2)],
    )
    assert collect_sorted_rows(catalog.catalog_changes(before, after)) == [
        (2, "AAA", "update", 5, 1, 5, None),
        (3, "AAA", "delete", 5, 1, None, None),
        (4, "AAA", "insert", None, None, 6, 2),
    ]


def test_ranking_and_catalog_are_registered_as_views(spark, odd_dir):
    ranking = queries.product_sales_ranking(spark, odd_dir)
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM product_ranking")
    ) == collect_sorted_rows(ranking)
    view = queries.product_catalog(spark, odd_dir)
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM product_catalog")
    ) == collect_sorted_rows(view)
