"""Tests for repricing, the product feed and price history."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from orderloom import Warehouse
from orderloom.jobs import price_history, repricing
from orderloom.jobs.ids import last_id
from orderloom.jobs.product_feed import replace_catalog, replay_product_updates
from orderloom.jobs.repricing_trials import RATE_STEP, repricing_outlook
from orderloom.jobs.snapshot_feed import adopt_snapshots
from orderloom.operators.admission import Refused
from orderloom.sources.warehouse import ChangedArguments
from tests.support import feed, collect_sorted_rows, stopped_after_writing

NOON = datetime(2026, 1, 5, 12)


@pytest.fixture
def shop(make_warehouse):
    """Warehouse with boundary cases for repricing.

    Manufacturer AAA has a product on each side of the volume threshold. Manufacturer BIG has a
    price that overflows when raised.
    """
    return make_warehouse(
        products=[
            (1, "AAA", "10.05"),
            (2, "AAA", "10.05"),
            (3, "AAA", None),
            (1, "BIG", "9999.99"),
            (2, "BIG", "1.00"),
            (1, "ZZZ", "0.04"),
        ],
        order_lines=[(1, 1, 1, "aaa", 500), (1, 2, 2, "AAA", 499)],
        price_history=[(40,)],
    )


def listed(warehouse):
    rows = collect_sorted_rows(
        repricing.price_lists(warehouse), "manu_code", "stock_num", "tier", "unit_price"
    )
    return [(*row[:3], row[3] and str(row[3])) for row in rows]


def make_change_images(spark, *rows):
    """Build a product CDC feed from (statement ID, image type, stock number, price) tuples."""
    feed_rows = [(*image, "AAA", price, 1, NOON, "clerk") for *image, price in rows]
    return feed(spark, "product_updates", feed_rows)


def test_price_overflow_rejects_only_affected_manufacturer(shop):
    for _ in range(2):
        repricing.reprice_products(shop, "night", last_maker="BIG")
    assert listed(shop) == [
        ("AAA", 1, "high", "10.85"),
        ("AAA", 2, "low", "11.06"),
        ("AAA", 3, "low", None),
    ]
    statuses = set(collect_sorted_rows(shop["products"], "manu_code", "status"))
    assert statuses == {("AAA", "A"), ("BIG", None), ("ZZZ", None)}
    assert (1, "AAA", Decimal("10.05"), None, "A") in collect_sorted_rows(
        shop["products"]
    )

    repricing.reprice_products(shop, "night", first_maker="ZZZ")
    assert listed(shop)[3:] == [("ZZZ", 1, "low", "0.04")]
    assert collect_sorted_rows(shop["reprice_rejects"], "stock_num", "overflowed") == [
        (1, True),
        (2, False),
    ]


def test_merge_upserts_price_lists(shop):
    repricing.reprice_products(shop, "night", first_maker="AAA", last_maker="AAA")
    repricing.merge_price_lists(shop, Decimal("1.000"))
    assert listed(shop) == [
        ("AAA", 1, "high", "18.09"),
        ("AAA", 2, "low", "20.10"),
        ("AAA", 3, "low", None),
        ("ZZZ", 1, "low", "0.08"),
    ]


def test_highest_rate_matches_maximum_accepted_by_job(make_warehouse):
    # At a rate of 0.250 the first price becomes 9999.9875, and the second one 10000.00.
    prices = {"FIT": "7999.99", "OFF": "-8000.00", "NIL": "0.00"}
    warehouse = make_warehouse(
        products=[(1, code, price) for code, price in prices.items()]
    )
    rate = Decimal("0.250")
    preview = collect_sorted_rows(
        repricing_outlook(warehouse, rate), "manu_code", "refused", "highest_rate"
    )
    assert preview == [
        ("FIT", False, rate),
        ("NIL", False, None),
        ("OFF", True, rate - RATE_STEP),
    ]
    repricing.merge_price_lists(warehouse, rate)
    assert collect_sorted_rows(warehouse["reprice_rejects"], "manu_code") == [("OFF",)]


def test_snapshot_logs_only_changes_between_non_null_prices(spark, shop):
    snapshot = [
        (1, "aaa ", "11.00"),
        (2, "AAA", None),
        (3, "AAA", "5.00"),
        (9, "NEW", "1.00"),
    ]
    for _ in range(2):
        replace_catalog(shop, feed(spark, "products", snapshot), NOON, "clerk")
    assert collect_sorted_rows(shop["products"], "stock_num") == [
        (1,),
        (2,),
        (3,),
        (9,),
    ]
    new_entries = collect_sorted_rows(shop["price_history"])[1:]
    assert new_entries == [(41, 1, "AAA", NOON, "clerk", Decimal("10.05"), 11, "A")]


def test_snapshot_with_duplicate_product_is_rejected(spark, shop):
    snapshot = feed(spark, "products", [(1, "AAA", "11.00"), (1, "aaa", "12.00")])
    with pytest.raises(Refused, match=r"product 1\|AAA: duplicate_key"):
        replace_catalog(shop, snapshot)
    assert shop.latest().version == 0


def test_snapshots_are_applied_in_order_unless_invalid_or_stale(spark, make_warehouse):
    def ingest_snapshots(*rows):
        feed_rows = [
            (f"2026-01-0{day}", stock_num, "aaa", price)
            for day, stock_num, price in rows
        ]
        adopt_snapshots(warehouse, feed(spark, "catalog_snapshots", feed_rows), "clerk")

    warehouse = make_warehouse(products=[(1, "AAA", 10), (2, "AAA", 20)])
    first_batch = [(2, 1, 11), (3, 1, 99), (3, 1, 99), (4, 1, 10), (4, 2, 25)]
    ingest_snapshots(*first_batch)
    ingest_snapshots(*first_batch, (1, 1, 77))
    assert collect_sorted_rows(warehouse["products"], "stock_num", "unit_price") == [
        (1, 10),
        (2, 25),
    ]
    entries = collect_sorted_rows(
        warehouse["price_history"], "history_id", "old_price", "new_price"
    )
    assert entries == [(1, 10, 11), (2, 11, 10)]
    outcomes = [row[-1] for row in collect_sorted_rows(warehouse["snapshot_verdicts"])]
    assert outcomes == ["overtaken", "adopted", "refused", "adopted"]
    with pytest.raises(Refused, match="had 1 rows when it was judged, and now has 2"):
        ingest_snapshots((2, 1, 11), (2, 2, 20))


def test_publish_prices_is_idempotent_across_restarts(shop):
    with stopped_after_writing("price_history"):
        repricing.publish_prices(shop, "night")
    for _ in range(2):
        repricing.publish_prices(shop, "night", at=NOON, user="clerk")
    assert (1, "AAA", Decimal("10.85"), None, "A") in collect_sorted_rows(
        shop["products"]
    )
    assert collect_sorted_rows(shop["price_history"])[1:] == [
        (41, 1, "AAA", NOON, "clerk", Decimal("10.05"), Decimal("10.85"), "A"),
        (42, 2, "AAA", NOON, "clerk", Decimal("10.05"), Decimal("11.06"), "A"),
    ]


def test_cdc_logs_only_changes_between_non_null_prices(spark, make_warehouse):
    warehouse = make_warehouse()
    images = [
        (1, "before", stock_num, price)
        for stock_num, price in enumerate([10, 10, 10, None])
    ]
    images += [
        (1, "after", stock_num, price)
        for stock_num, price in enumerate([12, 10, None, 10])
    ]
    for _ in range(2):
        price_history.capture_price_changes(
            warehouse, make_change_images(spark, *images, *images)
        )
    assert collect_sorted_rows(warehouse["price_history"]) == [
        (1, 0, "AAA", NOON, "clerk", 10, 12, "A")
    ]
    assert collect_sorted_rows(price_history.unpaired_images(warehouse)) == []


def test_price_history_is_created_when_missing_from_source(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    images = make_change_images(spark, (1, "before", 1, 10), (1, "after", 1, 12))
    price_history.capture_price_changes(warehouse, images)
    assert collect_sorted_rows(
        price_history.get_appended_entries(warehouse), "history_id"
    ) == [(1,)]


@pytest.mark.parametrize("job", [repricing.reprice_products, repricing.publish_prices])
def test_rerunning_completed_run_with_different_rate_raises(shop, job):
    job(shop, "night", Decimal("0.100"))
    job(shop.latest(), "night", Decimal("0.1"))
    with pytest.raises(ChangedArguments, match="rate 0.1, not rate 0.2"):
        job(shop.latest(), "night", Decimal("0.200"))
    assert shop.latest().version == 1


def test_late_before_image_logs_change_without_deleting_product(spark, make_warehouse):
    warehouse = make_warehouse(
        products=[(1, "AAA", 10, 1, "A"), (2, "AAA", 10, 1, "A")]
    )
    key_change = [(3, "before", 2, 10), (3, "after", 5, 10)]
    replay_product_updates(
        warehouse, make_change_images(spark, (2, "after", 1, 12), *key_change)
    )
    replay_product_updates(
        warehouse, make_change_images(spark, (2, "before", 1, 11), (1, "after", 1, 11))
    )
    assert collect_sorted_rows(warehouse["products"]) == [
        (1, "AAA", 12, 1, "A"),
        (5, "AAA", 10, 1, None),
    ]
    assert collect_sorted_rows(
        warehouse["price_history"], "old_price", "new_price"
    ) == [(11, 12)]


def test_late_after_image_restores_product_and_status(spark, make_warehouse):
    warehouse = make_warehouse(products=[(1, "AAA", 10, 1, "A")])
    replay_product_updates(warehouse, make_change_images(spark, (1, "before", 1, 10)))
    replay_product_updates(warehouse, make_change_images(spark, (1, "after", 1, 12)))
    assert collect_sorted_rows(warehouse["products"]) == [(1, "AAA", 12, 1, "A")]


def test_initial_entries_default_to_current_time_and_user(spark, make_warehouse):
    products = [(1, "AAA", 5), (2, "AAA", 6)]
    warehouse = make_warehouse(products=products, price_history=[(7, 1, "aaa")])
    for _ in range(2):
        price_history.open_price_history(warehouse)
    existing_entry, new_entry = collect_sorted_rows(warehouse["price_history"])
    assert existing_entry == (7, 1, "AAA", None, None, None, None, None)
    assert new_entry[:3] + new_entry[4:] == (
        8,
        2,
        "AAA",
        spark.sparkContext.sparkUser(),
        None,
        6,
        "A",
    )
    assert abs(new_entry[3] - datetime.now()) < timedelta(minutes=10)


def test_last_id_reflects_appends_and_overwrites(spark, shop):
    def get_last_id():
        return last_id(shop.latest(), "price_history", "history_id")

    assert get_last_id() == get_last_id() == 40
    for appended_id, expected_id in ((7, 40), (2**40, 2**40)):
        shop.append("price_history", feed(spark, "price_history", [(appended_id,)]))
        assert get_last_id() == expected_id
    shop.replace("price_history", feed(spark, "price_history", [(-3,)]))
    assert get_last_id() == -3
    shop.clear("price_history")
    assert get_last_id() == 0


def test_soft_delete_preserves_all_rows(spark, make_warehouse):
    statuses = {1: "A", 2: "i", 3: None, 4: "a"}
    entries = [
        {"history_id": history_id, "status": status}
        for history_id, status in statuses.items()
    ]
    warehouse = make_warehouse(price_history=entries)
    ids = feed(spark, "history_deletes", [(1,), (1,), (2,), (3,), (99,), (None,)])
    for _ in range(2):
        price_history.soft_delete_entries(warehouse, ids)
        actual = collect_sorted_rows(warehouse["price_history"], "history_id", "status")
        assert actual == [(1, "I"), (2, "I"), (3, "I"), (4, "a")]
