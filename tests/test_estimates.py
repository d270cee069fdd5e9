"""Compare estimates with exact results, using enough customers to put sketches in estimation mode."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from orderloom import Tables, Warehouse
from orderloom.estimates import buyers, queries
from tests.support import collect_sorted_rows, run_sql, write_tables

NUM_CUSTOMERS = 60_000
MAKER_BUYERS = {
    "AAA": range(40_000),
    "BBB": range(20_000, NUM_CUSTOMERS),
    "CCC": range(0, NUM_CUSTOMERS, 7),
    "DDD": range(50_000, 50_003),
    "UNK": range(10),
}


def year_of(customer):
    return 2022 + customer % 3


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write tables with one order per customer and return their directory.

    Some order lines are duplicated, and some have a null manufacturer code or order number.
    """
    rng = Random(4)
    lines = [
        (
            customer,
            1,
            int(rng.paretovariate(0.2)) % 10**9,
            code,
            1,
            rng.randint(0, 5000),
        )
        for code, customers in MAKER_BUYERS.items()
        for customer in customers
    ]
    tables = {
        "customers": [
            {
                "customer_num": customer_num,
                "state": rng.choice(["CA", "ca ", "CA", None]),
            }
            for customer_num in range(NUM_CUSTOMERS)
        ],
        "sales_orders": [(n, n, f"{year_of(n)}-05-01") for n in range(NUM_CUSTOMERS)],
        "order_lines": [
            *lines,
            *lines[:5000],
            (1, 1, 1, None, 1, 1),
            (None, 1, 1, "AAA", 1, 1),
        ],
        "manufacturers": [("aaa",), ("BBB ",), ("CCC",), ("DDD",), ("EEE",)],
    }
    return write_tables(tmp_path_factory.mktemp("wide"), tables)


def test_approx_distinct_buyers_per_year_overall_and_for_year_range(
    spark, wide_dir, tmp_path
):
    exact_counts = Counter(
        (code, period)
        for code, customers in MAKER_BUYERS.items()
        for customer in customers
        for period in (str(year_of(customer)), "all")
    )
    estimates = collect_sorted_rows(
        queries.approx_distinct_buyers(spark, wide_dir, tmp_path)
    )
    assert {row[:2]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05
    )
    assert ("AAA", "all", 45_000) in [row[:3] for row in estimates]

    range_estimates_df = buyers.estimate_buyers_between_years(
        Warehouse(spark, tmp_path)["buyer_sketches"], 2023, 2024
    )
    exact_range_counts = {
        code: exact_counts[code, "2023"] + exact_counts[code, "2024"]
        for code in MAKER_BUYERS
    }
    assert dict(
        collect_sorted_rows(range_estimates_df, "manu_code", "buyers")
    ) == pytest.approx(exact_range_counts, rel=0.05)


@pytest.mark.parametrize("broadcast_bytes", [0, buyers.MAX_BROADCAST_BYTES])
def test_approx_shared_buyers_for_each_pair_of_known_makers(
    spark, wide_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(buyers, "MAX_BROADCAST_BYTES", broadcast_bytes)
    estimates = collect_sorted_rows(
        buyers.approx_shared_buyers(Tables(spark, wide_dir))
    )
    assert [row[:2] for row in estimates] == list(
        combinations(["AAA", "BBB", "CCC", "DDD"], 2)
    )
    for maker_a, maker_b, estimate in estimates:
        buyers_a = set(MAKER_BUYERS[maker_a])
        buyers_b = set(MAKER_BUYERS[maker_b])
        assert abs(estimate - len(buyers_a & buyers_b)) <= 0.05 * len(
            buyers_a | buyers_b
        )


@pytest.mark.parametrize("tables", ["wide_dir", "odd_dir"])
def test_approx_spend_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_spends = run_sql(
        data_dir,
        """SELECT upper(rtrim(state)), customer_num, sum(quantity * unit_price) AS spend
           FROM customers JOIN sales_orders USING (customer_num) JOIN order_lines USING (order_num)
           GROUP BY ALL HAVING spend IS NOT NULL""",
    )
    spends_by_state = defaultdict(list)
    for state, _, spend in collect_sorted_rows(exact_spends):
        spends_by_state[state].append(spend)

    estimates = collect_sorted_rows(queries.approx_spend_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(spends_by_state)
    for state, percentile, count, spend in estimates:
        assert count == len(spends_by_state[state]) and spend in spends_by_state[state]
        assert (
            100 * sum(other < spend for other in spends_by_state[state])
            <= (percentile + 1) * count
        )
        assert (
            100 * sum(other <= spend for other in spends_by_state[state])
            >= (percentile - 1) * count
        )


@pytest.mark.parametrize("tables", ["wide_dir", "odd_dir"])
def test_approx_heavy_products_finds_all_heavy_hitters_within_count_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    lines = collect_sorted_rows(
        run_sql(data_dir, "SELECT stock_num, upper(rtrim(manu_code)) FROM order_lines")
    )
    exact_counts = Counter(product for product in lines if None not in product)
    total = exact_counts.total()

    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_heavy_products(spark, data_dir))
    }
    assert set(estimates) >= {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    }
    for product, estimate in estimates.items():
        assert exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total
