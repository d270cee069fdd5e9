"""Each model must outperform a simple baseline on holdout data, without data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from orderloom.models import demand, queries
from orderloom.models.customers import predict_customer_reorder
from tests.odd_rows import generate_edge_case_tables
from tests.support import collect_sorted_rows, run_sql, write_tables


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Edge-case tables with altered product types and quantities for orders from 2025 onward."""
    tables = generate_edge_case_tables()
    holdout_order_nums = {
        order_num
        for order_num, _, order_date in tables["sales_orders"]
        if order_date and order_date >= "2025"
    }
    tables["order_lines"] = [
        (
            (*line[:2], 12345, line[3], 9999, line[5])
            if line[0] in holdout_order_nums
            else line
        )
        for line in tables["order_lines"]
    ]
    return write_tables(tmp_path_factory.mktemp("other_future"), tables)


def test_forecast_outperforms_maker_mean_baseline(spark, larger_sample_dir):
    historical_means = run_sql(
        larger_sample_dir,
        """SELECT upper(rtrim(manu_code)), coalesce(sum(quantity), 0) / 36
           FROM order_lines JOIN sales_orders USING (order_num)
           WHERE year(order_date) BETWEEN 2022 AND 2024 GROUP BY ALL""",
    )
    forecast = to_pandas(queries.forecast_maker_demand(spark, larger_sample_dir))
    baseline = forecast.manu_code.map(dict(collect_sorted_rows(historical_means)))
    assert set(forecast.groupby("manu_code").size()) == {12}
    assert forecast.forecast_units.between(0, np.inf, inclusive="left").all()
    squared_error = ((forecast.actual_units - forecast.forecast_units) ** 2).sum()
    assert squared_error < 0.75 * ((forecast.actual_units - baseline) ** 2).sum()


def test_forecast_ignores_holdout_year(spark, odd_dir, other_future_dir):
    original, perturbed = (
        collect_sorted_rows(queries.forecast_maker_demand(spark, data_dir))
        for data_dir in (odd_dir, other_future_dir)
    )
    assert [row[2] for row in original] != [row[2] for row in perturbed]
    assert [row[3] for row in original] == pytest.approx([row[3] for row in perturbed])


def test_elasticity_compares_prices_only_within_a_product(make_tables):
    sales = [
        (1, "AAA", 16, 1),
        (1, "aaa", 4, 2),
        (2, "AAA", 400, 50),
        (2, "AAA", 100, 100),
    ]
    sales += [(1, "ONE", 1, 3), (1, "ONE", 9, 3), (2, "ONE", 5, 7)]
    sales += [(1, "ONE", -1, 4), (1, "ONE", 1, 0)]
    tables = make_tables(order_lines=[(1, 1, *line) for line in sales])
    slopes = collect_sorted_rows(demand.maker_price_sensitivity(tables))
    assert slopes == [("AAA", 4, 2, pytest.approx(-2)), ("ONE", 3, 2, None)]


def test_clusters_are_compact_and_non_empty(spark, larger_sample_dir):
    customers = to_pandas(queries.cluster_customers(spark, larger_sample_dir))
    features = customers[["order_count", "distinct_types", "spend"]].to_numpy(float)
    points = np.log1p(features.clip(min=0))
    labels = customers.cluster_num.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == cluster_num].mean(axis=0) for cluster_num in range(5)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * total_sum_of_squares


def test_cluster_features_match_sql_on_edge_cases(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        """SELECT customer_num, count(DISTINCT order_num), count(DISTINCT stock_num),
                  coalesce(sum(quantity * unit_price), 0)
           FROM customers JOIN sales_orders USING (customer_num) JOIN order_lines USING (order_num)
           GROUP BY ALL""",
    )
    assert [
        row[:4]
        for row in collect_sorted_rows(queries.cluster_customers(spark, odd_dir))
    ] == collect_sorted_rows(expected)


def roc_auc(scores, labels):
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def test_reorder_scores_meet_recency_baseline_auc_and_are_calibrated(
    spark, larger_sample_dir
):
    expected = run_sql(
        larger_sample_dir,
        """WITH aged AS (SELECT *, max(order_date) OVER () - order_date AS age FROM sales_orders)
           SELECT customer_num, count(*) FILTER (age >= 180) AS past_orders,
                  bool_or(age < 180) AS reordered, -min(age) FILTER (age >= 180) AS recency
           FROM aged JOIN customers USING (customer_num) GROUP BY ALL HAVING past_orders > 0""",
    ).to_pandas()
    predictions = to_pandas(queries.predict_customer_reorder(spark, larger_sample_dir))
    joined = predictions.merge(
        expected, on=["customer_num", "past_orders", "reordered"]
    )
    assert len(joined) == len(predictions) == len(expected)

    baseline_auc = roc_auc(joined.recency, joined.reordered)
    assert roc_auc(joined.score, joined.reordered) >= baseline_auc - 0.02
    assert abs(joined.score.mean() - joined.reordered.mean()) <= 0.15


def test_reorder_scores_ignore_holdout_orders(spark, make_tables):
    tables = generate_edge_case_tables()
    reassigned_orders = [
        (
            order_num,
            1 if order_date and order_date >= "2025" else customer_num,
            order_date,
        )
        for order_num, customer_num, order_date in tables["sales_orders"]
    ]
    training_reorders = [(number, number, "2024-10-01") for number in range(5, 12)]
    original, perturbed = (
        collect_sorted_rows(queries.predict_customer_reorder(spark, source.folder))
        for orders in (tables["sales_orders"], reassigned_orders)
        for source in [
            make_tables(
                customers=tables["customers"], sales_orders=orders + training_reorders
            )
        ]
    )
    assert [row[2] for row in original] != [row[2] for row in perturbed]
    assert [row[3] for row in original] == pytest.approx([row[3] for row in perturbed])


@pytest.mark.parametrize(
    "model", [demand.forecast_maker_demand, predict_customer_reorder]
)
def test_prediction_from_truncated_history_matches_backtest(make_tables, model):
    tables = generate_edge_case_tables()
    # This order falls on the last day of the training years; the edge-case orders end 180 days later.
    tables["sales_orders"].append((1, 1, "2024-12-31"))
    tables["sales_orders"] = [
        (
            order_num,
            customer_num,
            "2025-06-29" if order_date == "2025-06-30" else order_date,
        )
        for order_num, customer_num, order_date in tables["sales_orders"]
    ]
    training_orders = [
        order for order in tables["sales_orders"] if order[2] != "2025-06-29"
    ]
    backtest = collect_sorted_rows(model(make_tables(**tables)))
    predictions = collect_sorted_rows(
        model(make_tables(**{**tables, "sales_orders": training_orders}), ahead=True)
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in backtest] != []
    assert [row[2] for row in predictions] == pytest.approx(
        [row[3] for row in backtest], abs=1e-6
    )


def test_short_history_falls_back_to_recency_scores(spark, make_tables):
    orders = [
        (1, 1, "2025-02-01"),
        (2, 2, "2025-06-01"),
        (3, 3, "2025-12-31"),
        (4, 1, None),
    ]
    tables = make_tables(customers=[(1,), (2,), (3,)], sales_orders=orders)
    earlier_buyer, recent_buyer = collect_sorted_rows(
        queries.predict_customer_reorder(spark, tables.folder)
    )
    assert 0 < earlier_buyer[3] < recent_buyer[3] <= 1


def purchases(data_dir):
    """Return each customer's purchased product types, split into training (pre-2025) and holdout."""
    dated_purchases = run_sql(
        data_dir,
        """SELECT DISTINCT customer_num, stock_num, order_date
           FROM customers JOIN sales_orders USING (customer_num) JOIN order_lines USING (order_num)
           WHERE stock_num IS NOT NULL AND order_date IS NOT NULL""",
    )
    training = defaultdict(set)
    holdout = defaultdict(set)
    for customer_num, stock_num, order_date in collect_sorted_rows(dated_purchases):
        (training if order_date < date(2025, 1, 1) else holdout)[customer_num].add(
            stock_num
        )
    return training, holdout


def collect_validated_suggestions(spark, data_dir):
    """Return ranked suggestions, asserting five new product types per customer (or all, if fewer)."""
    suggestions = defaultdict(list)
    for customer_num, rank, stock_num in collect_sorted_rows(
        queries.recommend_product_types(spark, data_dir)
    ):
        suggestions[customer_num].append(stock_num)
        assert rank == len(suggestions[customer_num])

    training, _ = purchases(data_dir)
    sold_types = set().union(*training.values())
    assert set(suggestions) <= set(training)
    for customer_num, purchased in training.items():
        eligible = sold_types - purchased
        assert len(suggestions[customer_num]) == len(
            eligible & set(suggestions[customer_num])
        )
        assert len(suggestions[customer_num]) == min(5, len(eligible))
    return suggestions


def test_suggestions_outperform_popularity_baseline(spark, larger_sample_dir):
    suggestions = collect_validated_suggestions(spark, larger_sample_dir)
    training, holdout = purchases(larger_sample_dir)
    buyer_counts = Counter(
        stock_num for purchased in training.values() for stock_num in purchased
    )
    ranked_types = sorted(
        buyer_counts, key=lambda stock_num: (-buyer_counts[stock_num], stock_num)
    )
    baseline = {
        customer_num: [n for n in ranked_types if n not in purchased][:5]
        for customer_num, purchased in training.items()
    }

    def count_hits(predictions):
        return sum(
            len(holdout[customer_num] & set(types))
            for customer_num, types in predictions.items()
        )

    assert count_hits(suggestions) > 1.1 * count_hits(baseline)


def test_suggestions_ignore_holdout_purchases(spark, odd_dir, other_future_dir):
    assert collect_validated_suggestions(
        spark, odd_dir
    ) == collect_validated_suggestions(spark, other_future_dir)


def test_suggestions_do_not_depend_on_line_item_numbers(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["order_lines"] = [
        (order_num, None, *rest) for order_num, _, *rest in tables["order_lines"]
    ]
    unnumbered_dir = write_tables(tmp_path, tables)
    assert collect_validated_suggestions(
        spark, odd_dir
    ) == collect_validated_suggestions(spark, unnumbered_dir)
