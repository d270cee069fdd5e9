"""Product type recommendations based on families of co-purchased types.

An order's lead is its most popular type. Each type joins the family of the lead with which its
co-occurrence most exceeds chance, so an order of n types yields n - 1 pairs rather than n squared.
A type's score for a customer is its buyer count times the customer's affinity for its family,
relative to all customers. All purchases are used, and the top-k results are exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.facts import join_orders
from orderloom.operators.components import connected_components
from orderloom.operators.joins import (
    replicate_rows,
    join_in_small_tasks,
    skew_aware_join,
    get_shuffle_partitions,
)
from orderloom.operators.merge import deduplicate_by_key
from orderloom.operators.windows import apply_sliced_windows, row_number
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

# Approximate minimum lift (observed / expected co-occurrence) for a type to join a lead's family.
FAMILY_LIFT = 2
# Smoothing prior: average purchases added per customer, so short histories carry little weight.
PRIOR_PURCHASES = 15


def recommend_product_types(
    tables: Tables, before: date | None = None, suggestions: int = 5
) -> DataFrame:
    """Recommend to each customer with purchases the top types that only other customers bought.

    With `before`, only orders before that date are used, leaving later ones for evaluation.
    """
    orders = tables["sales_orders"].dropna(subset="order_date")
    if before is not None:
        orders = orders.filter(F.col("order_date") < before)
    orders = orders.join(tables["customers"], "customer_num", "left_semi")
    lines = join_orders(
        tables, tables["order_lines"].dropna(subset="stock_num"), orders
    )
    order_items = materialize(
        lines.select("customer_num", "order_num", "stock_num").distinct()
    )
    purchases, families = run_concurrently(
        tables.spark,
        lambda: materialize(order_items.select("customer_num", "stock_num").distinct()),
        lambda: infer_type_families(order_items),
    )
    type_stats = materialize(_with_family_shares(purchases, families))

    affinity = PRIOR_PURCHASES + F.col("family_types") / F.col("family_share")
    rank_window = Window.partitionBy("customer_num").orderBy(
        -affinity * F.col("buyers"), "stock_num"
    )
    rank = F.row_number().over(rank_window).alias("suggestion_rank")
    # Spark pushes the rank limit into each task, before the shuffle by customer.
    return (
        _generate_candidates(purchases, type_stats, suggestions)
        .join(type_stats, "stock_num")
        .select("customer_num", rank, "stock_num")
        .filter(F.col("suggestion_rank") <= suggestions)
    )


def infer_type_families(order_items: DataFrame) -> DataFrame:
    """Infer each type's `family` from distinct (order, type) rows.

    A type that is absent from the result is the root of its own family.
    """
    order_counts = materialize(
        order_items.groupBy("stock_num").agg(F.count("*").alias("orders"))
    )
    items_with_counts = order_items.select("order_num", "stock_num").join(
        order_counts, "stock_num"
    )
    leads = items_with_counts.groupBy("order_num").agg(
        F.max(F.struct("orders", "stock_num")).alias("lead")
    )
    cooccurrences = (
        join_in_small_tasks(
            items_with_counts, leads, ["order_num"], order_items, grouped=True
        )
        .filter(F.col("stock_num") != F.col("lead.stock_num"))
        .groupBy("stock_num", "orders", "lead")
        .count()
    )
    total_orders = order_items.agg(F.count_distinct("order_num")).scalar()
    observed = F.col("count")
    expected = F.col("orders") / total_orders * F.col("lead.orders")
    # A type starts its own family only if it is clearly below the lift threshold for every lead.
    z_score = (observed - FAMILY_LIFT * expected) / F.sqrt(observed + expected)
    edges = cooccurrences.select("stock_num", "lead.stock_num", z_score).toDF(
        "own", "lead", "excess"
    )
    best_edges = deduplicate_by_key(
        edges.filter(F.col("excess") > -1), ["own"], ["excess"], last=True
    )
    return connected_components(best_edges.drop("excess")).toDF("stock_num", "family")


def _with_family_shares(purchases: DataFrame, families: DataFrame) -> DataFrame:
    """Return each type's `buyers` and `family`, and that family's share of all purchases."""
    type_stats = (
        purchases.groupBy("stock_num")
        .agg(F.count("*").alias("buyers"))
        .join(families, "stock_num", "left")
        .withColumn("family", F.coalesce("family", "stock_num"))
    )
    totals = type_stats.groupBy("family").agg(F.sum("buyers").alias("purchases"))
    share = F.col("purchases") / purchases.agg(F.count("*")).scalar()
    return skew_aware_join(
        type_stats, totals.select("family", share.alias("family_share")), ["family"]
    )


def _generate_candidates(
    purchases: DataFrame, type_stats: DataFrame, suggestions: int
) -> DataFrame:
    """Return unpurchased candidate types per customer, with the count of `family_types` bought.

    If a customer bought n types of a family, only its n + `suggestions` most popular types can
    qualify. The same bound on the global ranking covers families the customer never bought from.
    """

    def get_most_popular(keys: list[str], purchases_df: DataFrame) -> DataFrame:
        rarity = type_stats.select(
            *keys, "stock_num", (-F.col("buyers")).alias("rarity")
        )
        ranked_types = apply_sliced_windows(
            rarity, keys, ["rarity", "stock_num"], place=row_number()
        )
        counts = purchases_df.groupBy("customer_num", *keys).count()
        candidate_ranks = materialize(
            replicate_rows(counts, F.col("count") + suggestions, "place")
        )
        rank_lookup = materialize(ranked_types.drop("rarity"))
        return join_in_small_tasks(
            candidate_ranks, rank_lookup, [*keys, "place"], candidate_ranks
        )

    pair_keys = ["customer_num", "stock_num"]
    family_candidates, global_candidates = run_concurrently(
        purchases.sparkSession,
        lambda: get_most_popular(["family"], purchases.join(type_stats, "stock_num")),
        lambda: get_most_popular([], purchases),
    )
    # Each pair occurs at most once per source, so map-side aggregation would not reduce the shuffle.
    return (
        family_candidates.select(*pair_keys, "count", F.lit(False).alias("has_it"))
        .union(global_candidates.select(*pair_keys, F.lit(0), F.lit(False)))
        .union(purchases.select(*pair_keys, F.lit(0), F.lit(True)))
        .repartition(get_shuffle_partitions(purchases), *pair_keys)
        .groupBy(*pair_keys)
        .agg(F.max("count").alias("family_types"), F.bool_or("has_it").alias("has_it"))
        .filter(~F.col("has_it"))
    )
