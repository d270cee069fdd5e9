"""Level-wise frequent itemset mining, extending itemsets by one item per iteration."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return every itemset of 2 to `max_size` items that occurs in at least `min_support` baskets.

    `basket_items` has (basket, item) rows with integer items, and may contain duplicates. The
    result has the sorted array `items` and its exact support count, `baskets`.

    Only items with at least `min_support` rows can qualify, and there are at most
    `rows / min_support` of them. This bounds both the vocabulary shared by all tasks and each
    basket, which is filtered to those items. Baskets are never exploded into pairs: their multi-hot
    vectors are summed per frequent itemset they contain, giving the support of each extension.
    """
    basket_items = basket_items.toDF("basket", "item")
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    vocabulary = frequent_items.agg(
        F.collect_list(F.col("item").cast("string"))
    ).first()[0]
    itemsets = frequent_items.select(
        F.array("item").alias("items"), F.col("count").alias("baskets")
    ).limit(0)
    if not vocabulary:
        return itemsets

    occurrences = _weighted_baskets(
        basket_items.join(frequent_items, "item", "left_semi"), vocabulary
    )
    occurrences = occurrences.withColumn("items", F.explode("held")).withColumn(
        "items", F.array("items")
    )
    for _ in range(max_size - 1):
        extensions = materialize(
            _frequent_extensions(occurrences, vocabulary, min_support)
        )
        extended_items = F.array_append("items", F.col("item"))
        itemsets = itemsets.union(extensions.select(extended_items, "baskets"))
        extensions_by_itemset = extensions.groupBy("items").agg(
            F.collect_list("item").alias("choices")
        )
        occurrences = (
            skew_aware_join(occurrences, extensions_by_itemset, ["items"], "inner")
            .withColumn("item", F.explode(F.array_intersect("held", "choices")))
            .select("held", "vector", "weight", extended_items.alias("items"))
        )
    return itemsets


def _weighted_baskets(basket_items: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Deduplicate baskets into rows of items (`held`), multi-hot `vector` and count (`weight`)."""
    distinct_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("held"))
        .filter(F.size("held") > 1)
        .groupBy("held")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "words", "vector")
    return encoder.transform(
        distinct_baskets.withColumn("words", F.col("held").cast("array<string>"))
    )


def _frequent_extensions(
    occurrences: DataFrame, vocabulary: list[str], min_support: int
) -> DataFrame:
    """Pair each itemset with every higher item that extends it with at least `min_support`."""
    support_counts = vector_to_array(Summarizer.sum(F.col("vector"), F.col("weight")))
    item_by_index = F.split(F.lit(",".join(vocabulary)), ",").cast("array<bigint>")
    return (
        occurrences.filter(F.array_max("held") > F.array_max("items"))
        .groupBy("items")
        .agg(support_counts.alias("sums"))
        .select("items", F.posexplode("sums").alias("index", "baskets"))
        .select(
            "items",
            item_by_index[F.col("index")].alias("item"),
            F.col("baskets").cast("bigint"),
        )
        .filter(
            (F.col("baskets") >= min_support) & (F.col("item") > F.array_max("items"))
        )
    )
