"""Customer segmentation and reorder prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.facts import (
    compute_customer_spend,
    get_sales,
    count_distinct_product_types,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables


def cluster_customers(tables: Tables, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Segment customers with purchases by k-means on order count, distinct types and spend.

    Features are log-transformed, or the few largest customers would each get their own cluster.
    """
    metrics = materialize(
        compute_customer_spend(tables)
        .join(count_distinct_product_types(get_sales(tables)), "customer_num")
        .join(tables["customers"], "customer_num")
        .withColumn("spend", F.zeroifnull("spend"))
        .select("customer_num", "order_count", "distinct_types", "spend")
    )
    if metrics.isEmpty():
        return metrics.withColumn("cluster_num", F.lit(0))
    feature_cols = ("order_count", "distinct_types", F.greatest("spend", F.lit(0)))
    features_df = metrics.withColumn(
        "features", _to_vector(*map(F.log1p, feature_cols))
    )
    k_means = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_num"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def predict_customer_reorder(
    tables: Tables, horizon_days: int = 180, ahead: bool = False
) -> DataFrame:
    """Return each customer's probability of reordering within the horizon, with the actual label.

    The last horizon of the data is held out. A logistic regression is trained with a cutoff one
    horizon earlier, so held-out orders cannot leak into its features or labels. If the history is
    too short to train on, the score falls back to exponential decay since the last order.
    With `ahead`, nothing is held out and the score is for the horizon after the data ends.
    """
    held_out_days = 0 if ahead else horizon_days
    dated_orders = tables["sales_orders"].dropna(subset="order_date")
    age = F.datediff(dated_orders.agg(F.max("order_date")).scalar(), "order_date")
    snapshots = materialize(
        dated_orders.select("customer_num", age.alias("age"))
        .groupBy("customer_num")
        .agg(
            _features_and_label_at(held_out_days, horizon_days).alias("scored"),
            _features_and_label_at(held_out_days + horizon_days, horizon_days).alias(
                "training"
            ),
        )
        .join(tables["customers"].select("customer_num"), "customer_num")
    )
    feature_cols = (
        "past_orders",
        "last_horizon",
        "last_two_horizons",
        "days_quiet",
        "days_known",
    )
    features = _to_vector(
        *map(F.log1p, feature_cols), F.col("days_quiet") / horizon_days
    )
    training_df, scoring_df = (
        snapshots.select("customer_num", f"{split}.*")
        .filter(F.col("past_orders") > 0)
        .withColumn("features", features)
        for split in ("training", "scored")
    )

    if training_df.select("reordered").distinct().count() < 2:
        score = F.exp(-F.col("days_quiet") / horizon_days)
    else:
        labelled_df = training_df.withColumn("label", F.col("reordered").cast("double"))
        scoring_df = (
            LogisticRegression(regParam=0.001, tol=1e-4)
            .fit(labelled_df)
            .transform(scoring_df)
        )
        score = vector_to_array(F.col("probability"))[1]
    predictions = scoring_df.select(
        "customer_num", "past_orders", "reordered", score.alias("score")
    )
    return predictions.drop("reordered") if ahead else predictions


def _features_and_label_at(cutoff_age: int, horizon_days: int) -> Column:
    """Build features as of `cutoff_age` days before the data ends, and the next horizon's label."""
    age = F.col("age") - cutoff_age
    return F.struct(
        F.count_if(age >= 0).alias("past_orders"),
        F.count_if(age.between(0, horizon_days - 1)).alias("last_horizon"),
        F.count_if(age.between(0, 2 * horizon_days - 1)).alias("last_two_horizons"),
        F.min(F.when(age >= 0, age)).alias("days_quiet"),
        F.max(age).alias("days_known"),
        F.bool_or(age.between(-horizon_days, -1)).alias("reordered"),
    )


def _to_vector(*columns: Column) -> Column:
    return array_to_vector(F.array(*columns))
