"""Store demand prediction and store segmentation models."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    ln,
    pmod,
    row_number,
    sqrt,
    try_divide,
    xxhash64,
    zip_with,
)

from starmill.concurrency import run_concurrently
from starmill.models import linear
from starmill.operators.summaries import union_all
from starmill.plans.warehouse.star import open_star
from starmill.sources.scratch import materialize
from starmill.vocabulary import CATEGORIES, CHANNELS

# Maximum number of k-means runs. A run that produces an empty cluster is retried with a new seed.
_CLUSTERING_ATTEMPTS = 20


def store_demand_model(spark: SparkSession, source: str, folds: int = 5) -> DataFrame:
    """Predict items sold per store from town population and sales area.

    Predictions are out-of-fold: each store is unseen by its model, just as a planned store would be,
    so a large difference from `items_sold` indicates over- or underperformance. Store tier is excluded
    because it is based on sales and would leak the target.
    """
    star = open_star(spark, source)
    sales = star.store_totals([], {"items_sold": F.sum("item_count")})
    profiles = star.stores.select("store_code", "population", "sales_area").filter(
        "population > 0 AND sales_area > 0"
    )
    stores = materialize(profiles.join(sales, "store_code", "left"))
    features = [ln("population"), ln("sales_area")]

    def score_fold(fold: int) -> DataFrame:
        in_fold = pmod(xxhash64("store_code"), lit(folds)) == fold
        model = linear.fit(stores.filter(~in_fold), features, ln("items_sold"), lit(1))
        return linear.predict(model, stores.filter(in_fold), features)

    predictions = union_all(
        run_concurrently(spark, [partial(score_fold, fold) for fold in range(folds)])
    )
    return predictions.select(
        *stores.columns,
        linear.inverse_log_transform("prediction").alias("expected_items"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means `cluster` column. With at most `num_clusters` distinct profiles, each is its own cluster."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", col("profile"))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters - 1,
        maxIter=200,
        tol=1e-5,
        predictionCol="cluster",
    )
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = k_means.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means did not find {num_clusters} non-empty segments")


def store_segments(spark: SparkSession, source: str, segments: int = 4) -> DataFrame:
    """Cluster stores by category and channel mix using k-means.

    Segments are numbered in order of their minimum store code. `distance` is the Euclidean distance
    from a store's profile to its segment's centroid.
    """
    indicators = [
        *linear.one_hot_encode("category", CATEGORIES),
        *linear.one_hot_encode("channel", CHANNELS),
    ]
    count_exprs = {
        f"trait_{index}": count_if(indicator)
        for index, indicator in enumerate(indicators)
    }
    stores = open_star(spark, source).store_totals(
        [], {"order_count": count("*"), **count_exprs}
    )
    shares = array(*(try_divide(name, "order_count") for name in count_exprs))
    clustered = _assign_clusters(
        materialize(
            stores.select("store_code", "order_count", shares.alias("profile"))
        ),
        segments,
    )

    # One row per segment.
    centroids = (
        clustered.groupBy("cluster")
        .agg(
            array(
                *(avg(get("profile", index)) for index in range(len(indicators)))
            ).alias("centre"),
            F.min("store_code").alias("least_code"),
        )
        .withColumn("segment", row_number().over(Window.orderBy("least_code")))
    )
    squared_diffs = zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "cluster").select(
        "store_code", "order_count", "segment", distance.alias("distance")
    )
