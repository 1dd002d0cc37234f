"""Cluster products by their day-of-week sales patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.aggregates import sums_by_weekday
from stockflow.operators.series import daily_sales
from stockflow.schemas import PRODUCT_KEY
from stockflow.session import materialize, run_concurrently
from stockflow.sources.stored import publish
from stockflow.sources.tables import scan_history

MAX_ITERATIONS = 100


def build_weekday_profiles(history: DataFrame, min_units: int = 30) -> DataFrame:
    """Return units sold and share of sales by weekday for products that sold at least ``min_units``."""
    weekday_units = F.transform(
        sums_by_weekday("qty_sold", "sale_date"),
        lambda units: F.coalesce(units, F.lit(0)),
    )
    return (
        daily_sales(history)
        .groupBy(PRODUCT_KEY)
        .agg(
            F.sum("qty_sold").alias("units_sold"), weekday_units.alias("weekday_units")
        )
        .filter(F.col("units_sold") >= max(min_units, 1))
        .withColumn(
            "profile",
            F.transform("weekday_units", lambda units: units / F.col("units_sold")),
        )
    )


def assign_clusters(
    profiles: DataFrame,
    clusters: int = 4,
    restarts: int = 4,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost of several k-means runs, and its iteration count as ``fit_steps``."""
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_id": F.lit(0), "fit_steps": F.lit(0)})
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters,
            seed=seed,
            predictionCol="cluster_id",
            maxIter=max_steps,
            tol=1e-3,
        ).fit(vectors)

    models = run_concurrently(
        profiles.sparkSession, *[partial(fit, seed) for seed in range(restarts)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.transform(vectors)
        .drop("features")
        .withColumn("fit_steps", F.lit(best_model.summary.numIter))
    )


def cluster_weekday_patterns(
    spark: SparkSession,
    history: str,
    output: str,
    clusters: int = 4,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Publish the ``products`` and ``centres`` tables and return the products with their cluster assignments."""
    profiles = materialize(build_weekday_profiles(scan_history(spark, history)))
    products = publish(
        assign_clusters(profiles, clusters, max_steps=max_steps), f"{output}/products"
    )
    centroid = F.array([F.avg(F.col("profile")[weekday]) for weekday in range(7)])
    centroids = products.groupBy("cluster_id").agg(
        F.count("*").alias("products"), centroid.alias("centre")
    )
    publish(centroids, f"{output}/centres")
    return products.drop("profile", "fit_steps")
