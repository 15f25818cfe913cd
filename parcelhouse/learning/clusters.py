"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

import json
from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import is_finite, or_zero
from parcelhouse.functions.times import date_literal, days_between
from parcelhouse.operators.joins import having_match
from parcelhouse.session import run_concurrently
from parcelhouse.sources.files import Folder
from parcelhouse.sources.scratch import materialize, workspace

RFM_COLUMNS = ("days_since_last_order", "packages", "spend")
NUM_CLUSTERS = 5

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 50
TOLERANCE = 5e-3

_MODEL_FILE = "clusters.json"


def compute_sender_rfm(
    packages: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute recency, frequency and spend for every known customer who has sent a package."""
    rfm_df = packages.groupBy(F.col("sender_customer_id").alias("customer_id")).agg(
        days_between(F.max("created_date"), date_literal(as_of)).alias(
            "days_since_last_order"
        ),
        F.count("*").alias("packages"),
        F.sum("shipping_cost").alias("spend"),
    )
    return having_match(rfm_df, customers, "customer_id")


def fit_clusters(
    rfm_df: DataFrame, model_dir: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit k-means, save the scaling parameters and centroids to a new directory, and assign customers to clusters."""
    spark = rfm_df.sparkSession
    rfm_df = materialize(rfm_df)
    stats_df = rfm_df.agg(
        *(
            F.array(
                or_zero(F.avg(_log_transform(name))),
                or_zero(F.stddev_pop(_log_transform(name))),
            )
            for name in RFM_COLUMNS
        )
    )
    scaling = dict(zip(RFM_COLUMNS, stats_df.first(), strict=True))
    with workspace(spark) as persist:
        # Deduplicate into weighted points so that no initialization can pick the same centroid twice.
        points = persist(
            rfm_df.groupBy(
                F.array(*_standardize_features(scaling)).alias("point")
            ).count()
        )
        sample_points = [row.point for row in points.take(num_clusters + 1)]
        centroids = (
            sample_points
            if len(sample_points) <= num_clusters
            else _fit_best_centroids(points, num_clusters)
        )
    model = {"scaling": scaling, "centres": sorted(centroids)}
    if not Folder(spark, model_dir).publish_text(_MODEL_FILE, json.dumps(model)):
        raise FileExistsError(
            f"{model_dir} already holds a model; every model needs a new folder."
        )
    return assign_clusters(rfm_df, model_dir)


def assign_clusters(rfm_df: DataFrame, model_dir: str) -> DataFrame:
    """Assign each customer to the nearest saved centroid. Cluster IDs increase with days since the last order."""
    model = json.loads(Folder(rfm_df.sparkSession, model_dir).read_text(_MODEL_FILE))
    point = _standardize_features(model["scaling"])
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
            for centroid in model["centres"]
        )
    ).cast("array<double>")
    return rfm_df.withColumn(
        "cluster", F.array_position(distances, F.array_min(distances)) - 1
    )


def _log_transform(name: str) -> Column:
    return F.when(
        is_finite(F.col(name)), F.log1p(F.greatest(name, F.lit(0)))
    ).otherwise(0.0)


def _standardize_features(scaling: dict[str, list[float]]) -> list[Column]:
    """Return the z-score of each log-transformed feature, or 0 for a feature with zero variance."""
    return [
        (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling.items()
    ]


def _fit_best_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    vectors = points.select(array_to_vector("point").alias("features"), "count")

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(vectors)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return (
            num_empty_clusters,
            model.summary.trainingCost,
            [centroid.tolist() for centroid in model.clusterCenters()],
        )

    _, _, centroids = min(
        run_concurrently(
            points.sparkSession,
            [partial(fit_kmeans, seed) for seed in range(NUM_INITIALIZATIONS)],
        )
    )
    return centroids
