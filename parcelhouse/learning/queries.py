"""Entry points that train and score each model on a directory of raw tables.

The model and its holdout metrics are saved to `model_dir`, which must be new and defaults to a new
directory in the cluster's shared scratch space. Scoring always uses the saved model.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.learning.churn import fit_churn
from parcelhouse.learning.clusters import fit_clusters, compute_sender_rfm
from parcelhouse.learning.deliveries import fit_lateness, fit_transit_hours
from parcelhouse.plans.deliveries import with_scan_summary
from parcelhouse.plans.views import Views
from parcelhouse.sources.raw import SNAPSHOT_TIME
from parcelhouse.sources.scratch import scratch_path

# The last quarter of the snapshot is held out.
HOLDOUT_START = datetime(2024, 10, 1, tzinfo=UTC)


def transit_time_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Return predicted, actual and baseline transit hours for deliveries created on or after `cut`."""
    views = Views.over(spark, data_dir)
    deliveries = with_scan_summary(views.packages, views.scans())
    return fit_transit_hours(
        deliveries,
        views.locations,
        cut,
        model_dir or scratch_path(spark, "transit_model"),
    )


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each package created on or after `cut` misses its estimated delivery date."""
    views = Views.over(spark, data_dir)
    return fit_lateness(
        views.packages,
        views.locations,
        cut,
        model_dir or scratch_path(spark, "lateness_model"),
    )


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    cut: date = HOLDOUT_START.date(),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each customer sends no packages in the 90 days starting at `cut`."""
    views = Views.over(spark, data_dir)
    return fit_churn(
        views.packages,
        views.raw["customers"],
        cut,
        model_dir or scratch_path(spark, "churn_model"),
    )


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster senders into five segments by recency, frequency and monetary value (RFM)."""
    views = Views.over(spark, data_dir, as_of)
    rfm_df = compute_sender_rfm(views.packages, views.raw["customers"], as_of)
    return fit_clusters(rfm_df, model_dir or scratch_path(spark, "cluster_model"))
