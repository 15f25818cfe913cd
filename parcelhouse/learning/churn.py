"""Customer churn prediction, trained on sender activity from earlier periods."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.learning.regression import (
    DECIMALS,
    area_under_roc,
    assemble_feature_array,
    predict,
    report_metrics,
    train,
)
from parcelhouse.operators.joins import having_match
from parcelhouse.sources.scratch import materialize

# A customer has churned after this many days without sending a package.
HORIZON_DAYS = 90

# Number of earlier periods, each one horizon long, that supply training examples.
TRAINING_PERIODS = 4


def fit_churn(
    packages: DataFrame, customers: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Fit the churn model and score every known customer who sent a package before `cutoff`.

    The score is the probability of sending nothing in the horizon starting at the cutoff. Training uses
    customer snapshots taken whole horizons earlier, so both features and labels predate the cutoff.
    Later packages only determine the `churned` column used for evaluation.
    """
    snapshots = materialize(
        having_match(
            _build_sender_snapshots(packages, cutoff), customers, "customer_id"
        )
    )
    train(
        snapshots.filter(F.col("period") > 0).withColumnRenamed("churned", "label"),
        "binomial",
        model_dir,
        0.5,
    )
    predictions = predict(snapshots.filter(F.col("period") == 0), model_dir).select(
        "customer_id",
        "prior_packages",
        "churned",
        F.round("prediction", DECIMALS).alias("churn_probability"),
    )
    metrics = {
        "area_under_roc": area_under_roc(predictions, "churned", "churn_probability")
    }
    report_metrics(predictions.sparkSession, model_dir, metrics)
    return predictions


def _build_sender_snapshots(packages: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features and churn labels per sender, at the cutoff (period 0) and each earlier period."""
    days_ago = F.col("days_ago")

    def count_recent(days: int) -> Column:
        return F.count_if(days_ago.between(1, days))

    prior_packages = F.count_if(days_ago >= 1)
    recency = F.min(F.when(days_ago >= 1, days_ago))
    tenure = F.max(days_ago)
    # Expected number of packages since the last shipment, based on the customer's shipping rate while active.
    expected_packages = recency * prior_packages / (tenure - recency + HORIZON_DAYS)
    features = (
        recency,
        tenure,
        prior_packages,
        expected_packages,
        count_recent(30),
        count_recent(HORIZON_DAYS),
        count_recent(365),
    )
    return (
        packages.withColumn(
            "period", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_PERIODS)))
        )
        .withColumn(
            "days_ago",
            F.datediff(F.lit(cutoff), "created_date") - F.col("period") * HORIZON_DAYS,
        )
        .groupBy(F.col("sender_customer_id").alias("customer_id"), "period")
        .agg(
            prior_packages.alias("prior_packages"),
            (F.count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
            assemble_feature_array(*map(F.log1p, features)),
        )
        .filter(F.col("prior_packages") > 0)
    )
