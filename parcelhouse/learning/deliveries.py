"""Transit time and late delivery prediction from features available at booking time.

Each model has three steps: build its features, fit it and evaluate it on held-out packages, and score
any packages with the saved model.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse import codes
from parcelhouse.functions import times
from parcelhouse.functions.measures import great_circle_miles
from parcelhouse.learning.regression import (
    DECIMALS,
    area_under_roc,
    assemble_feature_array,
    predict,
    report_metrics,
    train,
)
from parcelhouse.operators.joins import look_up
from parcelhouse.plans.deliveries import is_plausible_delivery, with_endpoints
from parcelhouse.sources.scratch import materialize


def with_transit_inputs(packages: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the transit model's `features` column: service, distance, calendar and weight."""
    return _with_locations_and_distance(packages, locations).select(
        "*", assemble_feature_array(*_trip_features())
    )


def fit_transit_hours(
    deliveries: DataFrame, locations: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on the plausible deliveries created before `cutoff` and predict transit hours for later ones.

    Distance, season and weekends have a multiplicative effect on a service's typical transit time, so the
    model is linear in log hours. The baseline is the training set mean for each service type.
    """
    actual_hours = F.col("actual_transit_hours")
    features_df = with_transit_inputs(
        deliveries.filter(is_plausible_delivery()), locations
    )
    train_df, test_df = _train_test_split(
        features_df, cutoff, "service_type", actual_hours
    )
    train(
        train_df.withColumn("label", F.log1p(actual_hours)),
        "gaussian",
        model_dir,
        math.log1p(codes.DEFAULT_TRANSIT_HOURS),
    )

    service_means = materialize(
        train_df.groupBy("service_type").agg(F.avg(actual_hours).alias("service_mean"))
    )
    baseline = F.coalesce(
        "service_mean", train_df.agg(F.avg(actual_hours)).scalar()
    ).alias("baseline_hours")
    predictions = look_up(
        score_transit_hours(test_df, model_dir), service_means, "service_type"
    )
    predictions = predictions.select(
        "package_id", actual_hours, baseline, "predicted_hours"
    )
    metrics_df = predictions.agg(
        F.avg(F.abs(F.col("predicted_hours") - actual_hours)).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("baseline_hours") - actual_hours)).alias(
            "baseline_mean_absolute_error"
        ),
    )
    report_metrics(predictions.sparkSession, model_dir, metrics_df.first().asDict())
    return predictions


def score_transit_hours(inputs: DataFrame, model_dir: str) -> DataFrame:
    """Replace `features` with the saved transit model's `predicted_hours`, clipped to the plausible range."""
    hours = F.greatest(
        F.least(F.expm1("prediction"), F.lit(codes.MAX_PLAUSIBLE_TRANSIT_HOURS)),
        F.lit(0),
    )
    return (
        predict(inputs, model_dir)
        .withColumn("predicted_hours", F.round(hours, DECIMALS))
        .drop("prediction")
    )


def with_lateness_inputs(packages: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the lateness model's `features` column: the trip features plus the hours until the delivery deadline."""
    hours_to_deadline = times.whole_hours(
        "created_at", F.date_add("estimated_delivery_date", 1).cast("timestamp")
    )
    features = assemble_feature_array(
        *_trip_features(), F.log1p(F.greatest(hours_to_deadline, F.lit(0)))
    )
    return _with_locations_and_distance(packages, locations).select("*", features)


def fit_lateness(
    packages: DataFrame, locations: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on delivered packages created before `cutoff` and predict `late_probability` for all later packages."""
    train_df, test_df = _train_test_split(
        with_lateness_inputs(packages, locations),
        cutoff,
        (~F.col("is_on_time")).alias("is_late"),
    )
    train(
        train_df.filter(F.col("is_late").isNotNull()).withColumnRenamed(
            "is_late", "label"
        ),
        "binomial",
        model_dir,
        0.5,
    )

    predictions = score_lateness(test_df, model_dir)
    metrics = {
        "area_under_roc": area_under_roc(predictions, "is_late", "late_probability")
    }
    report_metrics(predictions.sparkSession, model_dir, metrics)
    return predictions


def score_lateness(inputs: DataFrame, model_dir: str) -> DataFrame:
    """Replace `features` with the saved lateness model's `late_probability`."""
    return (
        predict(inputs, model_dir)
        .withColumn("late_probability", F.round("prediction", DECIMALS))
        .drop("prediction")
    )


def _with_locations_and_distance(
    packages: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add origin and destination attributes and the `miles` between them, null unless both have valid coordinates."""
    enriched_df = with_endpoints(
        packages, locations, "latitude", "longitude", "state", "region"
    )
    prefixes = "origin", "destination"
    has_valid_coords = [
        (F.abs(f"{prefix}_latitude") <= 90) & (F.abs(f"{prefix}_longitude") <= 180)
        for prefix in prefixes
    ]
    return enriched_df.withColumn(
        "miles",
        F.when(
            has_valid_coords[0] & has_valid_coords[1], great_circle_miles(*prefixes)
        ),
    )


def _trip_features() -> list[Column]:
    scaled_distance = F.col("miles") / 1_000
    is_distance_missing = scaled_distance.isNull()
    return [
        *(F.col("service_type") == service for service in codes.SERVICE_TYPES),
        scaled_distance,
        F.log1p(scaled_distance),
        # When coordinates are missing, same-state and same-region flags act as a proxy for distance.
        is_distance_missing,
        is_distance_missing & (F.col("origin_state") == F.col("destination_state")),
        is_distance_missing & (F.col("origin_region") == F.col("destination_region")),
        times.is_weekend("created_date"),
        times.is_peak_season("created_date"),
        F.col("weight_lbs") > codes.HEAVY_PACKAGE_LBS,
    ]


def _train_test_split(
    inputs: DataFrame, cutoff: datetime, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Materialize IDs, features and `columns`, then split into packages created before and on or after `cutoff`."""
    is_before_cutoff = (F.col("created_at") < times.timestamp_literal(cutoff)).alias(
        "is_past"
    )
    df = materialize(
        inputs.select("package_id", "features", *columns, is_before_cutoff)
    )
    return df.filter("is_past").drop("is_past"), df.filter("NOT is_past").drop(
        "is_past"
    )
