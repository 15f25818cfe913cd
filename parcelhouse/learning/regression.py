"""Training, persistence and scoring for generalized linear models.

With about a dozen features, each iteration aggregates the data into one small matrix, so training
parallelizes like a sum. It also uses no sampling, so the model does not depend on partitioning.
"""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.measures import is_finite
from parcelhouse.sources.files import Folder
from parcelhouse.sources.scratch import cached

# A small ridge penalty keeps the fit well defined when features are collinear or the classes are separable.
RIDGE_PENALTY = 1e-4

# Predictions are rounded to this many decimals to hide noise from floating-point summation order.
DECIMALS = 6


def assemble_feature_array(*columns: Column) -> Column:
    """Assemble columns into a `features` array, imputing 0 for null or non-finite values so no rows are dropped."""
    values = (column.cast("double") for column in columns)
    return F.array(
        *(F.when(is_finite(value), value).otherwise(0.0) for value in values)
    ).alias("features")


def train(train_df: DataFrame, family: str, model_dir: str, fallback: float) -> None:
    """Fit a model that predicts `label` from `features` and save it to a new directory.

    `family` is 'gaussian' or 'binomial'. If the training set is empty, the model always predicts `fallback`.
    """
    folder = Folder(train_df.sparkSession, model_dir)
    if folder.names():
        raise FileExistsError(
            f"{model_dir} is not empty; every model needs a new folder."
        )
    vectors = train_df.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    with cached(vectors):
        num_examples = vectors.count()
        if num_examples:
            GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
                vectors
            ).save(f"{model_dir}/model")
    folder.publish_text(
        "training.json",
        json.dumps({"family": family, "examples": num_examples, "fallback": fallback}),
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Score rows with the saved model, replacing `features` with `prediction`."""
    metadata = json.loads(Folder(df.sparkSession, model_dir).read_text("training.json"))
    if not metadata["examples"]:
        return df.withColumn("prediction", F.lit(metadata["fallback"])).drop("features")
    model = GeneralizedLinearRegressionModel.load(f"{model_dir}/model")
    return model.transform(df.withColumn("features", array_to_vector("features"))).drop(
        "features"
    )


def area_under_roc(
    predictions: DataFrame, label_column: str, score_column: str
) -> float | None:
    """Return the ROC AUC over the labeled rows, or None unless both classes are present."""
    labeled_df = predictions.select(
        F.col(label_column).cast("double").alias("label"),
        F.col(score_column).alias("score"),
    ).dropna()
    if labeled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labeled_df)


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: dict[str, float | None]
) -> None:
    """Write the holdout metrics to `metrics.json` in the model directory and log them."""
    Folder(spark, model_dir).publish_text("metrics.json", json.dumps(metrics))
    logging.getLogger(__name__).info("Held-out metrics of %s: %s", model_dir, metrics)
