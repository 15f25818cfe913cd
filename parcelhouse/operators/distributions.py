"""Exact summary statistics for numeric measures.

Summaries take a frequency table: one row per `measure` and distinct `value`, with its number of `occurrences`.
This collapses even a heavily skewed value into a single row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import decode, or_zero
from parcelhouse.operators.ordering import MIN_SLICE_ROWS, SlicedOrder
from parcelhouse.sources.scratch import materialize


def compute_frequencies(df: DataFrame, measure: str) -> DataFrame:
    """Count the occurrences of each non-null value in a numeric column."""
    values = df.select(
        F.lit(measure).alias("measure"), F.col(measure).cast("double").alias("value")
    )
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count("*").alias("occurrences"))
    )


def describe(
    frequencies: DataFrame,
    quantiles: Mapping[str, float],
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact interpolated quantiles per measure.

    Spark's exact percentile collects all distinct values in one task. To avoid that, a sliced running total
    assigns each value its rank range, and an aggregate selects the values at the target ranks.
    """
    frequencies = materialize(frequencies)
    value = F.col("value")
    occurrences = F.col("occurrences")
    total = F.col("value_count")
    means = frequencies.groupBy("measure").agg(
        F.sum(occurrences).alias("value_count"),
        (F.sum(value * occurrences) / F.sum(occurrences)).alias("mean_value"),
    )
    value_order = SlicedOrder.plan(frequencies, ["value"], "measure", min_slice_rows)
    # Safe to broadcast: one row per measure.
    ranked = value_order.with_sums(frequencies, {"up_to": occurrences}).join(
        F.broadcast(means), "measure"
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = (total - 1) * fraction
        lower, upper = (
            F.min(F.when(F.col("up_to") > rank, value))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    sum_of_squares = F.sum((value - F.col("mean_value")) ** 2 * occurrences)
    return ranked.groupBy("measure", "value_count", "mean_value").agg(
        F.sqrt(F.try_divide(sum_of_squares, total - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
        F.max(value).alias("max_value"),
    )


def compute_histograms(frequencies: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute the requested number of equal-width bins from min to max for each measure, including empty bins."""
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = frequencies.groupBy("measure").agg(
        (F.min("value") - margin).alias("low"),
        (F.max("value") + margin).alias("high"),
        decode(F.col("measure"), bins).cast("bigint").alias("bins"),
    )
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    bin_count = F.col("bins")
    bin_idx = F.least(
        F.floor((F.col("value") - low) * bin_count / range_width), bin_count - 1
    )
    # Safe to broadcast: one row per measure.
    binned = frequencies.join(F.broadcast(ranges), "measure").withColumn("bin", bin_idx)
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), bin_count - 1)))
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(
            "measure",
            "bin",
            (low + F.col("bin") * range_width / bin_count).alias("bin_start"),
            (low + (F.col("bin") + 1) * range_width / bin_count).alias("bin_end"),
        )
        .agg(or_zero(F.sum("occurrences")).alias("value_count"))
    )
