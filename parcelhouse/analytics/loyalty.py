"""Sender retention by the delivery outcome of each sender's first package."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import case_when, or_zero
from parcelhouse.functions.times import date_literal
from parcelhouse.operators.current import first_row
from parcelhouse.operators.joins import prepare_for_skew_join

# Statuses that take precedence over on-time or late when classifying a first package's outcome.
PROBLEM_STATUSES = ("lost", "returned", "exception")


def compute_repeat_business(
    packages: DataFrame, as_of: datetime, follow_up_days: int = 90
) -> DataFrame:
    """Compute repeat senders and revenue by the cohort month and outcome of each sender's first package.

    The follow-up window starts the day after that package's estimated delivery. Senders whose window is still
    open are excluded because they would bias the rate downward. Skewed senders are partially aggregated before
    every shuffle except the join's, where Spark splits the skewed partitions.
    """
    sender_key = "sender_customer_id"
    status = F.col("status")
    is_on_time = F.col("is_on_time")
    shipments = packages.filter(F.col(sender_key).isNotNull())
    outcome = case_when(
        [
            (status.isin(*PROBLEM_STATUSES), status),
            (is_on_time, "on_time"),
            (~is_on_time, "late"),
        ],
        "unknown",
    )
    package_outcomes = shipments.select(
        sender_key,
        "created_at",
        "package_id",
        "estimated_delivery_date",
        outcome.alias("outcome"),
    )
    first_packages = first_row(
        package_outcomes, [sender_key], ["created_at", "package_id"]
    ).select(
        sender_key,
        F.trunc("created_at", "month").alias("cohort_month"),
        "outcome",
        F.col("package_id").alias("first_package_id"),
        F.col("estimated_delivery_date").alias("due"),
    )
    first_packages = first_packages.filter(
        F.date_add("due", follow_up_days) < date_literal(as_of)
    )

    is_subsequent = F.col("package_id") != F.col("first_package_id")
    is_repeat = is_subsequent & F.datediff("created_date", "due").between(
        1, follow_up_days
    )
    by_sender = shipments.join(
        prepare_for_skew_join(first_packages), sender_key
    ).groupBy(sender_key, "cohort_month", "outcome")
    by_sender = by_sender.agg(
        F.count_if(is_repeat).alias("packages"),
        F.sum(F.when(is_repeat, F.col("shipping_cost"))).alias("revenue"),
    )
    repeat_sender_count = F.count_if(F.col("packages") > 0)
    return by_sender.groupBy("cohort_month", "outcome").agg(
        F.count("*").alias("senders"),
        repeat_sender_count.alias("repeat_senders"),
        (repeat_sender_count / F.count("*")).alias("repeat_rate"),
        F.sum("packages").alias("repeat_packages"),
        or_zero(F.sum("revenue")).alias("repeat_revenue"),
    )
