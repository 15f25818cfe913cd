"""Per-customer metrics for sent and received packages, and the history of customer attributes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import (
    alias_columns,
    on_time_rate,
    fill_null,
    or_zero,
    share,
)
from parcelhouse.functions.times import (
    END_OF_TIME,
    date_literal,
    days_between,
    in_last_days,
)
from parcelhouse.operators.current import last_row
from parcelhouse.operators.ordering import MIN_SLICE_ROWS, SlicedOrder
from parcelhouse.plans.staging import CUSTOMER_RULES
from parcelhouse.sources.schemas import LOADED_AT

# A change to any of these attributes starts a new version of a customer.
TRACKED_ATTRIBUTES = ("customer_type", "name", "tier", "is_active")


def customer_metrics(
    customers: DataFrame, packages: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute lifetime and recent metrics for every staged customer, including those who never shipped.

    Packages are aggregated per customer before the joins, so high-volume senders do not cause join skew.
    """
    cost = F.col("shipping_cost")
    service = F.col("service_type")
    in_30_days, in_90_days = (
        in_last_days("created_at", days, as_of) for days in (30, 90)
    )
    sent_totals = {
        "lifetime_packages_sent": F.count("*"),
        "lifetime_spend": F.sum(cost),
        "avg_order_value": F.avg(cost),
        "packages_sent_30d": F.count_if(in_30_days),
        "spend_30d": F.sum(F.when(in_30_days, cost)),
        "packages_sent_90d": F.count_if(in_90_days),
        "spend_90d": F.sum(F.when(in_90_days, cost)),
        "pct_express": share(service == "EXPRESS"),
        "pct_next_day": share(service == "NEXT_DAY"),
        "pct_ground": share(service == "GROUND"),
    }
    received_totals = {
        "lifetime_packages_received": F.count("*"),
        "packages_received_30d": F.count_if(in_30_days),
    }

    sent = packages.groupBy(F.col("sender_customer_id").alias("customer_id")).agg(
        *alias_columns(sent_totals),
        on_time_rate().alias("on_time_rate"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    received = (
        packages.filter(F.col("status") == "delivered")
        .groupBy(F.col("recipient_customer_id").alias("customer_id"))
        .agg(*alias_columns(received_totals))
    )
    order_span_days = days_between("first_order_at", "last_order_at")
    return (
        customers.join(sent, "customer_id", "left")
        .join(received, "customer_id", "left")
        .select(
            "customer_id",
            *TRACKED_ATTRIBUTES,
            F.col("created_at").alias("customer_created_at"),
            *(or_zero(name).alias(name) for name in sent_totals),
            "on_time_rate",
            "first_order_at",
            "last_order_at",
            *(or_zero(name).alias(name) for name in received_totals),
            days_between("last_order_at", date_literal(as_of)).alias(
                "days_since_last_order"
            ),
            F.try_divide(order_span_days, F.col("lifetime_packages_sent") - 1).alias(
                "avg_days_between_orders"
            ),
        )
    )


def build_customer_history(
    customers: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Build SCD Type 2 history from raw customer loads, with numbered versions and contiguous validity periods.

    A load starts a new version when its tracked attributes differ from those of the previous load.
    """
    load_order = SlicedOrder.plan(customers, [LOADED_AT], "customer_id", min_slice_rows)
    attributes = F.struct(
        *(CUSTOMER_RULES[name](name).alias(name) for name in TRACKED_ATTRIBUTES)
    )
    loads = last_row(customers, ["customer_id", LOADED_AT], []).select(
        "customer_id", LOADED_AT, "created_at", attributes.alias("attributes")
    )
    loads = load_order.with_previous(loads, "before", F.col("attributes"))
    changes = loads.filter(~F.col("attributes").eqNullSafe(F.col("before")))
    versions = load_order.with_next(
        load_order.with_position(changes, "version"), "ends_at", F.col(LOADED_AT)
    )
    valid_from = F.when(
        F.col("version") == 1, F.least("created_at", LOADED_AT)
    ).otherwise(F.col(LOADED_AT))
    return versions.select(
        "customer_id",
        "version",
        "attributes.*",
        valid_from.alias("valid_from"),
        fill_null("ends_at", END_OF_TIME).alias("valid_to"),
        F.col("ends_at").isNull().alias("is_current"),
    )
