"""Queries over the delivery fact table. Arguments are bound as literals, never interpolated into SQL."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import on_time_rate
from parcelhouse.functions.times import in_date_range
from parcelhouse.operators.ordering import page

MAX_PAGE_SIZE = 1_000

DELIVERY_COLUMNS = """
    package_id tracking_number sender_customer_id recipient_customer_id origin_location_id destination_location_id
    origin_state destination_state service_type status weight_lbs volume_cubic_in shipping_cost
    created_at estimated_delivery_date actual_delivery_date is_on_time transit_days
""".split()


@dataclass(frozen=True)
class DeliveryFilter:
    """Delivery filter criteria. Unset fields are ignored, codes match exactly and the creation date range is inclusive."""

    status: str | None = None
    service_type: str | None = None
    origin_state: str | None = None
    destination_state: str | None = None
    first_date: date | None = None
    last_date: date | None = None

    def condition(self) -> Column:
        condition = in_date_range("created_date", self.first_date, self.last_date)
        for name in ("status", "service_type", "origin_state", "destination_state"):
            if (value := getattr(self, name)) is not None:
                condition &= F.col(name) == value
        return condition


def find_delivery(facts: DataFrame, package_id: str) -> DataFrame:
    """Return the delivery for `package_id`, or an empty DataFrame if there is none."""
    return facts.filter(F.col("package_id") == package_id).selectExpr(*DELIVERY_COLUMNS)


def get_delivery_page(
    facts: DataFrame,
    filters: DeliveryFilter = DeliveryFilter(),
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Return one page of matching deliveries, newest first, with each row's position and the total match count."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"The limit must be from 1 to {MAX_PAGE_SIZE}, not {limit}.")
    if offset < 0:
        raise ValueError(f"The offset must not be negative, but is {offset}.")
    filtered_df = facts.filter(filters.condition()).selectExpr(*DELIVERY_COLUMNS)
    page_df = page(
        filtered_df.withColumn("age", -F.unix_micros("created_at")),
        ["age", "package_id"],
        limit,
        offset,
    )
    return page_df.drop("age").withColumn(
        "total_matches", filtered_df.agg(F.count("*")).scalar()
    )


def summarize_deliveries(
    facts: DataFrame, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Return one row of delivery KPIs for a range of creation dates."""
    return facts.filter(in_date_range("created_date", first_date, last_date)).agg(
        F.count("*").alias("total_packages"),
        F.count_if(F.col("status") == "delivered").alias("delivered_count"),
        F.count_if(F.col("status") == "in_transit").alias("in_transit_count"),
        on_time_rate().alias("on_time_rate"),
        F.avg("transit_days").alias("avg_transit_days"),
        F.sum("shipping_cost").alias("total_revenue"),
        F.avg("weight_lbs").alias("avg_weight_lbs"),
    )
