"""Customer features: RFM value score, churn risk and segment."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import count_true, case_when
from parcelhouse.functions.times import timestamp_literal
from parcelhouse.operators.joins import select_and_rename


@dataclass(frozen=True)
class ValueThresholds:
    """Recency, frequency and monetary (RFM) thresholds. Each component scores 1 plus the number of thresholds met."""

    idle_days_at_most: tuple[int, ...]
    packages_at_least: tuple[int, ...]
    spend_at_least: tuple[int, ...]

    def score(
        self, days_inactive: Column, package_count: Column, spend: Column
    ) -> Column:
        """Return the mean of the three RFM scores. Customers with no orders meet no recency threshold."""
        thresholds_met = count_true(
            [
                *(days_inactive <= threshold for threshold in self.idle_days_at_most),
                *(package_count >= threshold for threshold in self.packages_at_least),
                *(
                    round_to_cents(spend) >= threshold
                    for threshold in self.spend_at_least
                ),
            ]
        )
        return (3 + thresholds_met) / 3


@dataclass(frozen=True)
class ChurnThresholds:
    """Churn risk by days since the last order. List thresholds in descending order; the first one exceeded applies."""

    after_idle_days: Mapping[int, float]
    active: float
    never_ordered: float | None = None

    def risk(self, days_inactive: Column) -> Column:
        risk_cases = [
            (days_inactive > threshold, risk)
            for threshold, risk in self.after_idle_days.items()
        ]
        return case_when(
            [(days_inactive.isNull(), self.never_ordered), *risk_cases], self.active
        )


VALUE_THRESHOLDS = ValueThresholds(
    (7, 30, 90, 180), (3, 10, 20, 50), (100, 500, 1000, 5000)
)
CHURN_THRESHOLDS = ChurnThresholds(
    {180: 0.85, 90: 0.6, 60: 0.4, 30: 0.2}, active=0.05, never_ordered=0.9
)

# Maps customer metric columns to feature names.
_FEATURE_NAMES = {
    "customer_id": "customer_id",
    "customer_type": "customer_type",
    "tier": "tier",
    "packages_sent_30d": "total_packages_30d",
    "packages_sent_90d": "total_packages_90d",
    "lifetime_packages_sent": "total_packages_all_time",
    "spend_30d": "total_spend_30d",
    "spend_90d": "total_spend_90d",
    "lifetime_spend": "total_spend_all_time",
    "avg_order_value": "avg_order_value",
    "pct_express": "pct_express_shipments",
    "pct_next_day": "pct_next_day_shipments",
    "pct_ground": "pct_ground_shipments",
    "on_time_rate": "pct_on_time_deliveries",
    "avg_days_between_orders": "avg_days_between_orders",
    "days_since_last_order": "days_since_last_order",
}


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents so that floating-point summation order cannot affect threshold comparisons."""
    return F.round(amount, 2)


def customer_segments(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Rename customer metrics to feature names and add the preferred service, value score, churn risk and segment."""
    days_inactive = F.col("days_since_last_order")
    recent_packages = F.col("total_packages_90d")
    recent_spend = F.col("total_spend_90d")
    lifetime_spend = round_to_cents(F.col("total_spend_all_time"))
    preferred_service = case_when(
        [
            (F.col("pct_next_day_shipments") >= 0.5, "premium"),
            (F.col("pct_express_shipments") >= 0.3, "express_preferred"),
        ],
        "standard",
    )
    segment = case_when(
        [
            ((lifetime_spend >= 10_000) & (recent_packages >= 20), "champion"),
            ((lifetime_spend >= 5_000) & (days_inactive <= 30), "loyal"),
            (round_to_cents(recent_spend) >= 1_000, "potential_loyalist"),
            (days_inactive <= 30, "recent"),
            ((days_inactive > 90) & (lifetime_spend >= 1_000), "at_risk"),
            (days_inactive > 180, "lost"),
            (F.col("total_packages_all_time") <= 1, "new"),
        ],
        "regular",
    )
    return select_and_rename(metrics, _FEATURE_NAMES).withColumns(
        {
            "preferred_service_tier": preferred_service,
            "customer_value_score": VALUE_THRESHOLDS.score(
                days_inactive, recent_packages, recent_spend
            ),
            "churn_risk_score": CHURN_THRESHOLDS.risk(days_inactive),
            "customer_segment": segment,
            "_computed_at": timestamp_literal(as_of),
        }
    )
