"""Package volume over time, with seasonal and year-over-year comparisons."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.measures import fill_null, or_zero
from parcelhouse.functions.times import is_weekend
from parcelhouse.operators.joins import look_up, select_and_rename
from parcelhouse.plans.dimensions import build_date_spine, date_dimension

# Seasonality multipliers for expected daily volume.
WEEKDAY_WEIGHT = 1.3
WEEKEND_WEIGHT = 0.6
FOURTH_QUARTER_WEIGHT = 1.5
LATE_NOVEMBER_WEIGHT = 2.0
HOLIDAY_WEIGHT = 1.8

# A holiday affects this many days before and after it, over which its weight decays linearly to half.
HOLIDAY_WINDOW_DAYS = 7

# Public holidays in 2024.
HOLIDAYS = (
    date(2024, 1, 1),
    date(2024, 1, 15),
    date(2024, 2, 19),
    date(2024, 5, 27),
    date(2024, 7, 4),
    date(2024, 9, 2),
    date(2024, 10, 14),
    date(2024, 11, 11),
    date(2024, 11, 28),
    date(2024, 12, 25),
)


def calendar_weight(date_col: str, holidays: Iterable[date] = HOLIDAYS) -> Column:
    """Return a date's expected volume relative to other dates. A holiday only affects dates in the same year."""
    base_weight = (
        F.when(is_weekend(date_col), WEEKEND_WEIGHT).otherwise(WEEKDAY_WEIGHT)
        * F.when(F.quarter(date_col) == 4, FOURTH_QUARTER_WEIGHT).otherwise(1.0)
        * F.when(
            (F.month(date_col) == 11) & (F.dayofmonth(date_col) >= 25),
            LATE_NOVEMBER_WEIGHT,
        ).otherwise(1.0)
    )

    def apply_holiday_weight(acc: Column, holiday: Column) -> Column:
        days_apart = F.abs(F.datediff(date_col, holiday))
        in_window = (days_apart <= HOLIDAY_WINDOW_DAYS) & (
            F.year(date_col) == F.year(holiday)
        )
        return F.when(
            in_window,
            acc * HOLIDAY_WEIGHT * (1 - days_apart / (2 * HOLIDAY_WINDOW_DAYS)),
        ).otherwise(acc)

    return F.aggregate(
        F.lit(list(holidays)).cast("array<date>"), base_weight, apply_holiday_weight
    )


def compare_volume_to_expected(
    packages: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare each day's package count to its calendar-weighted share of the period total."""
    daily_volume = (
        build_date_spine(packages.sparkSession, start_date, end_date, "created_date")
        .join(packages.groupBy("created_date").count(), "created_date", "left")
        .select("created_date", or_zero("count").alias("packages"))
        .withColumn("calendar_weight", calendar_weight("created_date"))
    )
    packages_per_weight = daily_volume.agg(
        F.sum("packages") / F.sum("calendar_weight")
    ).scalar()
    daily_volume = daily_volume.withColumn(
        "expected_packages", F.col("calendar_weight") * packages_per_weight
    )
    return daily_volume.withColumn(
        "volume_ratio", F.try_divide("packages", "expected_packages")
    )


def build_calendar_with_volume(packages: DataFrame) -> DataFrame:
    """Return the full date dimension with daily counts of created and delivered packages."""
    is_created_date = F.col("role") == 0
    daily_volume = (
        packages.select(
            F.posexplode(F.array("created_date", "actual_delivery_date")).alias(
                "role", "full_date"
            )
        )
        .groupBy("full_date")
        .agg(
            F.count_if(is_created_date).alias("packages_shipped"),
            F.count_if(~is_created_date).alias("packages_delivered"),
        )
    )
    calendar = date_dimension(packages.sparkSession)
    count_cols = (or_zero(name).alias(name) for name in daily_volume.columns[1:])
    return calendar.join(daily_volume, "full_date", "left").select(
        *calendar.columns, *count_cols
    )


def compute_monthly_service_levels(
    packages: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute volume, senders, revenue, on-time rate and year-over-year volume by month, service and sender tier."""
    month = F.trunc("created_date", "month").alias("month")
    # Pre-aggregate by sender to shrink the join and replace the distinct count with a regular count.
    by_sender = packages.groupBy(month, "service_type", "sender_customer_id").agg(
        F.count("*").alias("packages"),
        F.sum("shipping_cost").alias("revenue"),
        F.count_if("is_on_time").alias("on_time"),
        F.count("is_on_time").alias("dated"),
    )
    tiers = select_and_rename(
        customers, {"customer_id": "sender_customer_id", "tier": "tier"}
    )
    monthly_stats = (
        look_up(by_sender, tiers, "sender_customer_id")
        .groupBy("month", "service_type", fill_null("tier", "unknown").alias("tier"))
        .agg(
            F.sum("packages").alias("packages"),
            F.count("sender_customer_id").alias("senders"),
            F.sum("revenue").alias("revenue"),
            F.try_divide(F.sum("on_time"), F.sum("dated")).alias("on_time_rate"),
        )
    )
    month_window = Window.partitionBy("service_type", "tier", F.month("month"))
    prior_year_window = month_window.orderBy(F.year("month")).rangeBetween(-1, -1)
    monthly_stats = monthly_stats.withColumn(
        "prior_year_packages", or_zero(F.sum("packages").over(prior_year_window))
    )
    return monthly_stats.withColumn(
        "volume_vs_prior_year", F.try_divide("packages", "prior_year_packages")
    )
