"""Dimension tables of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.codes import FACILITY_TYPES
from parcelhouse.functions import times
from parcelhouse.functions.measures import alias_columns, fill_null
from parcelhouse.functions.text import surrogate_key
from parcelhouse.operators.current import current_rows
from parcelhouse.plans.customers import TRACKED_ATTRIBUTES
from parcelhouse.sources.schemas import LOADED_AT, LOCATIONS

_CUSTOMER_METRIC_COLUMNS = """
    lifetime_packages_sent lifetime_spend avg_order_value packages_sent_30d spend_30d packages_sent_90d spend_90d
    pct_express pct_next_day on_time_rate lifetime_packages_received days_since_last_order avg_days_between_orders
""".split()


def customer_dimension(metrics: DataFrame) -> DataFrame:
    """Build one current, open-ended row per customer. See `build_customer_history` for earlier versions."""
    return metrics.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        *TRACKED_ATTRIBUTES,
        *_CUSTOMER_METRIC_COLUMNS,
        F.col("customer_created_at").alias("valid_from"),
        F.lit(times.END_OF_TIME).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def location_dimension(locations: DataFrame) -> DataFrame:
    """Return staged locations with a surrogate key and a flag for hubs and distribution centers."""
    return locations.select(
        surrogate_key("location_id").alias("location_key"),
        *(name for name in LOCATIONS if name != LOADED_AT),
        fill_null(F.col("location_type").isin(*FACILITY_TYPES), False).alias(
            "is_facility"
        ),
    )


def driver_dimension(raw_drivers: DataFrame) -> DataFrame:
    """Build the driver dimension from each driver's current record.

    Takes the raw table because `is_active` requires the raw status to be exactly 'active'.
    """
    drivers = current_rows(raw_drivers).drop(LOADED_AT)
    return drivers.select(
        surrogate_key("driver_id").alias("driver_key"),
        "driver_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        *drivers.columns[1:],
        F.col("status").eqNullSafe("active").alias("is_active"),
    ).withColumn("status", F.lower("status"))


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date` inclusive, in column `date_col`."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )


def date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension with ISO week numbers. The fiscal year is the calendar year."""
    date_col = "full_date"
    year = F.year(date_col).cast("bigint")
    quarter = F.quarter(date_col).cast("bigint")
    columns = {
        "date_key": times.date_key(date_col),
        date_col: F.col(date_col),
        "year": year,
        "quarter": quarter,
        "month": F.month(date_col).cast("bigint"),
        "month_name": F.date_format(date_col, "MMMM"),
        "week_of_year": F.weekofyear(date_col).cast("bigint"),
        "day_of_week": F.dayofweek(date_col).cast("bigint"),
        "day_name": F.date_format(date_col, "EEEE"),
        "is_weekend": times.is_weekend(date_col),
        "is_holiday": times.is_holiday(date_col),
        "fiscal_year": year,
        "fiscal_quarter": quarter,
        "prior_year_date": F.add_months(date_col, -12),
        "prior_month_date": F.add_months(date_col, -1),
        "prior_week_date": F.date_sub(date_col, 7),
    }
    return build_date_spine(
        spark, times.CALENDAR_START, times.CALENDAR_END, date_col
    ).select(*alias_columns(columns))
