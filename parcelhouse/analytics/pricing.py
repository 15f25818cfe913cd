"""Standard rate card pricing and billing audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import decode, case_when
from parcelhouse.functions.text import upper_code
from parcelhouse.operators.current import current_rows

BASE_FEE = 5.0

# Dimensional weight divisor: cubic inches per billable pound.
CUBIC_INCHES_PER_LB = 139

SERVICE_MULTIPLIERS = {"GROUND": 1.0, "EXPRESS": 2.5, "NEXT_DAY": 4.0, "FREIGHT": 0.8}

# Weight bands in ascending order: (exclusive lower bound in pounds, flat fee, rate per additional pound).
WEIGHT_BANDS = ((0, 3.0, 0.0), (1, 5.0, 0.0), (5, 8.0, 0.5), (20, 15.0, 0.3))


def compute_weight_cost(weight: Column) -> Column:
    """Return the weight-based component of the price, or null if the weight is not positive."""
    return case_when(
        (weight > lower_bound, flat_fee + rate * (weight - lower_bound))
        for lower_bound, flat_fee, rate in reversed(WEIGHT_BANDS)
    )


def audit_shipping_rates(raw_packages: DataFrame) -> DataFrame:
    """Compare each package's list price to its billed cost. Expects the raw table, before nulls are filled with 0."""
    weight = F.when(F.col("weight_lbs") > 0, F.col("weight_lbs"))
    dimensional_weight = (
        F.col("length_in")
        * F.col("width_in")
        * F.col("height_in")
        / CUBIC_INCHES_PER_LB
    )
    packages = current_rows(raw_packages, through="shipping_cost").withColumns(
        {
            "service_type": upper_code("service_type"),
            "billable_weight_lbs": F.when(
                weight.isNotNull(), F.greatest(weight, dimensional_weight)
            ),
        }
    )
    multiplier = decode(F.col("service_type"), SERVICE_MULTIPLIERS)
    list_price = (
        BASE_FEE + compute_weight_cost(weight) * F.col("billable_weight_lbs") / weight
    ) * multiplier
    return packages.select(
        "package_id",
        "service_type",
        "billable_weight_lbs",
        list_price.alias("list_price"),
        F.col("shipping_cost").alias("billed_cost"),
        F.try_divide("shipping_cost", list_price).alias("billed_ratio"),
    )
