"""Column helpers for null handling, rates, conditional mapping and distances."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def fill_null(column: Column | str, default: object) -> Column:
    return F.coalesce(column, F.lit(default))


def or_zero(column: Column | str) -> Column:
    return fill_null(column, 0)


def is_finite(column: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(column) < float("inf")


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows where `condition` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def on_time_rate() -> Column:
    """Aggregate to the on-time rate of packages that have an actual delivery date."""
    return share(F.col("is_on_time"))


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def decode(
    code: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up a code in a small static mapping, without a join."""
    return case_when(((code == key, value) for key, value in mapping.items()), default)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def great_circle_miles(start_prefix: str, end_prefix: str) -> Column:
    """Compute the haversine distance in miles from the `<prefix>_latitude` and `<prefix>_longitude` columns.

    Returns null if any coordinate is null or not finite.
    """
    start_latitude = F.radians(f"{start_prefix}_latitude")
    end_latitude = F.radians(f"{end_prefix}_latitude")
    sin_half_dlat = F.sin((end_latitude - start_latitude) / 2)
    sin_half_dlon = F.sin(
        (F.radians(f"{end_prefix}_longitude") - F.radians(f"{start_prefix}_longitude"))
        / 2
    )
    haversine = (
        sin_half_dlat**2
        + F.cos(start_latitude) * F.cos(end_latitude) * sin_half_dlon**2
    )
    return F.nanvl(2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(haversine)), F.lit(None))
