"""Data profiling for tables as loaded. Each profile scans the columns it needs once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.codes import CUSTOMER_TYPES, FACILITY_TYPES
from parcelhouse.functions.measures import is_finite, or_zero
from parcelhouse.operators.distributions import compute_frequencies
from parcelhouse.operators.joins import cross_join_summaries
from parcelhouse.operators.ordering import page


def count_nulls_per_column(df: DataFrame, table: str) -> DataFrame:
    """Count the nulls in each column. NaN also counts as null in double columns."""
    null_counts = []
    for name, data_type in df.dtypes:
        is_missing = (
            F.isnull(name) | F.isnan(name) if data_type == "double" else F.isnull(name)
        )
        null_counts.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(is_missing).alias("null_rows"),
            )
        )
    return (
        df.agg(F.array(*null_counts).alias("counts"), F.count("*").alias("total_rows"))
        .select(F.lit(table).alias("table_name"), F.inline("counts"), "total_rows")
        .withColumn("null_share", F.try_divide("null_rows", "total_rows"))
    )


def count_duplicate_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Count duplicate rows beyond the first per id. Null ids are treated as a single key."""
    total_rows = or_zero(F.sum("count"))
    distinct_keys = F.count("*")
    return (
        raw_df.groupBy(raw_df.columns[0])
        .count()
        .agg(
            F.lit(table).alias("table_name"),
            total_rows.alias("total_rows"),
            distinct_keys.alias("distinct_keys"),
            (total_rows - distinct_keys).alias("duplicate_rows"),
        )
    )


def value_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Return the row count for each non-null value in `columns` and its share of that column's non-null rows."""
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    # Small enough to broadcast: one row per profiled column.
    totals = F.broadcast(
        counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    )
    return counts.join(totals, "column_name").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "value",
        "row_count",
        (F.col("row_count") / F.col("total")).alias("share"),
    )


def get_top_states(customers: DataFrame, limit: int) -> DataFrame:
    """Return the states with the most staged customers."""
    state_counts = (
        customers.groupBy(F.col("address_state").alias("state"))
        .agg(F.count("*").alias("customers"))
        .dropna()
    )
    return page(
        state_counts.withColumn("fewer", -F.col("customers")), ["fewer", "state"], limit
    ).drop("fewer")


def package_measures(packages: DataFrame, events: DataFrame) -> DataFrame:
    """Compute frequency distributions of finite package weights and of event rows per package."""
    finite_weights = packages.filter(is_finite(F.col("weight_lbs")))
    event_counts = events.groupBy("package_id").agg(
        F.count("*").alias("events_per_package")
    )
    return compute_frequencies(finite_weights, "weight_lbs").unionByName(
        compute_frequencies(event_counts, "events_per_package")
    )


def summarize_staged_tables(
    packages: DataFrame, customers: DataFrame, events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row of summary counts for the four staged tables."""

    def count_by_value(
        df: DataFrame, total_alias: str, column: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        count_exprs = (
            F.count_if(F.col(column) == value).alias(name)
            for value, name in aliases.items()
        )
        return df.agg(F.count("*").alias(total_alias), *count_exprs)

    status_aliases = {
        "delivered": "delivered",
        "in_transit": "in_transit",
        "exception": "exceptions",
    }
    summaries = (
        count_by_value(packages, "total_packages", "status", status_aliases),
        count_by_value(
            customers,
            "total_customers",
            "customer_type",
            {kind: f"{kind}_customers" for kind in CUSTOMER_TYPES},
        ),
        events.agg(F.count("*").alias("total_events")),
        count_by_value(
            locations,
            "total_locations",
            "location_type",
            {kind: f"{kind}s" for kind in FACILITY_TYPES},
        ),
    )
    package_columns, customer_columns, event_columns, location_columns = (
        summary.columns for summary in summaries
    )
    return cross_join_summaries(*summaries).select(
        *package_columns,
        F.try_divide(100 * F.col("delivered"), "total_packages").alias("delivered_pct"),
        *customer_columns,
        *event_columns,
        F.try_divide("total_events", "total_packages").alias("events_per_package"),
        *location_columns,
    )
