"""Queries that return the records behind a failed check, for troubleshooting and remediation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.codes import MAX_PLAUSIBLE_TRANSIT_HOURS
from parcelhouse.operators.current import get_rows_with_duplicate_ids
from parcelhouse.operators.joins import lacking_match, union_by_name
from parcelhouse.sources.schemas import LOADED_AT

# Regex for a valid email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def find_rule_violations(
    deliveries: DataFrame, customers: DataFrame, locations: DataFrame, states: DataFrame
) -> DataFrame:
    """Find staged records that violate an amount, email, state or transit time rule. Nulls are not violations."""
    transit_hours = F.col("actual_transit_hours")
    package_rules = [
        ("positive_value", "weight_lbs", F.col("weight_lbs") < 0),
        ("positive_value", "shipping_cost", F.col("shipping_cost") < 0),
        (
            "transit_time_reasonable",
            "actual_transit_hours",
            ~transit_hours.between(0, MAX_PLAUSIBLE_TRANSIT_HOURS),
        ),
    ]
    package_violations = [
        F.when(
            is_violated,
            _violation_struct(rule, "packages", "package_id", number=column),
        )
        for rule, column, is_violated in package_rules
    ]

    def find_invalid_states(
        df: DataFrame, table: str, id_column: str, state_column: str
    ) -> DataFrame:
        valid_states = states.select(F.col("state_code").alias(state_column))
        unmatched_df = lacking_match(
            df.select(id_column, state_column).dropna(), valid_states, state_column
        )
        return unmatched_df.select(
            _violation_struct("valid_state", table, id_column, text=state_column)
        )

    invalid_emails = customers.filter(~F.col("email").rlike(rf"\A{EMAIL_PATTERN}\z"))
    violations = [
        deliveries.select(
            F.explode(F.array_compact(F.array(*package_violations))).alias("violation")
        ),
        invalid_emails.select(
            _violation_struct("valid_email", "customers", "customer_id", text="email")
        ),
        find_invalid_states(customers, "customers", "customer_id", "address_state"),
        find_invalid_states(locations, "locations", "location_id", "state"),
    ]
    return union_by_name(violations).select("violation.*")


def find_duplicate_ids(raw_df: DataFrame, table: str) -> DataFrame:
    """Return duplicate ids with their row, load and distinct payload counts. Null ids are treated as a single key."""
    id_column, *non_key_columns = raw_df.columns
    payload = F.struct(*(name for name in non_key_columns if name != LOADED_AT))
    by_id = get_rows_with_duplicate_ids(raw_df).groupBy(
        F.lit(table).alias("table_name"), F.col(id_column).alias("key_value")
    )
    return by_id.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(LOADED_AT).alias("load_count"),
        F.count_distinct(payload).alias("distinct_contents"),
    )


def find_packages_without_sender(
    packages: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the package rows whose sender id is null or missing from `customers`."""
    senders = customers.select(F.col("customer_id").alias("sender_customer_id"))
    return lacking_match(
        packages.select("package_id", "sender_customer_id", LOADED_AT),
        senders,
        "sender_customer_id",
    )


def find_orphan_customer_ids(packages: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ids referenced by `packages` but missing from `customers`, with sender and recipient row counts."""
    exploded_ids = F.posexplode(
        F.array("sender_customer_id", "recipient_customer_id")
    ).alias("role", "customer_id")
    is_sender = F.col("role") == 0
    count_exprs = (
        F.count_if(is_sender).alias("sender_rows"),
        F.count_if(~is_sender).alias("recipient_rows"),
    )
    reference_counts = (
        packages.select(exploded_ids).dropna().groupBy("customer_id").agg(*count_exprs)
    )
    return lacking_match(reference_counts, customers, "customer_id")


def _violation_struct(
    rule: str,
    table: str,
    id_column: str,
    text: str | None = None,
    number: str | None = None,
) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(text or number).alias("column_name"),
        F.col(id_column).alias("record_id"),
        (F.col(text) if text else F.lit(None)).cast("string").alias("text_value"),
        (F.col(number) if number else F.lit(None)).cast("double").alias("number_value"),
    ).alias("violation")
