"""Declarative data quality checks and their runner.

All row-level checks of a table, together with its first uniqueness check, share one scan and one
aggregation. Nulls fail only the `not_null` check.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import case_when, or_zero
from parcelhouse.operators.joins import look_up, union_by_name
from parcelhouse.operators.sieve import flag_possible_duplicates


@dataclass(frozen=True)
class Check:
    """A constraint on a column or table. A check with severity 'warn' never fails a run.

    A uniqueness check with `sift` first finds candidate duplicates in a separate scan and shuffles only
    those values. The extra scan is worthwhile for long keys in large materialised tables.
    """

    test: str
    column: str = "*"
    arguments: tuple = ()
    severity: str = "fail"
    sift: bool = False


Suites = Mapping[str, Sequence[Check]]


def exists(column: str) -> Check:
    """Check that the column exists in the table."""
    return Check("exists", column)


def row_count(min_rows: int, max_rows: int) -> Check:
    """Check that the row count is within the inclusive bounds."""
    return Check("row_count", arguments=(min_rows, max_rows))


def unique(column: str, sift: bool = False) -> Check:
    """Check that the column has no duplicate values."""
    return Check("unique", column, sift=sift)


def not_null(*columns: str) -> list[Check]:
    """Return a not-null check for each column."""
    return [Check("not_null", column) for column in columns]


def key(*columns: str, sift: bool = False) -> list[Check]:
    """Return uniqueness and not-null checks for each column individually, not as a composite key."""
    return [*(unique(column, sift) for column in columns), *not_null(*columns)]


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Check that every value exactly matches one of `values`."""
    return Check("accepted_values", column, tuple(values))


def between(column: str, min_value: float, max_value: float) -> Check:
    """Check that every value is within the inclusive bounds."""
    return Check("between", column, (min_value, max_value))


def relationships(
    column: str, parent_table: str, parent_column: str, severity: str = "fail"
) -> Check:
    """Check referential integrity: every value must exist in the parent table's column."""
    return Check("relationships", column, (parent_table, parent_column), severity)


def run_checks(suites: Suites, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run each suite against the table of the same name and return one row per check.

    `offending_rows` counts failing rows. `failures` does too, except that for `unique` it counts distinct
    duplicated values. For table-level checks both are 0 or 1.
    """
    results = []
    for model, checks in suites.items():
        extra_unique_checks = [check for check in checks if check.test == "unique"][1:]
        batches = [
            [check for check in checks if check not in extra_unique_checks],
            *([check] for check in extra_unique_checks),
        ]
        results += [_run_check_batch(model, batch, tables) for batch in batches]

    test = F.col("test")
    total_rows = F.col("total_rows")
    row_count_out_of_range = ~total_rows.between(F.col("bounds")[0], F.col("bounds")[1])
    table_level_cases = [
        (test == "exists", F.col("missing")),
        (test == "row_count", row_count_out_of_range),
    ]
    offending_rows = F.coalesce(
        case_when(table_level_cases).cast("bigint"), or_zero("rows")
    )
    failures = F.when(test == "unique", F.col("groups")).otherwise(offending_rows)
    return (
        union_by_name(results)
        .select(F.inline(F.arrays_zip("check", "offences")), total_rows)
        .select("check.*", "offences.*", total_rows)
        .select(
            "model",
            "column_name",
            test,
            failures.alias("failures"),
            offending_rows.alias("offending_rows"),
            total_rows,
            F.when(failures == 0, "pass").otherwise(F.col("severity")).alias("status"),
        )
    )


def all_passed(results: DataFrame) -> bool:
    """Return whether the `run_checks` results contain no failures. Warnings are ignored."""
    return results.filter(F.col("status") == "fail").isEmpty()


def _run_check_batch(
    model: str, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row listing the checks and their failing row and group counts. Supports at most one uniqueness check."""
    df = tables[model]
    # Add missing columns as nulls so that the remaining checks can still be reported.
    missing_columns = {check.column for check in checks} - {"*", *df.columns}
    df = df.withColumns({name: F.lit(None).cast("string") for name in missing_columns})
    for check in checks:
        if check.test == "relationships":
            parent_table, parent_column = check.arguments
            parent_keys = (
                tables[parent_table]
                .select(F.col(parent_column).alias(check.column))
                .distinct()
            )
            df = look_up(
                df,
                parent_keys.withColumn(_parent_flag_name(check), F.lit(True)),
                check.column,
            )
        elif check.sift:
            df = flag_possible_duplicates(df, check.column, "_repeats")

    group_counts = df.groupBy(
        *(_checked_value(check) for check in checks if check.test == "unique")
    ).agg(
        F.count("*").alias("size"),
        *(
            _count_failing_rows(check).alias(f"_{index}")
            for index, check in enumerate(checks)
        ),
    )
    sum_exprs = (
        f"struct(sum(_{index}) AS rows, count_if(_{index} > 0) AS groups)"
        for index in range(len(checks))
    )
    totals = group_counts.selectExpr(
        f"array({', '.join(sum_exprs)}) AS offences",
        "coalesce(sum(size), 0) AS total_rows",
    )
    return totals.withColumn(
        "check", _checks_to_literal(model, checks, missing_columns)
    )


def _checked_value(check: Check) -> Column:
    """Return the column to check. With `sift`, values known to be unique become null and so pass the check."""
    return (
        F.when(F.col("_repeats"), F.col(check.column))
        if check.sift
        else F.col(check.column)
    )


def _count_failing_rows(check: Check) -> Column:
    """Build an aggregate that counts failing rows per group. For `unique`, each group is one column value."""
    value = _checked_value(check)
    match check.test:
        case "unique":
            return F.nullif(F.count(value), F.lit(1))
        case "not_null":
            return F.count_if(value.isNull())
        case "accepted_values":
            return F.count_if(~value.isin(*check.arguments))
        case "between":
            return F.count_if(~value.between(*check.arguments))
        case "relationships":
            return F.count_if(value.isNotNull() & F.isnull(_parent_flag_name(check)))
        case "exists" | "row_count":
            return F.lit(0)
    raise ValueError(f"There is no check named {check.test!r}.")


def _parent_flag_name(check: Check) -> str:
    return "_".join((check.column, "in", *check.arguments))


def _checks_to_literal(
    model: str, checks: Sequence[Check], missing_columns: set[str]
) -> Column:
    """Encode the check metadata as a literal array of structs."""
    fields = "model string, column_name string, test string, severity string, missing boolean, bounds array<bigint>"
    check_metadata = [
        {
            "model": model,
            "column_name": check.column,
            "test": check.test,
            "severity": check.severity,
            "missing": check.column in missing_columns,
            "bounds": check.arguments if check.test == "row_count" else None,
        }
        for check in checks
    ]
    return F.from_json(F.lit(json.dumps(check_metadata)), f"array<struct<{fields}>>")
