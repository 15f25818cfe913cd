"""Daily job that builds and tests the staging, dimension, fact and feature tables."""

from collections.abc import Collection
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.jobs.incremental import upsert_newer_rows, get_high_water_mark
from parcelhouse.jobs.models import (
    PUBLISHED_MODELS,
    get_model_layer,
    define_warehouse_models,
    select_with_upstream,
)
from parcelhouse.jobs.quality import CheckRun, record_checks
from parcelhouse.jobs.staging import with_transformed_at
from parcelhouse.operators.joins import union_by_name
from parcelhouse.operators.sieve import flag_possible_duplicates
from parcelhouse.quality import suites
from parcelhouse.session import background, small_splits
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.scratch import scratch_path
from parcelhouse.sources.tables import Layout, Table, make_run_marker


def get_model_table(
    spark: SparkSession, root: str, name: str, layout: Layout = Layout()
) -> Table:
    """Return the model's table, located at `<root>/<layer>/<name>`."""
    return Table(spark, f"{root}/{get_model_layer(name)}/{name}", layout)


def build_models(
    raw: RawTables,
    root: str,
    run_time: datetime,
    selection: Collection[str] = (),
    incremental: bool = False,
    full_refresh: bool = False,
) -> dict[str, DataFrame]:
    """Build all models, or a selection and its upstream dependencies, and return their DataFrames by name.

    Each model starts as soon as its inputs are written. Tables are committed with a run time marker,
    so retrying the same call after a failure skips completed tables and builds the rest. With
    `incremental`, fact tables only upsert rows newer than their high-water mark. `full_refresh`
    rebuilds every table from scratch, including completed ones.
    """
    spark = raw.spark
    run_marker = make_run_marker("build", run_time)
    models = define_warehouse_models(spark, run_time)
    futures: dict[str, Future[DataFrame]] = {}

    def build_model(name: str) -> DataFrame:
        model = models[name]
        table = get_model_table(spark, root, name, model.layout)
        input_dfs = [
            futures[source].result() if source in models else raw[source]
            for source in model.inputs
        ]
        already_built = run_marker.items() <= table.version().marks.items()
        if full_refresh or not already_built:
            df = model.plan(*input_dfs)
            if get_model_layer(name) == "staging":
                df = with_transformed_at(df, run_time)
            if incremental and model.increment and not full_refresh:
                key, time_column = model.increment
                upsert_newer_rows(
                    table,
                    df,
                    key,
                    time_column,
                    get_high_water_mark(table, time_column),
                    run_marker,
                )
            else:
                table.replace(df, run_marker, model.grouped)
        return table.read()

    with small_splits(spark), background(spark) as submit:
        for name in select_with_upstream(models, selection or models):
            futures[name] = submit(build_model, name)
    return {name: future.result() for name, future in futures.items()}


def build_scratch_warehouse(
    raw: RawTables, run_time: datetime, selection: Collection[str] = PUBLISHED_MODELS
) -> str:
    """Build the selected models in a new directory in the cluster's shared scratch space and return its path."""
    root = scratch_path(raw.spark, "warehouse")
    build_models(raw, root, run_time, selection)
    return root


def check_models(
    raw: RawTables, model_dfs: dict[str, DataFrame], root: str, run_time: datetime
) -> CheckRun:
    """Run the tests declared for the built models and their sources, writing results to `<root>/test_results`."""
    tables = model_dfs | {
        f"raw_{source}": raw[source]
        for source in suites.RAW_IDS
        if f"stg_{source}" in model_dfs
    }
    declared_checks = (
        suites.SOURCE_TESTS | suites.STAGING_TESTS | suites.WAREHOUSE_TESTS
    )
    applicable_checks = {
        name: checks for name, checks in declared_checks.items() if name in tables
    }
    return record_checks(
        applicable_checks, tables, f"{root}/test_results", "model_tests", run_time
    )


def build_table_inventory(model_dfs: dict[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct keys, null keys and date partitions in each published model's stored data."""

    def profile_table(name: str, date_column: str | None) -> DataFrame:
        df = model_dfs[name]
        key = df.columns[0]
        # Use a subquery, because a second distinct count in the same aggregation would multiply the shuffled rows.
        stored_days = (
            df.agg(F.count_distinct(date_column)).scalar()
            if date_column
            else F.lit(None).cast("bigint")
        )
        # Date-partitioned tables are the large ones, so shuffle only their potentially duplicated keys.
        flagged_df = (
            flag_possible_duplicates(df, key, "_repeats")
            if date_column
            else df.withColumn("_repeats", F.lit(True))
        )
        unique_key, possible_duplicate_key = (
            F.when(cond, F.col(key)) for cond in (~F.col("_repeats"), F.col("_repeats"))
        )
        return flagged_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(get_model_layer(name)).alias("layer"),
            F.count("*").alias("row_count"),
            (F.count(unique_key) + F.count_distinct(possible_duplicate_key)).alias(
                "distinct_keys"
            ),
            F.count_if(F.isnull(key)).alias("null_keys"),
        ).withColumn("stored_days", stored_days)

    return union_by_name(
        profile_table(name, date_column)
        for name, date_column in PUBLISHED_MODELS.items()
        if name in model_dfs
    )
