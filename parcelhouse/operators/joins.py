"""Many-to-one joins, and helpers that combine results without a join.

Customers, locations and the other dimensions grow with the business, so nothing here is broadcast
without a size check. Spark broadcasts a side whose size is under its threshold, and otherwise shuffles
both and lets adaptive query execution (AQE) split skewed partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A million rows of a few dozen bytes make a hash table of about 100 MB.
BROADCAST_ROWS = 1_000_000

# One task can sort or group a million rows of a few hundred bytes in memory.
TASK_ROWS = 1_000_000

_PARTITION_COUNT_UPPER_BOUND = 2**24


def look_up(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join `table`, which must have one row per key. Null and unmatched keys get nulls."""
    return rows.join(prepare_for_skew_join(table), _normalize_join_keys(on), "left")


def look_up_nullable_key(
    rows: DataFrame, table: DataFrame, on: str, row_id: str
) -> DataFrame:
    """Left join like `look_up` on a key that is often null. Null-key rows are shuffled by `row_id` to avoid skew."""
    join_condition = F.col(on).isNotNull() & (F.coalesce(on, row_id) == F.col("_key"))
    return rows.join(
        prepare_for_skew_join(table.withColumnRenamed(on, "_key")),
        join_condition,
        "left",
    ).drop("_key")


def having_match(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `table` (left semi join)."""
    return _filter_by_keys(rows, table, _normalize_join_keys(on), "left_semi")


def lacking_match(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is null or missing from `table` (left anti join)."""
    return _filter_by_keys(rows, table, _normalize_join_keys(on), "left_anti")


def apply_join_strategy(df: DataFrame, row_count: int) -> DataFrame:
    """Add a join hint to a narrow DataFrame that will be joined with a much larger table.

    Up to `BROADCAST_ROWS` rows are broadcast, which avoids shuffling the large table. Larger inputs use a shuffled
    hash join, which shuffles the large table once without sorting it and lets Spark split skewed partitions.
    """
    return df.hint("broadcast" if row_count <= BROADCAST_ROWS else "shuffle_hash")


def repartition_if_large(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` if the estimated `row_count` would spill with the session's shuffle partition count."""
    required_partitions = row_count // TASK_ROWS + 1
    has_enough_partitions = required_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        rows if has_enough_partitions else rows.repartition(required_partitions, *keys)
    )


def key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a filter on the min/max range of `key` in `rows`. Predicate pushdown skips row groups outside the range."""
    key_type = rows.schema[key].dataType
    min_key, max_key = rows.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    return F.col(key).between(
        F.lit(min_key).cast(key_type), F.lit(max_key).cast(key_type)
    )


def prepare_for_skew_join(table: DataFrame) -> DataFrame:
    """Prepare the small side of a join so that AQE can split skewed partitions on the other side.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    grouped by the join key needs no shuffle, which silently disables the optimization. A no-op
    coalesce makes the planner discard that output partitioning without moving any data.
    """
    return table.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def select_and_rename(table: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in `column_mapping` and rename each to its mapped name."""
    return table.select(*column_mapping).toDF(*column_mapping.values())


def select_with_prefix(table: DataFrame, prefix: str, *columns: str) -> DataFrame:
    """Select the given columns as `<prefix>_<column>`, for a dimension role such as origin or sender."""
    return select_and_rename(table, {name: f"{prefix}_{name}" for name in columns})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def _filter_by_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(
        prepare_for_skew_join(table.select(*keys).distinct()), keys, how
    ).select(*rows.columns)


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
