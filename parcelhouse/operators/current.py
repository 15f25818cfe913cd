"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.joins import apply_join_strategy, prepare_for_skew_join
from parcelhouse.operators.sieve import flag_possible_duplicates
from parcelhouse.sources.schemas import LOADED_AT


def last_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by `order`.

    Ties are broken by the greatest values in the remaining columns, with nulls lowest, so the result does
    not depend on input order or partitioning. Using an aggregate instead of a window lets each task keep
    one candidate per key before the shuffle, regardless of how many duplicates a key has.
    """
    return _select_row_per_key("max", rows, keys, order)


def first_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key when sorted by `order`; the counterpart of `last_row`."""
    return _select_row_per_key("min", rows, keys, order)


def current_rows(
    raw: DataFrame, through: str | None = None, sift: bool = False
) -> DataFrame:
    """Return the most recently loaded row for each non-null id in a raw table whose first column is the id.

    `through` names the last column the caller needs. Later columns could only break ties between
    rows that match on all earlier ones, so they are pruned from the scan and the shuffle.

    With `sift`, possibly duplicated ids are identified first, so nearly all other rows skip the shuffle.
    This helps when duplicates are rare and the next step does not shuffle by id.
    """
    key = raw.columns[0]
    if through:
        raw = raw.drop(
            *(
                name
                for name in raw.columns[raw.columns.index(through) + 1 :]
                if name != LOADED_AT
            )
        )
    valid_rows = raw.filter(F.col(key).isNotNull())
    if not sift:
        return last_row(valid_rows, [key], [LOADED_AT])
    flagged = flag_possible_duplicates(valid_rows, key, "_repeats")
    maybe_duplicate = F.col("_repeats")
    unique, possible_duplicates = (
        flagged.filter(cond).drop("_repeats")
        for cond in (~maybe_duplicate, maybe_duplicate)
    )
    return unique.unionByName(last_row(possible_duplicates, [key], [LOADED_AT]))


def get_loads_for_matching_ids(raw: DataFrame, condition: Column) -> DataFrame:
    """Return all loads of each id that matches `condition` in any load, since the match may not be the latest.

    Both the condition and the range of matching ids are pushed down to the scans, so a lookup skips most of the table.
    """
    key = raw.columns[0]
    ids = raw.filter(condition).select(key)
    count, min_id, max_id = ids.agg(F.count(key), F.min(key), F.max(key)).first()
    return raw.filter(F.col(key).between(min_id, max_id)).join(
        apply_join_strategy(ids, count), key, "left_semi"
    )


def get_distinct_ids(raw: DataFrame) -> DataFrame:
    """Return the distinct non-null ids of a raw table."""
    key = raw.columns[0]
    return raw.select(key).filter(F.col(key).isNotNull()).distinct()


def get_rows_with_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return all rows with a duplicated id, treating nulls as equal. Finding those ids reads only the id column."""
    key = raw.columns[0]
    duplicate_ids = (
        raw.groupBy(F.col(key).alias("_id")).count().filter(F.col("count") > 1)
    )
    return raw.join(
        prepare_for_skew_join(duplicate_ids),
        F.col(key).eqNullSafe(F.col("_id")),
        "left_semi",
    )


def _select_row_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    columns = rows.columns
    sort_fields = ", ".join(
        f"`{name}`" for name in dict.fromkeys([*order, *columns]) if name not in keys
    )
    deduplicated = rows.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({sort_fields})) AS _row")
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns)
    )
