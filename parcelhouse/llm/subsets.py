"""Filter and sample text tables while minimising the amount of text shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.joins import apply_join_strategy


def filter_by_flag(
    df: DataFrame, flags: DataFrame, join_key: str, condition: Column
) -> DataFrame:
    """Keep rows whose flags satisfy `condition`. `flags` must be materialised, with one row per `join_key` in `df`.

    Uses a semi join on the matching keys or an anti join on the non-matching keys, whichever set is smaller.
    """
    n_matches, total = flags.agg(F.count_if(condition), F.count("*")).first()
    if 2 * n_matches <= total:
        filtered = df.join(
            apply_join_strategy(flags.filter(condition).select(join_key), n_matches),
            join_key,
            "left_semi",
        )
    else:
        filtered = df.join(
            apply_join_strategy(
                flags.filter(~condition).select(join_key), total - n_matches
            ),
            join_key,
            "left_anti",
        )
    return filtered.select(*df.columns)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows by hash, so the result is independent of row order and partitioning."""
    total = max(df.count(), 1)
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter(F.pmod(row_hash, F.lit(total)) < 2 * limit)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(limit)
    )
