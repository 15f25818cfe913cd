"""File exchange with external systems: backups, ordered scan replay exports and CSV code list imports."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators.ordering import MIN_SLICE_ROWS, SlicedOrder
from parcelhouse.plans.staging import EVENT_RULES, SCAN_ORDER, clean_current_rows
from parcelhouse.session import run_concurrently
from parcelhouse.sources import formats
from parcelhouse.sources.schemas import LOADED_AT, RAW_TABLES, to_ddl
from parcelhouse.sources.tables import replace_tables

CODE_LISTS = ("status_codes", "state_codes")

_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
    "multiLine": True,
}


def back_up(
    df: DataFrame,
    target_dir: str,
    file_formats: Collection[str] = tuple(formats.FORMAT_OPTIONS),
) -> dict[str, str]:
    """Export a DataFrame to one new directory per format and return the paths keyed by format."""
    for file_format in file_formats:
        formats.get_format_options(file_format)
    output_paths = {
        file_format: f"{target_dir}/{file_format}" for file_format in file_formats
    }
    run_concurrently(
        df.sparkSession,
        [
            partial(formats.export, df, path, name)
            for name, path in output_paths.items()
        ],
    )
    return output_paths


def export_replay(
    raw_events: DataFrame, path: str, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Number all current scans chronologically and write them to files whose names sort in that order.

    Each range partition is numbered and written by its own task. Returns the written rows.
    """
    scans = clean_current_rows(raw_events, EVENT_RULES, through="event_timestamp").drop(
        LOADED_AT
    )
    ordering = SlicedOrder.plan(raw_events, SCAN_ORDER, min_slice_rows=min_slice_rows)
    replay_df = ordering.with_position(scans, "replay_position").select(
        "replay_position", *scans.columns
    )
    replay_df.write.parquet(path)
    return raw_events.sparkSession.read.schema(replay_df.schema).parquet(path)


def load_code_lists(spark: SparkSession, csv_dir: str, raw_dir: str) -> None:
    """Overwrite both code tables in `raw_dir` from `<csv_dir>/<name>.csv`. Headers must match the schema."""
    code_tables = {
        name: spark.read.csv(
            f"{csv_dir}/{name}.csv",
            schema=to_ddl(RAW_TABLES[name]),
            **_STRICT_CSV_OPTIONS,
        )
        for name in CODE_LISTS
    }
    replace_tables(raw_dir, code_tables)
