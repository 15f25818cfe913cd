"""Tests for versioned tables, upserts, the checkpoint directory and lossless exports."""

import math
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from parcelhouse.jobs import exports
from parcelhouse.jobs.maintenance import compact
from parcelhouse.operators.upsert import upsert
from parcelhouse.sources import formats, layouts
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.scratch import materialize, get_checkpoint_dir, workspace
from parcelhouse.sources.tables import ConcurrentWriteError, Layout, Table
from tests.support import (
    assert_same_rows,
    at,
    days_read,
    create_df,
    collect_rows,
    make_scan_event,
    stopping_before,
)

SCHEMA = {"id": "string", "day": "date", "value": "bigint"}


def entries(spark, *rows: tuple[str, int | None, int]):
    """Create a DataFrame from (id, day of January 2024, value) tuples."""
    records = [
        {"id": key, "day": day and f"2024-01-{day:02}", "value": value}
        for key, day, value in rows
    ]
    return create_df(spark, records, SCHEMA)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    entries_table = Table(
        spark, f"{tmp_path}/entries", Layout("day", cluster_by=("id",), columns=SCHEMA)
    )
    return entries_table.replace(
        entries(
            spark, ("a", 1, 1), ("b", 1, 1), ("c", 2, 1), ("d", 3, 1), ("e", None, 1)
        )
    )


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    original_rows = collect_rows(table.read())
    with stopping_before("entries"):
        table.replace(entries(spark, ("z", 9, 9)))
    assert_same_rows(table.read(), original_rows)


def test_overwrite_can_read_from_target_table(spark, table):
    table.replace(table.read().filter("id = 'c'"))
    assert_same_rows(table.read(), entries(spark, ("c", 2, 1)))


def test_append_is_idempotent_per_writer_offset(spark, table):
    for writer, offset in [
        ("one", 0),
        ("one", 0),
        ("other", 0),
        ("one", 1),
        ("one", 0),
    ]:
        table.append(entries(spark, ("z", 1, 0)), {writer: offset})
    assert table.read().filter("id = 'z'").count() == 3


def test_upsert_moves_rows_and_rewrites_only_their_old_partitions(spark, table):
    unchanged_files = set(table.read(["2024-01-03"]).inputFiles())
    changes = [("a", 3, 2), ("c", 4, 2), ("e", 4, 2), ("new", 3, 2)]
    upsert(table, entries(spark, *changes), "id")
    assert_same_rows(table.read(), entries(spark, ("b", 1, 1), ("d", 3, 1), *changes))
    assert table.version().days == ["2024-01-01", "2024-01-03", "2024-01-04"]
    assert unchanged_files < set(table.read().inputFiles())


def test_upsert_reads_only_matching_partitions_despite_outlier_key(spark, table):
    table.replace(entries(spark, *((f"K{day}000", day, 1) for day in range(1, 10))))
    upsert(table, entries(spark, ("K9000", 9, 2)), "id")
    with days_read(table.path) as scanned_partitions:
        upsert(table, entries(spark, ("K1000", 1, 3), ("K9000", 9, 3)), "id")
    assert scanned_partitions == {"2024-01-01", "2024-01-09"}
    assert sorted(row.value for row in table.read().collect()) == [1] * 7 + [3, 3]


def test_upsert_does_not_rewrite_partitions_without_updated_rows(spark, table):
    original_files = set(table.read().inputFiles())
    assert (
        upsert(table, entries(spark, ("a", 1, 1), ("e", None, 1)), "id")
        .version()
        .number
        == 1
    )
    upsert(table, entries(spark, ("a", 1, 1), ("new", 1, 1)), "id")
    assert original_files < set(table.read().inputFiles()) and table.read().count() == 6


def test_partition_index_remains_correct_after_rewrite(spark, table, monkeypatch):
    monkeypatch.setattr("parcelhouse.operators.day_index._MAX_WRITES", 1)
    for key, day in [("K1000", 5), ("K2000", 6), ("c", 7), ("K1000", 8)]:
        upsert(table, entries(spark, (key, day, 2)), "id")
    assert table.version().days == [f"2024-01-0{day}" for day in (1, 3, 6, 7, 8)]
    assert len(Table(spark, f"{table.path}/days_by_id").version().folders) == 1


@pytest.mark.parametrize(
    ("layout", "column", "folders"),
    [
        (layouts.RAW_EVENTS, "event_timestamp", {"2024-02-10"}),
        (layouts.DIM_CUSTOMERS, "valid_from", {"2024-02-01"}),
    ],
)
def test_timestamp_range_prunes_derived_partitions(
    spark, tmp_path, layout, column, folders
):
    timestamps = [
        "2024-01-31T23:59:59",
        "2024-02-10T05:00:00",
        "2024-02-10T09:00:00",
        "2024-03-01T00:00:00",
    ]
    events_df = create_df(
        spark,
        [make_scan_event(ts, "P", "in_transit", ts) for ts in timestamps],
        "tracking_events",
    )
    table = Table(spark, str(tmp_path), layout).replace(
        events_df.withColumnRenamed("event_timestamp", column)
    )
    with days_read(table.path) as scanned_partitions:
        filtered_df = Table(spark, table.path).between(
            column, at("2024-02-10T06:00:00"), at("2024-02-29T00:00:00")
        )
    assert (scanned_partitions, [row.event_id for row in filtered_df.collect()]) == (
        folders,
        timestamps[2:3],
    )


def test_later_writes_do_not_restore_dropped_partition(spark, table):
    table.replace_days(entries(spark), ["2024-01-01"]).append(
        entries(spark, ("z", 9, 9))
    )
    assert sorted(row.id for row in table.read().collect()) == ["c", "d", "e", "z"]


def test_compacts_fragmented_partitions_and_preserves_rows_and_offsets(spark, table):
    original_rows = collect_rows(
        table.append(entries(spark, ("a", 1, 1), ("z", None, 0)), {"stream": 7}).read()
    )
    assert len(compact(table)) == 2
    assert_same_rows(table.read(), original_rows)
    assert (len(table.read().inputFiles()), table.version().marks, compact(table)) == (
        4,
        {"stream": 7},
        set(),
    )


def test_empty_writes_do_not_commit_new_version(spark, table):
    upsert(table.append(entries(spark)), entries(spark), "id")
    assert table.version().number == 1


def test_stale_base_version_raises_concurrent_write_error(spark, table):
    base_version = table.version()
    table.append(entries(spark, ("meanwhile", 1, 1)))
    with pytest.raises(ConcurrentWriteError):
        table.replace_days(
            entries(spark, ("a", 1, 2)), ["2024-01-01"], base=base_version
        )
    assert table.read().count() == 6


def test_schema_evolution_allows_only_adding_columns(spark, table):
    update_df = entries(spark, ("a", 1, 2))
    for incompatible_df in (
        update_df.drop("value"),
        update_df.selectExpr("id", "day", "'two' AS value"),
    ):
        with pytest.raises(ValueError, match="has the columns"):
            table.append(incompatible_df)
    upsert(table, update_df.selectExpr("*", "'checked' AS remark"), "id")
    assert dict(table.read().select("id", "remark").collect()) == dict.fromkeys(
        "bcde"
    ) | {"a": "checked"}


def test_only_directories_unreferenced_by_retained_versions_can_expire(spark, table):
    for value in range(2, 7):
        assert (
            upsert(table, entries(spark, ("z", 9, value)), "id").version().number
            == value
        )
    assert_same_rows(
        table.read(["2024-01-09"], table.version(3)), entries(spark, ("z", 9, 3))
    )
    assert [
        Path(partition_dir).name
        for partition_dir in table.superseded_folders(kept_versions=2)
    ] == ["day=2024-01-09"] * 3


def test_reading_missing_table_requires_declared_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), Layout(columns=SCHEMA)).read().dtypes == list(
        SCHEMA.items()
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_workspace_cleans_up_only_its_own_files(spark):
    external_df = materialize(spark.range(3))
    with workspace(spark) as materialize_temp:
        temp_file = Path(
            materialize_temp(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            temp_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and temp_file.exists()
        )
    assert not temp_file.exists()
    assert external_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


@pytest.mark.parametrize("file_format", formats.FORMAT_OPTIONS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    # Generate random strings from characters that commonly break parsing, escaping or encoding.
    rng, tokens = random.Random(1), [
        *' \t\r\n\\",#\x00é😀',
        "\r\n",
        "\N{BOM}",
        "\N{LINE SEPARATOR}",
        "NULL",
        "a",
    ]
    texts = [
        None,
        "",
        *tokens,
        "x" * 200_000,
        *("".join(rng.choices(tokens, k=4)) for _ in range(2_000)),
    ]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        0.1 + 0.2,
        1.7976931348623157e308,
    ]
    timestamps = [
        None,
        "0001-01-01T00:00:00",
        "1969-12-31T23:59:59.999999",
        "9999-12-31T23:59:59.000001",
    ]
    schema = {
        "first": "string",
        "number": "double",
        "time": "timestamp",
        "last": "string",
    }
    rows = [
        {
            "first": text,
            "number": rng.choice(numbers),
            "time": rng.choice(timestamps),
            "last": text,
        }
        for text in texts
    ]
    original_df = create_df(spark, [*rows, {}, {}], schema)
    formats.export(original_df, f"{tmp_path}/export", file_format)
    restored_df = formats.read_export(spark, f"{tmp_path}/export", file_format, schema)
    assert sorted(map(repr, collect_rows(restored_df))) == sorted(
        map(repr, collect_rows(original_df))
    )


def test_export_rejects_existing_path_and_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="format must be"):
        exports.back_up(spark.range(1), str(tmp_path), ["csv", "xml"])
    assert not list(tmp_path.iterdir())
    with pytest.raises(AnalysisException, match="already exists"):
        formats.export(spark.range(1), str(tmp_path), "json")


def test_replay_files_sorted_by_name_yield_events_in_order(spark, tmp_path):
    rng = random.Random(2)
    scans = [
        make_scan_event(
            f"E{n}", "P", "in_transit", f"2024-01-01T00:00:0{rng.randrange(3)}"
        )
        for n in range(500)
    ]
    exports.export_replay(
        create_df(spark, scans * 2, "tracking_events"),
        f"{tmp_path}/replay",
        min_slice_rows=20,
    )
    files = sorted((tmp_path / "replay").glob("*.parquet"))
    replayed = [
        (row["replay_position"], row["event_id"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    sorted_scans = sorted(
        scans, key=lambda row: (row["event_timestamp"], row["event_id"])
    )
    assert len(files) > 8
    assert replayed == list(enumerate((row["event_id"] for row in sorted_scans), 1))


def test_code_lists_load_from_csv(spark, tmp_path):
    (tmp_path / "state_codes.csv").write_text(
        "state_code,state_name,region,timezone\r\nAA,First,west,UTC\r\n"
    )
    (tmp_path / "status_codes.csv").write_text(
        "status_code,status_name,status_category,is_terminal,display_order\n"
        'lost,"Lost, ""for good""",exception,true,9\n'
    )
    exports.load_code_lists(spark, str(tmp_path), f"{tmp_path}/raw")
    raw_tables = RawTables(spark, f"{tmp_path}/raw")
    assert raw_tables["state_codes"].collect() == [("AA", "First", "west", "UTC")]
    assert raw_tables["status_codes"].collect() == [
        ("lost", 'Lost, "for good"', "exception", True, 9)
    ]
