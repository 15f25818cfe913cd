"""Test incremental loads into existing tables, including interrupted runs and retries."""

from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest

from parcelhouse.jobs import ingest
from parcelhouse.sources import layouts
from parcelhouse.sources.landing import EVENT_FEED, PACKAGE_FEED
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from parcelhouse.sources.tables import OutOfOrderRunError, Table
from tests import awkward
from tests.support import (
    assert_same_rows,
    create_df,
    write_input_table,
    package,
    collect_rows,
    stopping_before,
    make_weather_response,
)


@pytest.fixture
def packages(spark, odd, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/packages", layouts.RAW_PACKAGES).replace(
        RawTables(spark, odd.path)["packages"]
    )


def test_package_load_recovers_from_interruption_and_is_idempotent(
    spark, odd, packages
):
    landing_path = f"{odd.path}/package_drops.parquet"
    with stopping_before("packages"):
        ingest.ingest_packages(spark, landing_path, packages.path, SNAPSHOT_TIME)
    assert_same_rows(packages.read(), odd.expected("packages"))
    unaffected_partition_files = packages.read(["2024-12-28"]).inputFiles()

    for _ in range(2):
        ingest.ingest_packages(spark, landing_path, packages.path, SNAPSHOT_TIME)
        assert_same_rows(packages.read(), odd.expected("ingest_raw_packages"))
    assert packages.read(["2024-12-28"]).inputFiles() == unaffected_partition_files
    assert (
        ingest.get_rejects_table(spark, packages.path, PACKAGE_FEED).read().count() == 4
    )


def test_next_load_removes_duplicates_added_by_another_writer(spark, odd, packages):
    landing_path = f"{odd.path}/package_drops.parquet"
    ingest.ingest_packages(spark, landing_path, packages.path, SNAPSHOT_TIME)
    packages.append(RawTables(spark, odd.path)["packages"])
    ingest.ingest_packages(spark, landing_path, packages.path, SNAPSHOT_TIME)
    assert_same_rows(packages.read(), odd.expected("ingest_raw_packages"))


@pytest.mark.parametrize("load", [ingest.ingest_packages, ingest.ingest_events])
def test_load_without_input_files_is_noop(spark, tmp_path, packages, load):
    (tmp_path / "marker only").mkdir()
    (tmp_path / "marker only" / "_SUCCESS").touch()
    for landing_path in ("marker only", "missing", "marker only/*.parquet"):
        assert (
            load(spark, f"{tmp_path}/{landing_path}", packages.path, SNAPSHOT_TIME)
            .version()
            .number
            == 1
        )


def test_initial_load_creates_table_and_records_source_file_of_rejected_rows(
    spark, tmp_path
):
    landing_rows = [package("good"), package("bad", status=None, created_at="")]
    write_input_table(
        tmp_path / "landing" / "monday.parquet", "package_drops", landing_rows
    )
    history_df = create_df(spark, [package("unstamped", _loaded_at=None)], "packages")
    table = ingest.ingest_packages(
        spark,
        f"{tmp_path}/landing/*day.*",
        f"{tmp_path}/packages",
        SNAPSHOT_TIME,
        history_df,
    )
    load_times = {
        row["package_id"]: row["_loaded_at"] for row in collect_rows(table.read())
    }
    assert load_times == {"good": SNAPSHOT_TIME, "unstamped": SNAPSHOT_TIME}
    (rejected,) = (
        ingest.get_rejects_table(spark, table.path, PACKAGE_FEED).read().collect()
    )
    assert (rejected.file_name, rejected.created_at) == ("monday.parquet", "")
    assert rejected.problems == [("status", "missing"), ("created_at", "unreadable")]


def test_event_load_appends_once_per_run(spark, odd, tmp_path):
    landing_path = f"{odd.path}/event_drops.parquet"
    events = Table(spark, f"{tmp_path}/events", layouts.RAW_EVENTS)
    events.replace(RawTables(spark, odd.path)["tracking_events"])
    with stopping_before("events"):
        ingest.ingest_events(spark, landing_path, events.path, SNAPSHOT_TIME)
    for _ in range(2):
        ingest.ingest_events(spark, landing_path, events.path, SNAPSHOT_TIME)
        assert_same_rows(events.read(), odd.expected("loaded_events"))
    assert ingest.get_rejects_table(spark, events.path, EVENT_FEED).read().count() == 2

    ingest.ingest_events(
        spark, landing_path, events.path, SNAPSHOT_TIME + timedelta(minutes=30)
    )
    assert events.read().count() == len(awkward.TRACKING_EVENTS) + 2 * 4


def test_out_of_order_run_raises_and_loads_nothing(spark, odd, tmp_path):
    events_path, weather_path = (
        f"{odd.path}/{name}.parquet" for name in ("event_drops", "weather_payloads")
    )
    loaders = [
        partial(ingest.ingest_events, spark, events_path, f"{tmp_path}/events"),
        partial(
            ingest.ingest_weather,
            weather_path,
            RawTables(spark, odd.path)["locations"],
            f"{tmp_path}/weather",
        ),
    ]
    for load in loaders:
        table = load(SNAPSHOT_TIME)
        with pytest.raises(OutOfOrderRunError):
            load(SNAPSHOT_TIME - timedelta(minutes=30))
        assert (
            table.version().number
            == Table(spark, f"{table.path}_rejected").version().number
            == 1
        )


def test_table_retains_idempotency_markers_only_for_latest_run_time(spark, tmp_path):
    for landing_dir, minutes in [("a", 0), ("b", 30), ("c", 30), ("b", 30)]:
        write_input_table(
            tmp_path / landing_dir / "scans.parquet",
            "event_drops",
            awkward.EVENT_DROPS[:1],
        )
        run_time = SNAPSHOT_TIME + timedelta(minutes=minutes)
        table = ingest.ingest_events(
            spark, f"{tmp_path}/{landing_dir}", f"{tmp_path}/events", run_time
        )
    assert (table.read().count(), len(table.version().marks)) == (3, 2)


def load_weather(spark, odd, base_dir, responses: list[dict]) -> Table:
    write_input_table(
        base_dir / "landing" / "replies.parquet", "weather_payloads", responses
    )
    locations_df = RawTables(spark, odd.path)["locations"]
    return ingest.ingest_weather(
        f"{base_dir}/landing", locations_df, f"{base_dir}/weather", SNAPSHOT_TIME
    )


def test_invalid_weather_responses_are_quarantined_with_reason(spark, odd, tmp_path):
    for _ in range(2):
        table = load_weather(spark, odd, tmp_path, awkward.WEATHER_PAYLOADS)
    assert_same_rows(table.read(), odd.expected("ingest_weather_data"))
    reject_counts = Counter(
        row.problem
        for row in Table(spark, f"{tmp_path}/weather_rejected").read().collect()
    )
    assert reject_counts == {
        "failed_request": 2,
        "no_daily_values": 6,
        "bad_reading": 6,
    }


def test_weather_readings_round_half_away_from_zero(spark, odd, tmp_path):
    readings = {
        "temperature_2m_max": [10.3],
        "temperature_2m_min": [-50.8],
        "precipitation_sum": [0.127],
    }
    table = load_weather(
        spark, odd, tmp_path, [make_weather_response("L1", "2024-12-01", readings)]
    )
    assert table.read().select("temperature_f", "precipitation_in").collect() == [
        (-4.5, 0.01)
    ]


def test_weather_table_is_not_created_without_valid_responses(spark, odd, tmp_path):
    assert not load_weather(
        spark,
        odd,
        tmp_path,
        [make_weather_response("L1", "2024-12-01", http_status=429)],
    ).exists()


def test_backfill_is_idempotent_and_preserves_other_partitions(spark, odd, packages):
    args = (spark, f"{odd.path}/package_drops.parquet", packages.path)
    in_range_partition_files = packages.read(
        ["2024-12-10"]
    ).inputFiles()  # No landing files exist for this day.
    for _ in range(2):
        partitions = ingest.backfill_packages(
            *args, date(2024, 12, 9), date(2024, 12, 15), SNAPSHOT_TIME
        )
        assert partitions == {"2024-12-09", "2024-12-11"}
        assert_same_rows(
            ingest.summarize_package_partitions(packages, partitions),
            odd.expected("backfill_package_days"),
        )
    assert packages.read(["2024-12-10"]).inputFiles() == in_range_partition_files
    with pytest.raises(ValueError, match="is after"):
        ingest.backfill_packages(
            *args, date(2024, 12, 2), date(2024, 12, 1), SNAPSHOT_TIME
        )


def test_quarantine_accounts_for_every_row(spark, odd, tmp_path):
    ingest.quarantine(
        spark, f"{odd.path}/package_drops.parquet", PACKAGE_FEED, str(tmp_path)
    )
    accepted_df, rejected_df = (
        Table(spark, f"{tmp_path}/{name}").read() for name in ("accepted", "rejected")
    )
    assert (accepted_df.count(), dict(accepted_df.dtypes)["created_at"]) == (
        4,
        "timestamp",
    )
    assert_same_rows(rejected_df.drop("problems"), odd.expected("package_drops")[4:])
