"""Tests for the warehouse build, incremental fact loads and the daily pipeline."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from parcelhouse.jobs import daily, incremental
from parcelhouse.jobs.models import PUBLISHED_MODELS
from parcelhouse.jobs.queries import daily_batch_run
from parcelhouse.jobs.staging import rebuild_staging
from parcelhouse.jobs.warehouse import build_models, check_models, get_model_table
from parcelhouse.sources import layouts
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from parcelhouse.sources.tables import Table
from tests.support import (
    assert_same_rows,
    index_by_key,
    days_read,
    create_df,
    package,
    make_scan_event,
    stopping_before,
)

NEXT_LOAD_TIME = "2024-12-21T06:00:00"


def build_raw_tables(
    spark, snapshot, packages: list[dict], scans: list[dict]
) -> RawTables:
    tables = {
        "packages": create_df(spark, packages, "packages"),
        "tracking_events": create_df(spark, scans, "tracking_events"),
    }
    return RawTables(spark, snapshot.path, **tables)


def get_expected_after_load(snapshot, name: str) -> list[dict]:
    packages = snapshot.expected("ingest_raw_packages")
    events = snapshot.expected("loaded_events")
    return snapshot.expected(name, packages=packages, tracking_events=events)


def test_rebuild_staging_writes_staging_models(spark, odd, tmp_path):
    staging_tables = rebuild_staging(
        RawTables(spark, odd.path), str(tmp_path), SNAPSHOT_TIME
    )
    for name in ("stg_tracking_events", "stg_customers", "stg_locations"):
        assert_same_rows(
            staging_tables[name].read(),
            [row | {"_transformed_at": SNAPSHOT_TIME} for row in odd.expected(name)],
        )


def test_failed_build_resumes_and_produces_expected_tables(spark, odd, tmp_path):
    raw = RawTables(spark, odd.path)
    root = str(tmp_path)
    with stopping_before("fact_deliveries"):
        build_models(raw, root, SNAPSHOT_TIME)
    assert not get_model_table(spark, root, "ftr_route_performance").exists()

    models = build_models(raw, root, SNAPSHOT_TIME)
    assert {get_model_table(spark, root, name).version().number for name in models} == {
        1
    }
    for name in PUBLISHED_MODELS.keys() - {"ftr_route_performance"}:
        assert_same_rows(models[name], odd.expected(name))
    expected_routes = odd.expected("route_figures")
    assert_same_rows(
        models["ftr_route_performance"].select(*expected_routes[0]), expected_routes
    )

    (partition_file,) = (tmp_path / "warehouse/fact_tracking_events").rglob(
        "event_date=2024-12-10/*.parquet"
    )
    clustering_keys = [
        (row["event_type"], row["package_id"])
        for row in pq.ParquetFile(partition_file).read().to_pylist()
    ]
    assert clustering_keys == sorted(clustering_keys)


def test_builds_and_checks_only_selected_and_upstream_models(spark, odd, tmp_path):
    raw = RawTables(spark, odd.path)
    root = str(tmp_path)
    models = build_models(raw, root, SNAPSHOT_TIME, ["dim_locations"])
    assert list(models) == ["stg_locations", "dim_locations"]
    checked_models = {
        row.model
        for row in check_models(raw, models, root, SNAPSHOT_TIME).results.collect()
    }
    assert checked_models == {"raw_locations", "stg_locations", "dim_locations"}

    build_models(raw, root, SNAPSHOT_TIME, ["dim_locations"], full_refresh=True)
    build_models(raw, root, SNAPSHOT_TIME - timedelta(days=1), ["dim_locations"])
    assert get_model_table(spark, root, "dim_locations").version().number == 3
    with pytest.raises(ValueError, match="no model named dim_nothing"):
        build_models(raw, root, SNAPSHOT_TIME, ["dim_nothing"])


def test_incremental_build_skips_late_arriving_scans_until_full_refresh(
    spark, odd, tmp_path
):
    event_days = {"stored": 11, "late": 10, "new": 12}
    scans = [
        make_scan_event(event_id, "P", "in_transit", f"2024-12-{day}T00:00:00")
        for event_id, day in event_days.items()
    ]

    def build_and_get_event_ids(
        scan_count: int, days_later: int, **options: bool
    ) -> set[str]:
        raw = build_raw_tables(spark, odd, [], scans[:scan_count])
        run_time = SNAPSHOT_TIME + timedelta(days=days_later)
        models = build_models(
            raw,
            str(tmp_path),
            run_time,
            ["fact_tracking_events"],
            incremental=True,
            **options,
        )
        return set(index_by_key(models["fact_tracking_events"], "event_id"))

    assert build_and_get_event_ids(1, 0) == {"stored"}
    assert build_and_get_event_ids(3, 1) == {"stored", "new"}
    assert build_and_get_event_ids(3, 1, full_refresh=True) == {"stored", "late", "new"}


def test_extend_delivery_facts_upserts_only_packages_created_after_watermark(
    spark, odd, tmp_path
):
    path = f"{tmp_path}/facts"
    first_batch = [
        package("changed", status="in_transit"),
        package("moves", created_at="2024-12-01T00:00:00"),
    ]
    second_batch = [
        package("changed", _loaded_at=NEXT_LOAD_TIME),
        package("moves", created_at="2024-12-12T00:00:00", _loaded_at=NEXT_LOAD_TIME),
        package("on the mark", _loaded_at=NEXT_LOAD_TIME),
        package(
            "after the mark",
            created_at="2024-12-10T10:00:00.000001",
            _loaded_at=NEXT_LOAD_TIME,
        ),
    ]
    assert (
        incremental.extend_delivery_facts(
            build_raw_tables(spark, odd, [], []), path, SNAPSHOT_TIME
        )
        .read()
        .isEmpty()
    )
    incremental.extend_delivery_facts(
        build_raw_tables(spark, odd, first_batch, []), path, SNAPSHOT_TIME
    )
    with stopping_before("facts"):
        incremental.extend_delivery_facts(
            build_raw_tables(spark, odd, first_batch + second_batch, []),
            path,
            SNAPSHOT_TIME,
        )
    for _ in range(2):
        facts_df = incremental.extend_delivery_facts(
            build_raw_tables(spark, odd, first_batch + second_batch, []),
            path,
            SNAPSHOT_TIME,
        ).read()
        actual = sorted(facts_df.select("package_id", "status", "load_run").collect())
        assert actual == [
            ("after the mark", "delivered", 3),
            ("changed", "in_transit", 2),
            ("moves", "delivered", 3),
        ]


def test_extend_event_facts_lookback_includes_skipped_late_scans(spark, odd, tmp_path):
    first_batch = [
        make_scan_event("moves", "P", "picked_up", "2024-12-01T00:00:00"),
        make_scan_event("stays", "P", "in_transit", "2024-12-02T00:00:00"),
    ]
    second_batch = [
        make_scan_event(
            "too late",
            "Q",
            "picked_up",
            "2024-12-01T19:00:00",
            _loaded_at=NEXT_LOAD_TIME,
        ),
        make_scan_event(
            "moves", "Q", "delivered", "2024-12-03T00:00:00", _loaded_at=NEXT_LOAD_TIME
        ),
    ]
    for scans in (first_batch, first_batch + second_batch, first_batch + second_batch):
        facts_df = incremental.extend_event_facts(
            build_raw_tables(spark, odd, [], scans), str(tmp_path), SNAPSHOT_TIME
        ).read()
    actual = sorted(
        facts_df.select("event_id", "hours_since_last_event", "load_run").collect()
    )
    assert actual == [("moves", 29, 2), ("stays", 24, 1)]


def test_apply_delivery_changes_matches_full_rebuild(spark, odd, tmp_path):
    path = f"{tmp_path}/facts"
    changed_ids = ("loses a scan", "gains a scan", "moves")
    packages = [
        *map(package, changed_ids),
        package("quiet", created_at="2024-12-05T00:00:00"),
    ]
    scans = [make_scan_event("E", "loses a scan", "delivered", "2024-12-12T00:00:00")]
    incremental.apply_delivery_changes(
        build_raw_tables(spark, odd, packages, scans), path, SNAPSHOT_TIME
    )
    unchanged_partition_files = Table(spark, path).read(["2024-12-05"]).inputFiles()

    for package_id in ("moves", "late", None):
        packages.append(
            package(
                package_id, created_at="2024-12-01T00:00:00", _loaded_at=NEXT_LOAD_TIME
            )
        )
    for event_id, package_id in [("E", "gains a scan"), ("F", "unknown")]:
        scans.append(
            make_scan_event(
                event_id,
                package_id,
                "delivered",
                "2024-12-12T00:00:00",
                _loaded_at=NEXT_LOAD_TIME,
            )
        )
    raw = build_raw_tables(spark, odd, packages, scans)
    with stopping_before("facts"):
        incremental.apply_delivery_changes(raw, path, SNAPSHOT_TIME)
    facts_df = incremental.apply_delivery_changes(raw, path, SNAPSHOT_TIME)

    expected = odd.expected("fact_deliveries", packages=packages, tracking_events=scans)
    assert_same_rows(facts_df.drop("change_kind", "load_run"), expected)
    change_kinds = dict(facts_df.select("package_id", "change_kind").collect())
    assert change_kinds == dict.fromkeys(changed_ids, "updated") | {
        "late": "inserted",
        "quiet": "kept",
    }
    assert (
        Table(spark, path).read(["2024-12-05"]).inputFiles()
        == unchanged_partition_files
    )
    rerun_df = incremental.apply_delivery_changes(raw, path, SNAPSHOT_TIME)
    assert {row.change_kind for row in rerun_df.collect()} == {"kept"}


def test_apply_delivery_changes_reads_only_affected_partitions(spark, odd, tmp_path):
    packages = [
        package(f"P{day}000", created_at=f"2024-12-0{day}T08:00:00")
        for day in range(1, 10)
    ]
    scans = [
        make_scan_event(
            f"E{day}000", f"P{day}000", "picked_up", f"2024-12-0{day}T09:00:00"
        )
        for day in range(1, 10)
    ]
    Table(spark, f"{tmp_path}/packages", layouts.RAW_PACKAGES).replace(
        create_df(spark, packages, "packages")
    )
    events_table = Table(spark, f"{tmp_path}/tracking_events", layouts.RAW_EVENTS)
    dimensions = {
        name: RawTables(spark, odd.path)[name]
        for name in ("customers", "locations", "drivers")
    }

    def load_scans(*new_scans: dict):
        events_table.append(create_df(spark, new_scans, "tracking_events"))
        raw = RawTables(spark, str(tmp_path), **dimensions)
        return incremental.apply_delivery_changes(
            raw, f"{tmp_path}/facts", SNAPSHOT_TIME
        )

    late_scans = [
        make_scan_event(
            f"E3{suffix}",
            "P3000",
            "delivered",
            "2024-12-04T10:00:00",
            _loaded_at=f"2024-12-2{suffix[-1]}T06:00:00",
        )
        for suffix in ("001", "002")
    ]
    load_scans(*scans)
    load_scans(late_scans[0])
    with days_read(events_table.path) as event_partitions, days_read(
        f"{tmp_path}/packages"
    ) as package_partitions:
        facts_df = load_scans(late_scans[1])
    assert (event_partitions, package_partitions) == (
        {"2024-12-03", "2024-12-04"},
        {"2024-12-03"},
    )
    expected = odd.expected(
        "fact_deliveries", packages=packages, tracking_events=scans + late_scans
    )
    assert_same_rows(facts_df.drop("change_kind", "load_run"), expected)


def test_apply_delivery_changes_updates_table_written_by_build_models(
    spark, odd, tmp_path
):
    build_models(
        build_raw_tables(spark, odd, [package("built")], []),
        str(tmp_path),
        SNAPSHOT_TIME,
        ["fact_deliveries"],
    )
    path = get_model_table(spark, str(tmp_path), "fact_deliveries").path
    packages = [package("built")]
    for day in (21, 22):
        packages.append(
            package(f"loaded on {day}", _loaded_at=f"2024-12-{day}T06:00:00")
        )
        facts_df = incremental.apply_delivery_changes(
            build_raw_tables(spark, odd, packages, []), path, SNAPSHOT_TIME
        )
    expected = odd.expected("fact_deliveries", packages=packages, tracking_events=[])
    assert_same_rows(facts_df.drop("change_kind", "load_run"), expected)
    assert sorted(row.change_kind for row in facts_df.collect()) == [
        "inserted",
        "kept",
        "kept",
    ]


def test_daily_pipeline_produces_expected_summary(spark, sample):
    assert_same_rows(
        daily_batch_run(spark, sample.path),
        get_expected_after_load(sample, "day_summary"),
    )


def test_daily_pipeline_runs_without_historical_data(spark, odd, tmp_path):
    raw = RawTables(spark, odd.path)
    sources = RawTables(
        spark,
        str(tmp_path),
        **{name: raw[name] for name in ("customers", "locations", "drivers")},
    )
    daily.run_day(
        sources,
        f"{odd.path}/package_drops.parquet",
        f"{tmp_path}/no scans",
        str(tmp_path),
        SNAPSHOT_TIME,
    )
    expected = odd.expected(
        "day_summary", packages=odd.expected("accepted_packages"), tracking_events=[]
    )
    assert_same_rows(daily.day_summary(spark, str(tmp_path), SNAPSHOT_TIME), expected)


def test_daily_pipeline_resumes_from_failed_stage(spark, odd, tmp_path):
    def run_pipeline() -> list[str]:
        landing_paths = (
            f"{odd.path}/{name}.parquet" for name in ("package_drops", "event_drops")
        )
        return daily.run_day(
            RawTables(spark, odd.path), *landing_paths, str(tmp_path), SNAPSHOT_TIME
        )

    for table_name in ("packages", "dim_customers"):
        with stopping_before(table_name):
            run_pipeline()
        assert not (tmp_path / "alerts").exists()
    with stopping_before("daily_route_features"):
        run_pipeline()
    assert (run_pipeline(), run_pipeline()) == (["features"], [])

    assert_same_rows(
        Table(spark, f"{tmp_path}/raw/tracking_events").read(),
        odd.expected("loaded_events"),
    )
    assert_same_rows(
        daily.day_summary(spark, str(tmp_path), SNAPSHOT_TIME),
        get_expected_after_load(odd, "day_summary"),
    )
    for name in (
        "daily_delivery_features",
        "daily_customer_features",
        "daily_route_features",
    ):
        assert_same_rows(
            Table(spark, f"{tmp_path}/features/{name}").read(),
            get_expected_after_load(odd, name),
        )
    assert len(list((tmp_path / "alerts").glob("*.json"))) == 1
