"""Tests for the CLI commands, chained as a scheduler would run them."""

import pytest

from parcelhouse.cli import main
from parcelhouse.sources.tables import Table
from tests import awkward
from tests.support import Snapshot, assert_same_rows

RUN_TIME_ARG = "--run-time 2024-12-31T12:00:00"


def test_jobs_read_upstream_outputs(spark, tmp_path, capsys):
    raw = Snapshot.write(tmp_path / "raw", **awkward.TABLES)

    def run_cli(command: str) -> int:
        return main(command.format(raw=raw.path, out=tmp_path).split())

    assert (
        run_cli(
            "ingest-packages {raw}/package_drops.parquet {raw}/packages " + RUN_TIME_ARG
        )
        == 0
    )
    assert (
        run_cli(
            "ingest-events {raw}/event_drops.parquet {raw}/tracking_events "
            + RUN_TIME_ARG
        )
        == 0
    )
    assert run_cli("stage {raw} {out}/staging " + RUN_TIME_ARG) == 0
    assert (
        Table(spark, f"{tmp_path}/staging/stg_packages")
        .read()
        .filter("package_id = 'new'")
        .count()
        == 1
    )

    assert run_cli("check {out}/staging {out}/alerts " + RUN_TIME_ARG) == 1
    assert "FAIL" in capsys.readouterr().out
    assert run_cli("build {raw} {out} --select dim_date " + RUN_TIME_ARG) == 0

    assert (
        run_cli(
            "backfill {raw}/package_drops.parquet {raw}/packages 2024-12-11 2024-12-11 "
            + RUN_TIME_ARG
        )
        == 0
    )
    assert (
        Table(spark, f"{raw.path}/packages").read().filter("package_id = 'new'").count()
        == 2
    )

    assert (
        run_cli("stream {raw}/tracking_messages.parquet {out}/letters dead-letters")
        == 0
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/letters").read(), raw.expected("stream_dead_letters")
    )


@pytest.mark.parametrize(
    ("commands", "written"),
    [
        (
            [
                "ingest-weather {raw}/weather_payloads.parquet {raw} {out}",
                "compact {out} weather",
            ],
            "data/*/date=*",
        ),
        (["update-facts {raw} {out} new-events"], "data/*/event_date=*"),
        (
            ["stream {raw}/event_drops.parquet {out}/scans files"],
            "scans/data/*/event_date=*",
        ),
        (["back-up {raw} {out} --source customers --formats json"], "json/*.json"),
        (["replay {raw} {out}/replay"], "replay/*.parquet"),
        (
            [
                "run-day {raw} {raw}/package_drops.parquet {raw}/event_drops.parquet {out}",
                "compute-features {out}/warehouse {out}/again",
            ],
            "again/daily_route_features/versions/*.json",
        ),
    ],
)
def test_commands_write_to_output_path(spark, odd, tmp_path, commands, written):
    for command in commands:
        assert main(command.format(raw=odd.path, out=tmp_path / "out").split()) == 0
    assert list((tmp_path / "out").glob(written))


def test_failed_validation_returns_nonzero_exit_code(spark, odd, tmp_path):
    assert main(["validate", odd.path, str(tmp_path)]) == 1


def test_query_exports_to_parquet(spark, odd, tmp_path):
    assert (
        main(
            ["query", odd.path, "top_customer_states", "--output", f"{tmp_path}/states"]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/states"), odd.expected("top_customer_states")
    )


def test_unknown_query_exits_with_usage_error(odd):
    with pytest.raises(SystemExit, match="2"):
        main(["query", odd.path, "no_such_query"])
