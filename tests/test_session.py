"""Tests for Spark session configuration and concurrent actions."""

import pytest

from parcelhouse.plans.queries import stg_tracking_events
from parcelhouse.session import configure, run_concurrently, settings
from tests.support import assert_same_rows


def test_results_are_independent_of_initial_session_config(spark, odd):
    conflicting_conf = {
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conflicting_conf):
        assert_same_rows(
            stg_tracking_events(spark, odd.path), odd.expected("stg_tracking_events")
        )


def test_caller_config_overrides_tuning_defaults(spark):
    with settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "9m"}
    ):
        assert (
            configure(spark).conf.get(
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
            )
            == "9m"
        )


def test_action_error_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
