"""Data quality jobs that persist check results and report the outcome to the caller and the alert directory."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.functions.times import to_utc
from parcelhouse.quality.checks import Suites, all_passed, run_checks
from parcelhouse.quality.report import build_staging_quality_report
from parcelhouse.quality.suites import LOAD_EXPECTATIONS
from parcelhouse.sources.files import Folder
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.scratch import materialize
from parcelhouse.sources.tables import Table

CHECKED_SOURCES = ("packages", "tracking_events", "customers")


@dataclass(frozen=True)
class CheckRun:
    """The outcome of a quality run. `results` has one stored row per check; `passed` is true if none failed."""

    results: DataFrame
    passed: bool


def make_run_name(job_name: str, run_time: datetime) -> str:
    """Build a path-safe name for a job run that sorts chronologically."""
    return f"{job_name}-{to_utc(run_time):%Y%m%dT%H%M%SZ}"


def record_checks(
    suites: Suites,
    tables: Mapping[str, DataFrame],
    results_dir: str,
    job_name: str,
    run_time: datetime,
) -> CheckRun:
    """Run the suites and write their results to the table `<results_dir>/<job_name>-<run_time>`."""
    results = run_checks(suites, tables)
    stored_results = (
        Table(
            results.sparkSession, f"{results_dir}/{make_run_name(job_name, run_time)}"
        )
        .replace(results)
        .read()
    )
    return CheckRun(stored_results, all_passed(stored_results))


def validate_loads(
    tables: RawTables | Mapping[str, DataFrame], results_dir: str, run_time: datetime
) -> CheckRun:
    """Validate raw or staged `packages` and `tracking_events` against the load expectations."""
    return record_checks(
        LOAD_EXPECTATIONS, tables, results_dir, "load_expectations", run_time
    )


def check_staging(
    spark: SparkSession, staging_dir: str, alert_dir: str, run_time: datetime
) -> CheckRun:
    """Check the staging tables and publish one JSON report with every check result and the overall outcome."""
    packages, events, customers = (
        Table(spark, f"{staging_dir}/stg_{source}").read() for source in CHECKED_SOURCES
    )
    results = materialize(
        build_staging_quality_report(packages, events, customers, run_time)
    )
    check_results = [row.asDict() for row in sorted(results.collect())]
    passed = all(result["status"] != "FAIL" for result in check_results)
    job_name = "data_quality_checks"
    report = {
        "time": to_utc(run_time).isoformat(),
        "job": job_name,
        "status": "completed",
        "checks_passed": passed,
    }
    report_json = json.dumps(report | {"checks": check_results})
    # A content hash in the file name makes retries idempotent while still publishing changed results.
    digest = hashlib.sha256(report_json.encode()).hexdigest()[:12]
    Folder(spark, alert_dir).publish_text(
        f"{make_run_name(job_name, run_time)}-{digest}.json", report_json
    )
    return CheckRun(results, passed)
