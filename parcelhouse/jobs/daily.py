"""End-to-end daily pipeline: ingest, build the warehouse, run quality checks and compute features."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.times import timestamp_literal
from parcelhouse.jobs.features import refresh_daily_features
from parcelhouse.jobs.ingest import ingest_events, ingest_packages
from parcelhouse.jobs.models import PUBLISHED_MODELS, get_model_layer
from parcelhouse.jobs.quality import check_staging, make_run_name
from parcelhouse.jobs.warehouse import build_models, get_model_table
from parcelhouse.session import run_concurrently, small_splits
from parcelhouse.sources import layouts
from parcelhouse.sources.files import Folder
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.schemas import LOADED_AT
from parcelhouse.sources.tables import Table


def run_day(
    sources: RawTables,
    package_landing: str,
    event_landing: str,
    root_dir: str,
    run_time: datetime,
) -> list[str]:
    """Run the pending stages of a daily run and return their names.

    Packages and events are stored in `<root_dir>/raw`; the first run seeds them from `sources` if present.
    The other raw tables are always read from `sources`. If a stage raises, later stages do not run, and
    retrying the same call resumes at that stage. Failed quality checks are reported but are non-blocking.
    """
    spark = sources.spark
    packages = Table(spark, f"{root_dir}/raw/packages", layouts.RAW_PACKAGES)
    events = Table(spark, f"{root_dir}/raw/tracking_events", layouts.RAW_EVENTS)

    def get_history(name: str, table: Table) -> DataFrame | None:
        return sources[name] if not table.exists() and name in sources else None

    def load_raw_tables() -> None:
        ingest_tasks = [
            partial(
                ingest_packages,
                spark,
                package_landing,
                packages.path,
                run_time,
                get_history("packages", packages),
            ),
            partial(
                ingest_events,
                spark,
                event_landing,
                events.path,
                run_time,
                get_history("tracking_events", events),
            ),
        ]
        run_concurrently(spark, ingest_tasks)

    def build_layer(layer: str) -> None:
        raw = sources.replacing(packages=packages.read(), tracking_events=events.read())
        build_models(
            raw,
            root_dir,
            run_time,
            [name for name in PUBLISHED_MODELS if get_model_layer(name) == layer],
        )

    def compute_features() -> None:
        daily_features_task = partial(
            refresh_daily_features,
            spark,
            f"{root_dir}/warehouse",
            f"{root_dir}/features",
            run_time,
        )
        run_concurrently(spark, [partial(build_layer, "features"), daily_features_task])

    stages = {
        "load": load_raw_tables,
        "build": partial(build_layer, "warehouse"),
        "check": partial(
            check_staging, spark, f"{root_dir}/staging", f"{root_dir}/alerts", run_time
        ),
        "features": compute_features,
    }
    progress_dir = Folder(spark, f"{root_dir}/runs/{make_run_name('daily', run_time)}")
    pending_stages = [name for name in stages if name not in progress_dir.names()]
    for name in pending_stages:
        with small_splits(spark):
            stages[name]()
        progress_dir.publish_text(name, "finished")
    return pending_stages


def day_summary(spark: SparkSession, root_dir: str, run_time: datetime) -> DataFrame:
    """Summarize stored delivery facts by service and status, including the number of packages this run loaded."""
    staged_packages = get_model_table(spark, root_dir, "stg_packages").read()
    loaded_packages = staged_packages.filter(
        F.col(LOADED_AT) == timestamp_literal(run_time)
    ).select("package_id", LOADED_AT)
    facts = (
        get_model_table(spark, root_dir, "fact_deliveries")
        .read()
        .join(loaded_packages, "package_id", "left")
    )
    return facts.groupBy("service_type", "status").agg(
        F.count("*").alias("packages"),
        F.count(LOADED_AT).alias("landed_packages"),
        F.sum("total_tracking_events").alias("tracking_events"),
        F.sum("exception_count").alias("exceptions"),
        F.sum("shipping_cost").alias("revenue"),
        F.avg("actual_transit_hours").alias("avg_transit_hours"),
    )
