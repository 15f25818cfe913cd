"""Check that each package's scan sequence matches the sequence expected for its status.

Each event type maps to a numbered stage, and a valid sequence visits a subset of the stages exactly
once each, in ascending order. The check therefore needs only the scan count and the first and last
scan per package and stage, and never collects full sequences.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.codes import DELIVERY_STEPS, RETURN_EVENTS, TROUBLE_EVENTS
from parcelhouse.functions.measures import decode, case_when, fill_null, or_zero
from parcelhouse.plans.staging import SCAN_ORDER

# Delivery steps are stages 0 to 8. All exception events share the next stage, and unknown event types the last one.
TROUBLE_STAGE = len(DELIVERY_STEPS)
RETURN_STAGES = (TROUBLE_STAGE + 1, TROUBLE_STAGE + 2)
UNKNOWN_STAGE = TROUBLE_STAGE + 3
STAGE_BY_EVENT_TYPE = (
    {step: stage for stage, step in enumerate(DELIVERY_STEPS)}
    | dict.fromkeys(TROUBLE_EVENTS, TROUBLE_STAGE)
    | dict(zip(RETURN_EVENTS, RETURN_STAGES, strict=True))
)

# Maps each status to (allowed counts of leading delivery steps, required trailing stages).
EXPECTED_STAGES_BY_STATUS = {
    "delivered": ((9,), ()),
    "out_for_delivery": ((8,), ()),
    "in_transit": ((4, 5, 6), ()),
    "exception": ((3, 4, 5, 6), (TROUBLE_STAGE,)),
    "returned": ((4, 5, 6, 7), RETURN_STAGES),
}
DEFAULT_EXPECTED_STAGES = ((3,), ())


def check_sequence_conformance(packages: DataFrame, scans: DataFrame) -> DataFrame:
    """Flag whether each package's scans match the expected sequence and whether any delivery step is out of order."""
    stage = F.col("stage")
    sort_key = F.struct(*SCAN_ORDER)
    stage_stats = scans.groupBy(
        "package_id",
        decode(F.col("event_type"), STAGE_BY_EVENT_TYPE, UNKNOWN_STAGE).alias("stage"),
    ).agg(
        F.count("*").alias("scans"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    # Stages are in order if and only if each one starts after the previous stage ends.
    overlaps_previous = F.lag("last").over(
        Window.partitionBy("package_id").orderBy(stage)
    ) > F.col("first")
    package_stats = (
        stage_stats.withColumn("overlaps", fill_null(overlaps_previous, False))
        .groupBy("package_id")
        .agg(
            F.sum("scans").alias("event_count"),
            F.sum(F.pow(F.lit(2), stage)).cast("int").alias("visited"),
            F.bool_and((F.col("scans") == 1) & ~F.col("overlaps")).alias(
                "each_once_in_order"
            ),
            F.bool_or(F.col("overlaps") & (stage < TROUBLE_STAGE)).alias(
                "out_of_order"
            ),
        )
    )
    visited_mask = F.col("visited")
    has_expected_stages = case_when(
        (
            (
                F.col("status") == status,
                visited_mask.isin(_build_stage_bitmasks(*expected)),
            )
            for status, expected in EXPECTED_STAGES_BY_STATUS.items()
        ),
        visited_mask.isin(_build_stage_bitmasks(*DEFAULT_EXPECTED_STAGES)),
    )
    return packages.join(package_stats, "package_id", "left").select(
        "package_id",
        "status",
        or_zero("event_count").alias("event_count"),
        fill_null(has_expected_stages & F.col("each_once_in_order"), False).alias(
            "conforms"
        ),
        fill_null("out_of_order", False).alias("out_of_order"),
    )


def _build_stage_bitmasks(
    step_counts: Iterable[int], trailing_stages: Iterable[int]
) -> list[int]:
    """Encode each valid set of stages as a bitmask with one bit per stage."""
    return [
        sum(2**stage for stage in (*range(step_count), *trailing_stages))
        for step_count in step_counts
    ]
