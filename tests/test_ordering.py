"""Test sliced windows, pagination, quantiles and allocation against pure-Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from parcelhouse.operators import ordering
from parcelhouse.operators.allocation import allocate_in_order
from parcelhouse.operators.distributions import (
    describe,
    compute_frequencies,
    compute_histograms,
)
from parcelhouse.operators.ordering import SlicedOrder, page
from parcelhouse.plans.customers import build_customer_history
from tests.support import assert_same_rows, at, customer, create_df, collect_rows

SCHEMA = {"group": "string", "time": "timestamp", "id": "string", "value": "bigint"}
ORDER_COLUMNS = ["time", "id"]


def generate_skewed_rows(seed: int) -> list[dict]:
    """Generate many small groups and three hot keys, including a null key and one with a constant timestamp."""
    rng = random.Random(seed)
    groups = (
        ["hot"] * 300
        + [None] * 150
        + ['one "time"'] * 150
        + [f"small{n // 3}" for n in range(300)]
    )
    rows = [
        {
            "group": group,
            "time": at("2024-01-01T00:00:00").replace(
                microsecond=0 if group == 'one "time"' else rng.randrange(40)
            ),
            "id": f"{rng.choice('aZé')}{i}",
            "value": rng.choice([None, 0, 1, 7]),
        }
        for i, group in enumerate(groups)
    ]
    rng.shuffle(rows)
    return rows


def compute_expected_window_sums(rows: list[dict], grouped: bool) -> list[dict]:
    def group_key(row: dict) -> str:
        return str(row["group"]) if grouped else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (group_key(row), row["time"], row["id"])),
        group_key,
    ):
        group_rows = list(group_rows)
        values = [None, *(row["value"] for row in group_rows), None]
        running_totals = accumulate(row["value"] or 0 for row in group_rows)
        for position, (row, total) in enumerate(
            zip(group_rows, running_totals, strict=True), 1
        ):
            window_values = {
                "previous": values[position - 1],
                "next": values[position + 1],
                "position": position,
            }
            expected.append(
                row | window_values | {"so_far": total, "size": len(group_rows)}
            )
    return expected


def compute_window_sums(order: SlicedOrder, df):
    df = order.with_next(
        order.with_previous(df, "previous", F.col("value")), "next", F.col("value")
    )
    return order.with_sums(
        df, {"position": F.lit(1), "so_far": F.col("value")}, {"size": F.lit(1)}
    )


@pytest.mark.parametrize("group", ["group", None])
@pytest.mark.parametrize("min_slice_rows", [1, 25, 10_000])
def test_sliced_windows_match_unsliced_windows(spark, group, min_slice_rows):
    rows = generate_skewed_rows(min_slice_rows)
    order = SlicedOrder.plan(
        create_df(spark, rows, SCHEMA), ORDER_COLUMNS, group, min_slice_rows
    )
    assert_same_rows(
        compute_window_sums(order, create_df(spark, rows, SCHEMA)),
        compute_expected_window_sums(rows, bool(group)),
    )


def test_slice_boundaries_from_different_data_do_not_affect_results(spark):
    order = SlicedOrder.plan(
        create_df(spark, generate_skewed_rows(1), SCHEMA),
        ORDER_COLUMNS,
        "group",
        min_slice_rows=10,
    )
    rows = generate_skewed_rows(2)[:100]
    assert_same_rows(
        compute_window_sums(order, create_df(spark, rows, SCHEMA)),
        compute_expected_window_sums(rows, grouped=True),
    )


def test_only_hot_keys_are_split_and_slice_size_is_bounded(spark):
    df = create_df(spark, generate_skewed_rows(3), SCHEMA)
    order = SlicedOrder.plan(df, ORDER_COLUMNS, "group", min_slice_rows=25)
    assert set(order.hot_groups) == {"hot", None, 'one "time"'}
    assert (
        order._sliced(df)
        .groupBy("group", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 50
    )


@pytest.mark.parametrize("top_rows", [0, 10_000])
def test_pagination_has_no_overlaps_or_gaps(spark, monkeypatch, top_rows):
    monkeypatch.setattr(ordering, "MAX_TOP_ROWS", top_rows)
    rows = generate_skewed_rows(4)[:25]
    pages = [
        collect_rows(page(create_df(spark, rows, SCHEMA), ORDER_COLUMNS, 10, offset))
        for offset in (0, 10, 20, 30)
    ]
    assert [len(page_rows) for page_rows in pages] == [10, 10, 5, 0]
    sorted_rows = sorted(rows, key=lambda row: (row["time"], row["id"]))
    assert_same_rows(
        sum(pages, []),
        [row | {"position": position} for position, row in enumerate(sorted_rows, 1)],
    )


def test_quantiles_are_exact_across_slices(spark):
    rng = random.Random(5)
    values = [rng.gauss(1e6, 3) for _ in range(401)] + [1e6] * 200
    counts_df = compute_frequencies(
        create_df(spark, [{"x": value} for value in [*values, None]], {"x": "double"}),
        "x",
    )
    (summary,) = collect_rows(
        describe(counts_df, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, min_slice_rows=20)
    )
    assert [summary["p25"], summary["p50"], summary["p75"]] == statistics.quantiles(
        values, method="inclusive"
    )
    assert summary["value_count"] == len(values)
    assert summary["std_value"] == pytest.approx(statistics.stdev(values), rel=1e-9)


def test_histogram_of_constant_column_has_unit_range(spark):
    counts_df = compute_frequencies(
        create_df(spark, [{"x": 3.0}] * 2, {"x": "double"}), "x"
    )
    assert sorted(compute_histograms(counts_df, {"x": 2}).collect()) == [
        ("x", 0, 2.5, 3.0, 0),
        ("x", 1, 3.0, 3.5, 2),
    ]


def test_allocation_matches_unit_by_unit_reference(spark):
    rng = random.Random(6)

    def generate_rows(id_column: str, counts: dict[str, int]) -> list[dict]:
        return [
            {"hub": hub, id_column: i, "amount": rng.randint(1, 6)}
            for hub, count in counts.items()
            for i in range(count)
        ]

    def expand_to_units(rows: list[dict], id_column: str) -> dict[str, list[int]]:
        units_by_hub = defaultdict(list)
        for row in rows:
            units_by_hub[row["hub"]] += [row[id_column]] * row["amount"]
        return units_by_hub

    loads = generate_rows("flow", {"short": 90, "roomy": 3, "no vans": 2})
    vans = generate_rows("van", {"short": 60, "roomy": 9, "idle": 2})
    expected = Counter(
        (hub, flow, van)
        for hub, flows in expand_to_units(loads, "flow").items()
        for flow, van in zip_longest(
            flows, expand_to_units(vans, "van")[hub][: len(flows)]
        )
    )
    allocations_df = allocate_in_order(
        create_df(
            spark, loads, {"hub": "string", "flow": "bigint", "amount": "bigint"}
        ),
        ["flow"],
        create_df(spark, vans, {"hub": "string", "van": "bigint", "amount": "bigint"}),
        ["van"],
        "hub",
        min_slice_rows=10,
    )
    assert sorted(map(str, expected.items())) == sorted(
        str(((r.hub, r.flow, r.van), r.amount)) for r in allocations_df.collect()
    )


def test_customer_history_with_frequently_reloaded_customer(spark, empty):
    rng = random.Random(7)
    customer_rows = [
        customer(
            "hot",
            tier=rng.choice(["gold", " GOLD", None]),
            _loaded_at=f"2024-01-01T00:00:00.{n:06}",
        )
        for n in range(300)
    ]
    customer_rows.append(customer("quiet"))
    history_df = build_customer_history(
        create_df(spark, customer_rows, "customers"), min_slice_rows=10
    )
    assert_same_rows(
        history_df, empty.expected("dim_customers_history", customers=customer_rows)
    )
