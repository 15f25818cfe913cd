"""Exact ordered window functions over groups that are too large for one task.

A standard window sends a whole group to one task. Here a hot (skewed) group, or a whole table, is range
partitioned into slices. The window runs within each slice, and a summary with one row per slice carries
the last value or the running total across slice boundaries.

The boundaries come from a sample and only affect load balancing: the results are the same for any
boundaries, or for none.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from parcelhouse.functions.measures import alias_columns, or_zero
from parcelhouse.functions.times import EXACT_TIME_FORMAT
from parcelhouse.operators.joins import TASK_ROWS, union_by_name

# Caps the number of boundaries and hot groups, and therefore the size of every broadcast summary.
MAX_SLICES = 16_384
MIN_SLICE_ROWS = 5_000
SAMPLES_PER_SLICE = 20

# Group slices are hash partitioned, so each shuffle partition needs many of them for the load to balance.
SLICES_PER_PARTITION = 16

# Up to this many rows, a top-k query is cheaper than numbering the whole input.
MAX_TOP_ROWS = 2_000

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedOrder:
    """An ascending sort order within each value of `group`, or over all rows if `group` is None.

    The `order` columns must uniquely identify a row within its group. `cuts` holds the slice boundaries
    as JSON-encoded (group, order) values.
    """

    order: tuple[str, ...]
    group: str | None = None
    cuts: tuple[str, ...] = ()
    hot_groups: tuple[object, ...] = ()

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        group: str | None = None,
        min_slice_rows: int = MIN_SLICE_ROWS,
        tasks: int | None = None,
    ) -> "SlicedOrder":
        """Choose the slice boundaries by counting and sampling `rows`.

        `rows` should be cheap to scan, and only needs a similar distribution to the data that will be ordered:
        a raw table can be used in place of its deduplicated form. Without a group, there are two slices per
        task (`tasks` defaults to the shuffle partition count), or more if those would not fit in memory.
        If `group` or `tasks` is given, small inputs are not sliced.
        """
        row_count = rows.count()
        if row_count == 0 or ((group or tasks) and row_count < 2 * min_slice_rows):
            return cls(tuple(order), group)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_slices = (
            num_partitions * SLICES_PER_PARTITION
            if group
            else 2 * max(tasks or num_partitions, row_count // TASK_ROWS)
        )
        num_slices = max(2, min(target_slices, row_count // min_slice_rows, MAX_SLICES))
        bounds = _sample_slice_boundaries(
            rows,
            group,
            order,
            num_slices,
            min(1.0, num_slices * SAMPLES_PER_SLICE / row_count),
        )
        # A group is worth the second pass if it spans two boundaries and would fill half a shuffle partition.
        hot_threshold = max(2, num_slices / (2 * num_partitions)) if group else 1
        hot_groups = {
            value
            for value, count in Counter(value for value, _ in bounds).items()
            if count >= hot_threshold
        }
        return cls(
            tuple(order),
            group,
            tuple(bound for value, bound in bounds[1:] if value in hot_groups),
            tuple(hot_groups),
        )

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` from the previous row of the group (lag), or null for the group's first row."""
        return self._with_neighbour(rows, name, value, F.asc, F.max_by)

    def with_next(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` from the next row of the group (lead), or null for the group's last row."""
        return self._with_neighbour(rows, name, value, F.desc, F.min_by)

    def with_previous_time(self, rows: DataFrame, name: str, key: str) -> DataFrame:
        """Add the first `order` column from the previous row with the same `key`, or null if there is none.

        Intended for an order without a group. The output is partitioned by slice, so each task holds a contiguous
        time range and can write its date partitions without another shuffle. A key's last timestamp in one slice
        is carried to the next slice containing that key as a narrow helper row.
        """
        time_col, rows = self.order[0], self._sliced(rows)
        last_times = rows.groupBy(key, _SLICE_COLUMN).agg(
            F.max(time_col).alias(time_col)
        )
        carryover = last_times.withColumn(
            time_col,
            F.lag(time_col).over(Window.partitionBy(key).orderBy(_SLICE_COLUMN)),
        ).dropna(subset=time_col)
        combined = union_by_name(
            [rows, carryover.withColumn("_carried", F.lit(True))]
        ).repartitionById(len(self.cuts) + 1, _SLICE_COLUMN)
        window = Window.partitionBy(key, _SLICE_COLUMN).orderBy(
            F.desc("_carried"), *self.order
        )
        return (
            combined.withColumn(name, F.lag(time_col).over(window))
            .filter(F.isnull("_carried"))
            .drop(_SLICE_COLUMN, "_carried")
        )

    def with_sums(
        self,
        rows: DataFrame,
        running: Mapping[str, Column],
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add per-group sums: cumulative through the current row for `running`, and over the whole group for `totals`.

        Without a group, the output is globally sorted across partitions.
        """
        totals = totals or {}
        rows = self._sliced(rows)
        window = self._within_slice().orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            name: F.sum(or_zero(value)).over(running_window)
            for name, value in running.items()
        }
        sums |= {
            name: F.sum(or_zero(value)).over(full_window)
            for name, value in totals.items()
        }
        if not self.cuts:
            return rows.withColumns(sums).drop(_SLICE_COLUMN)

        preceding_slices = (
            self._across_slices()
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = {f"_{name}": F.sum(name).over(preceding_slices) for name in running}
        offsets |= {
            f"_{name}": F.sum(name).over(self._across_slices()) - F.col(name)
            for name in totals
        }
        slice_sums = {
            name: F.sum(or_zero(value)) for name, value in {**running, **totals}.items()
        }
        partitioned = (
            rows
            if self.group
            else rows.repartitionById(len(self.cuts) + 1, _SLICE_COLUMN)
        )
        rows = self._attach(partitioned, self._summary(rows, **slice_sums), **offsets)
        sums = {
            name: local_sum + or_zero(f"_{name}") for name, local_sum in sums.items()
        }
        return rows.withColumns(sums).drop(_SLICE_COLUMN, *offsets)

    def with_position(
        self, rows: DataFrame, name: str, size: str | None = None
    ) -> DataFrame:
        """Add a 1-based row number within each group, and the group's row count as column `size` if given."""
        return self.with_sums(
            rows, {name: F.lit(1)}, {size: F.lit(1)} if size else None
        )

    def _with_neighbour(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        direction: Callable[[str], Column],
        last_value_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        rows = self._sliced(rows)
        window = self._within_slice().orderBy(*map(direction, self.order))
        neighbour = F.lag(value).over(window)
        if not self.cuts:
            return rows.withColumn(name, neighbour).drop(_SLICE_COLUMN)
        last_values = self._summary(
            rows, _end=last_value_agg(value, F.struct(*self.order))
        )
        rows = self._attach(
            rows,
            last_values,
            _carried=F.lag("_end").over(
                self._across_slices().orderBy(direction(_SLICE_COLUMN))
            ),
        )
        neighbour = F.when(
            F.row_number().over(window) == 1, F.col("_carried")
        ).otherwise(neighbour)
        return rows.withColumn(name, neighbour).drop(_SLICE_COLUMN, "_carried")

    @property
    def _groups(self) -> list[str]:
        return [self.group] if self.group else []

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._groups, _SLICE_COLUMN)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._groups)

    def _is_hot(self) -> Column:
        if self.group is None:
            return F.lit(True)
        non_null_groups = [value for value in self.hot_groups if value is not None]
        return F.when(F.col(self.group).isNull(), None in self.hot_groups).otherwise(
            F.col(self.group).isin(non_null_groups)
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice id: the number of boundaries at or before the row for hot groups, otherwise 0."""
        if not self.cuts:
            return rows.withColumn(_SLICE_COLUMN, F.lit(0))
        keys = [*self._groups, *self.order]
        bounds_schema = ArrayType(rows.select(*keys).schema)
        sort_key = F.struct(*keys)
        slice_id = F.col(_SLICE_COLUMN)
        # Binary search, unrolled for codegen: each step compares with one boundary and adds one bit to the slice id.
        rows = rows.withColumn(_SLICE_COLUMN, F.when(self._is_hot(), 0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidates = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            bound = F.get(
                F.from_json(F.lit(f"[{candidates}]"), bounds_schema), slice_id
            )
            rows = rows.withColumn(
                _SLICE_COLUMN, 2 * slice_id + F.when(bound <= sort_key, 1).otherwise(0)
            )
        return rows.withColumn(_SLICE_COLUMN, or_zero(slice_id))

    def _summary(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate hot groups by slice, returning at most one row per boundary plus one per hot group."""
        per_slice = rows.filter(self._is_hot()).groupBy(*self._groups, _SLICE_COLUMN)
        return per_slice.agg(*alias_columns(aggregates))

    def _attach(
        self, rows: DataFrame, summary: DataFrame, **columns: Column
    ) -> DataFrame:
        """Compute `columns` on the slice summary and broadcast join them to `rows`; null outside hot groups."""
        # A struct join key also matches when the group is null.
        join_key = F.struct(*self._groups, _SLICE_COLUMN)
        summary = summary.select(join_key.alias("_key"), *alias_columns(columns))
        return rows.join(F.broadcast(summary), join_key == F.col("_key"), "left").drop(
            "_key"
        )


def page(
    rows: DataFrame, order: Sequence[str], limit: int, offset: int = 0
) -> DataFrame:
    """Return up to `limit` rows after the first `offset` in ascending `order`, each with its 1-based `position`."""
    if offset + limit <= MAX_TOP_ROWS:
        top_rows = rows.orderBy(*order).limit(offset + limit)
        numbered = top_rows.withColumn(
            "position", F.row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    else:
        numbered = SlicedOrder.plan(rows, order).with_position(rows, "position")
    return numbered.filter(F.col("position").between(offset + 1, offset + limit))


def _sample_slice_boundaries(
    rows: DataFrame,
    group: str | None,
    order: Sequence[str],
    num_slices: int,
    fraction: float,
) -> list[Row]:
    """Split a bounded sample into equal-sized buckets, and return each bucket's group and JSON-encoded first key."""
    keys = [group, *order] if group else order
    sample = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .limit(2 * num_slices * SAMPLES_PER_SLICE)
    )
    buckets = sample.withColumn(
        _SLICE_COLUMN, F.ntile(num_slices).over(Window.orderBy(*keys))
    )
    bounds = (
        buckets.groupBy(_SLICE_COLUMN)
        .agg(F.min(F.struct(*keys)).alias("start"))
        .orderBy(_SLICE_COLUMN)
    )
    bound_json = F.to_json("start", {"timestampFormat": EXACT_TIME_FORMAT})
    return bounds.select(
        F.col("start")[group] if group else F.lit(None), bound_json
    ).collect()
