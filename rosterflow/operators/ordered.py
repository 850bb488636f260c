"""Window functions over groups that may be too large for one task.

A standard window sorts each group in a single task. This module range-partitions large groups into
slices by their sort key. The window is evaluated per slice, then combined with values from the other
slices using a table with one summary row per slice. Sampling only determines the slice boundaries:
the result matches the standard window for any choice of boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rosterflow.operators.joins import get_hot_key_threshold

# Limits the size of the sample, the boundary list and the broadcast summaries, regardless of input size.
_MAX_SLICE_BOUNDARIES = 20_000
_SAMPLES_PER_SLICE = 32

_SLICE_COL = "_slice"
_UNSLICED = -1
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into a per-slice computation and a value carried between slices."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for the first row in a group."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within=F.lag(value).over,
        summary=lambda sort_key: F.max_by(value, sort_key),
        carried=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's ``columns`` as a struct, or null for the last row in a group."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within=F.lead(value).over,
        summary=lambda sort_key: F.min_by(value, sort_key),
        carried=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum of ``value`` over the preceding rows in the group."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carried=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the group's cumulative sum through the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=_add_carry,
    )


def count_following_rows() -> SlicedWindowFunction:
    """Count the rows that follow the current row in its group."""
    return SlicedWindowFunction(
        within=lambda window: F.count("*").over(_unbounded_frame(window))
        - F.row_number().over(window),
        summary=lambda _: F.count("*"),
        carried=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - F.sum(summary).over(_cumulative_frame(window)),
        combine=_add_carry,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. These columns must be non-null, with no ties in a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Slice the large groups in ``df``, which should be cheap to scan. Empty ``keys`` means a single group."""
        slice_index = _compute_slice_index(df, keys, order_by)
        is_sliced = slice_index is not None
        return cls(
            df.withColumn(_SLICE_COL, slice_index if is_sliced else F.lit(_UNSLICED)),
            keys,
            order_by,
            is_sliced,
        )

    def add(self, **window_funcs: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function. Successive calls share one shuffle."""
        slice_window = Window.partitionBy(*self.keys, _SLICE_COL).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: func.within(slice_window) for name, func in window_funcs.items()}
        )
        if self.has_cuts:
            joined = df.join(
                F.broadcast(self._carried(window_funcs)),
                [*self.keys, _SLICE_COL],
                "left",
            )
            combined = {
                name: func.combine(F.col(name), F.col("_carried")[name])
                for name, func in window_funcs.items()
            }
            df = joined.withColumns(combined).drop("_carried")
        return replace(self, sliced=df)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL)

    def _carried(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Return carried values for sliced groups: one row per slice, at most ``2 * _MAX_SLICE_BOUNDARIES`` rows."""
        sort_key = F.struct(*self.order)
        slices = self.sliced.where(F.col(_SLICE_COL) != _UNSLICED).groupBy(
            *self.keys, _SLICE_COL
        )
        summaries = slices.agg(
            *(func.summary(sort_key).alias(name) for name, func in window_funcs.items())
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        carried = (
            func.carried(F.col(name), group_window).alias(name)
            for name, func in window_funcs.items()
        )
        return summaries.select(
            *self.keys, _SLICE_COL, F.struct(*carried).alias("_carried")
        )


def _compute_slice_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column | None:
    """Return a slice index that is non-decreasing in each group's sort order, or None if no group needs slicing."""
    total_rows = df.count()
    rows_per_slice = max(
        get_hot_key_threshold(df), 2 * total_rows // _MAX_SLICE_BOUNDARIES
    )
    if total_rows <= rows_per_slice:
        return None

    group_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(group_hash.alias("_group"), *order_by)
    sample = df.select(*keys, *order_by).sample(
        min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=1
    )
    rank = F.row_number().over(Window.partitionBy(group_hash).orderBy(*order_by))
    ranked = sample.select(sort_key.alias("cut"), rank.alias("rank"))
    bounds = ranked.where(
        F.col("rank") % min(_SAMPLES_PER_SLICE, rows_per_slice) == 0
    ).limit(_MAX_SLICE_BOUNDARIES)
    bound_count, sliced_groups, bounds_json = bounds.select(
        F.count("*"),
        F.collect_set("cut._group"),
        F.to_json(F.collect_list("cut"), _LOSSLESS_JSON_OPTIONS),
    ).first()
    if not bound_count:
        return None

    sorted_bounds = F.sort_array(
        F.from_json(
            F.lit(bounds_json),
            ArrayType(bounds.schema["cut"].dataType),
            _LOSSLESS_JSON_OPTIONS,
        )
    )
    return F.when(
        group_hash.isin(sliced_groups),
        count_at_most(sort_key, sorted_bounds, bound_count),
    ).otherwise(_UNSLICED)


def count_at_most(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search."""
    steps = F.lit([1 << power for power in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))
