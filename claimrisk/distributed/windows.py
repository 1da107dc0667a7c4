"""Window functions that scale to arbitrarily large groups.

A standard window sorts each group in a single task. This module instead range-partitions the
rows into slices, evaluates the window within each slice, and uses per-slice aggregates to
carry results across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize
from claimrisk.distributed.skew import HotKeys

Ordering = Sequence[Column | str]

_ROW = "_row"
_SLICE = "_slice"
_FIRST_ROW = "_first_row"
_WHOLE_TABLE = "_whole_table"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic for merging its partial results across slices.

    ``over_rows`` is the window function itself. ``slice_summary`` aggregates a group's rows in one slice,
    ``over_summaries`` computes each slice's carryover from those aggregates,
    and ``combine`` merges a row's partial result with that carryover.
    """

    over_rows: Callable[[WindowSpec], Column]
    slice_summary: Column
    over_summaries: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, or null for a group's first row."""
    values = struct(*columns)
    return WindowMeasure(
        over_rows=lambda window: lag(values).over(window),
        slice_summary=max_by(values, _ROW),
        over_summaries=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum within a group, including the current row."""
    return WindowMeasure(
        over_rows=lambda window: F.sum(value).over(_cumulative_frame(window)),
        slice_summary=F.sum(value),
        over_summaries=lambda summary, window: F.sum(summary).over(
            _preceding_frame(window)
        ),
        combine=lambda partial, carryover: coalesce(
            partial + carryover, partial, carryover
        ),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    return WindowMeasure(
        over_rows=lambda window: F.sum(value).over(_unbounded_frame(window)),
        slice_summary=F.sum(value),
        over_summaries=lambda summary, window: F.sum(summary).over(
            _unbounded_frame(window)
        ),
        combine=lambda partial, carryover: coalesce(carryover, partial),
    )


def over_slices(
    frame: DataFrame, keys: Sequence[str], order: Ordering, **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure, grouped by ``keys`` and sorted by ``order``, using range-partitioned slices.

    If ``keys`` is empty, all rows form one group. ``order`` must have no ties within a group.
    """
    indexed_df = _with_row_ids(_range_partition(frame, [*keys, *order]))
    num_slices = max(indexed_df.rdd.getNumPartitions(), 1)
    group_cols = list(keys) or [_WHOLE_TABLE]
    slice_window = Window.partitionBy(_SLICE, *group_cols).orderBy(_ROW)
    partial_df = indexed_df.repartitionById(num_slices, _SLICE).withColumns(
        {_FIRST_ROW: F.min(_ROW).over(_cumulative_frame(slice_window))}
        | {name: measure.over_rows(slice_window) for name, measure in measures.items()}
    )
    if num_slices == 1:
        return partial_df.select(*frame.columns, *measures)
    # Safe to broadcast: only a slice's first and last groups can cross a boundary, so at most two rows per slice.
    carryover_df = broadcast(_compute_slice_carryover(indexed_df, group_cols, measures))
    return partial_df.join(carryover_df, _FIRST_ROW, "left").select(
        *frame.columns,
        *(
            measure.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def over_window(
    frame: DataFrame, keys: Sequence[str], order: Ordering, **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure using a standard window. Use instead of ``over_slices`` if each group fits in a task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return frame.withColumns(
        {name: measure.over_rows(window) for name, measure in measures.items()}
    )


def with_group_measures(
    frame: DataFrame, hot_keys: HotKeys, order: Ordering, **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure, using ``over_slices`` for hot keys and the cheaper ``over_window`` for the rest."""
    return hot_keys.route(
        frame,
        ordinary=lambda df: over_window(df, hot_keys.keys, order, **measures),
        hot=lambda df: over_slices(df, hot_keys.keys, order, **measures),
    )


def with_global_row_number(
    frame: DataFrame, order: Ordering, output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in ``order``, using a single distributed sort."""
    return with_row_number_by_run(
        _range_partition(frame, order), [_SLICE], output_col
    ).drop(_SLICE)


def with_row_number_by_run(
    frame: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers that follow the existing row order, without shuffling the rows.

    ``run_cols`` identify and order contiguous runs of rows read by a single task, such as
    file splits, so the number of runs is close to the number of tasks.
    """
    indexed_df = _with_row_ids(frame)
    runs_df = indexed_df.groupBy(_WHOLE_TABLE, *run_cols).agg(
        count("*").alias("rows"), F.max(_ROW).alias("last_row")
    )
    last_position = F.sum("rows").over(
        _cumulative_frame(Window.partitionBy(_WHOLE_TABLE).orderBy(*run_cols))
    )
    offsets = Lookup.of(
        runs_df.select(*run_cols, (last_position - col("last_row")).alias("_shift")),
        *run_cols,
    )
    return offsets.attach(indexed_df).select(
        *frame.columns, (col(_ROW) + col("_shift")).alias(output_col)
    )


def _range_partition(frame: DataFrame, order: Ordering) -> DataFrame:
    sorted_df = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(_SLICE, spark_partition_id())


def _with_row_ids(frame: DataFrame) -> DataFrame:
    """Add row IDs and checkpoint the result, since row IDs and range boundaries are non-deterministic."""
    return materialize(
        frame.withColumns(
            {_ROW: monotonically_increasing_id(), _WHOLE_TABLE: lit(True)}
        )
    )


def _compute_slice_carryover(
    df: DataFrame, group_cols: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """For groups that span multiple slices, compute each slice's carryover from the other slices."""
    summaries_df = df.groupBy(_SLICE, *group_cols).agg(
        F.min(_ROW).alias(_FIRST_ROW),
        *(measure.slice_summary.alias(name) for name, measure in measures.items()),
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    carryover_df = summaries_df.select(
        _FIRST_ROW,
        count("*").over(_unbounded_frame(group_window)).alias("_parts"),
        *(
            measures[name]
            .over_summaries(col(name), group_window)
            .alias(f"_carried_{name}")
            for name in measures
        ),
    )
    return carryover_df.where(col("_parts") > 1).drop("_parts")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
