"""Running aggregates and row numbers over groups of any size."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnworks.operators.cells import with_range_bucket
from tarnworks.operators.joins import lookup_join
from tarnworks.session import materialize_with_metrics

SLICE_COLUMN = "_slice"

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
SLICES_PER_TASK = 8
SAMPLED_ROWS_PER_SLICE = 16


class WindowAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding rows, following rows, or all rows in a group.

    ``value`` is a column name or a SQL expression. A sum over an empty frame is 0.
    """

    side: Literal["before", "after", "all"]
    function: Literal["sum", "min", "max"]
    value: str


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **wanted: WindowAggregate,
) -> DataFrame:
    """Add running aggregates per group, ordered by ``order_cols`` ascending with nulls first.

    A plain window would send each group to one task. Instead, large groups are range-partitioned
    into even slices, a window runs within each slice, and its results are merged with the other
    slices' totals. ``order_cols`` must be unique within a group, because ties can't be split.
    """
    if not group_cols:
        return with_running_aggregates(
            df.withColumn("_all", F.lit(0)), ["_all"], order_cols, **wanted
        ).drop("_all")
    sliced_df = _assign_slices(df, group_cols, order_cols)
    # Safe to broadcast: one row per slice, and the slice count doesn't grow with the data.
    offsets_df = F.broadcast(
        _compute_slice_offsets(
            sliced_df.filter("_cuts IS NOT NULL"), group_cols, wanted
        )
    )
    joined_df = lookup_join(sliced_df, offsets_df, [SLICE_COLUMN, *group_cols])
    # The leading hash lets the window's sort order most rows without comparing their full keys.
    window = Window.partitionBy(
        F.xxhash64(SLICE_COLUMN, *group_cols), SLICE_COLUMN, *group_cols
    )

    agg_exprs = []
    for name, (side, agg_func, value) in wanted.items():
        slice_agg = F.expr(f"{agg_func}({value})").over(
            _build_window_frame(window, order_cols, side)
        )
        agg_exprs.append(
            _merge_aggregates(agg_func, slice_agg, F.col(f"_carried_{name}")).alias(
                name
            )
        )
    return joined_df.select(*df.columns, *agg_exprs)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered_df = with_running_aggregates(
        df,
        group_cols,
        order_cols,
        **{output_col: WindowAggregate("before", "sum", "1L")},
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + 1)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based row numbers.

    Spark applies small limits before the shuffle, so a plain window is safe in that case.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_cols)
        )
        numbered_df = df.withColumn(output_col, row_number)
    else:
        numbered_df = with_row_number(df, group_cols, order_cols, output_col)
    return numbered_df.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Materialize ``df`` and add `SLICE_COLUMN` and the group's boundaries (``_cuts``), if any.

    Boundaries come from a fixed number of sampled rows per slice and only affect load balance.
    """
    df, (row_count,) = materialize_with_metrics(df, F.count("*"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = row_count // (SLICES_PER_TASK * num_partitions) + 1
    step = min(SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    keyed_df = df.withColumn("_sort_key", F.struct(*order_cols))
    sample_df = keyed_df.select(*group_cols, "_sort_key").sample(
        step / rows_per_slice, seed=1
    )
    sorted_keys = F.sort_array(F.collect_list("_sort_key"))
    boundaries = F.filter(sorted_keys, lambda _, index: (index + 1) % step == 0).alias(
        "_cuts"
    )
    boundaries_df, (max_boundaries,) = materialize_with_metrics(
        sample_df.groupBy(*group_cols).agg(boundaries).filter("size(_cuts) > 0"),
        F.max(F.size("_cuts")),
    )
    joined_df = lookup_join(keyed_df, F.broadcast(boundaries_df), group_cols)
    return with_range_bucket(
        joined_df, SLICE_COLUMN, "_sort_key", "_cuts", (max_boundaries or 0) + 1
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], wanted: dict[str, WindowAggregate]
) -> DataFrame:
    """For each slice of a split group, compute the aggregates over the group's other slices."""
    totals_df = sliced_df.groupBy(SLICE_COLUMN, *group_cols).agg(
        *[
            F.expr(f"{agg.function}({agg.value})").alias(name)
            for name, agg in wanted.items()
        ]
    )
    group_window = Window.partitionBy(*group_cols)
    offset_exprs = []
    for name, (side, agg_func, _) in wanted.items():
        before, after = (
            F.expr(f"{agg_func}({name})").over(
                _build_window_frame(group_window, [SLICE_COLUMN], frame_side)
            )
            for frame_side in ("before", "after")
        )
        offsets_by_side = {
            "before": before,
            "after": after,
            "all": _merge_aggregates(agg_func, before, after),
        }
        offset_exprs.append(offsets_by_side[side].alias(f"_carried_{name}"))
    return totals_df.select(SLICE_COLUMN, *group_cols, *offset_exprs)


def _build_window_frame(
    window: WindowSpec, order_cols: Sequence[str], side: str
) -> WindowSpec:
    if side == "all":
        return window.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    # Spark recomputes shrinking frames for every row, so "after" uses "before" in reverse order.
    sort_keys = [
        F.asc(name) if side == "before" else F.desc(name) for name in order_cols
    ]
    return window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, -1)


def _merge_aggregates(agg_func: str, left: Column, right: Column) -> Column:
    if agg_func == "sum":
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
    return F.least(left, right) if agg_func == "min" else F.greatest(left, right)
