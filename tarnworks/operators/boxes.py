"""Point-in-box aggregation: sum the weights of the boxes that contain each point."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.numbers import total
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.operators.cells import break_codegen_stage, with_range_bucket
from tarnworks.operators.joins import lookup_join, materialize_lookup_table, union_all
from tarnworks.schemas import LONG, build_schema
from tarnworks.session import materialize, materialize_with_metrics

EDGES = ("x_low", "x_high", "y_low", "y_high")
TILE_ROWS, SAMPLED_ROWS_PER_STRIP = 100_000, 16


def sum_enclosing_boxes(
    points_df: DataFrame,
    boxes_df: DataFrame,
    join_keys: Sequence[str],
    weights: Sequence[str],
    rows_per_tile: int = TILE_ROWS,
) -> DataFrame:
    """Add to each distinct point the summed ``weights`` of the matching boxes that enclose it.

    Boxes match on ``join_keys``, and ``matching_boxes`` counts them. Points have string columns
    ``x`` and ``y``; boxes have inclusive `EDGES`. Comparisons with a null coordinate or edge pass.

    Point-box pairs are never generated. Large groups are range-partitioned along each axis into
    strips of about ``rows_per_tile`` rows, and a task aggregates a strip by sorting. A point's x
    strip handles the boxes that start or end in it. Of the boxes that span that strip, its y strip
    handles those that start or end there and uses pre-aggregated totals for the rest. A point is
    therefore shuffled twice, and a box at most four times.
    """
    input_dfs = [
        points_df.selectExpr(*join_keys, "struct(*) AS point"),
        boxes_df.select(*join_keys, _make_box_struct(weights)),
    ]
    combined_df = materialize(
        union_all(input_dfs).withColumn("_tie", F.monotonically_increasing_id())
    )
    groups_df, (max_strips, estimated_rows) = materialize_with_metrics(
        _plan_groups(combined_df, join_keys, rows_per_tile),
        F.max(F.greatest("_x_strips", "_y_strips")),
        total(F.expr("_rows * if(_is_cut, 4, 1)")),
    )
    strips_df = _with_strips(
        lookup_join(
            combined_df, materialize_lookup_table(groups_df), join_keys, "inner"
        ),
        max_strips or 1,
    )
    strips_df = strips_df.withColumn(
        "point", F.col("point").withField("matching_boxes", F.col("_boxes"))
    )
    split_df = strips_df.filter("_is_cut")
    point_schema = strips_df.schema["point"].dataType
    tiles_df = union_all(
        [
            _assign_x_strips(strips_df),
            _assign_y_strips(split_df),
            _aggregate_spanning_boxes(split_df, weights),
        ]
    ).repartition(max(math.ceil(estimated_rows / rows_per_tile), 1), "cell")
    partial_sums_df = map_batches(
        tiles_df,
        partial(_sum_tile, weights=weights),
        build_schema(point_schema, **dict.fromkeys(weights, LONG)),
    )
    return partial_sums_df.groupBy(point_schema.names).agg(
        *[F.sum(name).alias(name) for name in weights]
    )


def _make_box_struct(weights: Sequence[str]) -> Column:
    weight_cols = [F.col(name).cast("long").alias(name) for name in weights]
    return F.struct(*EDGES, *weight_cols).alias("box")


def _axis_sort_key_sql(value_sql: str, kind: int) -> str:
    """Return SQL for an axis sort key. On ties, low edges sort first and high edges last."""
    return f"named_struct('value', {value_sql}, 'kind', {kind}, 'tie', _tie)"


def _plan_groups(
    df: DataFrame, join_keys: Sequence[str], rows_per_tile: int
) -> DataFrame:
    """Compute strip boundaries for each group with points. Sampling only affects load balance."""
    step = min(SAMPLED_ROWS_PER_STRIP, rows_per_tile)
    boundary_exprs = []
    strip_counts = {}
    for axis in "xy":
        values = (f"box.{axis}_low", f"point.{axis}", f"box.{axis}_high")
        sort_keys_sql = f"array({', '.join(_axis_sort_key_sql(value, kind) for kind, value in enumerate(values))})"
        non_null_keys_sql = f"flatten(collect_list(filter({sort_keys_sql}, place -> place.value IS NOT NULL)))"
        boundaries_sql = f"filter(sort_array({non_null_keys_sql}), (place, n) -> (n + 1) % {step} = 0)"
        boundary_exprs.append(F.expr(boundaries_sql).alias(f"_{axis}_cuts"))
        strip_counts[f"_{axis}_strips"] = F.expr(
            f"coalesce(array_size(_{axis}_cuts), 0) + 1"
        )
    counts_df = df.groupBy(*join_keys).agg(
        F.count("*").alias("_rows"), F.count("box").alias("_boxes")
    )
    boundaries_df = (
        df.sample(step / rows_per_tile, seed=1).groupBy(*join_keys).agg(*boundary_exprs)
    )
    return (
        lookup_join(counts_df.filter("_rows > _boxes"), boundaries_df, join_keys)
        .withColumns(strip_counts | {"_group": F.monotonically_increasing_id()})
        .withColumn("_is_cut", F.expr("_x_strips > 1 OR _y_strips > 1"))
    )


def _with_strips(df: DataFrame, max_strips: int) -> DataFrame:
    """Add the strip indexes of box edges. Points use ``_first``, null if the coordinate is null."""
    for axis in "xy":
        start_key_sql = f"nvl2(point, {_axis_sort_key_sql(f'point.{axis}', 1)}, {_axis_sort_key_sql(f'box.{axis}_low', 0)})"
        first_col = f"_{axis}_first"
        last_col = f"_{axis}_last"
        for name, sort_key_sql in (
            (first_col, start_key_sql),
            (last_col, _axis_sort_key_sql(f"box.{axis}_high", 2)),
        ):
            df = df.withColumn("_place", F.expr(sort_key_sql))
            df = with_range_bucket(df, name, "_place", f"_{axis}_cuts", max_strips)
        null_overrides = {
            first_col: F.expr(
                f"if(box IS NULL AND point.{axis} IS NULL, NULL, {first_col})"
            ),
            last_col: F.expr(f"nvl2(box.{axis}_high, {last_col}, _{axis}_strips - 1)"),
        }
        df = break_codegen_stage(
            df.withColumns(null_overrides).drop("_place", f"_{axis}_cuts")
        )
    return df


def _assign_x_strips(df: DataFrame) -> DataFrame:
    """Assign rows to x strips. An unsplit group has one cell, which includes points with null x."""
    strips_sql = "nvl2(box, array_distinct(array(_x_first, _x_last)), array(if(_is_cut, _x_first, 0)))"
    exploded_df = df.selectExpr("*", f"explode({strips_sql}) AS strip").filter(
        "strip IS NOT NULL"
    )
    return exploded_df.select(_make_cell_key("x"), "point", "point.x", "box")


def _assign_y_strips(df: DataFrame) -> DataFrame:
    """Assign rows to y strips, using the x strip index as the x coordinate.

    Points with null y are hash-distributed across negative strip indexes.
    """
    point_strip_sql = (
        "array(coalesce(_y_first, -1 - int(pmod(xxhash64(_tie), _y_strips))))"
    )
    strips_sql = (
        f"nvl2(box, array_distinct(array(_y_first, _y_last)), {point_strip_sql})"
    )
    spanning_box = F.col("box").withField("x_low", _format_strip_key("_x_first + 1"))
    return df.selectExpr("*", f"explode({strips_sql}) AS strip").select(
        _make_cell_key("y"),
        "point",
        _format_strip_key("_x_first").alias("x"),
        spanning_box.withField("x_high", _format_strip_key("_x_last - 1")).alias("box"),
    )


def _aggregate_spanning_boxes(df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Aggregate the boxes that span each y strip into a few boxes with no upper bound.

    Each box adds its weights after its first x strip and subtracts them at its last. An extra box
    beyond the last strip restores them for points with null x. Running totals do the same along y.
    """
    x_deltas_sql = (
        "stack(3, _x_first + 1, 1, greatest(_x_last, _x_first + 1), -1, _x_strips, 1)"
    )
    y_deltas_sql = "stack(4, -_y_strips, 1, 0, -1, _y_first + 1, 1, greatest(_y_last, _y_first + 1), -1)"
    deltas_df = (
        df.filter("box IS NOT NULL")
        .selectExpr("*", "box.*", f"{x_deltas_sql} AS (x_step, x_sign)")
        .selectExpr("*", f"{y_deltas_sql} AS (y_step, y_sign)")
        .groupBy("_group", "x_step", "y_step")
        .agg(*[F.expr(f"sum(x_sign * y_sign * {name}) AS {name}") for name in weights])
    )
    # Each window partition holds only one row per strip.
    y_window = Window.partitionBy("_group", "x_step").orderBy("y_step")
    edges = dict.fromkeys(EDGES, F.expr("string(NULL)")) | {
        "x_low": _format_strip_key("x_step")
    }
    return (
        deltas_df.withColumns(
            {name: F.sum(name).over(y_window) for name in weights} | edges
        )
        .withColumn("next_step", F.lead("y_step").over(y_window))
        .selectExpr("*", "explode(sequence(y_step, next_step - 1)) AS strip")
        .select(_make_cell_key("y"), _make_box_struct(weights))
    )


def _make_cell_key(axis: str) -> Column:
    return F.concat_ws(" ", "_group", F.lit(axis), "strip").alias("cell")


def _format_strip_key(strip_sql: str) -> Column:
    """Encode a strip index (-1 or greater) as a zero-padded string that preserves sort order."""
    return F.expr(f"lpad(string({strip_sql} + 1), 10, '0')")


class _AxisRanks(NamedTuple):
    """Each point's rank along one axis, and the half-open range of ranks that each box covers."""

    rank: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def _sum_tile(batches: Batches, weights: Sequence[str]) -> Iterator[list]:
    """Sum the weights of the enclosing boxes for each point in one tile."""
    batches = list(batches)
    if not batches:
        return
    tile = pa.Table.from_batches(batches)
    is_point = tile["point"].is_valid().to_numpy()
    points = pa.Table.from_struct_array(tile["point"].filter(is_point).combine_chunks())
    boxes = pa.Table.from_struct_array(tile["box"].filter(~is_point).combine_chunks())
    cell_ids = _compute_dense_ranks(tile["cell"])
    point_cells = cell_ids[is_point]
    box_cells = cell_ids[~is_point]
    box_weights = np.column_stack([boxes[name].to_numpy() for name in weights]).astype(
        np.int64
    )

    # Null coordinates map to a wildcard axis with a single rank that every box covers.
    coords = {"x": tile["x"].filter(is_point), "y": points["y"]}
    x, y = (
        _compute_axis_ranks(coords[name], boxes[f"{name}_low"], boxes[f"{name}_high"])
        for name in "xy"
    )
    wildcard_axis = _AxisRanks(
        np.zeros_like(point_cells), np.zeros_like(box_cells), np.ones_like(box_cells)
    )
    has_x, has_y = (coords[name].is_valid().to_numpy() for name in "xy")
    sums = np.zeros((len(points), len(weights)), np.int64)
    for (x_mask, x_axis), (y_mask, y_axis) in product(
        [(has_x, x), (~has_x, wildcard_axis)], [(has_y, y), (~has_y, wildcard_axis)]
    ):
        mask = x_mask & y_mask
        if mask.any():
            axes = [axis._replace(rank=axis.rank[mask]) for axis in (x_axis, y_axis)]
            sums[mask] = _sum_enclosing(
                *axes, point_cells[mask], box_cells, box_weights
            )

    yield [*[column.combine_chunks() for column in points.columns], *sums.T]


def _compute_dense_ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Return the dense rank of each string in code point order, treating null as ''."""
    encoded = values.fill_null("").combine_chunks().dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )


def _compute_axis_ranks(
    values: pa.ChunkedArray, lows: pa.ChunkedArray, highs: pa.ChunkedArray
) -> _AxisRanks:
    dense_ranks = _compute_dense_ranks(
        pa.chunked_array(values.chunks + lows.chunks + highs.chunks, values.type)
    )
    value_ranks, low_ranks, high_ranks = np.split(
        dense_ranks, [len(values), len(values) + len(lows)]
    )
    distinct_ranks, point_ranks = np.unique(value_ranks, return_inverse=True)
    stop = np.where(
        highs.is_null().to_numpy(),
        len(distinct_ranks),
        distinct_ranks.searchsorted(high_ranks, "right"),
    )
    return _AxisRanks(point_ranks, distinct_ranks.searchsorted(low_ranks, "left"), stop)


def _sum_enclosing(
    x: _AxisRanks,
    y: _AxisRanks,
    point_cells: np.ndarray,
    box_cells: np.ndarray,
    box_weights: np.ndarray,
) -> np.ndarray:
    """Sum enclosing box weights within each point's cell, by inclusion-exclusion on box corners."""
    # Cost grows with the number of x ranks, so use the axis with fewer ranks as x.
    x, y = sorted([x, y], key=lambda axis: axis.rank.max())
    # Offset each cell along y so that no box overlaps another cell.
    height = max(y.rank.max(), y.stop.max(initial=0)) + 1
    bottom = y.start + box_cells * height
    top = y.stop + box_cells * height
    non_empty = np.tile((x.start < x.stop) & (bottom < top), 4)
    return _sum_dominated(
        x.rank,
        y.rank + point_cells * height,
        np.concatenate([x.start, x.stop, x.start, x.stop])[non_empty],
        np.concatenate([bottom, bottom, top, top])[non_empty],
        np.concatenate([box_weights, -box_weights, -box_weights, box_weights])[
            non_empty
        ],
    )


def _sum_dominated(
    x: np.ndarray,
    y: np.ndarray,
    corner_x: np.ndarray,
    corner_y: np.ndarray,
    corner_weights: np.ndarray,
) -> np.ndarray:
    """For each point, sum the weights of the corners with ``corner_x <= x`` and ``corner_y <= y``.

    As in a Fenwick tree, the range 0 to x decomposes into one strip per set bit of x + 1. Strips of
    equal width are evaluated together using prefix sums over the corners, sorted by strip and y.
    """
    sums = np.zeros((len(x), corner_weights.shape[1]), np.int64)
    height = max(y.max(initial=0), corner_y.max(initial=0)) + 1
    for bit in range(int(x.max(initial=0) + 1).bit_length()):
        sort_keys = (corner_x >> bit) * height + corner_y
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        prefix_sums = np.insert(np.cumsum(corner_weights[order], axis=0), 0, 0, axis=0)
        mask = ((x + 1) >> bit) % 2 == 1
        strip_offsets = (((x[mask] + 1) >> bit) - 1) * height
        sums[mask] += prefix_sums[
            np.searchsorted(sort_keys, strip_offsets + y[mask], "right")
        ]
        sums[mask] -= prefix_sums[np.searchsorted(sort_keys, strip_offsets, "left")]
    return sums
