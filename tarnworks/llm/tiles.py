"""Pairwise comparison of a group's rows inside Spark tasks, for groups of any size.

A group is partitioned into blocks, and a *tile* is one block or a pair of blocks. Each pair of rows
in a group is compared in exactly one tile, unless both are in the group's core (see `cores`). Pairs
are generated in bounded batches in task memory and are never materialized as Spark rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.arrays import (
    list_parent_indices,
    ranges,
    run_offsets,
    slice_by_weight,
)
from tarnworks.llm.tasks import shuffle_partitions
from tarnworks.operators.arrow import Batches

TILE_KEY = ("group", "low_block", "high_block")
PAIR_BATCH_SIZE = 1 << 14
# Each row is shuffled once per block, so past this count blocks grow instead, up to this factor.
BLOCKS_BEFORE_GROWTH, MOST_GROWTH = 16, 16


def block_count(num_rows: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed to parallelise a group while bounding the block size."""
    capped_count = F.least(
        F.ceil(num_rows / rows_per_block), F.lit(BLOCKS_BEFORE_GROWTH)
    )
    return F.greatest(capped_count, F.ceil(num_rows / (MOST_GROWTH * rows_per_block)))


def deal_into_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each row from `cores.mark_core_members` to its block's tiles, and sort by tile.

    Core blocks are numbered last and paired only with non-core blocks. A group's tiles are assigned
    to partitions round-robin to avoid skew.
    """
    num_partitions = shuffle_partitions(members_df)
    block_id = "if(in_core, blocks + pmod(xxhash64(node), core.blocks), pmod(xxhash64(node), blocks))"
    num_paired_blocks = "if(in_core, blocks, blocks + coalesce(core.blocks, 0))"
    # In the block-pair matrix, non-core tiles form a triangle and core tiles a rectangle below it.
    triangle_offset = (
        "least(high_block, blocks) * (least(high_block, blocks) + 1) DIV 2"
    )
    tile_id = (
        f"{triangle_offset} + greatest(high_block - blocks, 0) * blocks + low_block"
    )
    return (
        members_df.filter("blocks > 0")
        .selectExpr(
            "*",
            f"{block_id} AS own",
            f"explode(sequence(0L, {num_paired_blocks} - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (in_core, core, own, other)",
            "least(own, other) AS low_block",
            "greatest(own, other) AS high_block",
            "int(own > other) AS side",
        )
        .repartitionById(
            num_partitions,
            F.expr(f"int(pmod(hash(group) + {tile_id}, {num_partitions}))"),
        )
        .sortWithinPartitions(*TILE_KEY, "side")
    )


def rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch tiled rows so that no tile is split, yielding each batch with its tile offsets."""
    pending_tile = []
    for batch in batches:
        rows = pa.concat_batches([*pending_tile, batch])
        tile_offsets = run_offsets(*[rows[name].to_numpy() for name in TILE_KEY])[:-1]
        pending_tile = [rows[tile_offsets[-1] :]]
        if tile_offsets[-1]:
            yield rows[: tile_offsets[-1]], tile_offsets
    for rows in pending_tile:
        yield rows, np.array([0, len(rows)])


def tile_pairs(
    batch: pa.RecordBatch,
    tile_offsets: np.ndarray,
    labels: Callable[[], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) row indices for the pairs to compare in these tiles.

    Pairs whose current ``labels`` are equal are skipped. Once all rows in a tile share a label,
    its remaining pairs are not generated.
    """
    tile_idx = list_parent_indices(tile_offsets)
    side = batch["side"].to_numpy()
    row_idx = np.arange(len(batch))
    tile_starts = tile_offsets[:-1]
    tile_end_by_row = tile_offsets[1:][tile_idx]
    is_single_block = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    cross_block_counts = (1 - side) * np.add.reduceat(side, tile_starts)[tile_idx]
    pending_counts = np.where(
        is_single_block, tile_end_by_row - row_idx - 1, cross_block_counts
    )
    while pending_counts.any():
        row_slice = next(slice_by_weight(pending_counts, PAIR_BATCH_SIZE))
        counts, pending_counts[row_slice] = pending_counts[row_slice].copy(), 0
        left = np.repeat(row_idx[row_slice], counts)
        right = ranges(tile_end_by_row[row_slice] - counts, counts)
        if labels is None:
            yield left, right
            continue
        labels_before = labels()
        labels_differ = labels_before[left] != labels_before[right]
        yield left[labels_differ], right[labels_differ]
        labels_after = labels()
        has_mixed_labels = np.logical_or.reduceat(
            labels_after != labels_after[tile_starts][tile_idx], tile_starts
        )
        pending_counts *= has_mixed_labels[tile_idx]
