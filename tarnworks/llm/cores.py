"""Prune pairwise comparisons within large groups of near-duplicates.

A group's *centre* is estimated from a small sample, and each member is compared with it once.
Members close enough to it form the *core* and are treated as linked to each other. Only the rest
are compared in `tiles`, with each other and with the core. The choice of centre affects how many
comparisons are skipped, but never the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.tasks import map_column, materialize_for_join
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.operators.joins import lookup_join, union_all
from tarnworks.operators.running import top_n_per_group
from tarnworks.session import materialize

CENTRE_SAMPLE_SIZE = 9


def mark_core_members(
    members: DataFrame,
    feature_col: str,
    centre_fn: Callable[[pa.Array], np.ndarray],
    is_close: Callable[[pa.Array, pa.Array], pa.Array],
    num_blocks: Column,
) -> DataFrame:
    """Flag members (group, blocks, node, copies, ...) as ``in_core`` based on ``feature_col``.

    Only multi-block groups have a core. For these, the ``num_blocks`` aggregate is recomputed
    separately for core and non-core members. Core metadata is stored in the ``core`` struct, which
    `core_links` and `tiles.deal_into_tiles` read.
    """
    members = materialize(members)
    multi_block = members.filter("blocks > 1").drop("blocks")
    in_core = map_column(is_close, [F.col(feature_col), F.col("centre")], "boolean")
    with_centre = lookup_join(
        multi_block, _compute_centres(multi_block, feature_col, centre_fn), ["group"]
    )
    flagged = materialize(with_centre.withColumn("in_core", in_core).drop("centre"))
    group_stats = materialize_for_join(
        flagged.groupBy("group", "in_core")
        .agg(
            num_blocks.alias("blocks"),
            F.min("node").alias("root"),
            F.sum("copies").alias("copies"),
        )
        .groupBy("group")
        .agg(
            F.expr("sum(if(in_core, 0, blocks)) AS blocks"),
            F.expr("max(if(in_core, struct(blocks, root, copies), NULL)) AS core"),
        )
    )
    single_block = members.filter("blocks = 1").withColumn("in_core", F.lit(False))
    return union_all([single_block, lookup_join(flagged, group_stats, ["group"])])


def core_links(members: DataFrame) -> DataFrame:
    """Return each core node with its core's smallest node (``root``) and in-core ``links`` count."""
    return members.filter("in_core").selectExpr(
        "node", "core.root", "core.copies - copies AS links"
    )


def _compute_centres(
    members: DataFrame, feature_col: str, centre_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def estimate_centres(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield batch["group"], [
                centre_fn(sample.values).tobytes() for sample in batch["voters"]
            ]

    hashed = members.select("group", feature_col, F.xxhash64("node").alias("draw"))
    sampled = top_n_per_group(hashed, ["group"], ["draw"], CENTRE_SAMPLE_SIZE, "place")
    group_samples = sampled.groupBy("group").agg(
        F.collect_list(feature_col).alias("voters")
    )
    return materialize_for_join(
        map_batches(group_samples, estimate_centres, "group long, centre binary")
    )
