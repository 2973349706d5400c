"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors can't cause
skew. Queries are sent to every shard in blocks, and each shard returns only its top k results.

Rows are skipped if their id is null, or if their vector is null, empty, all zeros, or has a null or
non-finite component. Duplicate ids are resolved by keeping the smallest vector. Vectors are
compared only with others of the same dimension. Other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.llm.arrays import from_list_array, mix64
from tarnworks.llm.tasks import shuffle_partitions, materialize_for_join
from tarnworks.llm.vantage_tree import LEAF_SIZE, VantageTree
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.operators.joins import lookup_join, union_all
from tarnworks.session import materialize

SHARD_NUMBERS = 1 << 20
QUERY_BLOCK_NUMBERS = 1 << 16
FACTORS = [1.25, 1.5, 2, 3, 4, 5, 6, 8]
TUNING_SHARDS = 8
TUNING_QUERIES = 100
TREE_DTYPES = {"ids": "<i8", "points": "<f8", "vantages": "<i8", "radii": "<f8"}


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_numbers: int = SHARD_NUMBERS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Build and materialise an index of all valid vectors, with one row per shard.

    Each shard holds about ``shard_numbers`` vector components.
    """
    if leaf_size < 2:
        raise ValueError("a leaf must have room for two rows")
    shards = _partition_vectors(vectors, id_col, vector_col, shard_numbers)
    schema = ", ".join(
        ["dimension int", "shard long", *[f"{name} binary" for name in TREE_DTYPES]]
    )
    return materialize(
        map_batches(shards, partial(_build_trees, leaf_size=leaf_size), schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_numbers: int = QUERY_BLOCK_NUMBERS,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as (query_id, rank, vec_id, score).

    ``score`` is the exact distance in double precision. Ties go to the smaller id, and a query's
    own id is excluded. The search is exact when ``factor`` is 1. Larger values prune more
    aggressively, and the k-th distance returned is at most ``factor`` times the true one.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and the factor must be at least 1")
    query_blocks = _partition_vectors(queries, id_col, vector_col, block_numbers).drop(
        "part"
    )
    shard_queries = query_blocks.join(
        materialize_for_join(index.select("dimension", "shard")), "dimension"
    )
    trees_and_queries = (
        union_all([index, shard_queries])
        .repartition(shuffle_partitions(index), "dimension", "shard")
        .sortWithinPartitions("dimension", "shard", F.col("members").isNotNull())
    )
    candidates = map_batches(
        trees_and_queries,
        partial(_search_trees, k=k, factor=factor),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def tune_pruning_factor(index: DataFrame, k: int = 10, recall: float = 0.97) -> float:
    """Return the largest value in `FACTORS` that meets the target ``recall``, or 1 if none does.

    The effect of pruning depends on the vector distribution, so recall is measured empirically: up
    to `TUNING_SHARDS` shards are each queried with `TUNING_QUERIES` of their own vectors.
    """
    sampled_shards = (
        index.select("dimension", "shard")
        .orderBy("shard", "dimension")
        .limit(TUNING_SHARDS)
    )
    trials = map_batches(
        index.join(F.broadcast(sampled_shards), sampled_shards.columns),
        partial(_evaluate_pruning_factors, k=k),
        "factor double, found long, exact long",
    )
    totals = trials.groupBy("factor").agg(F.sum("found"), F.sum("exact")).collect()
    return max(
        (
            factor
            for factor, num_found, num_exact in totals
            if num_found >= recall * num_exact
        ),
        default=1.0,
    )


def _partition_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, target_size: int
) -> DataFrame:
    """Group valid vectors into (dimension, part, members) rows.

    Each row holds about ``target_size`` vector components.
    """
    non_empty = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    ).filter("id IS NOT NULL AND size(vector) > 0")
    partition_counts = materialize_for_join(
        non_empty.groupBy(F.size("vector").alias("dimension"))
        .count()
        .selectExpr("dimension", f"ceil(count * dimension / {target_size}) AS parts")
    )
    # Spark sorts NaN above infinity, so a finite maximum magnitude means all components are finite.
    max_abs = "greatest(abs(array_max(vector)), abs(array_min(vector)))"
    valid_vectors = (
        non_empty.filter(f"{max_abs} > 0 AND {max_abs} < double('inf')")
        .filter("NOT exists(vector, component -> component IS NULL)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )
    return (
        lookup_join(valid_vectors, partition_counts, ["dimension"])
        .groupBy("dimension", F.expr("pmod(xxhash64(id), parts) AS part"))
        .agg(F.expr("collect_list(struct(id, vector)) AS members"))
    )


def _to_ids_and_matrix(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.values.flatten()
    return ids.to_numpy(), from_list_array(vectors)[0].astype(np.float64).reshape(
        len(ids), -1
    )


def _build_trees(batches: Batches, leaf_size: int) -> Iterator[list]:
    for batch in batches:
        for dimension, shard, members in zip(*batch.columns):
            tree = VantageTree.build(*_to_ids_and_matrix(members), leaf_size)
            buffers = [
                array.astype(dtype).tobytes()
                for array, dtype in zip(tree, TREE_DTYPES.values())
            ]
            yield [[value] for value in (dimension, shard, *buffers)]


def _tree(batch: pa.RecordBatch, row: int) -> VantageTree:
    arrays = [
        np.frombuffer(batch[name][row].as_py(), dtype)
        for name, dtype in TREE_DTYPES.items()
    ]
    ids, points, vantages, radii = arrays
    return VantageTree(ids, points.reshape(len(ids), -1), vantages, radii)


def _search_trees(batches: Batches, k: int, factor: float) -> Iterator[tuple]:
    """Run each query block against its shard's tree.

    Each tree precedes its query blocks, so a task holds only one tree and one block at a time.
    """
    tree = None
    for batch in batches:
        for row, members in enumerate(batch["members"]):
            if members.is_valid:
                yield tree.search(*_to_ids_and_matrix(members), k, factor)
            else:
                tree = _tree(batch, row)


def _evaluate_pruning_factors(batches: Batches, k: int) -> Iterator[tuple]:
    for tree in (_tree(batch, row) for batch in batches for row in range(len(batch))):
        query_rows = mix64(tree.ids).argsort()[:TUNING_QUERIES]
        results = (
            tree.search(tree.ids[query_rows], tree.points[query_rows], k, f)
            for f in (1, *FACTORS)
        )
        exact, *approximate = [
            set(zip(query_ids, ids)) for query_ids, ids, _ in results
        ]
        yield FACTORS, [len(pairs & exact) for pairs in approximate], [
            len(exact)
        ] * len(FACTORS)
