import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnworks.llm import neighbours, vantage_tree
from tarnworks.llm.vantage_tree import VantageTree
from tests.llm.texts import table
from tests.rows import index_by_key

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids, k: int
) -> dict[tuple, tuple]:
    top_k = {}
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            (n, v) for n, v in vectors.items() if n != query_id and len(v) == len(query)
        ]
        ranked = sorted(
            (math.sqrt(sum((a - b) ** 2 for a, b in zip(query, v))), n)
            for n, v in candidates
        )
        top_k |= {
            (query_id, r): (n, pytest.approx(d))
            for r, (d, n) in enumerate(ranked[:k], start=1)
        }
    return top_k


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 9, 33, 300])
@pytest.mark.parametrize("offset", [0, 1e9])
def test_factor_one_is_exact_with_ties_and_large_coordinates(count, offset):
    points = np.random.default_rng(count).integers(4, size=(count, 3)) + float(offset)
    ids = np.random.default_rng(1).permutation(count)
    actual = VantageTree.build(ids, points, leaf_size=2).search(
        ids, points, k=5, factor=1
    )
    expected = brute_force_neighbours(dict(zip(ids, points.tolist())), ids, 5)
    assert list(zip(*actual)) == [
        (query_id, *row) for (query_id, _), row in expected.items()
    ]


def test_larger_factor_prunes_more_within_approximation_bound(monkeypatch):
    points = np.random.default_rng(2).standard_normal((4000, 6))
    ids = np.arange(4000)
    tree = VantageTree.build(ids, points, 16)
    offer = vantage_tree._TopKNeighbours.offer
    comparisons = []

    def offer_spy(self, active, start, end):
        comparisons[-1] += len(active) * (end - start)
        offer(self, active, start, end)

    monkeypatch.setattr(vantage_tree._TopKNeighbours, "offer", offer_spy)
    distances = []
    for factor in (1, 2):
        comparisons.append(0)
        distances.append(tree.search(ids[:100], points[:100], 10, factor)[2])
    assert comparisons[1] < 0.6 * comparisons[0] < 0.6 * 0.6 * 100 * 4000
    assert np.all((distances[0] <= distances[1]) & (distances[1] <= 2 * distances[0]))


@pytest.mark.usefixtures("many_tasks")
def test_search_across_shards_and_blocks_matches_brute_force(spark):
    points = (
        np.random.default_rng(3).integers(1, 6, size=(300, 4)).astype(float).tolist()
    )
    valid = dict(
        enumerate(points + [[1.0, 2.0, 3.0, 4.0]] * 150 + [[0.0, -1.0], [2.0, 0.0]])
    )
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan, 1, 1, 1],
        [1, 1, 1, -math.inf],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, start=900),
        (None, points[0]),
        (0, points[0]),
    ]
    vectors = table(spark, [*rows, (3, [9.0] * 4)], VECTOR_SCHEMA).withColumn(
        "score", F.lit("x")
    )

    index = neighbours.build_index(vectors, shard_numbers=400, leaf_size=8)
    assert index.count() == 6
    actual = neighbours.search(
        index, vectors.filter("vec_id % 3 = 0"), k=7, block_numbers=200
    )
    assert index_by_key(actual, "query_id", "rank") == brute_force_neighbours(
        valid, range(0, 452, 3), 7
    )


@pytest.mark.parametrize(("dimension", "least", "most"), [(8, 1.25, 2), (64, 4, 8)])
def test_tuned_pruning_factor_adapts_to_dimension_with_high_recall(
    spark, dimension, least, most
):
    points = np.random.default_rng(4).standard_normal((3000, dimension))
    vectors = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = neighbours.build_index(vectors)
    factor = neighbours.tune_pruning_factor(index)
    actual = neighbours.search(index, vectors.filter("vec_id % 100 = 0"), factor=factor)
    exact = {
        (query_id, neighbour_id)
        for query_id in range(0, 3000, 100)
        for neighbour_id in np.linalg.norm(points - points[query_id], axis=1).argsort()[
            1:11
        ]
    }
    assert least <= factor <= most
    assert len(
        exact & set(actual.select("query_id", "vec_id").collect())
    ) >= 0.93 * len(exact)


@pytest.mark.parametrize("settings", [{"k": 0}, {"factor": 0.9}])
def test_rejects_invalid_search_settings(spark, settings):
    with pytest.raises(ValueError):
        neighbours.search(spark.range(0), spark.range(0), **settings)
