import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnworks.llm import minhash, near_duplicates, tasks, tiles
from tarnworks.llm.components import connected_components
from tarnworks.llm.minhash import SimilarityConfig
from tarnworks.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_prose, table, words
from tests.rows import index_by_key


def edit_words(original: list[str], indices: list[int], suffix: str) -> str:
    return " ".join(
        f"{word}{suffix}" if n in indices else word for n, word in enumerate(original)
    )


def make_corpus() -> list[str | None]:
    """Build a corpus in which about a third of the texts are exact duplicates.

    The rest are variants near the similarity threshold, a chain of overlapping texts, edge cases
    and unrelated texts.
    """
    rng = random.Random(3)
    base = words(120, 1)
    chain = words(400, 2)
    long = words(30_000, 3)
    texts = [
        edit_words(base, rng.sample(range(120), rng.randint(0, 3)), str(n))
        for n in range(45)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += (
        [make_prose(40, 4)] * 70
        + [texts[1]] * 3
        + [make_prose(40, 4).upper().replace(".", "!")]
    )
    texts += [f"{make_prose(20, 5)} {make_prose(n, 100 + n)}" for n in range(1, 30)]
    texts += [
        *EDGE_CASE_TEXTS,
        "?!",
        "One.",
        "two words",
        "words two",
        edit_words(long, [], ""),
    ]
    texts += [
        edit_words(long, [29_999], "x"),
        " ".join(long[:15_000] + words(15_000, 6)),
    ]
    rng.shuffle(texts)
    return texts


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def brute_force_clusters(
    texts: list[str | None], size: int, threshold: float
) -> dict[int, tuple]:
    shingles = []
    for text in texts:
        tokens = re.findall(r"\w+", (text or "").lower()) or [("no words", text or "")]
        shingles.append(
            {tuple(tokens[n : n + size]) for n in range(max(len(tokens) - size + 1, 1))}
        )

    def jaccard(left: set, right: set) -> float:
        return (overlap := len(left & right)) / (len(left) + len(right) - overlap)

    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if jaccard(shingles[a], shingles[b]) >= threshold]
    degrees = Counter(doc for edge in edges for doc in edge)
    return {
        n: (root, degrees[n])
        for n, root in enumerate(find_connected_components(len(texts), edges))
    }


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("size", "threshold", "block_nodes"), [(5, 0.8, 7), (2, 0.5, 512)]
)
def test_clusters_and_degrees_match_brute_force(
    spark, configure, size, threshold, block_nodes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = make_corpus()
    clusters_df = jaccard_join(
        make_documents_df(spark, texts),
        SimilarityConfig(size, threshold),
        block_nodes=block_nodes,
    )
    assert index_by_key(clusters_df, "doc_id") == brute_force_clusters(
        texts, size, threshold
    )


@pytest.mark.usefixtures("many_tasks")
def test_clusters_close_variants_without_pairwise_text_comparison(spark, monkeypatch):
    tile_row_counts = []

    def deal_into_tiles_spy(members):
        tile_row_counts.append((tiled_df := tiles.deal_into_tiles(members)).count())
        return tiled_df

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", deal_into_tiles_spy)
    original = words(150, 11)
    texts = [edit_words(original, [n % 150], str(n)) for n in range(900)]
    clusters_df = jaccard_join(
        make_documents_df(spark, texts + texts[:100]), block_nodes=16
    )
    assert index_by_key(clusters_df, "doc_id") == dict.fromkeys(range(1000), (0, 999))
    signature_count, full_text_count = tile_row_counts
    assert signature_count < 5 * len(texts) and full_text_count == 0


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sets(st.integers(0, 29), max_size=5), min_size=2, max_size=6))
def test_sets_near_same_centre_are_pairwise_similar(changes):
    config = SimilarityConfig(threshold=0.6)
    centre = set(range(20))
    variants = [centre ^ change for change in changes]
    core = [s for s in variants if config.is_sure_link(np.array([*s]), np.arange(20))]
    assert all(len(a & b) / len(a | b) >= 0.6 for a, b in combinations(core, 2))
    assert all(centre ^ change in core for change in changes if len(change) <= 4)


def test_keeps_one_row_per_cluster_regardless_of_ids_and_columns(spark):
    base, other = words(14, 7), make_prose(30, 8)
    rows = [
        (5, " ".join(base), "stays"),
        (6, " ".join(base[:12]), "exactly at the threshold"),
        (7, " ".join(base[3:]), "just below it"),
        (None, other, "loses to an id"),
        *[(5, other, "repeated")] * 3,
        *[(None, make_prose(30, 9), "without id")] * 2,
        (8, None, "null"),
        (9, "", "empty"),
    ]
    docs = table(spark, rows, "doc_id long, text string, key string")
    docs = docs.withColumns(
        dict.fromkeys(["row", "node", "class_id", "leads"], F.lit(0))
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert sorted(row.key for row in deduped_df.collect()) == sorted(
        ["stays", "just below it", "repeated", "without id", "null"]
    )


def test_deduplicates_without_broadcast_and_reuses_shuffle(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tasks, "BROADCAST_BYTES", 0)
    texts = make_corpus()
    deduped_df = drop_near_duplicates(make_documents_df(spark, texts), block_nodes=7)
    cluster_ids = {root for root, _ in brute_force_clusters(texts, 5, 0.8).values()}
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(cluster_ids)
    with redirect_stdout(io.StringIO()) as plan:
        deduped_df.explain()
    assert "ReusedExchange [row" in plan.getvalue()


def test_required_matches_agree_with_posterior_probability():
    config = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int, num_hashes: int) -> float:
        density = grid**matches * (1 - grid) ** (num_hashes - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_hashes, min_matches in config.required_matches.items():
        assert (
            posterior(min_matches - 1, num_hashes)
            < 1e-3
            <= posterior(min_matches, num_hashes)
        )


@pytest.mark.parametrize(
    ("shift", "jaccard", "survivors"), [(10, 0.8, 300), (45, 1 / 3, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shift, jaccard, survivors
):
    sources = [words(200, seed) for seed in range(300)]
    texts = [
        " ".join(source[start : start + 94])
        for start in (0, shift)
        for source in sources
    ]
    signatures = minhash.compute_signatures(*minhash.hash_shingles(pa.array(texts), 5))
    agreement = (signatures[:300] == signatures[300:]).mean(axis=1)
    assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
    assert agreement.var() == pytest.approx(
        jaccard * (1 - jaccard) / minhash.NUM_HASHES, rel=0.25
    )
    assert (
        len(
            SimilarityConfig().prune(signatures, np.arange(300), np.arange(300, 600))[0]
        )
        == survivors
    )


@pytest.mark.parametrize(
    "choice", [{"words": 0}, {"threshold": 0.05}, {"tolerance": 0}]
)
def test_rejects_invalid_similarity_config(choice):
    with pytest.raises(ValueError):
        SimilarityConfig(**choice)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("core", [0, 40])
def test_bounded_tiles_cover_each_group_pair_once_except_core_pairs(spark, core):
    members = spark.range(100).selectExpr(
        "id AS node",
        "id DIV 90 AS group",
        "if(id < 90, 9L, 1L) AS blocks",
        f"id < {core} AS in_core",
        f"if(id < 90 AND {core} > 0, named_struct('blocks', 4L), NULL) AS core",
    )
    batches = tiles.deal_into_tiles(members).toArrow().to_batches(13)
    pairs = []
    for batch, offsets in tiles.rebatch_by_tile(iter(batches)):
        assert np.diff(offsets).max() < 40
        for left, right in tiles.tile_pairs(batch, offsets):
            pairs += map(
                sorted, zip(*[batch["node"].take(n).to_pylist() for n in (left, right)])
            )
    assert sorted(pairs) == [
        [a, b]
        for a, b in combinations(range(100), 2)
        if a // 90 == b // 90 and b >= core
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(99, leaf) for leaf in range(50, 99)]]
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    roots = find_connected_components(100, edges)
    assert index_by_key(connected_components(edges_df), "node") == {
        node: (root,) for node, root in enumerate(roots) if node != root
    }
