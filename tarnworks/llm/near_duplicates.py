"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one *node* with a MinHash signature.
2. Nodes that share an LSH band are candidate pairs. Bayesian pruning drops unlikely pairs using
   only the signatures, and the remaining pairs connect the nodes into *clusters*.
3. Only texts that belong to a cluster are shuffled. Pairs that survive pruning are verified
   exactly, and the resulting links are counted and connected into *classes*.

Pairs are never materialised as rows: a task returns one count and one edge per node (see `tiles`).
Exact duplicates add no cost, and close variants of a text cost one comparison each, however many
there are (see `cores`). Only more distant variants are compared with all the others, in tiles of
bounded size.

Null texts are treated as empty. Texts without words are linked only to their exact duplicates.
Every row counts as a document, even if its id is null or duplicated. Other columns are ignored
regardless of their names, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.llm import minhash
from tarnworks.llm.arrays import from_binary_array, to_binary_array
from tarnworks.llm.components import connected_components, merge_roots
from tarnworks.llm.cores import core_links, mark_core_members
from tarnworks.llm.minhash import (
    NUM_HASHES,
    SIGNATURE_DTYPE,
    ShingleBitsets,
    SimilarityConfig,
)
from tarnworks.llm.tasks import (
    map_column,
    materialize_for_join,
    text_key,
    sanitize_text,
)
from tarnworks.llm.tiles import (
    block_count,
    deal_into_tiles,
    tile_pairs,
    rebatch_by_tile,
)
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.operators.joins import lookup_join
from tarnworks.session import materialize

BLOCK_NODES, BLOCK_SHINGLES = 128, 400_000
# A block holds this many times more signatures than texts.
SIGNATURES_PER_TEXT = 4


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return one row per document with doc_id, class_id and n_links.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. A class is a connected component of the link graph, and ``class_id`` is its smallest
    id. ``block_nodes`` controls task size and doesn't affect the result.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    classes = materialize_for_join(
        _assign_duplicate_classes(texts, similarity, block_nodes)
    )
    return lookup_join(texts.drop("text"), classes, ["key"]).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one unmodified row per `jaccard_join` class, choosing the smallest id."""
    classes = materialize_for_join(
        _assign_duplicate_classes(
            _select_keyed_texts(docs, id_col, text_col), similarity, block_nodes
        )
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), text_key(text_col).alias("key")
    )
    # Use <= because an equality would become a join key and stop the two joins sharing a shuffle.
    has_min_id = (F.col("row")[id_col] <= F.col("class_id")) | F.isnull("class_id")
    unique_docs = lookup_join(keyed_docs, classes, ["key"], "left_anti")
    representatives = lookup_join(
        keyed_docs, classes.filter("leads"), ["key"], "inner"
    ).filter(has_min_id)
    return unique_docs.select("row.*").union(
        representatives.dropDuplicates(["key"]).select("row.*")
    )


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    columns = F.col(id_col), text_key(text_col), sanitize_text(text_col)
    return docs.select(*columns).toDF("doc_id", "key", "text")


def _assign_duplicate_classes(
    texts: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return key, class_id, n_links and leads for each text with an exact or near duplicate.

    ``leads`` marks the representative of each class.
    """
    nodes = _build_nodes(texts, similarity)
    clusters = connected_components(
        _find_candidate_edges(nodes, similarity, block_nodes)
    )
    verified_links = _verify_links(texts, nodes, clusters, similarity, block_nodes)
    roots = connected_components(verified_links.filter("node != root").drop("links"))
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        lookup_join(lookup_join(nodes, link_counts, ["node"]), roots, ["node"])
        .selectExpr(
            "key",
            "first_id",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = linked_nodes.groupBy("root").agg(
        F.expr("min(struct(first_id IS NULL, first_id, key)) AS leader")
    )
    return lookup_join(linked_nodes, representatives, ["root"]).selectExpr(
        "key", "leader.first_id AS class_id", "n_links", "key = leader.key AS leads"
    )


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialise one row per distinct text, with a unique node id."""
    sketch = map_column(
        partial(_compute_sketches, words=similarity.words),
        [F.col("text")],
        "struct<signature: binary, shingles: long>",
    )
    return materialize(
        texts.select("doc_id", "key", sketch.alias("sketch"))
        .select("doc_id", "key", "sketch.*")
        .groupBy("key", "signature", "shingles")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidate_edges(
    nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return edges connecting all nodes that share an LSH band and survive pruning."""
    band_bytes = similarity.band_size * SIGNATURE_DTYPE.itemsize
    num_bands = NUM_HASHES // similarity.band_size
    buckets = nodes.selectExpr(
        "*", f"explode(sequence(0, {num_bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS group",
    )
    num_blocks = block_count(F.count("*"), SIGNATURES_PER_TEXT * block_nodes)
    bucket_sizes = buckets.groupBy("group").agg(
        F.count("*").alias("nodes"), num_blocks.alias("blocks")
    )
    candidates = lookup_join(
        buckets,
        materialize_for_join(bucket_sizes.filter("nodes > 1").drop("nodes")),
        ["group"],
        "inner",
    )
    members = mark_core_members(
        candidates.join(nodes.select("node", "copies", "signature"), "node"),
        "signature",
        _median_signature,
        partial(_survives_pruning, similarity=similarity),
        num_blocks,
    )
    connect = partial(_connect_candidates, similarity=similarity)
    tile_edges = map_batches(deal_into_tiles(members), connect, "node long, root long")
    core_edges = core_links(members).filter("node != root").drop("links")
    return materialize(tile_edges.union(core_edges).distinct())


def _verify_links(
    texts: DataFrame,
    nodes: DataFrame,
    clusters: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Verify the candidate pairs in each cluster and return (node, root, links) rows.

    The (node, root) edges connect the classes. ``links`` is a partial count to be summed per node.
    """
    assignments = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    clustered = nodes.drop("signature").join(assignments, "node")
    blocks_by_length = F.least(F.ceil(F.sum("shingles") / BLOCK_SHINGLES), F.count("*"))
    num_blocks = F.greatest(block_count(F.count("*"), block_nodes), blocks_by_length)
    with_block_counts = lookup_join(
        clustered, clustered.groupBy("group").agg(num_blocks.alias("blocks")), ["group"]
    )
    node_lookup = materialize_for_join(
        with_block_counts.withColumnRenamed("first_id", "doc_id")
    )
    distinct_texts = lookup_join(
        texts, node_lookup, ["key", "doc_id"], "inner"
    ).dropDuplicates(["node"])
    members = mark_core_members(
        distinct_texts.drop("key", "doc_id"),
        "text",
        partial(_majority_shingles, words=similarity.words),
        partial(_is_guaranteed_link, similarity=similarity),
        num_blocks,
    )
    verify = partial(_verify_tiles, similarity=similarity)
    tile_links = map_batches(
        deal_into_tiles(members), verify, "node long, root long, links long"
    )
    return materialize(tile_links.union(core_links(members)))


def _compute_sketches(texts: pa.Array, words: int) -> pa.Array:
    hashes, bounds = minhash.hash_shingles(texts, words)
    signatures = to_binary_array(
        minhash.compute_signatures(hashes, bounds), np.arange(len(bounds)) * NUM_HASHES
    )
    return pa.StructArray.from_arrays(
        [signatures, np.diff(bounds)], ["signature", "shingles"]
    )


def _decode_signatures(encoded: pa.Array) -> np.ndarray:
    return from_binary_array(encoded, SIGNATURE_DTYPE)[0].reshape(-1, NUM_HASHES)


def _median_signature(voters: pa.Array) -> np.ndarray:
    """Return the element-wise median, which equals the majority value wherever one exists."""
    return np.sort(_decode_signatures(voters), axis=0)[len(voters) // 2]


def _majority_shingles(voters: pa.Array, words: int) -> np.ndarray:
    shingles, doc_freq = np.unique(
        np.hstack(minhash.shingle_sets(voters, words)), return_counts=True
    )
    return shingles[2 * doc_freq > len(voters)]


def _survives_pruning(
    signatures: pa.Array, centres: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    stacked = np.vstack([_decode_signatures(signatures), _decode_signatures(centres)])
    rows = np.arange(len(centres))
    surviving_rows, _ = similarity.prune(stacked, rows, rows + len(rows))
    return pa.array(np.isin(rows, surviving_rows))


def _is_guaranteed_link(
    texts: pa.Array, centres: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    text_shingles = minhash.shingle_sets(texts, similarity.words)
    centre_shingles = (
        np.frombuffer(centre.as_buffer(), np.int64) for centre in centres
    )
    return pa.array(map(similarity.is_sure_link, text_shingles, centre_shingles))


def _connect_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[tuple]:
    for batch, bounds in rebatch_by_tile(batches):
        nodes, first_rows, node_indices = np.unique(
            batch["node"], return_index=True, return_inverse=True
        )
        signatures = _decode_signatures(batch["signature"])[first_rows]
        roots = np.arange(len(nodes))
        for left, right in tile_pairs(
            batch, bounds, labels=partial(roots.take, node_indices)
        ):
            merge_roots(
                roots,
                *similarity.prune(signatures, node_indices[left], node_indices[right]),
            )
        is_non_root = nodes != nodes[roots]
        yield nodes[is_non_root], nodes[roots][is_non_root]


def _verify_tiles(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    for batch, bounds in rebatch_by_tile(batches):
        results = [
            _verify_tile(batch[start:end], similarity)
            for start, end in pairwise(bounds)
        ]
        yield np.concatenate(results, axis=1)


def _verify_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    """Return (node, smallest connected node, linked document count) for a tile's linked nodes."""
    shingles = minhash.hash_shingles(tile["text"], similarity.words)
    signatures = minhash.compute_signatures(*shingles)
    bitsets = ShingleBitsets(*shingles)
    nodes, node_indices = np.unique(tile["node"], return_inverse=True)
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros_like(nodes)
    for pairs in tile_pairs(tile, np.array([0, len(tile)])):
        left, right = similarity.prune(signatures, *pairs)
        is_similar = bitsets.jaccard(left, right) >= similarity.threshold
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, node_indices[left], copies[right])
        np.add.at(link_counts, node_indices[right], copies[left])
        merge_roots(roots, node_indices[left], node_indices[right])
    return np.stack([nodes, nodes[roots], link_counts])[:, link_counts > 0]
