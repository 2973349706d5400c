"""Pack tokenised documents into training sequences using shortest-pack-first histogram packing.

The algorithm is from Krell et al., "Efficient Sequence Packing without Cross-contamination". It
runs on the length histogram, whose size is independent of the corpus size. The resulting packing
patterns are then joined back to the chunks on length and rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.llm.byte_pairs import token_ids
from tarnworks.llm.tasks import shuffle_partitions
from tarnworks.schemas import LONG, build_schema
from tarnworks.session import materialize
from tarnworks.sources.inputs import create_literal_df

ID_BYTES = 4
SALT_BUCKETS_PER_PARTITION = 4
SLOT_SCHEMA = build_schema(
    length=LONG,
    first_rank=LONG,
    ranks=LONG,
    repeats=LONG,
    first_sequence=LONG,
    first_offset=LONG,
)


class PackingPattern(NamedTuple):
    """A layout of (length, repeats) runs shared by ``packs`` sequences of ``filled`` tokens."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int


def chunk_documents(
    docs: DataFrame,
    tokenizer: str,
    max_length: int,
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``separator`` and split into chunks of up to ``max_length``.

    Returns doc_id, start (the chunk's token offset in the document), length, doc_tokens and ids
    (little-endian uint32). A null or empty text yields only the separator. Every row counts as a
    document, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    separator_bytes = F.lit(separator.to_bytes(ID_BYTES, "little"))
    ids = F.concat(token_ids(text_col, tokenizer), separator_bytes)
    return (
        docs.select(F.col(id_col).alias("doc_id"), ids.alias("ids"))
        .selectExpr("*", f"octet_length(ids) DIV {ID_BYTES} AS doc_tokens")
        .selectExpr(
            "*", f"explode(sequence(0L, doc_tokens - 1, {max_length})) AS start"
        )
        .selectExpr(
            "doc_id",
            "start",
            f"least(doc_tokens - start, {max_length}) AS length",
            "doc_tokens",
            f"substring(ids, start * {ID_BYTES} + 1, {max_length * ID_BYTES}) AS ids",
        )
    )


def pack(chunks: DataFrame, max_length: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing columns with these
    two names are replaced and all others are preserved. Duplicate rows each get their own slot. The
    assignment among chunks of equal length depends on the input partitioning. Empty input produces
    empty output. Raises ValueError if a length is null or not between 1 and ``max_length``.
    """
    spark = chunks.sparkSession
    length = F.when(
        F.col("length").between(1, max_length), F.col("length").cast("long")
    )
    salt = F.xxhash64(F.monotonically_increasing_id())
    salted_chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), length.alias("length"), salt.alias("draw")
        )
    )
    histogram = dict(salted_chunks.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {max_length}"
        )

    # There are at most three patterns per length, regardless of corpus size.
    slots = create_literal_df(
        spark, _generate_slots(shortest_pack_first(histogram, max_length)), SLOT_SCHEMA
    )
    return (
        _rank_within_length(salted_chunks, histogram)
        .join(F.broadcast(slots), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < ranks")
        .selectExpr(
            "piece.*",
            "first_sequence + place DIV repeats AS sequence_id",
            "first_offset + place % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, max_length: int, padding: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, padding ``ids`` to ``max_length``.

    ``doc_ids`` and ``lengths`` list the chunks in order, for masking attention between them.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padding_bytes = F.lit(padding.to_bytes(ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(ids, max_length * ID_BYTES, padding_bytes).alias("ids"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest pack, opening a new pack when none has room.

    All packs with the same pattern are updated in one step, so runtime is independent of counts.
    """
    patterns: list[PackingPattern] = []

    def push_pattern(filled: int, runs: tuple, packs: int) -> None:
        if packs:
            heapq.heappush(patterns, PackingPattern(filled, runs, packs))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= max_length:
            filled, runs, packs = heapq.heappop(patterns)
            num_assigned = min(packs, remaining)
            repeats = dict(runs)
            repeats[length] = repeats.get(length, 0) + 1
            push_pattern(filled + length, tuple(repeats.items()), num_assigned)
            push_pattern(filled, runs, packs - num_assigned)
            remaining -= num_assigned
        # A new pack is the only one with room for this length, so fill it before opening another.
        chunks_per_pack = max_length // length
        full_packs, remainder = divmod(remaining, chunks_per_pack)
        push_pattern(length * chunks_per_pack, ((length, chunks_per_pack),), full_packs)
        push_pattern(length * remainder, ((length, remainder),), 1 if remainder else 0)
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each run of each pattern, with the per-length ranks assigned to it."""
    next_rank, first_sequence = {}, 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            num_ranks = pattern.packs * repeats
            yield length, first_rank, num_ranks, repeats, first_sequence, offset
            next_rank[length] = first_rank + num_ranks
            offset += length * repeats
        first_sequence += pattern.packs


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each chunk a zero-based rank among chunks of the same length.

    To avoid skew, each length is salted into a number of buckets proportional to its frequency.
    The broadcast tables have one row per length, plus a few per partition.
    """
    num_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(chunks)
    num_chunks = sum(histogram.values())
    bucket_counts = [
        (length, 1 + num_buckets * count // num_chunks)
        for length, count in histogram.items()
    ]
    bucketed = chunks.join(
        F.broadcast(
            create_literal_df(
                chunks.sparkSession,
                bucket_counts,
                build_schema(length=LONG, lanes=LONG),
            )
        ),
        "length",
    ).withColumn("lane", F.pmod("draw", "lanes"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .withColumn("earlier", preceding_count)
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    return (
        bucketed.select("piece", "length", "lane", rank_in_bucket.alias("in_lane"))
        .join(F.broadcast(bucket_offsets), ["length", "lane"])
        .selectExpr("piece", "length", "earlier + in_lane AS rank")
    )
