"""Estimate how much per-file Bloom filters would improve on min/max file skipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import epoch_hour, ceil_epoch_hour
from tarnworks.functions.numbers import MIB, ceil_div
from tarnworks.functions.records import ts_hour
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ranges import (
    BLOCK_KEY,
    with_covering_blocks,
    with_enclosing_blocks,
)
from tarnworks.reads.replay import select_logged_lookups, explode_par_a
from tarnworks.session import materialize

FILE_KEY = ("ts_hour", "par_a")

# These give a false positive rate of about 1 in 250 while a filter is below its size limit.
BITS_PER_VALUE, BITS_SET = 16, 6


def estimate_bloom_filter_gain(
    records: DataFrame,
    query_log: DataFrame,
    table_name: str,
    column: str,
    max_bytes: int = MIB,
) -> DataFrame:
    """Count the hourly files that match each logged lookup by min/max, value and Bloom filter.

    Each value sets all its bits in one 64-bit word, so a filter can be stored as one row per
    word, built with an aggregation and probed with an equi-join.
    """
    file_values = records.select(ts_hour(), "par_a", F.col(column).alias("value"))
    distinct_values = materialize(file_values.dropna().distinct())
    num_words = F.least(
        ceil_div(F.count("*") * BITS_PER_VALUE, 64), F.lit(max_bytes // 8)
    )
    file_stats = materialize(
        distinct_values.groupBy(*FILE_KEY).agg(
            F.min("value").alias("lower"),
            F.max("value").alias("upper"),
            num_words.alias("words"),
        )
    )
    bloom_filters = (
        lookup_join(distinct_values, file_stats, FILE_KEY)
        .groupBy(*FILE_KEY, _word_index())
        .agg(F.bit_or(_bits()).alias("stored_bits"))
    )

    lookups = select_logged_lookups(query_log, table_name, column).select(
        "query_id",
        "par_a_in",
        epoch_hour("ts_from").alias("start"),
        ceil_epoch_hour("ts_until").alias("stop"),
        F.col(column).alias("value"),
    )
    lookup_key = ["par_a_in", "start", "stop", "value"]
    blocks = with_covering_blocks(
        explode_par_a(lookups.select(*lookup_key).distinct()), "start", "stop"
    )
    probes = (
        lookup_join(
            blocks,
            with_enclosing_blocks(file_stats, "ts_hour"),
            ["par_a", *BLOCK_KEY],
            "inner",
        )
        .filter("value BETWEEN lower AND upper")
        .select(*lookup_key, *FILE_KEY, _word_index())
    )
    probes = lookup_join(probes, bloom_filters, [*FILE_KEY, "word"])
    probes = lookup_join(
        probes, distinct_values.withColumn("held", F.lit(True)), [*FILE_KEY, "value"]
    )
    file_counts = probes.groupBy(*lookup_key).agg(
        F.count("*").alias("range_files"),
        F.count("held").alias("holding_files"),
        F.count_if(F.col("stored_bits").bitwiseAND(_bits()) == _bits()).alias(
            "bloom_files"
        ),
    )
    return lookup_join(lookups, file_counts, lookup_key).drop(*lookup_key).fillna(0)


def _word_index() -> Column:
    return F.expr("pmod(xxhash64(value), words) AS word")


def _bits() -> Column:
    """Return a value's bitmask within its word, using six bits of a second hash per position."""
    positions = [
        f"int(shiftright(xxhash64(value, 1), {6 * n}) & 63)" for n in range(BITS_SET)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
