"""Approximate distinct counts for any period, from mergeable hourly HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import floor_to_day, floor_to_hour
from tarnworks.schemas import LOOKUP_COLUMNS

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14


def build_hourly_sketches(
    records: DataFrame, columns: Sequence[str] = LOOKUP_COLUMNS
) -> DataFrame:
    """Compute a ``sketch`` and the exact non-null count (``value_rows``) per hour and column."""

    def build_sketch_struct(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.hll_sketch_agg(hashed, REGISTER_BITS).alias("sketch")
        return F.struct(
            F.lit(name).alias("column_name"), F.count(name).alias("value_rows"), sketch
        )

    by_hour = records.groupBy(floor_to_hour("ts").alias("hour_start"))
    sketches = by_hour.agg(
        F.array(*[build_sketch_struct(name) for name in columns]).alias("summaries")
    )
    return sketches.select("hour_start", F.inline("summaries"))


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per hour, per day and overall. An hour may have several sketches."""
    periods = "stack(3, 'hour', hour_start, 'day', day_start, 'all', NULL) AS (grain, period_start)"
    return (
        sketches.withColumn("day_start", floor_to_day("hour_start"))
        .selectExpr("column_name", "value_rows", "sketch", periods)
        .groupBy("grain", "period_start", "column_name")
        .agg(
            F.sum("value_rows").alias("value_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )
