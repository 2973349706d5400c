"""Evaluate range conditions using equi-joins and running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import epoch_minute
from tarnworks.operators.joins import lookup_join, materialize_lookup_table, union_all
from tarnworks.operators.running import WindowAggregate, with_running_aggregates
from tarnworks.steps import run_in_parallel

# Sizes of aligned time blocks, in hours. Each is a multiple of the previous size.
BLOCK_HOURS = (1, 24, 24 * 32, 24 * 32**2, 24 * 32**3)
BLOCK_KEY = ("block_hours", "block_start")


def with_enclosing_blocks(df: DataFrame, hour_col: str) -> DataFrame:
    """Explode each row into the blocks containing the hour number in ``hour_col``, one per size."""
    blocks = [
        f"struct({size}, bigint({hour_col}) - pmod({hour_col}, {size}))"
        for size in BLOCK_HOURS
    ]
    block_array_sql = f"cast(array({', '.join(blocks)}) AS array<struct<block_hours:int,block_start:bigint>>)"
    return df.selectExpr("*", f"inline({block_array_sql})")


def with_covering_blocks(df: DataFrame, start: str, stop: str) -> DataFrame:
    """Explode each row into the fewest blocks that exactly cover ``start <= hour < stop``.

    When joined to `with_enclosing_blocks` on `BLOCK_KEY`, a range matches each of its hours
    exactly once.
    """

    def align_bounds(size: int) -> tuple[str, str]:
        return (
            f"(bigint({start}) + pmod(-bigint({start}), {size}))",
            f"(bigint({stop}) - pmod({stop}, {size}))",
        )

    segments = []
    for size, next_size in zip(BLOCK_HOURS, (*BLOCK_HOURS[1:], None)):
        low, high = align_bounds(size)
        inner_low, inner_high = align_bounds(next_size) if next_size else (high, high)
        head_end = f"least({inner_low}, {high})"
        tail_start = f"greatest({inner_high}, {inner_low})"
        segments += [f"{size}, {low}, {head_end}", f"{size}, {tail_start}, {high}"]
    stack_sql = (
        f"stack({len(segments)}, {', '.join(segments)}) AS (block_hours, _low, _high)"
    )
    block_starts_sql = (
        "explode(sequence(_low, _high - 1, bigint(block_hours))) AS block_start"
    )
    non_empty_df = df.selectExpr("*", stack_sql).filter("_low < _high")
    return non_empty_df.selectExpr("*", block_starts_sql).drop("_low", "_high")


def aggregate_over_ranges(
    ranges_df: DataFrame,
    facts_df: DataFrame,
    join_keys: Sequence[str],
    group_cols: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the facts that match a range on ``join_keys`` and ``ts_from <= ts < ts_until``.

    Facts must also match on each ``optional`` column where the range is not null. Returns
    ``matches``, the summed ``amount``, ``first_ts`` and ``last_ts``, grouped by the ranges'
    ``group_cols``. Empty and reversed ranges are excluded.

    Fact-range pairs are never generated: each total is the difference between the running totals
    at the range's endpoints, so the cost per key scales with facts + ranges, not facts * ranges.
    """
    ranges_df = ranges_df.filter("ts_from < ts_until")
    key_cols = [*join_keys, *optional]
    endpoints_df = ranges_df.selectExpr(
        "*", "stack(2, -1, ts_from, 1, ts_until) AS (_sign, ts)"
    )
    segments_df = _merged(
        _assign_time_segments(facts_df, endpoints_df, join_keys), key_cols
    )
    if optional:
        for name in optional:
            value_and_wildcard = F.expr(f"explode(array_distinct(array({name}, NULL)))")
            segments_df = segments_df.withColumn(name, value_and_wildcard)
        segments_df = _merged(
            lookup_join(
                segments_df, ranges_df.select(*key_cols).distinct(), key_cols, "semi"
            ),
            key_cols,
        )

    # Endpoints have a null _last_ts, so they sort before facts with the same timestamp.
    running_df = with_running_aggregates(
        union_all([endpoints_df, segments_df.drop("_minute", "_instant")]),
        key_cols,
        ["ts", "_last_ts", *group_cols],
        _facts_before=WindowAggregate("before", "sum", "_facts"),
        _amount_before=WindowAggregate("before", "sum", "amount"),
        _previous=WindowAggregate("before", "max", "_last_ts"),
        _next=WindowAggregate("after", "min", "if(_sign IS NULL, ts, NULL)"),
    )
    return (
        running_df.filter("_sign IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(_sign * _facts_before) AS matches"),
            F.expr("sum(_sign * _amount_before) AS amount"),
            F.expr("min(if(_next < ts_until, _next, NULL)) AS first_ts"),
            F.expr("max(if(_previous >= ts_from, _previous, NULL)) AS last_ts"),
        )
    )


def _assign_time_segments(
    facts_df: DataFrame, endpoints_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the facts whose keys match a range and assign each a time segment no endpoint splits.

    A segment is a whole ``_minute``, or a single ``_instant`` if an endpoint splits that minute.
    """
    minute = epoch_minute("ts").alias("_minute")
    splits_df = endpoints_df.filter("extract(SECOND FROM ts) != 0").select(
        minute, F.lit(True).alias("_is_cut")
    )
    range_keys_df, split_minutes_df = run_in_parallel(
        facts_df.sparkSession,
        [
            lambda: materialize_lookup_table(
                endpoints_df.select(*join_keys).distinct()
            ),
            lambda: materialize_lookup_table(splits_df.distinct()),
        ],
    )
    matched_df = lookup_join(facts_df, range_keys_df, join_keys, "left_semi").select(
        "*", minute
    )
    return lookup_join(matched_df, split_minutes_df, ["_minute"]).selectExpr(
        "*", "if(_is_cut, ts, NULL) AS _instant", "ts AS _last_ts", "1L AS _facts"
    )


def _merged(segments_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key and segment, covering facts from ``ts`` through ``_last_ts``."""
    return segments_df.groupBy(*key_cols, "_minute", "_instant").agg(
        F.min("ts").alias("ts"),
        F.max("_last_ts").alias("_last_ts"),
        F.sum("_facts").alias("_facts"),
        F.sum("amount").alias("amount"),
    )
