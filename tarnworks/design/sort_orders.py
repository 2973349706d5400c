"""Estimate how many files a lookup would read under each candidate sort order."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.clock import epoch_minute
from tarnworks.functions.records import ts_day
from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.operators.running import (
    WindowAggregate,
    with_row_number,
    with_running_aggregates,
)
from tarnworks.schemas import LOOKUP_COLUMNS
from tarnworks.session import materialize

PARTITION_KEY = ("ts_day", "par_a")


def compare_sort_orders(
    records: DataFrame,
    orders: Sequence[Sequence[str]],
    filter_columns: Sequence[str] = LOOKUP_COLUMNS,
    files_per_partition: int = 40,
) -> DataFrame:
    """Estimate file skipping for each sort order by simulating a point lookup of every value.

    Each (ts_day, par_a) partition is split into simulated files. A sort order may contain filter
    columns, integer columns and ts. Filter values are first replaced by their ranks, so all orders
    can be stacked into one numeric DataFrame and split in a single pass. Values are never joined to
    files: the number of lookups that read a file follows from its min and max ranks.
    """
    sort_only_columns = sorted(
        {column for order in orders for column in order} - set(filter_columns)
    )
    df = records.select("*", ts_day())
    if "ts" in sort_only_columns:
        df = _coarsen_timestamps(df, files_per_partition)
    key_counts = materialize(
        df.groupBy(*PARTITION_KEY, *filter_columns, *sort_only_columns).count()
    )
    ranked = _with_ranks(key_counts, filter_columns)
    files = _file_bounds(ranked, orders, filter_columns, files_per_partition)

    bounds_sql = ", ".join(
        f"'{name}', {name}_lower, {name}_upper" for name in filter_columns
    )
    return (
        files.selectExpr(
            "*",
            f"stack({len(filter_columns)}, {bounds_sql}) AS (filter_column, low, high)",
        )
        .groupBy("sort_order", "filter_column", *PARTITION_KEY)
        .agg(
            F.max("high").alias("lookups"),
            F.expr("sum(high - low + 1) AS files_read"),
            F.count("*").alias("files"),
        )
        .filter("lookups > 0")
        .groupBy("sort_order", "filter_column")
        .agg(
            F.sum("lookups").alias("lookups"),
            F.sum("files_read").alias("files_read"),
            F.expr("sum(lookups * files) AS files_total"),
        )
        .withColumn("read_share", F.expr("files_read / files_total"))
    )


def _coarsen_timestamps(df: DataFrame, num_files: int) -> DataFrame:
    """Convert ts to epoch microseconds, truncated to the minute unless a file ends in that minute."""
    minute_key = [*PARTITION_KEY, "_minute"]
    df = df.withColumn("_minute", epoch_minute("ts"))
    # Each window partition has at most one row per minute of the day.
    day_window = Window.partitionBy(*PARTITION_KEY)
    windows = {"through": day_window.orderBy("_minute"), "day": day_window}
    boundary_minutes = (
        df.groupBy(minute_key)
        .count()
        .withColumns(
            {name: F.sum("count").over(window) for name, window in windows.items()}
        )
        .filter(
            f"{num_files} * (through - count) DIV day != {num_files} * (through - 1) DIV day"
        )
        .selectExpr(*minute_key, "true AS _is_cut")
    )
    offset_micros_sql = "if(_is_cut, bigint(extract(SECOND FROM ts) * 1000000), 0)"
    flagged = lookup_join(df, materialize_lookup_table(boundary_minutes), minute_key)
    return flagged.withColumn("ts", F.expr(f"_minute * 60000000 + {offset_micros_sql}"))


def _with_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's values with their dense rank in the partition, preserving nulls."""
    values = df.unpivot(list(PARTITION_KEY), list(columns), "column", "value").dropna(
        subset="value"
    )
    ranks = materialize_lookup_table(
        with_row_number(
            values.distinct(), [*PARTITION_KEY, "column"], ["value"], "_rank"
        )
    )
    for name in columns:
        column_ranks = ranks.filter(F.col("column") == name).selectExpr(
            *PARTITION_KEY, f"value AS {name}", "_rank"
        )
        df = (
            lookup_join(df, column_ranks, [*PARTITION_KEY, name])
            .drop(name)
            .withColumnRenamed("_rank", name)
        )
    return df


def _file_bounds(
    key_counts: DataFrame,
    orders: Sequence[Sequence[str]],
    columns: Sequence[str],
    num_files: int,
) -> DataFrame:
    """Return the min/max of ``columns`` per evenly sized file. Equal sort keys share a file."""
    sort_keys = [f"key_{i}" for i in range(max(map(len, orders)))]
    group_keys = ["sort_order", *PARTITION_KEY]
    stack_args = []
    for order in orders:
        padded_keys = [
            f"bigint({name})"
            for name, _ in zip_longest(order, sort_keys, fillvalue="NULL")
        ]
        stack_args += [f"'{','.join(order)}'", *padded_keys]
    stack_sql = f"stack({len(orders)}, {', '.join(stack_args)}) AS (sort_order, {', '.join(sort_keys)})"
    bound_aggs = [(F.min, name, f"{name}_lower") for name in columns]
    bound_aggs += [(F.max, name, f"{name}_upper") for name in columns]
    key_stats = (
        key_counts.selectExpr("*", stack_sql)
        .groupBy(*group_keys, *sort_keys)
        .agg(
            F.sum("count").alias("count"),
            *[agg(name).alias(bound) for agg, name, bound in bound_aggs],
        )
    )
    preceding_rows = WindowAggregate("before", "sum", "count")
    total_rows = WindowAggregate("all", "sum", "count")
    return (
        with_running_aggregates(
            key_stats, group_keys, sort_keys, below=preceding_rows, total=total_rows
        )
        .groupBy(*group_keys, F.expr(f"{num_files} * below DIV total AS file_no"))
        .agg(*[agg(bound).alias(bound) for agg, _, bound in bound_aggs])
    )
