"""Data skipping metrics for partition pruning and min/max column bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.catalog.partitions import filter_live_files
from tarnworks.functions.clock import epoch_hour, ceil_epoch_hour
from tarnworks.functions.numbers import MIB, ceil_div, total
from tarnworks.operators.boxes import sum_enclosing_boxes
from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.operators.ranges import (
    BLOCK_KEY,
    with_covering_blocks,
    with_enclosing_blocks,
)
from tarnworks.operators.running import WindowAggregate, with_running_aggregates
from tarnworks.plans.filters import Filter
from tarnworks.tables.table import Table

SPLIT_BYTES = 128 * MIB


def range_overlap(
    files: DataFrame, partition_cols: Sequence[str], column: str
) -> DataFrame:
    """Measure the overlap of ``column``'s min/max ranges across each partition's files.

    A file overlaps if its range starts strictly before an earlier file's range ends. ``max_depth``
    is the maximum number of ranges containing any single value. Both are computed in one sweep-line
    pass over the range endpoints.
    """
    lower_col = f"{column}_lower"
    upper_col = f"{column}_upper"
    endpoints = files.selectExpr(
        *partition_cols,
        "file_path",
        f"{upper_col} AS upper",
        f"coalesce({lower_col} <= {upper_col}, false) AS bounded",
        f"stack(2, false, {lower_col}, true, {upper_col}) AS (is_end, edge)",
    )
    running_stats = with_running_aggregates(
        endpoints.filter("bounded OR NOT is_end"),
        [*partition_cols, "bounded"],
        ["edge", "is_end", "upper", "file_path"],
        open_ranges=WindowAggregate("before", "sum", "if(is_end, -1, 1)"),
        reach=WindowAggregate("before", "max", "upper"),
    )
    return (
        running_stats.filter("NOT is_end")
        .groupBy(*partition_cols)
        .agg(
            F.expr("count_if(bounded) AS bounded_files"),
            F.expr("count_if(NOT bounded) AS unbounded_files"),
            F.expr("count_if(bounded AND edge < reach) AS overlapping_files"),
            F.expr("max(if(bounded, open_ranges + 1, 0)) AS max_depth"),
        )
    )


def explain_scan(table: Table, *filters: Filter) -> DataFrame:
    """Return a one-row summary of the files left after partition pruning and min/max skipping."""
    is_scanned = table.may_hold(*filters)
    size = F.col("file_size_in_bytes")
    return table.files().agg(
        F.count("*").alias("total_files"),
        F.count_if(table.partition_may_hold(*filters)).alias("partition_files"),
        F.count_if(is_scanned).alias("result_files"),
        total(F.when(is_scanned, size)).alias("result_bytes"),
        total(F.when(is_scanned, ceil_div(size, SPLIT_BYTES))).alias("splits"),
    )


def estimate_file_skipping(
    queries: DataFrame, files: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count the live files each logged query scans after partition pruning and sort key skipping.

    Queries and files both grow with data volume, so they are never joined pairwise. Instead, each
    query is expanded into (sort_a, sort_c) points, one per time block and par_a value, and each
    file is represented as a bounding box.
    """
    files = filter_live_files(files)
    table_stats = files.groupBy("table_name").agg(
        F.count("*").alias("total_files"),
        F.min("ts_hour").alias("first_hour"),
        F.max("ts_hour").cast("long").alias("last_hour"),
    )
    table_stats = table_stats.join(
        registry.select("table_name", "table_group"), "table_name", "left"
    )
    queries = lookup_join(
        queries, materialize_lookup_table(table_stats), ["table_name"]
    )

    # A null par_a is a wildcard, so emit each file under both its own par_a and null.
    bounding_boxes = with_enclosing_blocks(files, "ts_hour").select(
        "table_name",
        *BLOCK_KEY,
        F.expr("explode(array(par_a, NULL)) AS par_a"),
        F.col("sort_a_lower").alias("x_low"),
        F.col("sort_a_upper").alias("x_high"),
        F.col("sort_c_lower").alias("y_low"),
        F.col("sort_c_upper").alias("y_high"),
        F.lit(1).alias("files"),
        F.col("file_size_in_bytes").alias("bytes"),
        ceil_div(F.col("file_size_in_bytes"), SPLIT_BYTES).alias("splits"),
    )
    lookup_points = _build_lookup_points(queries.filter("total_files > 0"))
    join_keys = ["table_name", *BLOCK_KEY, "par_a"]
    scan_totals = (
        sum_enclosing_boxes(
            lookup_points, bounding_boxes, join_keys, ["files", "bytes", "splits"]
        )
        .groupBy("query_id")
        .agg(
            F.sum("matching_boxes").alias("partition_files"),
            F.sum("files").alias("result_files"),
            F.sum("bytes").alias("result_bytes"),
            F.sum("splits").alias("splits"),
        )
    )
    query_stats = (
        queries.select("query_id", "total_files")
        .join(scan_totals, "query_id", "left")
        .fillna(0)
    )
    return query_stats.selectExpr(
        "query_id",
        "total_files",
        "partition_files",
        "result_files",
        "total_files - result_files AS skipped_files",
        "result_bytes",
        "splits",
        "try_divide(100 * (total_files - result_files), total_files) AS skip_pct",
    )


def _build_lookup_points(queries: DataFrame) -> DataFrame:
    """Expand each query into one (sort_a, sort_c) point per time block and par_a value."""
    period_hours = F.when(F.col("table_group") == "daily", 24).otherwise(1)
    query_ranges = queries.select(
        "query_id",
        "table_name",
        "sort_a",
        "sort_c",
        F.greatest(epoch_hour("ts_from") - period_hours + 1, "first_hour").alias(
            "start"
        ),
        F.least(ceil_epoch_hour("ts_until"), F.col("last_hour") + 1).alias("stop"),
        F.expr("""
            explode(if(
                par_a_in IS NULL OR par_a_func IS NOT NULL,
                array(NULL),
                array_distinct(array_compact(par_a_in))
            ))
            """).alias("par_a"),
    )
    return with_covering_blocks(query_ranges, "start", "stop").selectExpr(
        "query_id", "table_name", *BLOCK_KEY, "par_a", "sort_a AS x", "sort_c AS y"
    )
