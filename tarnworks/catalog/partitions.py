"""Partition summaries: sizes, skew and growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.numbers import GIB, floor_div
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.running import top_n_per_group

PARTITION_KEY = ("table_name", "ts_hour", "par_a")

# Inclusive rank cutoffs for the top and middle bands, with partitions ranked by size within a day.
TOP_RANKS, MIDDLE_RANKS = 50, 60

# Hourly volumes (GiB) at which a table needs dynamic executor sizing and a new layout, respectively.
STATIC_SIZING_GIB, LAYOUT_GIB = 55, 100


def filter_live_files(files: DataFrame) -> DataFrame:
    """Return the files that have not been removed by a commit."""
    return files.filter("removed_snapshot_id IS NULL")


def partition_day() -> Column:
    """Convert a partition's ts_hour to a date."""
    return F.date_from_unix_date(floor_div(F.col("ts_hour"), 24).cast("int")).alias(
        "ts_day"
    )


def partition_totals(files: DataFrame) -> DataFrame:
    """Aggregate file count, record count and size statistics over each partition's live files."""
    return (
        filter_live_files(files)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
            F.sum("file_size_in_bytes").alias("total_size"),
            F.min("file_size_in_bytes").alias("min_file_bytes"),
            F.avg("file_size_in_bytes").alias("avg_file_bytes"),
            F.max("file_size_in_bytes").alias("max_file_bytes"),
        )
    )


def partition_summary(files: DataFrame) -> DataFrame:
    """Return `partition_totals` plus each par_a's share of the bytes for its table and ts_hour."""
    period_size = F.sum("total_size").over(Window.partitionBy("table_name", "ts_hour"))
    return partition_totals(files).withColumn(
        "size_share", F.try_divide("total_size", period_size)
    )


def top_partitions(files: DataFrame, n: int = TOP_RANKS) -> DataFrame:
    """Return each table's ``n`` largest partitions with their cumulative share of its size."""
    partitions = partition_totals(files).select(
        *PARTITION_KEY, "file_count", "total_size"
    )
    table_sizes = partitions.groupBy("table_name").agg(
        F.sum("total_size").alias("table_size")
    )
    cumulative_size = F.sum("total_size").over(
        Window.partitionBy("table_name").orderBy("size_rank")
    )
    return (
        _top_n_by_size(partitions, ["table_name"], n)
        .join(table_sizes, "table_name")
        .select(
            "table_name",
            "size_rank",
            "ts_hour",
            "par_a",
            "file_count",
            "total_size",
            F.try_divide(cumulative_size, "table_size").alias("cumulative_share"),
        )
    )


def summarize_rank_bands(files: DataFrame) -> DataFrame:
    """Summarize each day's partitions in top, middle and tail bands by size rank.

    A long tail of single-file partitions indicates data skew that compaction cannot fix.
    """
    group_cols = ["table_name", "ts_day"]
    partitions = partition_totals(files).select(
        *PARTITION_KEY, partition_day(), "file_count", "total_size"
    )
    ranks = _top_n_by_size(partitions, group_cols, MIDDLE_RANKS).select(
        *PARTITION_KEY, "size_rank"
    )
    rank = F.col("size_rank")
    band = (
        F.when(rank <= TOP_RANKS, "top")
        .when(rank <= MIDDLE_RANKS, "middle")
        .otherwise("tail")
    )
    return (
        lookup_join(partitions, ranks, PARTITION_KEY)
        .groupBy(*group_cols, band.alias("band"))
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("file_count").alias("file_count"),
            F.sum("total_size").alias("total_size"),
            F.min("total_size").alias("min_size"),
            F.max("total_size").alias("max_size"),
            F.expr("count_if(file_count = 1) AS one_file_partitions"),
        )
    )


def hourly_bytes(files: DataFrame) -> DataFrame:
    """Sum live file sizes by table and ts_hour."""
    files_by_hour = filter_live_files(files).groupBy("table_name", "ts_hour")
    return files_by_hour.agg(F.sum("file_size_in_bytes").alias("total_bytes"))


def growth_by_hour(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare hourly table volumes with the previous hour, hour-of-day average and running peak."""
    hourly_sizes = hourly_bytes(files).join(
        registry.filter("table_group = 'hourly'"), "table_name", "semi"
    )
    # These windows contain one row per calendar hour, regardless of data volume.
    time_window = Window.partitionBy("table_name").orderBy("ts_hour")
    hour_of_day_window = Window.partitionBy("table_name", F.expr("pmod(ts_hour, 24)"))
    size = F.col("total_bytes")
    previous_size = F.max(size).over(time_window.rangeBetween(-1, -1))
    level = (
        F.when(size >= LAYOUT_GIB * GIB, "redesign")
        .when(size >= STATIC_SIZING_GIB * GIB, "size_dynamically")
        .otherwise("ok")
    )
    return hourly_sizes.withColumns(
        {
            "previous_bytes": previous_size,
            "growth_ratio": F.try_divide(size, previous_size),
            "usual_bytes": F.avg(size).over(hour_of_day_window),
            "peak_bytes": F.max(size).over(time_window),
            "level": level,
        }
    )


def _top_n_by_size(partitions: DataFrame, group_cols: list[str], n: int) -> DataFrame:
    with_sort_key = partitions.withColumn("_negated_size", -F.col("total_size"))
    order_cols = ["_negated_size", "ts_hour", "par_a"]
    return top_n_per_group(with_sort_key, group_cols, order_cols, n, "size_rank").drop(
        "_negated_size"
    )
