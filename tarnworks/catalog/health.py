"""File health reports: small file detection and compaction audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.catalog.partitions import PARTITION_KEY, filter_live_files, partition_day
from tarnworks.functions.clock import hour_start
from tarnworks.functions.numbers import ceil_div, total
from tarnworks.plans.bounds import DAILY_COMPACTION_DELAY, HOURLY_COMPACTION_DELAY
from tarnworks.plans.file_sizes import is_oversized, is_small
from tarnworks.plans.layout import TARGET_FILE_BYTES

# File count thresholds per table and day. Scan planning is fast up to the first and at risk from
# the second.
SAFE_FILE_COUNT = 5_000
DANGEROUS_FILE_COUNT = 30_000

# An hour's smallest partitions may produce one or two small files; this many indicates a problem.
SMALL_FILE_ALERT_THRESHOLD = 3


def daily_file_health(files: DataFrame) -> DataFrame:
    """Report small and oversized files, files per partition and a risk level by table and day."""
    partition_stats = (
        filter_live_files(files)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("files"),
            F.count_if(is_small()).alias("small"),
            F.count_if(is_oversized()).alias("oversized"),
        )
    )
    daily_stats = partition_stats.groupBy("table_name", partition_day()).agg(
        F.sum("files").alias("file_count"),
        F.sum("small").alias("small_files"),
        F.sum("oversized").alias("oversized_files"),
        F.count("*").alias("partition_count"),
        F.min("files").alias("min_partition_files"),
        F.max("files").alias("max_partition_files"),
        F.expr("count_if(files = 1) AS one_file_partitions"),
        F.expr("count_if(files = 1 AND small = 1) AS one_small_file_partitions"),
    )
    risk_level = (
        F.when(F.col("file_count") <= SAFE_FILE_COUNT, "safe")
        .when(F.col("file_count") >= DANGEROUS_FILE_COUNT, "danger")
        .otherwise("caution")
    )
    return daily_stats.withColumn("level", risk_level)


def small_files_after_compaction(
    files: DataFrame, snapshots: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find the hours in hourly tables where compaction itself wrote too many small files."""
    compacted_files = _files_added_by(files, snapshots, "replace").join(
        registry.filter("table_group = 'hourly'"), "table_name", "semi"
    )
    return (
        compacted_files.groupBy("table_name", "ts_hour")
        .agg(
            F.count("*").alias("compacted_files"),
            F.count_if(is_small()).alias("small_files"),
            F.min("file_size_in_bytes").alias("min_file_bytes"),
            F.sort_array(F.collect_set(F.when(is_small(), F.col("par_a")))).alias(
                "par_a_values"
            ),
        )
        .filter(F.col("small_files") >= SMALL_FILE_ALERT_THRESHOLD)
    )


def find_late_appends(
    files: DataFrame, snapshots: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find partitions appended to after their scheduled compaction.

    Regular compaction runs do not revisit these partitions.
    """
    delay = F.when(
        F.col("table_group") == "hourly", F.lit(HOURLY_COMPACTION_DELAY)
    ).otherwise(F.lit(DAILY_COMPACTION_DELAY))
    return (
        _files_added_by(files, snapshots, "append")
        .join(registry, "table_name")
        .withColumn("scheduled_at", hour_start(F.col("ts_hour")) + delay)
        .filter("committed_at > scheduled_at")
        .groupBy(*PARTITION_KEY, "scheduled_at")
        .agg(
            F.count("*").alias("late_files"),
            F.sum("file_size_in_bytes").alias("late_bytes"),
            F.max("committed_at").alias("last_commit_at"),
        )
    )


def audit_compactions(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each compaction's input and output. Rewriting well-sized files counts as waste."""
    is_input = F.col("old")
    size = F.col("file_size_in_bytes")
    snapshot_stats = (
        _file_changes(files)
        .groupBy("snapshot_id")
        .agg(
            F.count_if(is_input).alias("files_before"),
            F.count_if(~is_input).alias("files_after"),
            total(F.when(is_input, size)).alias("bytes_before"),
            total(F.when(~is_input, size)).alias("bytes_after"),
            F.expr("sum(if(old, -record_count, record_count)) = 0 AS records_kept"),
            F.count_if(~is_input & is_small()).alias("small_after"),
            total(F.when(is_input & ~is_small() & ~is_oversized(), size)).alias(
                "wasted_bytes"
            ),
        )
    )
    return (
        snapshots.filter("operation = 'replace'")
        .select("snapshot_id", "table_name")
        .join(snapshot_stats, "snapshot_id", "left")
        .fillna(0)
        .fillna(True)
        .withColumn("wasted_share", F.try_divide("wasted_bytes", "bytes_before"))
    )


def check_file_counts(
    snapshots: DataFrame, files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compare each compaction's output file count with ceil(input bytes / target) per partition.

    Compression can shift a partition's count by one. A larger difference means the partition was
    split into multiple file groups or rewritten with a different target size.
    """
    expected_files = ceil_div(
        total(F.when(F.col("old"), F.col("file_size_in_bytes"))), target_bytes
    )
    file_counts = (
        _file_changes(files)
        .groupBy("snapshot_id", "ts_hour", "par_a")
        .agg(expected_files.alias("expected"), F.expr("count_if(NOT old) AS written"))
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("expected").alias("expected_files"),
            F.sum("written").alias("written_files"),
            F.expr("count_if(abs(written - expected) > 1) AS partitions_off"),
        )
    )
    compactions = snapshots.filter("operation = 'replace'").select(
        "snapshot_id", "table_name"
    )
    return compactions.join(file_counts, "snapshot_id")


def _file_changes(files: DataFrame) -> DataFrame:
    """Return one row per file addition or removal, with its ``snapshot_id``.

    The ``old`` column is true for removals.
    """
    unpivot_expr = "stack(2, removed_snapshot_id, true, added_snapshot_id, false) AS (snapshot_id, old)"
    return files.selectExpr("*", unpivot_expr).filter("snapshot_id IS NOT NULL")


def _files_added_by(
    files: DataFrame, snapshots: DataFrame, operation: str
) -> DataFrame:
    """Return the live files added by ``operation`` commits, with their ``committed_at`` time."""
    commits = snapshots.filter(F.col("operation") == operation).selectExpr(
        "snapshot_id AS added_snapshot_id", "committed_at"
    )
    return filter_live_files(files).join(commits, "added_snapshot_id")
