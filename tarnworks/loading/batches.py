"""Batch statistics: counts, sizes, control totals and compression ratios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import floor_to_hour
from tarnworks.functions.numbers import total
from tarnworks.functions.records import control_totals, has_required_values
from tarnworks.ledger.receipts import BATCH_KEY, committed_batches, snapshot_batch_id
from tarnworks.loading.planning import summarise_batch_sources
from tarnworks.sources.paths import decode_path
from tarnworks.tables.lake import Lake


def compute_hourly_batch_stats(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate append commits per table and hour.

    ``straddling_batches`` counts the batches that wrote to more than one time partition.
    """
    return (
        snapshots.filter("operation = 'append'")
        .join(_summarise_added_files(files), "snapshot_id", "left")
        .groupBy("table_name", floor_to_hour("committed_at").alias("commit_hour"))
        .agg(
            F.count("*").alias("batches"),
            total("files").alias("files"),
            total("stored_bytes").alias("total_bytes"),
            F.count_if("straddles").alias("straddling_batches"),
        )
        .selectExpr(
            "* EXCEPT (straddling_batches)",
            "files / batches AS files_per_batch",
            "total_bytes / batches AS bytes_per_batch",
            "try_divide(total_bytes, files) AS avg_file_bytes",
            "straddling_batches",
        )
    )


def compute_compression_ratios(
    jobs: DataFrame, snapshots: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute each batch's ratio of stored bytes to source bytes, using its first commit."""
    return (
        committed_batches(snapshots.filter("operation = 'append'"))
        .join(summarise_batch_sources(jobs).drop("files"), list(BATCH_KEY), "left")
        .join(_summarise_added_files(files), "snapshot_id", "left")
        .fillna(0, ["jobs", "total_bytes", "stored_bytes"])
        .selectExpr(
            *BATCH_KEY,
            "jobs",
            "total_bytes AS source_bytes",
            "stored_bytes",
            "try_divide(stored_bytes, total_bytes) AS ratio",
        )
    )


def summarise_committed_batches(lake: Lake, table_name: str) -> DataFrame:
    """Return the commit count and live-row control totals of each batch committed to a table."""
    table = lake.table(table_name)
    commits = lake.snapshots().filter(F.col("table_name") == table_name)
    receipts = commits.select("snapshot_id", snapshot_batch_id().alias("batch_id"))
    added_files = table.files().selectExpr(
        "file_path", "added_snapshot_id AS snapshot_id"
    )
    file_totals = (
        table.read().groupBy(decode_path().alias("file_path")).agg(*control_totals())
    )
    return (
        receipts.filter("batch_id IS NOT NULL")
        .join(added_files.join(file_totals, "file_path"), "snapshot_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count_distinct("snapshot_id").alias("commits"),
            *[total(name).alias(name) for name in ("row_count", "cnt_1_sum")],
        )
    )


def compute_source_totals(records: DataFrame, **group_keys: Column) -> DataFrame:
    """Compute control totals for source files, grouped by keys derived from ``file_path``."""
    file_totals = records.groupBy("file_path").agg(
        *control_totals(),
        F.count_if(~has_required_values()).alias("invalid_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return file_totals.groupBy(
        *[column.alias(name) for name, column in group_keys.items()]
    ).agg(
        *[
            total(name).alias(name)
            for name in ("row_count", "invalid_rows", "cnt_1_sum")
        ],
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def _summarise_added_files(files: DataFrame) -> DataFrame:
    return files.groupBy(F.col("added_snapshot_id").alias("snapshot_id")).agg(
        F.count("*").alias("files"),
        F.sum("file_size_in_bytes").alias("stored_bytes"),
        F.expr("min(ts_hour) != max(ts_hour) AS straddles"),
    )
