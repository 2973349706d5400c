"""Entry points that run maintenance jobs and planners on the tables in a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.catalog.partitions import hourly_bytes
from tarnworks.defaults import FACT_TABLE, RUN_AT
from tarnworks.functions.clock import HOUR, hour_number, start_of_day
from tarnworks.functions.records import ts_day
from tarnworks.maintenance import expiry, nightly, orphans, planning
from tarnworks.maintenance.zorder import compact_in_z_order
from tarnworks.migration.create import store_records
from tarnworks.plans.layout import DAILY, TWO_SORT_KEYS
from tarnworks.session import make_scratch_folder
from tarnworks.sources.inputs import read_input, read_inputs

SIZING_LOOKBACK = timedelta(days=12)


def zorder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the fact table on both sort keys and return one row per key with its grid cells."""
    records = read_input(spark, data_dir, FACT_TABLE)
    table = store_records(records, make_scratch_folder(spark, "zorder"), DAILY)
    grid = compact_in_z_order(table, TWO_SORT_KEYS)
    rows_by_key = table.read().groupBy(ts_day(), "par_a", *TWO_SORT_KEYS)
    key_counts = rows_by_key.agg(
        F.count("*").alias("row_count"), F.min("ts").alias("ts")
    )
    return grid.locate(key_counts).selectExpr(
        "ts_day",
        "par_a",
        *TWO_SORT_KEYS,
        "row_count",
        "sort_a_cell AS cell_a",
        "sort_c_cell AS cell_c",
        "int(z_value) AS z_value",
    )


def snapshot_expiry(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Expire snapshots older than three days; report counts and reclaimable bytes per table."""
    snapshots, files = read_inputs(spark, data_dir, "table_snapshots", "data_files")
    scheduled_at = start_of_day(run_at) + nightly.EXPIRY_HOUR * HOUR
    return expiry.expire_snapshots(
        snapshots, files, scheduled_at, make_scratch_folder(spark, "expiry")
    )


def orphan_file_sweep(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """List stored files that have no catalog entry and are old enough to delete."""
    listing, files = read_inputs(spark, data_dir, "storage_listing", "data_files")
    scheduled_at = start_of_day(run_at) + nightly.ORPHAN_SWEEP_HOUR * HOUR
    return orphans.write_orphan_deletion_list(
        listing, files, scheduled_at, make_scratch_folder(spark, "orphans")
    )


def missing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live files that are missing from storage or whose size differs from the catalog."""
    return orphans.find_damaged_files(
        *read_inputs(spark, data_dir, "storage_listing", "data_files")
    )


def nightly_maintenance(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write the four nightly maintenance plans in order and return their item counts per table."""
    names = (
        "lake_tables",
        "data_files",
        "table_snapshots",
        "job_history",
        "storage_listing",
    )
    tables = read_inputs(spark, data_dir, *names)
    return nightly.plan_nightly_maintenance(
        *tables, run_at.date(), make_scratch_folder(spark, "nightly")
    )


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a size-based compaction would rewrite each live file, and why."""
    return planning.classify_files(read_input(spark, data_dir, "data_files"))


def file_group_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rewrite groups for 10 and 100 GiB limits, with each group's output file count."""
    return planning.plan_file_groups(
        read_input(spark, data_dir, "data_files"), (10, 100)
    )


def compaction_sizing(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Estimate compaction executors per hourly table for each hour and day in a 12-day lookback."""
    files, registry = read_inputs(spark, data_dir, "data_files", "lake_tables")
    start = hour_number(start_of_day(run_at) - SIZING_LOOKBACK)
    stop = hour_number(run_at)
    ranges = [
        (hour, hour + n) for n in (1, 24) for hour in range(start, stop - n + 1, n)
    ]
    return planning.estimate_compaction_executors(
        registry,
        ranges,
        lambda tables: hourly_bytes(files.filter(F.col("table_name").isin(tables))),
    )
