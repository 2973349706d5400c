"""Entry points that run load jobs and data quality checks on the tables in a data directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.catalog.export import partition_start_hour
from tarnworks.defaults import FACT_TABLE, RUN_AT
from tarnworks.functions.clock import start_of_day
from tarnworks.functions.records import control_totals
from tarnworks.ledger.store import Ledger
from tarnworks.loading import batches, lag, planning, reconcile, selection
from tarnworks.loading.append import append_pending_jobs
from tarnworks.loading.loader import COUNT_COLUMNS, Loader
from tarnworks.loading.recovery import Recovery
from tarnworks.loading.repair import repair_table
from tarnworks.maintenance.compaction import compact_hours
from tarnworks.maintenance.requests import (
    CompactionRequestQueue,
    build_compaction_requests,
)
from tarnworks.migration.create import store_records
from tarnworks.migration.evolution import change_layout, build_layout_migration_report
from tarnworks.plans.bounds import RecoveryBounds
from tarnworks.plans.layout import DAILY, DAILY_BY_CODE, HOURLY, Layout
from tarnworks.schemas import JOB_KEY
from tarnworks.session import make_scratch_folder
from tarnworks.sources.inputs import read_input, read_inputs
from tarnworks.sources.landing import LandingTable
from tarnworks.tables.lake import Lake

LANDING_ZONE_START = datetime(2025, 6, 2)
FIRST_MIGRATED_DAY = datetime(2025, 6, 1)


def append_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load all pending jobs into empty tables and return one outcome row per job."""
    outcomes = append_pending_jobs(_create_loader(spark, data_dir), run_at)
    return outcomes.select(
        *JOB_KEY, "table_name", "status", *COUNT_COLUMNS, "stat_desc"
    )


def recovery_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the daily recovery against empty tables and return one outcome row per job."""
    outcomes = _prepare_recovery(
        _create_loader(spark, data_dir), data_dir, run_at
    ).run()
    return outcomes.select(*JOB_KEY, "table_name", "action", "status", *COUNT_COLUMNS)


def manual_recovery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover five older days for three tables, flagging reloads whose receipts may have expired."""
    layouts = {"table_a": HOURLY, "table_b": HOURLY, "table_e": DAILY}
    recovery = _prepare_recovery(
        _create_loader(spark, data_dir, layouts),
        data_dir,
        RUN_AT,
        tables=list(layouts),
        start="2025-06-02T15:00:00Z",
        end="2025-06-08T00:00:00",
    )
    return recovery.run().select(
        *JOB_KEY, "table_name", "action", "rows_loaded", "unverified"
    )


def recovery_rounds(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Process the recovery backlog in bounded iterations; return one row per iteration and table."""
    return _prepare_recovery(
        _create_loader(spark, data_dir), data_dir, run_at
    ).run_in_loops()


def recovery_then_compaction(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Recover jobs into the populated fact table, compact affected hours and report per partition."""
    loader = _create_loader(spark, data_dir, {FACT_TABLE: HOURLY})
    table = loader.lake.table(FACT_TABLE)
    table.append(read_input(spark, data_dir, FACT_TABLE))
    files_before = table.files().selectExpr(
        "partition.*", "record_count", "false AS is_live"
    )

    _prepare_recovery(loader, data_dir, run_at).run()
    pre_compaction_files = (
        table.refresh().files().selectExpr("file_path", "true AS untouched")
    )
    CompactionRequestQueue(spark, loader.folder).work_off(loader.lake)

    files_after = (
        table.refresh().files().join(pre_compaction_files, "file_path", "left")
    )
    files_after = files_after.selectExpr(
        "partition.*", "record_count", "true AS is_live", "untouched"
    )
    return (
        files_after.unionByName(files_before, allowMissingColumns=True)
        .groupBy("ts_hour", "par_a")
        .agg(
            F.expr("sum(record_count) FILTER (WHERE is_live) AS row_count"),
            F.expr("sum(if(is_live, record_count, -record_count)) AS added_rows"),
            F.expr("count(untouched) = 0 AS compacted"),
        )
    )


def rolling_layout_migration(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Evolve the fact table from daily to hourly partitions, load jobs and compact some past days."""
    loader = _create_loader(spark, data_dir, {FACT_TABLE: DAILY_BY_CODE})
    table = loader.lake.table(FACT_TABLE)
    table.append(read_input(spark, data_dir, FACT_TABLE), "initial_load")
    change_layout(table, HOURLY)

    append_pending_jobs(loader, run_at)
    pre_compaction_files = table.refresh().files()
    compact_hours(loader.lake, [FACT_TABLE], FIRST_MIGRATED_DAY, start_of_day(run_at))
    return build_layout_migration_report(table.refresh(), pre_compaction_files).select(
        F.expr("if(is_current, 'new', 'old') AS layout"),
        partition_start_hour(table).alias("ts_hour"),
        "partition.par_a",
        "partition.par_b",
        "row_count",
        F.col("own_rows").alias("appended_rows"),
        "moved_rows",
        "cnt_1_sum",
    )


def reconcile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, repair double-loaded and missing rows, and report per partition."""
    records, landing, jobs = read_inputs(
        spark, data_dir, FACT_TABLE, "landing_rows", "job_history"
    )
    table = store_records(records, make_scratch_folder(spark, "repair"))
    counts_before = (
        table.files()
        .groupBy("partition")
        .agg(F.sum("record_count").alias("rows_before"))
    )
    changes = repair_table(table, FACT_TABLE, landing, jobs)
    partition = table.partition_of_rows().alias("partition")
    totals_after = table.read().groupBy(partition).agg(*control_totals())
    report = (
        counts_before.join(changes, "partition", "full")
        .join(totals_after, "partition")
        .fillna(0)
    )
    return report.select("partition.*", *report.columns[1:])


def append_claim(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Select each table's next append batch: its 200 oldest pending jobs from each database."""
    jobs, registry = read_inputs(spark, data_dir, "job_history", "lake_tables")
    return selection.select_next_append_batches(jobs, registry, run_at)


def recovery_plan(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Summarise the jobs that the first recovery iteration would correct and load per table."""
    return planning.plan_recovery_iteration(
        _read_recovery_backlog(spark, data_dir, run_at),
        read_input(spark, data_dir, "table_snapshots"),
        f"recovery_{run_at:%Y%m%d}",
        make_scratch_folder(spark, "recovery_plan"),
    )


def recovery_compaction_targets(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the compaction requests for the jobs that the daily recovery would load."""
    snapshots, registry = read_inputs(spark, data_dir, "table_snapshots", "lake_tables")
    jobs = selection.with_action(
        _read_recovery_backlog(spark, data_dir, run_at), snapshots
    )
    jobs_to_load = jobs.filter("action = 'loaded'")
    queue = CompactionRequestQueue(
        spark, make_scratch_folder(spark, "recovery_targets")
    )
    queue.submit(
        build_compaction_requests(jobs_to_load, registry, f"reprocess_{run_at:%Y%m%d}")
    )
    return queue.requests()


def job_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ordered manifest per table and return the file entries of all jobs."""
    jobs = read_input(spark, data_dir, "job_history")
    return planning.write_job_manifests(
        jobs, make_scratch_folder(spark, "job_file_list")
    )


def append_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the executor count for each append batch from its source file sizes."""
    return planning.estimate_append_executors(
        read_input(spark, data_dir, "job_history")
    )


def source_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing and fact table row counts per hour and par_a."""
    landing, target = read_inputs(spark, data_dir, "landing_rows", FACT_TABLE)
    return reconcile.reconcile_counts(landing, target, FACT_TABLE, LANDING_ZONE_START)


def expired_receipt_check(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Check whether the fact table contains the records of unfinished jobs past snapshot retention."""
    tables = read_inputs(spark, data_dir, "job_history", "landing_rows", FACT_TABLE)
    return reconcile.check_jobs_past_retention(*tables, FACT_TABLE, run_at)


def double_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the fact table and attribute them to source resends or double loads."""
    landing, target = read_inputs(spark, data_dir, "landing_rows", FACT_TABLE)
    return reconcile.find_duplicate_records(landing, target, FACT_TABLE)


def unlisted_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that will never be loaded because no parseable job references them."""
    return reconcile.find_unlisted_files(
        *read_inputs(spark, data_dir, "landing_rows", "job_history")
    )


def backlog_by_hour(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compare each table's hourly job backlog with the append capacity."""
    return lag.compute_hourly_backlog(
        *read_inputs(spark, data_dir, "job_history", "lake_tables"), run_at
    )


def batch_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return append batch counts, sizes and file statistics per table and hour."""
    snapshots, files = read_inputs(spark, data_dir, "table_snapshots", "data_files")
    return batches.compute_hourly_batch_stats(snapshots, files)


def batch_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored bytes with source bytes for each committed batch."""
    tables = read_inputs(
        spark, data_dir, "job_history", "table_snapshots", "data_files"
    )
    return batches.compute_compression_ratios(*tables)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job load lag percentiles and the number of jobs that miss their daily compaction."""
    return lag.compute_job_lag_percentiles(read_input(spark, data_dir, "job_history"))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the lag between event time and arrival time."""
    return lag.estimate_record_lag_percentiles(
        read_input(spark, data_dir, "landing_rows")
    )


def _create_loader(
    spark: SparkSession, data_dir: str, layouts: Mapping[str, Layout] | None = None
) -> Loader:
    """Create a loader with a ledger copy and an empty lake of the given (or all registered) tables."""
    folder = make_scratch_folder(spark, "load")
    jobs, landing = read_inputs(spark, data_dir, "job_history", "landing_rows")
    if layouts is None:
        lake = Lake.of(read_input(spark, data_dir, "lake_tables"), folder)
    else:
        lake = Lake(spark, folder, layouts)
    return Loader(
        Ledger.of(jobs, f"{folder}/ledger"), lake, LandingTable(landing), folder
    )


def _prepare_recovery(
    loader: Loader, data_dir: str, run_at: datetime, **overrides
) -> Recovery:
    snapshots = read_input(loader.spark, data_dir, "table_snapshots")
    return Recovery.prepare(
        loader, run_at.date(), run_at.hour, snapshots=snapshots, **overrides
    )


def _read_recovery_backlog(
    spark: SparkSession, data_dir: str, run_at: datetime
) -> DataFrame:
    jobs, registry = read_inputs(spark, data_dir, "job_history", "lake_tables")
    return selection.get_recovery_backlog(
        jobs, registry, RecoveryBounds.scheduled(run_at)
    )
