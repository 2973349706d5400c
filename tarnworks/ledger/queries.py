"""Entry points that run ledger jobs and audits on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarnworks.defaults import RUN_AT
from tarnworks.ledger import alerts, audits
from tarnworks.ledger.store import Ledger
from tarnworks.schemas import JOB_KEY
from tarnworks.session import make_scratch_folder
from tarnworks.sources.inputs import read_input, read_inputs


def status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status updates into the ledger and return all jobs."""
    jobs, updates = read_inputs(spark, data_dir, "job_history", "status_updates")
    folder = make_scratch_folder(spark, "status_merge")
    ledger = Ledger.of(jobs, f"{folder}/ledger")
    changes = ledger.merge_updates(updates, f"{folder}/unknown_jobs")
    merged = ledger.jobs().join(
        changes.select(*JOB_KEY, "updates"), list(JOB_KEY), "left"
    )
    return merged.selectExpr(
        *JOB_KEY,
        "table_name",
        "status",
        "stat_desc",
        "updated_at",
        "coalesce(updates, 0) AS updates_applied",
    )


def zombie_job_alert(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report jobs stuck IN_PROGRESS for over two hours and whether their data was committed."""
    jobs, snapshots = read_inputs(spark, data_dir, "job_history", "table_snapshots")
    return alerts.alert_on_zombie_jobs(
        jobs, snapshots, run_at, make_scratch_folder(spark, "alerts")
    )


def residue_alert(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Count waiting and failed jobs three to seven days old by database, day, table and status."""
    jobs = read_input(spark, data_dir, "job_history")
    return alerts.alert_on_stale_backlog(
        jobs, run_at.date(), make_scratch_folder(spark, "alerts")
    )


def residue_trend(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report the day-over-day change in each table's stale backlog."""
    jobs, registry = read_inputs(spark, data_dir, "job_history", "lake_tables")
    return alerts.stale_backlog_by_day(jobs, registry, run_at.date())


def job_ownership(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Count unfinished jobs by owner. Fail if append and recovery select the same job."""
    return audits.count_jobs_by_owner(
        *read_inputs(spark, data_dir, "job_history", "lake_tables"), run_at
    )


def false_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs marked as failed or waiting even though their batch was committed."""
    return audits.find_false_failures(
        *read_inputs(spark, data_dir, "job_history", "table_snapshots")
    )


def double_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batches committed again by a retry and the amount of duplicate data added."""
    tables = read_inputs(
        spark, data_dir, "table_snapshots", "data_files", "job_history"
    )
    return audits.find_duplicate_commits(*tables)


def illegal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status transitions that violate the ledger's state machine."""
    return audits.find_invalid_transitions(
        read_input(spark, data_dir, "status_updates")
    )


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report jobs that failed more than once and whether a later attempt succeeded."""
    return audits.find_repeated_failures(read_input(spark, data_dir, "status_updates"))


def receipt_expiry_risk(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report expiry times for batch IDs that prevent duplicate loads of unfinished jobs."""
    jobs, snapshots = read_inputs(spark, data_dir, "job_history", "table_snapshots")
    return audits.find_expiring_batch_ids(jobs, snapshots, run_at)
