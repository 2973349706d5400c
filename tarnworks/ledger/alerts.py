"""Alerts for jobs that need manual intervention. Alerts never modify the ledger."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.clock import (
    DAY,
    start_of_day,
    timestamp_literal,
    seconds_between,
    format_stamp,
)
from tarnworks.functions.job_files import parse_job_files, sum_file_sizes
from tarnworks.functions.numbers import total
from tarnworks.ledger.receipts import join_committed_batches
from tarnworks.schemas import JOB_KEY
from tarnworks.sources.outputs import save_once

STUCK_JOB_TIMEOUT = timedelta(hours=2)
ZOMBIE_LOOKBACK = timedelta(days=2)

BACKLOG_PREDICATE = "status IN ('WAIT_SCHEDULING', 'FAILURE')"
# Stale backlog is monitored from the first day outside the recovery window.
RESIDUE_MIN_AGE = timedelta(days=3)
RESIDUE_MAX_AGE = timedelta(days=7)


def alert_on_zombie_jobs(
    jobs: DataFrame,
    snapshots: DataFrame,
    checked_at: datetime,
    folder: str,
    timeout: timedelta = STUCK_JOB_TIMEOUT,
    lookback: timedelta = ZOMBIE_LOOKBACK,
) -> DataFrame:
    """Write alerts for jobs stuck IN_PROGRESS, suggesting a status based on their batch commits."""
    stuck_jobs = jobs.filter(
        (F.col("status") == "IN_PROGRESS")
        & (F.col("ts") >= format_stamp(checked_at - lookback))
        & (F.col("updated_at") < timestamp_literal(checked_at - timeout))
    )
    stuck_seconds = seconds_between(F.col("updated_at"), timestamp_literal(checked_at))
    alerts = join_committed_batches(stuck_jobs, snapshots).select(
        *JOB_KEY,
        "table_name",
        "updated_at",
        F.floor(stuck_seconds / 60).cast("long").alias("stuck_minutes"),
        F.expr("if(commits > 0, 'LOADED', 'NOT_LOADED') AS verdict"),
        F.expr("if(commits > 0, 'SUCCESS', 'WAIT_SCHEDULING') AS suggested_status"),
    )
    return save_once(alerts, f"{folder}/zombies/{format_stamp(checked_at)}")


def alert_on_stale_backlog(jobs: DataFrame, run_date: date, folder: str) -> DataFrame:
    """Write job, file and byte counts for waiting and failed jobs older than the recovery window."""
    day_start = start_of_day(run_date)
    stale_jobs = jobs.filter(BACKLOG_PREDICATE).filter(
        (F.col("ts") >= format_stamp(day_start - RESIDUE_MAX_AGE))
        & (F.col("ts") < format_stamp(day_start - RESIDUE_MIN_AGE + DAY))
    )
    alerts = (
        stale_jobs.withColumn("files", parse_job_files())
        .groupBy(
            "conn_id", F.substring("ts", 1, 8).alias("job_day"), "table_name", "status"
        )
        .agg(
            F.count("*").alias("jobs"),
            F.expr("count_if(files IS NULL) AS unreadable_jobs"),
            total(F.array_size("files")).alias("files"),
            total(sum_file_sizes()).alias("total_bytes"),
        )
    )
    return save_once(alerts, f"{folder}/residue/{run_date}")


def stale_backlog_by_day(
    jobs: DataFrame, registry: DataFrame, run_date: date
) -> DataFrame:
    """Return the daily stale backlog per table. Sustained growth indicates insufficient capacity."""
    start_date = run_date - RESIDUE_MAX_AGE
    end_date = run_date - RESIDUE_MIN_AGE
    daily_counts = (
        jobs.filter(
            (F.col("ts") >= f"{start_date:%Y%m%d}")
            & (F.col("ts") < f"{end_date + DAY:%Y%m%d}")
        )
        .groupBy("table_name", F.substring("ts", 1, 8).alias("day_stamp"))
        .agg(
            F.count("*").alias("jobs"),
            F.expr(f"count_if({BACKLOG_PREDICATE}) AS residue"),
        )
    )
    date_spine = registry.select(
        "table_name",
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("job_day"),
    ).withColumn("day_stamp", F.expr("replace(string(job_day), '-')"))
    table_window = Window.partitionBy("table_name").orderBy("job_day")
    last_day_without_growth = F.expr("max(if(residue_change > 0, NULL, job_day))").over(
        table_window
    )
    return (
        date_spine.join(daily_counts, ["table_name", "day_stamp"], "left")
        .fillna(0, ["jobs", "residue"])
        .withColumn(
            "residue_change", F.col("residue") - F.lag("residue").over(table_window)
        )
        .withColumn("rising_days", F.datediff("job_day", last_day_without_growth))
        .drop("day_stamp")
    )
