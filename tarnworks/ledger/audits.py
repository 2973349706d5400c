"""Ledger audits for job ownership and inconsistencies between job statuses and commits."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import timestamp_literal
from tarnworks.functions.numbers import total
from tarnworks.ledger.alerts import BACKLOG_PREDICATE
from tarnworks.ledger.receipts import (
    BATCH_KEY,
    committed_batches,
    snapshot_batch_id,
    join_committed_batches,
)
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.running import WindowAggregate, with_running_aggregates
from tarnworks.plans.bounds import (
    SNAPSHOT_RETENTION,
    RecoveryBounds,
    validate_retention,
    is_due_for_append,
)
from tarnworks.schemas import JOB_KEY

# Valid transitions from each non-terminal status. SUCCESS is terminal.
ALLOWED_TRANSITIONS = {
    "WAIT_SCHEDULING": ("IN_PROGRESS", "SUCCESS"),
    "IN_PROGRESS": ("SUCCESS", "FAILURE", "WAIT_SCHEDULING"),
    "FAILURE": ("IN_PROGRESS", "SUCCESS"),
}


def count_jobs_by_owner(
    jobs: DataFrame,
    registry: DataFrame,
    checked_at: datetime,
    bounds: RecoveryBounds | None = None,
) -> DataFrame:
    """Count unfinished jobs by the process responsible for them.

    Evaluating the result raises if both append and recovery (within ``bounds``) select the same job.
    """
    bounds = bounds or RecoveryBounds.scheduled(checked_at)
    append_eligible = is_due_for_append(checked_at)
    recovery_eligible = bounds.takes()
    is_known = F.col("registered") & F.col("status").isin(*ALLOWED_TRANSITIONS)
    conflict_message = F.concat(
        F.lit("append and recovery both take "), F.to_json(F.struct(*JOB_KEY))
    )
    owner = (
        F.when(~is_known.eqNullSafe(True), "nobody")
        .when(F.col("status") == "IN_PROGRESS", "running")
        .when(append_eligible & recovery_eligible, F.raise_error(conflict_message))
        .when(append_eligible, "append")
        .when(recovery_eligible, "recovery")
        .when(F.col("ts") < bounds.ts_from, "manual")
        .otherwise("next_recovery")
    )
    return (
        jobs.filter("status IS DISTINCT FROM 'SUCCESS'")
        .join(
            registry.selectExpr("table_name", "true AS registered"),
            "table_name",
            "left",
        )
        .groupBy(owner.alias("owner"), "conn_id", "table_name")
        .agg(
            F.count("*").alias("jobs"),
            F.min("ts").alias("oldest_ts"),
            F.max("ts").alias("newest_ts"),
        )
    )


def find_false_failures(jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find failed and waiting jobs whose batch was committed. Reloading them would duplicate data."""
    return join_committed_batches(
        jobs.filter(BACKLOG_PREDICATE), snapshots, "inner"
    ).selectExpr(
        *JOB_KEY,
        "table_name",
        "status",
        "stat_desc AS batch_id",
        "commits",
        "snapshot_id",
        "committed_at",
    )


def find_duplicate_commits(
    snapshots: DataFrame, files: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Find batches appended more than once, with the files, records and bytes the duplicates added."""
    appends = snapshots.filter("operation = 'append'")
    duplicate_batches = (
        committed_batches(appends)
        .filter("commits > 1")
        .selectExpr(*BATCH_KEY, "commits", "snapshot_id AS first_snapshot_id")
    )
    batch_snapshots = appends.select(
        "table_name", snapshot_batch_id().alias("batch_id"), "snapshot_id"
    )
    snapshot_totals = files.groupBy(
        F.col("added_snapshot_id").alias("snapshot_id")
    ).agg(
        F.count("*").alias("files"),
        F.sum("record_count").alias("records"),
        F.sum("file_size_in_bytes").alias("bytes"),
    )
    job_counts = jobs.groupBy(
        "table_name", F.col("stat_desc").alias("batch_id")
    ).count()
    return (
        lookup_join(
            batch_snapshots,
            duplicate_batches.join(job_counts, list(BATCH_KEY), "left"),
            BATCH_KEY,
            "inner",
        )
        .filter("snapshot_id != first_snapshot_id")
        .join(snapshot_totals, "snapshot_id", "left")
        .groupBy(
            *BATCH_KEY,
            "commits",
            "first_snapshot_id",
            F.expr("coalesce(count, 0) AS jobs"),
        )
        .agg(
            *[
                total(name).alias(f"extra_{name}")
                for name in ("files", "records", "bytes")
            ]
        )
    )


def find_invalid_transitions(updates: DataFrame) -> DataFrame:
    """Find job status transitions that are not in `ALLOWED_TRANSITIONS`."""
    transitions = with_running_aggregates(
        updates.drop("batch_id").distinct(),
        JOB_KEY,
        ["issued_at", "update_id"],
        previous=WindowAggregate(
            "before", "max", "struct(issued_at, update_id, status)"
        ),
    ).selectExpr(
        "update_id",
        *JOB_KEY,
        "coalesce(previous.status, 'WAIT_SCHEDULING') AS from_status",
        "status AS to_status",
        "issued_at",
    )
    is_allowed = F.lit(False)
    for status, next_statuses in ALLOWED_TRANSITIONS.items():
        is_allowed |= (F.col("from_status") == status) & F.col("to_status").isin(
            *next_statuses
        )
    return transitions.filter(~is_allowed)


def find_repeated_failures(updates: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find jobs with at least ``min_failures`` failures. Any that never succeeded need manual review."""
    return (
        updates.drop("batch_id")
        .distinct()
        .groupBy(*JOB_KEY)
        .agg(
            F.expr("count_if(status = 'FAILURE') AS failures"),
            F.expr(
                "min(issued_at) FILTER (WHERE status = 'FAILURE') AS first_failed_at"
            ),
            F.expr(
                "max(issued_at) FILTER (WHERE status = 'FAILURE') AS last_failed_at"
            ),
            F.expr("max(issued_at) FILTER (WHERE status = 'SUCCESS') AS succeeded_at"),
        )
        .filter(F.col("failures") >= min_failures)
    )


def find_expiring_batch_ids(
    jobs: DataFrame,
    snapshots: DataFrame,
    checked_at: datetime,
    retention: timedelta = SNAPSHOT_RETENTION,
) -> DataFrame:
    """Find batch IDs that prevent duplicate loads of unfinished jobs, with their snapshot expiry."""
    validate_retention(retention)
    is_beyond_recovery = F.col("ts") < RecoveryBounds.scheduled(checked_at).ts_from
    return (
        join_committed_batches(
            jobs.filter(F.col("status").isin(*ALLOWED_TRANSITIONS)), snapshots, "inner"
        )
        .groupBy("table_name", F.col("stat_desc").alias("batch_id"))
        .agg(
            F.count("*").alias("unfinished_jobs"),
            F.count_if(is_beyond_recovery).alias("beyond_recovery"),
            (F.max("last_committed_at") + F.lit(retention)).alias("expires_at"),
        )
        .withColumn("overdue", F.col("expires_at") < timestamp_literal(checked_at))
    )
