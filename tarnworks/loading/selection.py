"""Job selection, action classification and batch assignment for load runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.job_files import parse_job_files
from tarnworks.functions.numbers import ceil_div
from tarnworks.ledger.receipts import join_committed_batches
from tarnworks.operators.running import top_n_per_group, with_row_number
from tarnworks.plans.bounds import (
    RecoveryBounds,
    make_override_suffix,
    is_due_for_append,
)
from tarnworks.schemas import JOB_KEY, OLDEST_JOB_FIRST

# Maximum number of jobs selected at a time, per table and source database.
APPEND_LIMIT = 200
RECOVERY_LIMIT = 1000


def make_append_run_id(run_at: datetime, tables: Sequence[str] | None = None) -> str:
    """Return a deterministic ID for an append run, so that retries reuse the same ID."""
    return f"append_{run_at:%Y%m%d%H%M}{make_override_suffix(tables)}"


def make_batch_id(run_id: Column) -> Column:
    """Build a batch ID from the run ID and table name."""
    return F.concat_ws("_", run_id, "table_name")


def get_append_backlog(
    jobs: DataFrame, registry: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the jobs of registered tables that are due for an append."""
    return jobs.filter(is_due_for_append(run_at)).join(
        registry, "table_name", "left_semi"
    )


def get_recovery_backlog(
    jobs: DataFrame, registry: DataFrame, bounds: RecoveryBounds
) -> DataFrame:
    """Return the jobs of registered tables that are eligible for recovery within ``bounds``."""
    return jobs.filter(bounds.takes()).join(registry, "table_name", "left_semi")


def select_oldest_jobs(jobs: DataFrame, limit: int) -> DataFrame:
    """Return the oldest ``limit`` jobs per table and database, with their rank in ``place``."""
    group_cols = ["table_name", "conn_id"]
    return top_n_per_group(
        jobs, group_cols, ["ts", "k_1", "k_2", "k_3"], limit, "place"
    )


def select_next_append_batches(
    jobs: DataFrame, registry: DataFrame, run_at: datetime, limit: int = APPEND_LIMIT
) -> DataFrame:
    """Select each table's next batch: the oldest pending jobs per database, with a load order."""
    selected_jobs = select_oldest_jobs(
        get_append_backlog(jobs, registry, run_at), limit
    )
    # The job limit bounds the size of each window partition.
    load_order_window = Window.partitionBy("table_name").orderBy(*OLDEST_JOB_FIRST)
    return selected_jobs.select(
        *JOB_KEY,
        "table_name",
        make_batch_id(F.lit(make_append_run_id(run_at))).alias("batch_id"),
        F.row_number().over(load_order_window).alias("load_order"),
    )


def with_action(jobs: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Add each job's parsed ``files`` and its ``action``.

    The action is 'corrected' if ``snapshots`` show that the job's batch is already committed,
    'failed' if its file list cannot be parsed, and 'loaded' otherwise.
    """
    jobs_with_commits = jobs.withColumn("commits", F.lit(0))
    if snapshots is not None:
        jobs_with_commits = join_committed_batches(jobs, snapshots)
    action = "CASE WHEN commits > 0 THEN 'corrected' WHEN files IS NULL THEN 'failed' ELSE 'loaded'"
    parsed_jobs = jobs_with_commits.withColumn("files", parse_job_files())
    return parsed_jobs.selectExpr(*jobs.columns, "files", f"{action} END AS action")


def with_batch_id(
    jobs: DataFrame, run_id: str, jobs_per_batch: int | None = None
) -> DataFrame:
    """Add a ``batch_id`` to the jobs to load: one per table, split by ``jobs_per_batch`` if set."""
    prefix = F.lit(run_id)
    if jobs_per_batch is not None:
        if jobs_per_batch < 1:
            raise ValueError("a batch needs at least one job")
        jobs = with_row_number(
            jobs, ["table_name", "action"], OLDEST_JOB_FIRST, "_number"
        )
        prefix = F.format_string(
            "%s_%04d", prefix, ceil_div(jobs["_number"], jobs_per_batch)
        )
    batch_id = F.when(F.col("action") == "loaded", make_batch_id(prefix))
    return jobs.withColumn("batch_id", batch_id).drop("_number")
