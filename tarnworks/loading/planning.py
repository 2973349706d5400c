"""Build load manifests and resource estimates without modifying the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.job_files import parse_job_files, sum_file_sizes
from tarnworks.functions.numbers import MIB, ceil_div, total
from tarnworks.loading.selection import (
    RECOVERY_LIMIT,
    select_oldest_jobs,
    make_batch_id,
    with_action,
)
from tarnworks.operators.running import with_row_number
from tarnworks.schemas import JOB_KEY, OLDEST_JOB_FIRST
from tarnworks.session import materialize
from tarnworks.sources.outputs import save_once
from tarnworks.sources.paths import write_manifests
from tarnworks.steps import run_in_parallel

ENTRY_ORDER = (*OLDEST_JOB_FIRST, "entry_no")

READ_TASK_BYTES = 128 * MIB
CORES_PER_EXECUTOR = 4
CORES_PER_READ_TASK = 1.5


def explode_file_entries(jobs: DataFrame) -> DataFrame:
    """Return one row per entry in each job's parsed ``files`` array."""
    entries = jobs.selectExpr(
        *JOB_KEY, "table_name", "posexplode(files) AS (position, entry)"
    )
    return entries.selectExpr(
        *JOB_KEY,
        "position + 1 AS entry_no",
        "table_name",
        "entry.file_path",
        "entry.size AS size_bytes",
    )


def write_job_manifests(jobs: DataFrame, folder: str) -> DataFrame:
    """Write one manifest per table, oldest job first, and return the entries with their load order.

    Jobs whose file list cannot be parsed are saved to ``folder/unreadable_jobs``.
    """
    parsed_jobs = materialize(
        jobs.select(*JOB_KEY, "table_name", parse_job_files().alias("files"))
    )
    entries = explode_file_entries(parsed_jobs)
    unparseable_jobs = parsed_jobs.filter("files IS NULL").drop("files")
    numbered_entries, *_ = run_in_parallel(
        jobs.sparkSession,
        [
            lambda: with_row_number(entries, ["table_name"], ENTRY_ORDER, "load_order"),
            lambda: write_manifests(
                entries, f"{folder}/paths", ENTRY_ORDER, ["table_name"]
            ),
            lambda: save_once(unparseable_jobs, f"{folder}/unreadable_jobs"),
        ],
    )
    return numbered_entries


def plan_recovery_iteration(
    backlog: DataFrame,
    snapshots: DataFrame,
    run_id: str,
    folder: str,
    limit: int = RECOVERY_LIMIT,
) -> DataFrame:
    """Write the next recovery iteration's job lists and manifests, and return a summary per table.

    ``has_more`` is based on the job count before the receipt check, because corrected jobs also
    count toward the limit.
    """
    selected_jobs = materialize(
        with_action(select_oldest_jobs(backlog, limit), snapshots).drop("param")
    )
    to_load = selected_jobs.filter("action = 'loaded'")
    to_correct = selected_jobs.filter("action = 'corrected'").select(
        *JOB_KEY, "table_name"
    )
    entries = explode_file_entries(to_load)
    run_in_parallel(
        backlog.sparkSession,
        [
            lambda: save_once(to_correct, f"{folder}/to_correct"),
            lambda: save_once(
                to_load.select(*JOB_KEY, "table_name"), f"{folder}/to_mark"
            ),
            lambda: write_manifests(
                entries, f"{folder}/paths", ENTRY_ORDER, ["table_name"]
            ),
        ],
    )
    summary = selected_jobs.groupBy("table_name").agg(
        (F.max("place") >= limit).alias("has_more"),
        F.expr("count_if(action = 'corrected') AS to_done"),
        F.expr("count_if(action = 'failed') AS unreadable"),
        F.expr("count_if(action = 'loaded') AS to_load"),
        F.expr("sum(if(action = 'loaded', array_size(files), 0)) AS files"),
        F.expr("min(ts) FILTER (WHERE action = 'loaded') AS ts_min"),
        F.expr("max(ts) FILTER (WHERE action = 'loaded') AS ts_max"),
    )
    batch_summary = summary.withColumn("batch_id", make_batch_id(F.lit(run_id)))
    batch_columns = ("ts_min", "ts_max", "batch_id")
    return batch_summary.withColumns(
        {name: F.expr(f"if(files > 0, {name}, NULL)") for name in batch_columns}
    )


def summarise_batch_sources(jobs: DataFrame) -> DataFrame:
    """Return the job count, file entry count and reported bytes for each batch in the ledger."""
    return (
        jobs.filter("table_name IS NOT NULL AND stat_desc != ''")
        .withColumn("entries", parse_job_files())
        .groupBy("table_name", F.col("stat_desc").alias("batch_id"))
        .agg(
            F.count("*").alias("jobs"),
            total(F.array_size("entries")).alias("files"),
            total(sum_file_sizes("entries")).alias("total_bytes"),
        )
    )


def estimate_append_executors(
    jobs: DataFrame, cores_per_executor: int = CORES_PER_EXECUTOR
) -> DataFrame:
    """Estimate the executors each batch needs to read its files in one task wave, with headroom."""
    executors = F.ceil(F.col("read_tasks") * CORES_PER_READ_TASK / cores_per_executor)
    return (
        summarise_batch_sources(jobs)
        .withColumn("read_tasks", ceil_div(F.col("total_bytes"), READ_TASK_BYTES))
        .withColumn("executors", F.greatest(executors, F.lit(1)))
    )
