"""Run health metrics: spill, idle cores, task skew and file group waves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.clock import seconds_between
from tarnworks.functions.numbers import finite_or_null, total
from tarnworks.runs.kinds import IS_COMPACTION

# Memory usage thresholds (%) for advising more memory (with spill) or less (without spill).
FULL_MEMORY_PCT, SPARE_MEMORY_PCT = 90, 60
MAX_IDLE_PCT = 20
# A stage is skewed if its max task duration exceeds this multiple of its min task duration.
SKEW_FACTOR = 3


def check_run_health(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return health metrics, memory advice and the cause of idle cores per compaction run."""
    error_rates = (
        tasks.select("task_id", "run_id", "failed")
        .distinct()
        .groupBy("run_id")
        .agg(F.expr("avg(int(failed)) AS task_error_rate"))
    )
    task_seconds = seconds_between(F.col("started_at"), F.col("ended_at")).cast(
        "double"
    )
    return (
        runs.filter(IS_COMPACTION)
        .withColumns(
            {
                name: finite_or_null(name)
                for name in ("app_seconds", "memory_pct", "idle_pct")
            }
        )
        .withColumn("task_seconds", task_seconds)
        .join(error_rates, "run_id", "left")
        .selectExpr(
            "run_id",
            "spill_bytes > 0 AS spilled",
            "try_divide(input_bytes, output_bytes) AS read_ratio",
            "try_divide(shuffle_bytes, output_bytes) AS shuffle_ratio",
            "task_seconds - app_seconds AS startup_seconds",
            "task_error_rate",
            f"""
            CASE WHEN spill_bytes IS NULL OR memory_pct IS NULL THEN NULL
                 WHEN spill_bytes > 0 AND memory_pct >= {FULL_MEMORY_PCT} THEN 'grow'
                 WHEN spill_bytes <= 0 AND memory_pct <= {SPARE_MEMORY_PCT} THEN 'shrink'
                 ELSE 'keep' END AS memory_advice
            """,
            f"""
            CASE WHEN idle_pct IS NULL THEN NULL
                 WHEN idle_pct <= {MAX_IDLE_PCT} THEN 'none'
                 WHEN array_size(file_groups) > max_concurrent THEN 'concurrency_limit'
                 ELSE 'too_many_executors' END AS idle_cause
            """,
        )
    )


def compute_stage_skew(tasks: DataFrame) -> DataFrame:
    """Compute row count and duration skew across each stage's successful tasks."""
    non_null_filter = "FILTER (WHERE gc_ms IS NOT NULL AND duration_ms IS NOT NULL)"
    return (
        tasks.filter("NOT failed")
        .distinct()
        .groupBy("run_id", "stage_no")
        .agg(
            F.count("*").alias("tasks"),
            F.avg("input_rows").alias("avg_rows"),
            F.stddev_pop("input_rows").alias("stddev_rows"),
            F.min("duration_ms").alias("min_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.expr(
                f"(max(duration_ms) > {SKEW_FACTOR} * min(duration_ms)) IS TRUE AS skewed"
            ),
            F.expr(
                f"try_divide(sum(gc_ms) {non_null_filter}, sum(duration_ms) {non_null_filter}) AS gc_share"
            ),
        )
    )


def compute_wave_shares(runs: DataFrame) -> DataFrame:
    """Compute each wave's share of its run's data and time, using its slowest group's duration."""
    duration_sql = "coalesce(sample_seconds, 0L) + coalesce(write_seconds, 0L)"
    waves = (
        runs.select("run_id", F.inline("file_groups"))
        .filter("wave IS NOT NULL")
        .groupBy("run_id", "wave")
        .agg(
            F.count("*").alias("group_count"),
            total("size_bytes").alias("total_bytes"),
            F.expr(f"max({duration_sql}) AS wave_seconds"),
        )
    )
    run_window = Window.partitionBy("run_id")
    return waves.withColumns(
        {
            "data_share": F.try_divide(
                "total_bytes", F.sum("total_bytes").over(run_window)
            ),
            "time_share": F.try_divide(
                "wave_seconds", F.sum("wave_seconds").over(run_window)
            ),
        }
    )
