"""Cost analysis and tuning for compaction and load runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.numbers import GIB, all_positive
from tarnworks.loading.planning import CORES_PER_EXECUTOR, READ_TASK_BYTES
from tarnworks.runs.kinds import IS_COMPACTION, IS_HOURLY_COMPACTION, IS_LOAD

# Cost varies by up to this fraction between runs with the same settings.
NOISE_THRESHOLD = 0.15

# Loads with at least this many cores per read task are grouped into one bin.
AMPLE_CORES_PER_TASK = 4.0
# Evaluating a setting requires at least MIN_RUNS runs. Confirming a plateau requires results
# for at least PLATEAU_REACH times that setting's cores per task.
MIN_RUNS, PLATEAU_REACH = 5, 1.5


def evaluate_tuning_variants(
    runs: DataFrame,
    baseline: str = "baseline",
    noise_threshold: float = NOISE_THRESHOLD,
) -> DataFrame:
    """Compare each tuning variant's cost per GB with the baseline, allowing for noise."""
    variant_stats = (
        runs.filter(f"{IS_COMPACTION} AND setting IS NOT NULL")
        .filter(all_positive("size_gb", "executors", "app_seconds", "dcu"))
        .groupBy("job_kind", "table_name", "setting")
        .agg(
            F.count("*").alias("runs"),
            F.expr("avg(app_seconds / size_gb) AS seconds_per_gb"),
            F.expr("avg(dcu / size_gb) AS dcu_per_gb"),
            F.expr(
                f"avg(executors * {CORES_PER_EXECUTOR}D * app_seconds / size_gb)"
            ).alias("core_seconds_per_gb"),
        )
    )
    is_baseline = F.col("setting") == baseline
    cost = F.col("dcu_per_gb")
    cost_ratio = F.col("cost_ratio")
    baseline_cost = F.max(F.when(is_baseline, cost)).over(
        Window.partitionBy("job_kind", "table_name")
    )
    verdict = (
        F.when(is_baseline, "baseline")
        .when(cost_ratio.isNull(), "no_baseline")
        .when(cost_ratio <= 1 - noise_threshold, "better")
        .when(cost_ratio >= 1 + noise_threshold, "worse")
        .otherwise("noise")
    )
    comparison = variant_stats.withColumn(
        "cost_ratio", F.try_divide(cost, baseline_cost)
    )
    return comparison.withColumn("verdict", verdict)


def calibrate_sizing(runs: DataFrame) -> DataFrame:
    """Compute cost and executors per GB by executor count; choose the cheapest without spills."""
    executor_stats = (
        runs.filter(IS_HOURLY_COMPACTION)
        .dropna(subset=["max_concurrent", "spill_bytes"])
        .filter(all_positive("size_gb", "executors", "dcu"))
        .groupBy("table_name", "max_concurrent", "executors")
        .agg(
            F.count("*").alias("runs"),
            F.expr("count_if(spill_bytes > 0) AS spill_runs"),
            F.expr("avg(dcu / size_gb) AS dcu_per_gb"),
            F.expr("executors / avg(size_gb) AS coefficient"),
        )
    )
    cheapest_config = F.expr(
        "min(if(spill_runs = 0, struct(dcu_per_gb, executors), NULL))"
    ).over(Window.partitionBy("table_name", "max_concurrent"))
    return executor_stats.withColumn(
        "chosen", cheapest_config["executors"].eqNullSafe(F.col("executors"))
    )


def calibrate_headroom(
    runs: DataFrame, noise_threshold: float = NOISE_THRESHOLD, min_runs: int = MIN_RUNS
) -> DataFrame:
    """Compare load durations within each size band by cores per read task, in bins of 0.5.

    Larger loads both take longer and get fewer cores per task. To control for this,
    ``adjusted_seconds`` estimates the duration at the band's geometric mean size, using a log-log
    regression of duration on size within bins. ``slowdown`` is its ratio to the fastest bin, for
    bins with at least ``min_runs`` runs.

    The bin with the fewest cores within ``noise_threshold`` of the fastest is chosen, but only if
    substantially more cores were also tested. If more cores might still help, nothing is chosen.
    """
    cores = F.col("executors").cast("double") * CORES_PER_EXECUTOR
    read_tasks = F.ceil(F.col("size_gb") * (GIB / READ_TASK_BYTES))
    cores_per_task_bin = F.floor(2 * cores / read_tasks) / 2
    bin_stats = (
        runs.filter(IS_LOAD)
        .filter(all_positive("size_gb", "executors", "app_seconds"))
        .groupBy(
            F.expr("bigint(pow(2, ceil(log2(greatest(size_gb, 1))))) AS up_to_gb"),
            F.least(cores_per_task_bin, F.lit(AMPLE_CORES_PER_TASK)).alias(
                "cores_per_task"
            ),
        )
        .agg(
            F.count("*").alias("runs"),
            F.avg("app_seconds").alias("avg_seconds"),
            F.avg(cores * F.col("app_seconds")).alias("avg_core_seconds"),
            F.expr("avg(ln(size_gb)) AS size"),
            F.expr("avg(ln(app_seconds)) AS time"),
            F.expr("regr_sxx(ln(app_seconds), ln(size_gb)) AS size_spread"),
            F.expr("regr_sxy(ln(app_seconds), ln(size_gb)) AS joint_spread"),
        )
    )

    def aggregate_over_band(agg_expr: str) -> Column:
        return F.expr(agg_expr).over(Window.partitionBy("up_to_gb"))

    # With no size variance within the bins, the effects of size and cores can be separated only if
    # all sizes are the same.
    centered_log_size = F.col("size") - aggregate_over_band(
        "sum(size * runs)"
    ) / aggregate_over_band("sum(runs)")
    pooled_sxx = aggregate_over_band("sum(size_spread)")
    size_effect = F.when(F.abs(centered_log_size) < 1e-9, 0.0).when(
        pooled_sxx > 1e-9,
        centered_log_size * aggregate_over_band("sum(joint_spread)") / pooled_sxx,
    )
    eligible_seconds_expr = f"if(runs >= {min_runs}, adjusted_seconds, NULL)"
    min_cores_per_task = aggregate_over_band(
        f"min(if(slowdown < {1 + noise_threshold}, cores_per_task, NULL))"
    )
    has_plateau = aggregate_over_band(
        "max(nvl2(slowdown, cores_per_task, NULL))"
    ) >= F.greatest(min_cores_per_task * PLATEAU_REACH, min_cores_per_task + 0.5)
    return (
        bin_stats.withColumn("adjusted_seconds", F.exp(F.col("time") - size_effect))
        .withColumn(
            "slowdown",
            F.expr(eligible_seconds_expr)
            / aggregate_over_band(f"min({eligible_seconds_expr})"),
        )
        .withColumn(
            "chosen",
            ((F.col("cores_per_task") == min_cores_per_task) & has_plateau).eqNullSafe(
                True
            ),
        )
        .drop("size", "time", "size_spread", "joint_spread")
    )
