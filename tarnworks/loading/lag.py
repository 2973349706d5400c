"""Record arrival and job load lag metrics, used to set lookbacks and compaction start times."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.clock import (
    HOUR,
    epoch_hour,
    floor_to_day,
    hour_number,
    hour_start,
    seconds_between,
    parse_stamp,
)
from tarnworks.functions.records import ts_day
from tarnworks.loading.selection import APPEND_LIMIT
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.quantiles import compute_exact_percentiles
from tarnworks.plans.bounds import APPEND_INTERVAL, DAILY_COMPACTION_DELAY

PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def compute_job_lag_percentiles(
    jobs: DataFrame, cutoff: timedelta = DAILY_COMPACTION_DELAY
) -> DataFrame:
    """Compute exact percentiles of the lag from job timestamp to success, per table and day.

    ``after_cutoff`` counts the jobs loaded more than ``cutoff`` after their day began, too late
    for that day's compaction.
    """
    keys = ["table_name", "job_day"]
    lags = (
        jobs.withColumn("job_time", parse_stamp(F.col("ts")))
        .filter(
            "status = 'SUCCESS' AND updated_at IS NOT NULL AND job_time IS NOT NULL"
        )
        .select(
            "table_name",
            F.to_date("job_time").alias("job_day"),
            seconds_between(F.col("job_time"), F.col("updated_at"))
            .cast("double")
            .alias("lag"),
            (F.col("updated_at") > floor_to_day("job_time") + F.lit(cutoff)).alias(
                "too_late"
            ),
        )
    )
    totals = lags.groupBy(*keys).agg(
        F.count("*").alias("jobs"),
        F.max("lag").alias("max_seconds"),
        F.count_if("too_late").alias("after_cutoff"),
    )
    lag_stats = lookup_join(
        totals, compute_exact_percentiles(lags, keys, "lag", PERCENTILES), keys
    )
    return lag_stats.select(*keys, "jobs", *PERCENTILES, "max_seconds", "after_cutoff")


def compute_hourly_backlog(
    jobs: DataFrame, registry: DataFrame, now: datetime, limit: int = APPEND_LIMIT
) -> DataFrame:
    """Count arrived, loaded and outstanding jobs per table, database and hour.

    Every hour from the first job up to ``now`` has a row, including hours with no activity. Jobs
    with an invalid timestamp are counted in a separate row with a null hour.

    ``capacity_share`` is arrivals as a fraction of hourly append capacity, at ``limit`` jobs per
    run. A backlog that grows while this fraction is low is caused by failures, not by the limit.
    """
    source_keys = ["table_name", "conn_id"]
    capacity = limit * (HOUR // APPEND_INTERVAL)
    loaded_at = "nvl2(job_time, greatest(job_time, updated_at), NULL)"
    hourly_counts = (
        jobs.join(registry, "table_name", "left_semi")
        .withColumn("job_time", parse_stamp(F.col("ts")))
        .selectExpr(
            "*",
            f"stack(2, true, job_time, false, {loaded_at}) AS (arrives, happened_at)",
        )
        .filter("arrives OR status = 'SUCCESS'")
        .groupBy(*source_keys, epoch_hour("happened_at").alias("hour"))
        .agg(
            F.expr("count_if(arrives) AS arrivals"),
            F.expr("count_if(NOT arrives) AS loads"),
        )
    )
    # Window partitions hold at most one row per calendar hour, regardless of job volume.
    window = Window.partitionBy(*source_keys, F.isnull("hour")).orderBy("hour")
    gap_end_hour = F.least(F.lead("hour").over(window) - 1, F.lit(hour_number(now)))
    return (
        hourly_counts.withColumn(
            "backlog", F.expr("sum(arrivals - loads)").over(window)
        )
        .withColumn("quiet_hours", F.greatest(gap_end_hour - F.col("hour"), F.lit(0)))
        .selectExpr("*", "explode(sequence(0, quiet_hours)) AS later")
        .withColumn("arrived", F.expr("if(later = 0, arrivals, 0)"))
        .select(
            *source_keys,
            hour_start(F.expr("hour + later")).alias("hour_start"),
            "arrived",
            F.expr("if(later = 0, loads, 0) AS loaded"),
            "backlog",
            F.expr(f"nvl2(hour, arrived / {capacity}, NULL) AS capacity_share"),
        )
    )


def estimate_record_lag_percentiles(
    landing: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of the lag from record ts to arrival, within 1 / accuracy in rank."""
    lag = F.floor(seconds_between(F.col("ts"), F.col("landed_at"))).cast("long")
    lag_stats = (
        landing.filter("ts IS NOT NULL")
        .select("table_name", ts_day(), lag.alias("lag"))
        .groupBy("table_name", "ts_day")
        .agg(
            F.count("*").alias("row_count"),
            F.max("lag").alias("max_seconds"),
            F.percentile_approx("lag", list(PERCENTILES.values()), accuracy).alias(
                "found"
            ),
        )
    )
    percentile_columns = {name: F.col("found")[i] for i, name in enumerate(PERCENTILES)}
    return lag_stats.withColumns(percentile_columns).drop("found")
