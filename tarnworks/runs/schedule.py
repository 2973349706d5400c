"""Schedule analysis: overlapping runs, concurrent appends, overruns and slot lengths."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import floor_to_hour, seconds_between
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.quantiles import rank_distinct_values
from tarnworks.operators.ranges import aggregate_over_ranges
from tarnworks.operators.running import WindowAggregate, with_running_aggregates
from tarnworks.runs.kinds import IS_COMPACTION, IS_HOURLY_COMPACTION

# Deadline for hourly compaction, as an offset from the start of the hour.
WINDOW_END_OFFSET = timedelta(minutes=57)


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return maintenance runs that overlapped others on the same table, with overlap counts.

    Uses a sweep line to avoid a self-join. A run's overlap count is the number of other runs that
    start before it ends, minus those that have ended by the time it starts. One pass over all
    start and end events computes both counts.
    """
    events = runs.filter("job_kind != 'append' AND ended_at > started_at").selectExpr(
        "run_id",
        "table_name",
        "job_kind",
        f"int({IS_COMPACTION}) AS compaction",
        "stack(2, true, started_at, false, ended_at) AS (is_start, edge)",
    )
    running_counts = with_running_aggregates(
        events,
        ["table_name"],
        ["edge", "is_start", "run_id"],
        started=WindowAggregate("before", "sum", "int(is_start)"),
        ended=WindowAggregate("before", "sum", "int(NOT is_start)"),
        compactions_started=WindowAggregate(
            "before", "sum", "if(is_start, compaction, 0)"
        ),
        compactions_ended=WindowAggregate(
            "before", "sum", "if(is_start, 0, compaction)"
        ),
    )
    return (
        running_counts.groupBy("run_id", "table_name", "job_kind")
        .agg(
            F.expr("sum(if(is_start, -ended, started - 1)) AS overlap_count"),
            F.expr(
                "sum(if(is_start, -compactions_ended, compactions_started - compaction))"
            ).alias("compaction_overlaps"),
        )
        .filter("overlap_count > 0")
    )


def count_concurrent_appends(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the appends committed to the same table during each finished compaction.

    A run is ``covered`` if it started after its table's oldest retained snapshot. Other runs get
    null metrics, because snapshots committed while they ran may have expired.
    """
    compactions = runs.filter(IS_COMPACTION).selectExpr(
        "run_id",
        "table_name",
        "job_kind",
        "started_at AS ts_from",
        "ended_at AS ts_until",
    )
    appends = snapshots.filter("operation = 'append'").selectExpr(
        "table_name", "committed_at AS ts", "0 AS amount"
    )
    run_columns = ["run_id", "table_name", "job_kind"]
    append_stats = aggregate_over_ranges(
        compactions, appends, ["table_name"], [*run_columns, "ts_from"]
    )
    oldest_snapshots = snapshots.groupBy("table_name").agg(
        F.min("committed_at").alias("kept_since")
    )
    metrics = {
        "appends": "matches",
        "first_append_at": "first_ts",
        "last_append_at": "last_ts",
    }
    return (
        lookup_join(append_stats, oldest_snapshots, ["table_name"])
        .withColumn("covered", F.expr("(ts_from > kept_since) IS TRUE"))
        .selectExpr(
            *run_columns,
            "covered",
            *[
                f"if(covered, {column}, NULL) AS {alias}"
                for alias, column in metrics.items()
            ],
        )
    )


def count_window_overruns(
    runs: DataFrame, end_offset: timedelta = WINDOW_END_OFFSET
) -> DataFrame:
    """Count hourly compactions that overran their window or did not finish, per table and day."""
    overrun_seconds = seconds_between(
        floor_to_hour("started_at") + F.lit(end_offset), F.col("ended_at")
    )
    return (
        runs.filter(IS_HOURLY_COMPACTION)
        .withColumn("excess", overrun_seconds)
        .groupBy("table_name", F.to_date("started_at").alias("run_day"))
        .agg(
            F.count("*").alias("runs"),
            F.expr("count_if(ended_at IS NULL) AS unfinished_runs"),
            F.expr("count_if(excess > 0) AS overruns"),
            F.expr("bigint(greatest(floor(max(excess)), 0)) AS worst_overrun_seconds"),
            F.expr("max(struct(started_at, run_id)).run_id AS latest_run_id"),
        )
    )


def compute_slot_lengths(runs: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Compute duration statistics and a schedule slot length for each job kind.

    The slot is the p99 duration rounded up to a multiple of ``step_minutes``. Percentiles use the
    nearest-rank method, ceil(p * runs), so at least a fraction p of runs finish within them.
    """
    seconds = seconds_between(F.col("started_at"), F.col("ended_at")).cast("double")
    durations = runs.filter("ended_at > started_at").select(
        "job_kind", seconds.alias("seconds")
    )
    percentiles = [
        F.expr(
            f"max(seconds) FILTER (WHERE 100 * rows_below < {n} * group_rows) AS p{n}_seconds"
        )
        for n in (50, 99)
    ]
    duration_stats = (
        rank_distinct_values(durations, ["job_kind"], "seconds")
        .groupBy("job_kind")
        .agg(
            F.sum("value_rows").alias("runs"),
            F.max("seconds").alias("max_seconds"),
            *percentiles,
        )
    )
    num_steps = F.ceil(F.col("p99_seconds") / (60 * step_minutes))
    return duration_stats.withColumn("slot_minutes", num_steps * step_minutes)
