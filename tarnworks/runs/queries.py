"""Entry points that build run reports from the input tables in a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tarnworks.defaults import RUN_AT
from tarnworks.functions.clock import start_of_day
from tarnworks.runs import costs, forecasts, health, schedule
from tarnworks.session import make_scratch_folder
from tarnworks.sources.inputs import read_input, read_inputs

HOLDOUT_PERIOD = timedelta(days=3)


def run_cost_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each compaction tuning variant's cost per gigabyte with the baseline."""
    return costs.evaluate_tuning_variants(read_input(spark, data_dir, "run_metrics"))


def sizing_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest executor count that never spills for each table."""
    return costs.calibrate_sizing(read_input(spark, data_dir, "run_metrics"))


def append_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cores per read task at which load time stops improving, by load size."""
    return costs.calibrate_headroom(read_input(spark, data_dir, "run_metrics"))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compaction spill, idle cores, memory advice, I/O ratios, errors and startup time."""
    return health.check_run_health(
        *read_inputs(spark, data_dir, "run_metrics", "task_metrics")
    )


def task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task skew and the share of time spent in garbage collection per stage."""
    return health.compute_stage_skew(read_input(spark, data_dir, "task_metrics"))


def wave_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each compaction wave's share of its run's data and time."""
    return health.compute_wave_shares(read_input(spark, data_dir, "run_metrics"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maintenance runs that overlapped others on the same table."""
    return schedule.find_overlapping_runs(read_input(spark, data_dir, "run_metrics"))


def appends_during_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the appends committed to the same table during each compaction."""
    runs, snapshots = read_inputs(spark, data_dir, "run_metrics", "table_snapshots")
    return schedule.count_concurrent_appends(runs, snapshots)


def compaction_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether hourly compactions finished within their window, per table and day."""
    return schedule.count_window_overruns(read_input(spark, data_dir, "run_metrics"))


def job_slot_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the schedule slot length required for each job kind."""
    return schedule.compute_slot_lengths(read_input(spark, data_dir, "run_metrics"))


def compaction_duration_model(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return predicted and actual hourly compaction durations for the last three days."""
    runs = read_input(spark, data_dir, "run_metrics")
    training_cutoff = start_of_day(run_at) - HOLDOUT_PERIOD
    return forecasts.predict_durations(
        runs, training_cutoff, make_scratch_folder(spark, "model_error")
    )


def volume_growth_forecast(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Forecast each hourly table's growth and when its volume reaches 55 and 100 GB per hour."""
    return forecasts.forecast_volume(read_input(spark, data_dir, "run_metrics"), run_at)
