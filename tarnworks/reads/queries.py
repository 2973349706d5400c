"""Fact table queries and query log reports, run on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.defaults import FACT_TABLE, LOOKUP_DAY, LOOKUP_HOUR, LOOKUP_KEYS
from tarnworks.functions.clock import floor_to_hour
from tarnworks.functions.numbers import total
from tarnworks.functions.records import ts_day
from tarnworks.plans import filters
from tarnworks.plans.layout import DAILY_BY_PREFIX
from tarnworks.reads import arrays, costs, habits, replay
from tarnworks.reads.preview import preview
from tarnworks.reads.stored import get_or_create_fact_table
from tarnworks.schemas import IDENTITY_COLUMNS
from tarnworks.sources.inputs import read_input, read_inputs

SCANNED_COLUMNS = ("ts", "par_a", "sort_a", "sort_c", "val_1")


def point_lookup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up full records for one day by all five key columns."""
    predicates = [filters.on_days(LOOKUP_DAY), *filters.keys(**LOOKUP_KEYS)]
    return get_or_create_fact_table(spark, data_dir).scan(*predicates)


def point_lookup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up selected columns for one hour by lists of key values."""
    key_filters = filters.keys(
        par_a=["NORD", "OST"],
        sort_a="KAM4T7Q",
        sort_c=["KAH8W301", "KAH8W302", "KAH8W303"],
    )
    records = get_or_create_fact_table(spark, data_dir).scan(
        filters.in_hours(LOOKUP_HOUR), *key_filters
    )
    return records.select("ts", "par_a", "sort_a", "val_1")


def day_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a date range plus two individual days for three par_a values."""
    day_filter = filters.through_days(date(2025, 5, 30), date(2025, 6, 1))
    day_filter |= filters.on_days(date(2025, 6, 4), date(2025, 6, 7))
    region_filter = filters.one_of("par_a", "OST", "SUD", "VEST")
    return (
        get_or_create_fact_table(spark, data_dir)
        .scan(day_filter, region_filter)
        .select(ts_day(), *SCANNED_COLUMNS)
    )


def hour_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a range of hours plus three individual hours."""
    hour_filter = filters.in_range(
        "ts", datetime(2025, 5, 30, 20), datetime(2025, 5, 31, 13)
    )
    hour_filter |= filters.in_hours(
        LOOKUP_HOUR, datetime(2025, 5, 31, 14), datetime(2025, 6, 3, 18)
    )
    records = get_or_create_fact_table(spark, data_dir).scan(hour_filter)
    return records.select(floor_to_hour("ts").alias("hour_start"), *SCANNED_COLUMNS)


def prefix_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals for one par_b prefix and two individual codes."""
    code_filter = filters.starts_with("par_b", "MRA") | filters.one_of(
        "par_b", "ETB25", "JPD10"
    )
    records = get_or_create_fact_table(spark, data_dir, DAILY_BY_PREFIX).scan(
        code_filter
    )
    return records.groupBy(ts_day(), "par_a", "par_b").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sort_a").alias("sort_a_values"),
        total("cnt_1").alias("cnt_1_sum"),
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in a deterministic order."""
    return preview(read_input(spark, data_dir, FACT_TABLE), IDENTITY_COLUMNS, 5)


def time_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows missed by two common time filter mistakes, per day and hour."""
    return habits.count_rows_missed_by_time_filters(
        read_input(spark, data_dir, FACT_TABLE)
    )


def array_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest each record's arrays into one row per reading."""
    records = read_input(spark, data_dir, FACT_TABLE)
    return arrays.unnest(records, ["ts", "par_a", "sort_a", "sort_c", "id_1"])


def array_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings by day, par_a and sort_a."""
    return arrays.summarise_readings(read_input(spark, data_dir, FACT_TABLE))


def query_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged point lookups against the fact table."""
    return replay.replay_lookups(
        *read_inputs(spark, data_dir, "query_log", FACT_TABLE), FACT_TABLE
    )


def hash_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged lookups by key hash and by exact keys to detect hash collisions."""
    return replay.replay_by_hash(
        *read_inputs(spark, data_dir, "query_log", FACT_TABLE), FACT_TABLE
    )


def filter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each table's queries filter on each column."""
    return habits.compute_filter_usage(read_input(spark, data_dir, "query_log"))


def query_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged query for missing filters and patterns that prevent pruning."""
    return habits.lint_reads(read_input(spark, data_dir, "query_log"))


def lint_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes scanned per table and lint finding."""
    return costs.compute_lint_costs(read_input(spark, data_dir, "query_log"))


def strategy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the layouts in each benchmark case by mean elapsed time."""
    return costs.rank_layouts(read_input(spark, data_dir, "query_log"))


def scan_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged query's scan efficiency and bottleneck."""
    return costs.compute_read_efficiency(read_input(spark, data_dir, "query_log"))
