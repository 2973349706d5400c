"""Entry points that run the catalog reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.catalog import health, partitions, skipping
from tarnworks.session import make_scratch_folder
from tarnworks.sources.inputs import read_input, read_inputs
from tarnworks.sources.outputs import save_once


def partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a per-partition summary of file and record counts, size statistics and size share."""
    summary = partitions.partition_summary(read_input(spark, data_dir, "data_files"))
    return save_once(summary, make_scratch_folder(spark, "partition_report"))


def largest_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's 50 largest partitions with their cumulative share of its size."""
    return partitions.top_partitions(read_input(spark, data_dir, "data_files"))


def partition_rank_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's bytes and single-file partitions by top, middle and tail band."""
    return partitions.summarize_rank_bands(read_input(spark, data_dir, "data_files"))


def hourly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hourly table's hour-over-hour growth and flag when it outgrows its settings."""
    return partitions.growth_by_hour(
        *read_inputs(spark, data_dir, "data_files", "lake_tables")
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily file health per table."""
    return health.daily_file_health(read_input(spark, data_dir, "data_files"))


def small_file_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which compaction left three or more small files."""
    tables = read_inputs(
        spark, data_dir, "data_files", "table_snapshots", "lake_tables"
    )
    return health.small_files_after_compaction(*tables)


def missed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions appended to after their scheduled compaction."""
    tables = read_inputs(
        spark, data_dir, "data_files", "table_snapshots", "lake_tables"
    )
    return health.find_late_appends(*tables)


def compaction_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each compaction's input and output files, record count check and wasted bytes."""
    return health.audit_compactions(
        *read_inputs(spark, data_dir, "table_snapshots", "data_files")
    )


def compaction_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each compaction wrote the expected number of files for its input size."""
    return health.check_file_counts(
        *read_inputs(spark, data_dir, "table_snapshots", "data_files")
    )


def file_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of sort_a ranges across each partition's live files."""
    files = partitions.filter_live_files(read_input(spark, data_dir, "data_files"))
    return skipping.range_overlap(files, partitions.PARTITION_KEY, "sort_a")


def data_skipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many files each logged query skips via partition pruning and column bounds."""
    tables = read_inputs(spark, data_dir, "query_log", "data_files", "lake_tables")
    return skipping.estimate_file_skipping(*tables)
