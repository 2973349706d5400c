"""Run migrations on the tables in a data directory. Each result is read from the migrated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.defaults import FACT_TABLE
from tarnworks.functions.records import control_totals, ts_day, ts_hour
from tarnworks.migration.create import store_records
from tarnworks.migration.evolution import add_key_hash
from tarnworks.migration.legacy import migrate_lines
from tarnworks.plans.layout import (
    DAILY,
    DAILY_BY_BUCKET,
    DAILY_BY_KEY_HASH,
    DAILY_BY_PREFIX,
    HOURLY,
    Layout,
)
from tarnworks.schemas import LOOKUP_COLUMNS
from tarnworks.session import make_scratch_folder
from tarnworks.sources.inputs import read_input
from tarnworks.tables.table import Table


def fact_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by hour and par_a, sorted by sort_a and sort_c."""
    return _create_fact_table(spark, data_dir, HOURLY).read().select("*", ts_hour())


def legacy_csv_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy text table to the hourly layout, quarantining invalid lines."""
    lines_df = read_input(spark, data_dir, "legacy_lines")
    return migrate_lines(lines_df, make_scratch_folder(spark, "legacy_lines")).read()


def bucket_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by day, par_a and 16 hash buckets of par_b."""
    return _summarise_partitions(
        _create_fact_table(spark, data_dir, DAILY_BY_BUCKET), "bucket"
    )


def truncate_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by day, par_a and the first three characters of par_b."""
    return _summarise_partitions(
        _create_fact_table(spark, data_dir, DAILY_BY_PREFIX), "prefix"
    )


def hash_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a hash of each record's four lookup keys and repartition by hash bucket."""
    table = _create_fact_table(spark, data_dir, DAILY)
    add_key_hash(table, layout=DAILY_BY_KEY_HASH)
    bucket = table.layout.partition_by[-1].of(table.schema).alias("bucket")
    return table.read().select("ts", "par_a", *LOOKUP_COLUMNS, "hash_val", bucket)


def _create_fact_table(spark: SparkSession, data_dir: str, layout: Layout) -> Table:
    records_df = read_input(spark, data_dir, FACT_TABLE)
    return store_records(records_df, make_scratch_folder(spark, FACT_TABLE), layout)


def _summarise_partitions(table: Table, partition_alias: str) -> DataFrame:
    partition_col = (
        table.layout.partition_by[-1].of(table.schema).alias(partition_alias)
    )
    par_b_totals_df = (
        table.read().groupBy(ts_day(), "par_a", "par_b").agg(*control_totals())
    )
    return par_b_totals_df.groupBy("ts_day", "par_a", partition_col).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("par_b_values"),
        F.sum("cnt_1_sum").alias("cnt_1_sum"),
    )
