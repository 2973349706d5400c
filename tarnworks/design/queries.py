"""Layout profiling and recommendation queries over the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.defaults import FACT_TABLE, LOOKUP_DAY, LOOKUP_HOUR, LOOKUP_KEYS
from tarnworks.design import advice, cardinality, sketches, trials
from tarnworks.design.bloom import estimate_bloom_filter_gain
from tarnworks.design.sort_orders import compare_sort_orders
from tarnworks.functions.hashing import key_hash
from tarnworks.functions.records import ts_day, ts_hour
from tarnworks.maintenance.zorder import Grid
from tarnworks.plans import filters, layout
from tarnworks.schemas import LOOKUP_COLUMNS
from tarnworks.session import make_scratch_folder
from tarnworks.sources.inputs import read_input, read_inputs
from tarnworks.sources.outputs import save_once
from tarnworks.tables.statistics import aggregate_column_statistics

METRICS_MODES = {
    "ts": "full",
    "cnt_1": "full",
    "sort_a": "truncate(16)",
    "sort_b": "counts",
    "sort_c": "full",
}
SORT_ORDERS = (
    ("sort_a", "sort_c"),
    ("sort_b", "sort_c"),
    ("par_b", "sort_a"),
    ("par_b", "sort_b"),
    ("ts",),
)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each key column per day and par_a."""
    return cardinality.daily_cardinality(read_input(spark, data_dir, FACT_TABLE))


def cardinality_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key cardinality as a filter narrows from day to hour to individual keys."""
    return cardinality.cardinality_by_level(read_input(spark, data_dir, FACT_TABLE))


def transform_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partitions that each partition transform would produce."""
    transforms = {
        **{unit: layout.period(unit) for unit in layout.TIME_TRANSFORMS},
        "identity": layout.identity("par_b"),
        "truncate_3": layout.truncate("par_b", 3),
        "bucket_16": layout.bucket("par_b", 16),
        "void": layout.void("par_b"),
        "truncate_10": layout.truncate("cnt_2", 10),
    }
    return cardinality.compare_transforms(
        read_input(spark, data_dir, FACT_TABLE), transforms
    )


def layout_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five candidate layouts by daily partition count, skew and appended file count."""
    candidates = {
        "identity": layout.identity("par_b"),
        "hour": layout.period("hour"),
        "truncate": layout.truncate("par_b", 3),
        "bucket": layout.bucket("par_b", 16),
        "hash": layout.bucket("hash_val", 64),
    }
    records = read_input(spark, data_dir, FACT_TABLE).withColumn("hash_val", key_hash())
    return cardinality.score_layouts(records, candidates)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts per hour, per day and overall from stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_sketches(
        read_input(spark, data_dir, FACT_TABLE)
    )
    return sketches.estimate_cardinality(
        save_once(hourly_sketches, make_scratch_folder(spark, "sketches"))
    )


def file_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write column statistics using `METRICS_MODES`, assuming one file per hour and par_a."""
    records = read_input(spark, data_dir, FACT_TABLE)
    statistics = aggregate_column_statistics(records.schema, METRICS_MODES).alias(
        "statistics"
    )
    files = records.groupBy(ts_hour(), "par_a").agg(statistics)
    file_stats = files.select("ts_hour", "par_a", "statistics.*").drop("ts_nulls")
    return save_once(file_stats, make_scratch_folder(spark, "column_statistics"))


def sort_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five sort orders by the fraction of files that lookups on each key column scan."""
    return compare_sort_orders(read_input(spark, data_dir, FACT_TABLE), SORT_ORDERS)


def zorder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Z-order and linear sorts by the fraction of files that a single-key lookup scans."""
    records = read_input(spark, data_dir, FACT_TABLE)
    sort_keys = layout.TWO_SORT_KEYS
    grid = Grid.fit(records, F.struct(ts_day(), "par_a"), sort_keys)
    return compare_sort_orders(
        grid.locate(records), (sort_keys, sort_keys[::-1], ("z_value",)), sort_keys
    )


def bloom_skip_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many more files each logged lookup could skip with a Bloom filter on sort_c."""
    records, query_log = read_inputs(spark, data_dir, FACT_TABLE, "query_log")
    return estimate_bloom_filter_gain(records, query_log, FACT_TABLE, "sort_c")


def transform_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a partition transform for each key column based on its cardinality."""
    records = read_input(spark, data_dir, FACT_TABLE)
    return advice.advise_transforms(records, ("par_a", *LOOKUP_COLUMNS, "id_1"))


def column_settings_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the leading sort column, Bloom filter candidates and metrics modes."""
    records, query_log = read_inputs(spark, data_dir, FACT_TABLE, "query_log")
    return advice.advise_column_settings(records, query_log, FACT_TABLE)


def distribution_mode_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend none, hash or range distribution per table, weighing write cost and read gain."""
    tables = read_inputs(
        spark, data_dir, "query_log", "run_metrics", "data_files", "lake_tables"
    )
    return advice.advise_distribution(*tables)


def distribution_mode_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with each distribution mode; compare files and their overlap."""
    records = read_input(spark, data_dir, FACT_TABLE)
    return trials.compare_distributions(
        records, layout.DAILY, make_scratch_folder(spark, "modes")
    )


def file_settings_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with different codecs, page sizes and a Bloom filter; compare sizes."""
    settings = {
        "zstd": layout.DAILY,
        "snappy": replace(layout.DAILY, compression="snappy"),
        "small_pages": replace(
            layout.DAILY, page_bytes=16 * 1024, dictionary_bytes=16 * 1024
        ),
        "bloom_sort_c": replace(layout.DAILY, bloom_filters=("sort_c",)),
    }
    records = read_input(spark, data_dir, FACT_TABLE)
    return trials.compare_file_settings(
        records, settings, make_scratch_folder(spark, "file_settings")
    )


def layout_read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark a day and an hour lookup on four materialized layouts; compare rows and cost."""
    layouts = {
        "day_identity": layout.DAILY_BY_CODE,
        "day_bucket": layout.DAILY_BY_BUCKET,
        "hour": layout.HOURLY,
        "hour_unsorted": replace(layout.HOURLY, sort_by=(), distribution="hash"),
    }
    key_filters = filters.keys(**LOOKUP_KEYS)
    lookups = {
        "day": [filters.on_days(LOOKUP_DAY), *key_filters],
        "hour": [filters.in_hours(LOOKUP_HOUR), *key_filters],
    }
    records = read_input(spark, data_dir, FACT_TABLE)
    tables = trials.write_layout_tables(
        records, layouts, make_scratch_folder(spark, "layouts")
    )
    return trials.benchmark_reads(tables, lookups, "val_arr_2")
