"""Recommendations for partition transforms, column settings and write distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.catalog.partitions import filter_live_files
from tarnworks.functions.numbers import all_positive, total
from tarnworks.functions.records import ts_day
from tarnworks.plans.file_sizes import is_small
from tarnworks.runs.kinds import IS_COMPACTION, IS_LOAD
from tarnworks.schemas import LOOKUP_COLUMNS, STRING, build_schema
from tarnworks.sources.inputs import create_literal_df

# Identity partitioning works well up to FEW_VALUES distinct values and is unsuitable
# at MANY_VALUES or more.
FEW_VALUES, MANY_VALUES = 10, 1000
BOUND_LENGTH = 16

# Overhead of range distribution over hash distribution, as a fraction of load time.
RANGE_OVERHEAD = 0.2
# Relative slowdown of a sort key lookup on unsorted files.
UNSORTED_SLOWDOWN = 0.7
# A table is considered rarely read at or below this many reads per load.
MIN_READ_WRITE_RATIO = 0.1


def advise_transforms(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Recommend partition transforms for equality and range filters on each string column."""
    partition_counts = (
        records.select(ts_day(), F.col("par_a").alias("region"), *columns)
        .unpivot(["ts_day", "region"], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value", "ts_day", "region")
        .agg(F.count("*").alias("copies"))
    )
    totals = partition_counts.groupingSets(
        [["column_name", "value"], ["column_name", "ts_day"]],
        "column_name",
        "value",
        "ts_day",
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("pairs"))
    column_stats = totals.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.expr("max(pairs) FILTER (WHERE value IS NULL) AS peak_daily_partitions"),
        F.expr("max(copies) FILTER (WHERE value IS NOT NULL) AS top_value_rows"),
    )
    return _fill_missing_column_stats(column_stats, columns).selectExpr(
        "*",
        f"""
        CASE WHEN distinct_values <= {FEW_VALUES} THEN 'identity'
             WHEN distinct_values < {MANY_VALUES} THEN 'identity_or_bucket'
             ELSE 'bucket' END AS equality_advice
        """,
        f"if(distinct_values < {MANY_VALUES}, 'identity', 'truncate') AS range_advice",
    )


def advise_column_settings(
    records: DataFrame,
    query_log: DataFrame,
    table_name: str,
    columns: Sequence[str] = LOOKUP_COLUMNS,
) -> DataFrame:
    """Recommend a sort priority, Bloom filter setting and metrics mode for each string column.

    The most frequently filtered column is the leading sort key, so it can be pruned by min/max
    statistics and needs no Bloom filter.
    """

    def unpivot_non_null(df: DataFrame) -> DataFrame:
        return df.unpivot([], list(columns), "column_name", "value").filter(
            "value IS NOT NULL"
        )

    user_queries = query_log.filter(F.col("table_name") == table_name).filter(
        "bench_case IS NULL"
    )
    filter_counts = (
        unpivot_non_null(user_queries)
        .groupBy("column_name")
        .agg(F.count("*").alias("filter_queries"))
    )
    column_stats = (
        unpivot_non_null(records)
        .distinct()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    # An unpartitioned window is safe here: the input has only one row per column.
    priority = F.row_number().over(
        Window.orderBy(F.desc("filter_queries"), "column_name")
    )
    return (
        _fill_missing_column_stats(
            filter_counts.join(column_stats, "column_name", "full"), columns
        )
        .withColumn("sort_priority", priority)
        .selectExpr(
            "*",
            f"sort_priority > 1 AND filter_queries > 0 AND distinct_values >= {MANY_VALUES}"
            " AS bloom_candidate",
            f"if(max_length <= {BOUND_LENGTH}, 'full', 'truncate({BOUND_LENGTH})') AS metrics_mode",
        )
    )


def advise_distribution(
    query_log: DataFrame,
    runs: DataFrame,
    files: DataFrame,
    registry: DataFrame,
    reader_weight: float = 10.0,
) -> DataFrame:
    """Recommend 'none', 'hash' or 'range' write distribution per table, with supporting metrics.

    Range distribution slows every load, but speeds up sort key lookups until the loaded files
    are compacted. One second of read latency is weighted ``reader_weight`` times as much as one
    second of load time.
    """
    read_stats = (
        query_log.filter("bench_case IS NULL")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("reads"),
            F.count("sort_a").alias("keyed_reads"),
            F.expr(
                "sum(elapsed_ms / 1000) FILTER (WHERE sort_a IS NOT NULL) AS keyed_seconds"
            ),
        )
    )
    is_timed_load = F.expr(IS_LOAD) & all_positive("app_seconds")
    run_stats = runs.groupBy("table_name").agg(
        F.expr(f"count_if({IS_LOAD}) AS loads"),
        F.expr(f"count_if({IS_COMPACTION}) AS compactions"),
        F.sum(F.when(is_timed_load, F.col("app_seconds"))).alias("load_seconds"),
    )
    small_file_bytes = total(F.when(is_small(), F.col("file_size_in_bytes")))
    file_stats = (
        filter_live_files(files)
        .groupBy("table_name")
        .agg(
            F.try_divide(small_file_bytes, F.sum("file_size_in_bytes")).alias(
                "uncompacted_share"
            )
        )
    )
    table_stats = registry.select("table_name")
    for stats in (read_stats, run_stats, file_stats):
        table_stats = table_stats.join(stats, "table_name", "left")

    unsorted_share = "if(compactions = 0, 1, uncompacted_share)"
    cost_estimates = table_stats.fillna(0).selectExpr(
        "* EXCEPT (keyed_seconds, load_seconds)",
        f"load_seconds * {RANGE_OVERHEAD} AS range_cost_seconds",
        f"keyed_seconds * {UNSORTED_SLOWDOWN} * {unsorted_share} AS range_gain_seconds",
    )
    recommendation_sql = f"""
        CASE WHEN reads <= {MIN_READ_WRITE_RATIO} * loads THEN ('none', 'rarely_read')
             WHEN keyed_reads = 0 THEN ('hash', 'no_reads_by_sort_key')
             WHEN compactions = 0 THEN ('range', 'no_compaction_sorts_later')
             WHEN range_gain_seconds * {reader_weight} > range_cost_seconds
                 THEN ('range', 'reads_repay_the_sort')
             ELSE ('hash', 'compaction_sorts_soon_enough') END
    """
    return cost_estimates.withColumn("choice", F.expr(recommendation_sql)).selectExpr(
        "* EXCEPT (choice)", "choice.col1 AS advice", "choice.col2 AS reason"
    )


def _fill_missing_column_stats(
    column_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``column_stats`` with a zero-filled row for each missing column."""
    names_df = create_literal_df(
        column_stats.sparkSession, zip(columns), build_schema(column_name=STRING)
    )
    return names_df.join(column_stats, "column_name", "left").fillna(0)
