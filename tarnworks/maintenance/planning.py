"""Compaction planning from catalog metadata: file selection, file groups and executor sizing."""

import logging
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.catalog.partitions import PARTITION_KEY, filter_live_files
from tarnworks.functions.numbers import GIB, ceil_div, floor_div, total
from tarnworks.operators.joins import lookup_join, union_all
from tarnworks.operators.running import WindowAggregate, with_running_aggregates
from tarnworks.plans.file_sizes import (
    MIN_INPUT_FILES,
    SMALL_SHARE,
    is_oversized,
    is_small,
)
from tarnworks.plans.layout import TARGET_FILE_BYTES
from tarnworks.schemas import INT, LONG, STRING, build_schema
from tarnworks.session import materialize
from tarnworks.sources.inputs import create_literal_df
from tarnworks.steps import run_with_bisection

log = logging.getLogger(__name__)

EXECUTORS_PER_GIB = Fraction("0.32")
MIN_EXECUTORS, MAX_EXECUTORS = 4, 32
# A size outside this range is more likely a faulty lookup than the real data volume.
EXPECTED_GIB_RANGE = (0.1, 500)


def classify_files(
    files: DataFrame,
    target_bytes: int = TARGET_FILE_BYTES,
    min_input_files: int = MIN_INPUT_FILES,
) -> DataFrame:
    """Classify live files by size and flag those that a size-based compaction would rewrite."""
    reason = (
        F.when(is_small(target_bytes), "small")
        .when(is_oversized(target_bytes), "too_large")
        .otherwise("good")
    )
    classified = filter_live_files(files).select(
        "file_path", *PARTITION_KEY, "file_size_in_bytes", reason.alias("reason")
    )
    candidate_counts = (
        classified.filter("reason != 'good'")
        .groupBy(*PARTITION_KEY)
        .agg(F.count("*").alias("n"))
    )
    is_selected = F.expr(f"reason != 'good' AND n >= {min_input_files}")
    return (
        lookup_join(classified, candidate_counts, PARTITION_KEY)
        .withColumn("selected", is_selected)
        .drop("n")
    )


def plan_file_groups(
    files: DataFrame, limits_gib: Sequence[int], target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Split each partition's files, in path order, into rewrite groups for each size limit.

    Each group writes its own remainder file, so a lower limit produces more small files.
    """
    files_with_offsets = with_running_aggregates(
        filter_live_files(files).select(
            *PARTITION_KEY, "file_path", "file_size_in_bytes"
        ),
        PARTITION_KEY,
        ["file_path"],
        bytes_before=WindowAggregate("before", "sum", "file_size_in_bytes"),
    )
    group_assignments = [
        F.struct(
            F.lit(limit).alias("max_group_gib"),
            floor_div(F.col("bytes_before"), limit * GIB).alias("group_no"),
        )
        for limit in limits_gib
    ]
    output_files = F.greatest(ceil_div(F.col("input_bytes"), target_bytes), F.lit(1))
    average_bytes = F.col("input_bytes") / F.col("output_files")
    return (
        files_with_offsets.select("*", F.inline(F.array(*group_assignments)))
        .groupBy("max_group_gib", *PARTITION_KEY, "group_no")
        .agg(
            F.count("*").alias("input_files"),
            F.sum("file_size_in_bytes").alias("input_bytes"),
            F.min("file_path").alias("first_path"),
        )
        .withColumn("output_files", output_files)
        .withColumn("leaves_small", average_bytes < target_bytes * SMALL_SHARE)
    )


def estimate_compaction_executors(
    registry: DataFrame,
    ranges: Sequence[tuple[int, int]],
    get_hourly_bytes: Callable[[Sequence[str]], DataFrame],
    executors_per_gib: Fraction = EXECUTORS_PER_GIB,
) -> DataFrame:
    """Estimate compaction executor counts per hourly table and half-open range of hour numbers.

    ``get_hourly_bytes`` returns ``total_bytes`` per ``table_name`` and ``ts_hour`` for the given
    tables. Compaction must run even if that lookup fails, so a table with an unknown or implausible
    size falls back to its configured executor count. Fallbacks and capped estimates are logged as
    warnings.
    """
    hourly_tables = registry.filter("table_group = 'hourly'")
    table_names = [name for (name,) in hourly_tables.select("table_name").collect()]
    size_schema = build_schema(table_name=STRING, ts_hour=INT, total_bytes=LONG)
    size_dfs = run_with_bisection(
        table_names, lambda batch: materialize(get_hourly_bytes(batch))
    )
    sizes = union_all(
        [create_literal_df(registry.sparkSession, [], size_schema), *size_dfs]
    )

    bounds = ", ".join(f"{start}, {stop}" for start, stop in ranges)
    table_ranges = hourly_tables.selectExpr(
        "*", f"stack({len(ranges)}, {bounds}) AS (from_hour, until_hour)"
    )
    totals = (
        table_ranges.selectExpr(
            "*", "explode(sequence(from_hour, until_hour - 1, 1)) AS ts_hour"
        )
        .join(sizes, ["table_name", "ts_hour"], "left")
        .groupBy("table_name", "from_hour", "until_hour", "com_num_executor")
        .agg(total("total_bytes").alias("total_bytes"))
    )

    size = F.col("total_bytes")
    required = ceil_div(
        size * executors_per_gib.numerator, executors_per_gib.denominator * GIB
    )
    is_out_of_range = ~size.between(*[limit * GIB for limit in EXPECTED_GIB_RANGE])
    clamped = F.least(F.greatest(required, F.lit(MIN_EXECUTORS)), F.lit(MAX_EXECUTORS))
    executors = (
        F.when(is_out_of_range, F.col("com_num_executor"))
        .otherwise(clamped)
        .cast("int")
    )
    basis = (
        F.when(is_out_of_range, "fallback")
        .when(required > MAX_EXECUTORS, "capped")
        .otherwise("sized")
    )
    estimates = materialize(
        totals.withColumns({"executors": executors, "basis": basis}).drop(
            "com_num_executor"
        )
    )
    warning_counts = (
        estimates.filter("basis != 'sized'").groupBy("table_name", "basis").count()
    )
    for name, reason, count in sorted(warning_counts.collect()):
        log.warning(
            "%s: executors are %s for %d of %d ranges", name, reason, count, len(ranges)
        )
    return estimates
