"""Compaction of small files into files of the target size.

Compaction stages its new files and swaps them in with a single atomic commit. If it is interrupted,
the table still references the old files and the compaction can safely be rerun.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import DAY, HOUR, local_now, start_of_day, strict_date
from tarnworks.functions.records import control_totals
from tarnworks.operators.joins import lookup_join, union_all
from tarnworks.plans.file_sizes import MIN_INPUT_FILES, is_oversized, is_small
from tarnworks.plans.filters import in_range
from tarnworks.plans.layout import TIME_TRANSFORMS, Layout
from tarnworks.schemas import TIME
from tarnworks.steps import run_in_parallel
from tarnworks.tables.changes import rewrite_files
from tarnworks.tables.lake import Lake
from tarnworks.tables.table import Table


def compact_hours(
    lake: Lake,
    tables: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    target_bytes: int | None = None,
    run_name: str | None = None,
    rewrite_all: bool = True,
    min_input_files: int = MIN_INPUT_FILES,
) -> DataFrame | None:
    """Run `compact_range` on the hourly tables, for the previous hour by default.

    If ``rewrite_all`` is False, return the skipped partitions (see `find_skipped_partitions`).
    """
    options = target_bytes, run_name, rewrite_all, min_input_files
    return compact_tables(
        lake, lake.chosen(tables, "hourly"), *resolve_hour_range(start, end), *options
    )


def resolve_hour_range(
    start: datetime | None, end: datetime | None
) -> tuple[datetime, datetime]:
    """Validate and return an hour-aligned time range, defaulting to the previous hour."""
    if start is None and end is None:
        end = _truncate_to_hour(local_now())
        start = end - HOUR
    if start is None or end is None or start >= end:
        raise ValueError("a range needs a start and a later end")
    if (start, end) != (_truncate_to_hour(start), _truncate_to_hour(end)):
        raise ValueError(f"the bounds {start} and {end} must be on the hour")
    return start, end


def compact_day(
    lake: Lake,
    tables: Sequence[str] | None = None,
    target_date: str | None = None,
    target_bytes: int | None = None,
    run_name: str | None = None,
    rewrite_all: bool = True,
    min_input_files: int = MIN_INPUT_FILES,
    last_date: str | None = None,
) -> DataFrame | None:
    """Run `compact_range` on the daily tables for a date (yyyy-MM-dd, yesterday by default).

    If ``last_date`` is set, compact all dates up to and including it. If ``rewrite_all`` is False,
    return the skipped partitions (see `find_skipped_partitions`).
    """
    start = start_of_day(
        local_now() - DAY if target_date is None else strict_date(target_date)
    )
    end = (start if last_date is None else start_of_day(strict_date(last_date))) + DAY
    options = target_bytes, run_name, rewrite_all, min_input_files
    return compact_tables(
        lake, lake.chosen(tables, "daily"), *resolve_hour_range(start, end), *options
    )


def compact_tables(
    lake: Lake,
    names: Sequence[str],
    start: datetime | None = None,
    end: datetime | None = None,
    target_bytes: int | None = None,
    run_name: str | None = None,
    rewrite_all: bool = True,
    min_input_files: int = MIN_INPUT_FILES,
) -> DataFrame | None:
    """Run `compact_range` on several tables in parallel, each with its own layout."""
    tables = {name: lake.table(name) for name in names}
    skipped = [
        find_skipped_partitions(
            table, start, end, target_bytes, min_input_files
        ).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
        if not rewrite_all
    ]
    options = start, end, target_bytes, run_name, rewrite_all, min_input_files
    run_in_parallel(
        lake.spark,
        [partial(compact_range, table, *options) for table in tables.values()],
    )
    return union_all(skipped) if skipped else None


def compact_range(
    table: Table,
    start: datetime | None,
    end: datetime | None,
    target_bytes: int | None = None,
    run_name: str | None = None,
    rewrite_all: bool = True,
    min_input_files: int = MIN_INPUT_FILES,
) -> None:
    """Rewrite each partition in the range into ceil(bytes / target) files, sorted across files.

    If ``rewrite_all`` is False, only small and oversized files are rewritten, and only in
    partitions with at least ``min_input_files`` of them. Files with an older partition spec are
    always migrated to the current one. ``run_name`` is the commit's idempotency key: a run that has
    already committed is skipped.
    """
    if table.has_receipt(run_name):
        return
    layout = get_rewrite_layout(table, target_bytes, distribution="range")
    files = find_files_in_range(table, start, end)
    if not rewrite_all:
        files = _select_rewrite_candidates(
            table, files, _is_outside_size_range(layout), min_input_files
        )
    rewrite_files(table, files, layout, run_name)


def find_skipped_partitions(
    table: Table,
    start: datetime | None,
    end: datetime | None,
    target_bytes: int | None = None,
    min_input_files: int = MIN_INPUT_FILES,
) -> DataFrame:
    """Return the partitions with some ``badly_sized_files``, but too few to trigger compaction."""
    is_candidate = table.is_partitioned_as_now() & _is_outside_size_range(
        get_rewrite_layout(table, target_bytes)
    )
    counts = _count_files_per_partition(
        table, find_files_in_range(table, start, end).filter(is_candidate)
    )
    skipped = counts.filter(F.col("count") < min_input_files)
    return skipped.selectExpr(
        "to_json(_partition) AS partition", "count AS badly_sized_files"
    )


def binpack(
    table: Table,
    target_bytes: int | None = None,
    min_input_files: int = MIN_INPUT_FILES,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Merge the small files of each partition in the range, without sorting.

    A partition needs at least ``min_input_files`` small files to qualify. Files with an older
    partition spec are always migrated to the current one.
    """
    layout = get_rewrite_layout(
        table.refresh(), target_bytes, distribution="hash", sort_by=()
    )
    files = find_files_in_range(table, start, end)
    is_small_file = is_small(layout.target_file_bytes)
    rewrite_files(
        table,
        _select_rewrite_candidates(table, files, is_small_file, min_input_files),
        layout,
    )


def build_compaction_report(
    table: Table, before: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Report control totals, ``extra_aggs`` and before/after file counts per partition.

    Aggregates are computed by reading the compacted table. ``before`` is the result of
    `Table.files` from before the compaction.
    """
    old_files = before.selectExpr("partition", "file_path", "true AS was_there")
    new_files = (
        table.refresh().files().selectExpr("partition", "file_path", "true AS is_there")
    )
    files = (
        old_files.join(new_files, ["partition", "file_path"], "full")
        .groupBy("partition")
        .agg(
            F.expr("bool_or(was_there IS NULL) AS rewritten"),
            F.count("was_there").alias("files_before"),
            F.count("is_there").alias("files_after"),
        )
    )
    rows_by_partition = table.read().groupBy(
        table.partition_of_rows().alias("partition")
    )
    partition_stats = rows_by_partition.agg(*control_totals(), *extra_aggs)
    return files.join(partition_stats, "partition").select(
        "partition.*",
        "rewritten",
        *partition_stats.columns[1:],
        "files_before",
        "files_after",
    )


def build_file_rewrite_report(
    table: Table, before: DataFrame, target_bytes: int
) -> DataFrame:
    """Report each pre-compaction file in ``before``, with its size category as ``reason``.

    Also include whether it was ``rewritten``, and its partition's file and row counts afterwards.
    """
    current_files = (
        table.refresh().files().selectExpr("file_path", "false AS rewritten")
    )
    partition = table.partition_of_rows().alias("partition")
    counts_after = (
        table.read()
        .groupBy(partition, "_metadata.file_path")
        .count()
        .groupBy("partition")
        .agg(F.count("*").alias("files_after"), F.sum("count").alias("rows_after"))
    )
    reason = F.when(is_small(target_bytes), "small").when(
        is_oversized(target_bytes), "too_large"
    )
    file_status = before.join(current_files, "file_path", "left").fillna(
        True, ["rewritten"]
    )
    return file_status.withColumn("reason", reason.otherwise("good")).join(
        counts_after, "partition"
    )


def find_files_in_range(
    table: Table, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return files of any layout whose time partition overlaps the range. None means unbounded."""
    files = table.files()
    for field in table.partition_fields:
        if field.transform in TIME_TRANSFORMS:
            range_filter = in_range(field.source, start or datetime.min, end)
            files = files.filter(
                range_filter.on_partition(field, F.col(f"partition.{field.name}"), TIME)
            )
    return files


def get_rewrite_layout(table: Table, target_bytes: int | None, **overrides) -> Layout:
    """Return a copy of the table's layout with ``overrides`` and any ``target_bytes`` applied."""
    target_size = (
        table.layout.target_file_bytes if target_bytes is None else target_bytes
    )
    return replace(table.layout, target_file_bytes=target_size, **overrides)


def _is_outside_size_range(layout: Layout) -> Column:
    return is_small(layout.target_file_bytes) | is_oversized(layout.target_file_bytes)


def _select_rewrite_candidates(
    table: Table, files: DataFrame, is_candidate: Column, min_input_files: int
) -> DataFrame:
    has_current_spec = table.is_partitioned_as_now()
    candidates = files.filter(is_candidate | ~has_current_spec)
    with_counts = lookup_join(
        candidates.withColumn("_partition", table.partition_of_files()),
        _count_files_per_partition(table, candidates.filter(has_current_spec)),
        ["_partition"],
    )
    return with_counts.filter(
        ~has_current_spec | (F.col("count") >= min_input_files)
    ).select(files.columns)


def _count_files_per_partition(table: Table, files: DataFrame) -> DataFrame:
    return files.groupBy(table.partition_of_files().alias("_partition")).count()


def _truncate_to_hour(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)
