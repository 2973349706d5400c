"""Partition, sort order and schema evolution while a table stays readable.

Changes are metadata-only and apply to new writes immediately. A rewrite migrates existing files.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.records import control_totals
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.running import WindowAggregate, with_running_aggregates
from tarnworks.plans.key_hashes import get_hash_columns, with_hash_column
from tarnworks.plans.layout import Layout
from tarnworks.schemas import LOOKUP_COLUMNS
from tarnworks.session import materialize
from tarnworks.sources.outputs import save_once
from tarnworks.sources.paths import decode_path
from tarnworks.tables.changes import rewrite_files
from tarnworks.tables.table import Table


def change_layout(table: Table, layout: Layout) -> None:
    """Set the layout used for new files."""
    if layout != table.refresh().layout:
        table.redefined(layout=layout).commit_definition()
        table.refresh()


def change_sort_order(table: Table, *sort_by: str) -> None:
    """Set the sort order used for new files."""
    change_layout(table, replace(table.refresh().layout, sort_by=sort_by))


def rewrite_old_layout_files(table: Table, report_folder: str | None = None) -> None:
    """Rewrite files from older layouts into the current layout in a single commit.

    Newer files in the destination partitions are rewritten too, so that those partitions are
    sorted across all their files. If ``report_folder`` is set, the file counts and bytes per
    partition before and after the rewrite are written there.
    """
    before = table.refresh().files()
    has_old_layout = F.col("layout_no") != table.layout_no
    files = materialize(table.files_near(table.read(before.filter(has_old_layout))))
    rewrite_files(table, files)
    if report_folder:
        report = _compute_partition_sizes(before, "before").union(
            _compute_partition_sizes(table.files(), "after")
        )
        save_once(report, report_folder)


def finish_repartitioning(
    table: Table, old_partition_col: str, report_folder: str
) -> DataFrame:
    """Run `rewrite_old_layout_files` and compare each new partition's row count before and after.

    ``old_partitions`` counts the distinct values of ``old_partition_col`` among the migrated rows.
    """
    partition = table.refresh().partition_of_rows().alias("partition")
    old_spec_flags = table.files().select(
        "file_path", (~table.is_partitioned_as_now()).alias("is_old")
    )
    totals_before = (
        lookup_join(
            table.read().withColumn("file_path", decode_path()),
            old_spec_flags,
            ["file_path"],
        )
        .groupBy(partition)
        .agg(
            F.count("*").alias("mixed_rows"),
            F.count_if("is_old").alias("moved_rows"),
            F.count_distinct(F.when(F.col("is_old"), F.col(old_partition_col))).alias(
                "old_partitions"
            ),
        )
    )
    rewrite_old_layout_files(table, report_folder)
    totals_after = table.read().groupBy(partition).agg(*control_totals())
    return totals_after.join(totals_before, "partition", "full").select(
        "partition.*",
        "mixed_rows",
        "row_count",
        "moved_rows",
        "old_partitions",
        "cnt_1_sum",
    )


def add_key_hash(
    table: Table,
    hash_col: str = "hash_val",
    keys: Sequence[str] = LOOKUP_COLUMNS,
    layout: Layout | None = None,
) -> None:
    """Add and backfill a hash column over ``keys``, optionally switching to a new ``layout``.

    The column, layout and files land in a single commit, which conflicts with any concurrent write.
    Later loads populate the column automatically. This is a no-op if the same hash already exists.
    """
    if get_hash_columns(table.refresh().schema).get(hash_col) == list(keys):
        return
    staged_table = table.redefined(
        with_hash_column(table.schema, hash_col, keys), layout
    )
    if staged_table.is_new:
        staged_table.commit_definition()
    else:
        rewrite_files(staged_table, staged_table.files())
    table.refresh()


def build_layout_migration_report(table: Table, before: DataFrame) -> DataFrame:
    """Read the table and report control totals and rows migrated from older layouts per partition.

    ``before`` is the result of `Table.files` from before the compactions that migrated the rows.
    ``own_rows`` counts the rows that were already in the partition at that point.
    """
    file_partitions = table.files().select(
        "file_path", "partition", table.is_partitioned_as_now().alias("is_current")
    )
    file_totals = (
        table.read().groupBy(decode_path().alias("file_path")).agg(*control_totals())
    )
    grouped_after = file_totals.join(file_partitions, "file_path").groupBy(
        "partition", "is_current"
    )
    grouped_before = before.filter(table.is_partitioned_as_now()).groupBy("partition")
    return (
        lookup_join(
            grouped_after.agg(
                *[F.sum(name).alias(name) for name in ("row_count", "cnt_1_sum")]
            ),
            grouped_before.agg(F.sum("record_count").alias("own_rows")),
            ["partition"],
        )
        .fillna(0, ["own_rows"])
        .withColumn("moved_rows", F.expr("if(is_current, row_count - own_rows, 0)"))
    )


def get_sort_key_positions(table: Table) -> DataFrame:
    """Return the first and last row position of each sort key within its partition.

    Positions reflect the physical row order, with files read in key order. In a sorted partition,
    the keys' position ranges are contiguous and do not overlap.
    """
    key_ranges = (
        table.read()
        .groupBy(
            table.partition_of_rows().alias("partition"),
            "_metadata.file_path",
            F.struct(*table.layout.sort_by).alias("key"),
        )
        .agg(
            F.min("_metadata.row_index").alias("first"),
            F.max("_metadata.row_index").alias("last"),
        )
    )
    file_bounds = key_ranges.groupBy("partition", "file_path").agg(
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
        F.max("last").alias("last"),
    )
    offsets = with_running_aggregates(
        file_bounds,
        ["partition"],
        ["least", "greatest", "file_path"],
        rows_before=WindowAggregate("before", "sum", "last + 1"),
    )
    return (
        lookup_join(
            key_ranges, offsets.select("file_path", "rows_before"), ["file_path"]
        )
        .groupBy("partition", "key")
        .agg(
            F.expr("min(rows_before + first + 1) AS first_position"),
            F.expr("max(rows_before + last + 1) AS last_position"),
        )
        .select("partition.*", "key.*", "first_position", "last_position")
    )


def _compute_partition_sizes(files: DataFrame, phase: str) -> DataFrame:
    return files.groupBy(F.lit(phase).alias("moment"), "layout_no", "partition").agg(
        F.count("*").alias("files"), F.sum("file_size_in_bytes").alias("bytes")
    )
