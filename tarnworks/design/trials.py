"""Benchmarks that write the same records in several layouts and measure the resulting files."""

import statistics
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.catalog.skipping import range_overlap
from tarnworks.functions.numbers import total
from tarnworks.functions.records import control_totals
from tarnworks.migration.create import store_records
from tarnworks.operators.compare import find_differing_rows
from tarnworks.operators.joins import union_all
from tarnworks.plans.filters import Filter
from tarnworks.plans.layout import DISTRIBUTIONS, Layout
from tarnworks.schemas import DOUBLE, LONG, STRING, build_schema
from tarnworks.sources.inputs import create_literal_df
from tarnworks.steps import run_in_parallel
from tarnworks.tables.footers import with_column_bytes
from tarnworks.tables.table import Table

TIMING_SCHEMA = build_schema(
    layout=STRING, lookup=STRING, result_rows=LONG, element_sum=LONG, avg_seconds=DOUBLE
)


def write_layout_tables(
    records: DataFrame, layouts: Mapping[str, Layout], folder: str
) -> dict[str, Table]:
    """Write all ``records`` to a separate table for each named layout."""
    writes = [
        partial(store_records, records, f"{folder}/{name}", layout)
        for name, layout in layouts.items()
    ]
    return dict(zip(layouts, run_in_parallel(records.sparkSession, writes)))


def compare_distributions(records: DataFrame, layout: Layout, folder: str) -> DataFrame:
    """Count files, and those overlapping on the first sort key, by distribution mode and partition."""
    sort_key = layout.sort_by[0]
    base_layout = replace(layout, default_metrics="none", metrics={sort_key: "full"})
    layouts_by_mode = {
        mode: replace(base_layout, distribution=mode) for mode in DISTRIBUTIONS
    }
    partition_totals, files = [], []
    for mode, table in write_layout_tables(records, layouts_by_mode, folder).items():
        partitions = table.read().groupBy(table.partition_of_rows().alias("partition"))
        partition_totals.append(
            partitions.agg(*control_totals()).withColumn("mode", F.lit(mode))
        )
        files.append(table.files().withColumn("mode", F.lit(mode)))
    overlap = range_overlap(union_all(files), ["mode", "partition"], sort_key)
    return (
        union_all(partition_totals)
        .join(overlap, ["mode", "partition"])
        .selectExpr(
            "mode",
            "partition.*",
            "row_count",
            "cnt_1_sum",
            "bounded_files + unbounded_files AS files",
            "overlapping_files",
        )
    )


def compare_file_settings(
    records: DataFrame, layouts: Mapping[str, Layout], folder: str
) -> DataFrame:
    """Return the storage size of each layout and its ratio to the size of the first layout."""
    sizes = [
        table.files().agg(
            F.lit(name).alias("setting"),
            total("record_count").alias("row_count"),
            F.count("*").alias("files"),
            total("file_size_in_bytes").alias("stored_bytes"),
        )
        for name, table in write_layout_tables(records, layouts, folder).items()
    ]
    return union_all(sizes).withColumns(
        {
            "bytes_per_row": F.try_divide("stored_bytes", "row_count"),
            "size_ratio": F.try_divide(
                "stored_bytes", sizes[0].select("stored_bytes").scalar()
            ),
        }
    )


def benchmark_reads(
    tables: Mapping[str, Table],
    lookups: Mapping[str, Sequence[Filter]],
    array_column: str,
    repetitions: int = 5,
) -> DataFrame:
    """Time each lookup on each table, exploding an integer array. Raise if the results differ.

    Timings are end to end, covering both scan planning and file reads.
    ``bytes_read`` is the size of the required columns according to the scanned files' footers.
    A reader that also skips row groups or pages reads fewer bytes.
    """
    spark = next(iter(tables.values())).spark
    timings = []
    scan_metrics = []
    for lookup, filters in lookups.items():
        result_dfs = []
        for layout, table in tables.items():
            durations = []
            for _ in range(repetitions):
                start_time = time.perf_counter()
                exploded = table.scan(*filters).withColumn(
                    "element", F.explode(array_column)
                )
                totals = exploded.agg(F.count("*"), total("element")).first()
                durations.append(time.perf_counter() - start_time)
            result_dfs.append(exploded)
            timings.append((layout, lookup, *totals, statistics.fmean(durations)))
            scan_metrics.append(
                _scan_metrics(table, filters, array_column, layout, lookup)
            )
        if not find_differing_rows(result_dfs).isEmpty():
            raise RuntimeError(f"the layouts disagree on the rows of lookup {lookup!r}")
    timings_df = create_literal_df(spark, timings, TIMING_SCHEMA)
    report = timings_df.join(union_all(scan_metrics), ["layout", "lookup"])
    return report.selectExpr("* EXCEPT (avg_seconds)", "avg_seconds")


def _scan_metrics(
    table: Table, filters: Sequence[Filter], array_column: str, layout: str, lookup: str
) -> DataFrame:
    columns = [array_column, *[predicate.column for predicate in filters]]
    scanned_files = with_column_bytes(
        table.files(*filters).select("file_path"), columns
    )
    return (
        table.files()
        .join(scanned_files, "file_path", "left")
        .agg(
            F.lit(layout).alias("layout"),
            F.lit(lookup).alias("lookup"),
            F.count("*").alias("total_files"),
            F.count("column_bytes").alias("files_read"),
            total("column_bytes").alias("bytes_read"),
        )
    )
