"""Migrate legacy text and ORC tables to the new table layouts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.functions.numbers import total
from tarnworks.functions.records import control_totals, ts_day
from tarnworks.migration.create import store_records
from tarnworks.operators.joins import union_all
from tarnworks.plans.layout import DAILY, HOURLY, Layout
from tarnworks.schemas import LEGACY_LINE_SCHEMA, RECORD_SCHEMA
from tarnworks.session import cached
from tarnworks.sources.legacy import parse_lines
from tarnworks.sources.outputs import save_once
from tarnworks.steps import run_in_parallel
from tarnworks.tables.distribution import with_source_row_ids
from tarnworks.tables.statistics import get_scalar_columns
from tarnworks.tables.table import Table

# Array columns assigned to each table in a vertical split.
ARRAY_COLUMN_GROUPS = (
    ("val_arr_1", "val_arr_2"),
    ("val_arr_3", "val_arr_4"),
    ("yn_arr",),
    ("tval_1", "tval_2", "tval_3"),
)


def migrate_lines(
    lines_df: DataFrame,
    folder: str,
    layout: Layout = HOURLY,
    batch_id: str = "legacy_lines",
) -> Table:
    """Load raw lines into ``folder/table``, writing invalid ones to ``folder/rejected/<batch_id>``.

    A large history can be migrated in batches, each with a unique ``batch_id``.
    """
    with cached(with_source_row_ids(parse_lines(lines_df))) as parsed_df:
        rejected_df = parsed_df.filter("reason IS NOT NULL").select(
            *LEGACY_LINE_SCHEMA.names, "reason"
        )
        save_once(rejected_df, f"{folder}/rejected/{batch_id}")
        return store_records(
            parsed_df.filter("reason IS NULL"), f"{folder}/table", layout, batch_id
        )


def split_table_vertically(
    records_df: DataFrame,
    folder: str,
    layout: Layout = DAILY,
    arrays: Sequence[Sequence[str]] = ARRAY_COLUMN_GROUPS,
) -> list[Table]:
    """Write one table per column group in ``arrays``, each with all rows and all scalar columns.

    Raises ``RuntimeError`` if any table's row count differs from the source's.
    """
    spark, split_tables = records_df.sparkSession, []
    for table_number, array_cols in enumerate(arrays, start=1):
        schema = StructType(
            [
                RECORD_SCHEMA[name]
                for name in (*get_scalar_columns(RECORD_SCHEMA), *array_cols)
            ]
        )
        split_tables.append(
            Table(spark, f"{folder}/sibling_{table_number}", schema, layout)
        )

    def append_and_count(table: Table) -> int:
        table.append(records_df, "split")
        return table.files().agg(F.sum("record_count")).first()[0] or 0

    source_count, *target_counts = run_in_parallel(
        spark, [records_df.count, *[partial(append_and_count, t) for t in split_tables]]
    )
    if set(target_counts) != {source_count}:
        raise RuntimeError(
            f"the source has {source_count} rows, but the new tables have {target_counts}"
        )
    return split_tables


def compute_split_table_totals(split_tables: Sequence[Table]) -> DataFrame:
    """Compute control totals per table, day and par_a. Only ``elements`` differs across tables."""
    totals_dfs = []
    for table_number, table in enumerate(split_tables, start=1):
        array_cols = set(table.schema.names) - set(get_scalar_columns(table.schema))
        grouped = table.read().groupBy(
            F.lit(table_number).alias("sibling"), ts_day(), "par_a"
        )
        element_count = sum(
            total(F.array_size(name)) for name in sorted(array_cols)
        ).alias("elements")
        totals_dfs.append(
            grouped.agg(*control_totals(), F.max("ts").alias("last_ts"), element_count)
        )
    return union_all(totals_dfs)
