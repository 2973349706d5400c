"""Table writes that depend on existing data. Each reads and rewrites only the affected files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.plans.layout import Layout
from tarnworks.session import cached
from tarnworks.sources.paths import load
from tarnworks.tables.distribution import with_source_row_ids
from tarnworks.tables.table import Table


def rewrite_files(
    table: Table,
    files_df: DataFrame,
    layout: Layout | None = None,
    batch_id: str | None = None,
    add_columns: Callable[[DataFrame], DataFrame] | None = None,
    fit_tasks: bool = False,
) -> None:
    """Rewrite the files listed in ``files_df`` in a single commit, preserving the row count.

    ``add_columns`` can derive columns to store or sort by. Input file sizes determine the number of
    output files; see `write_files` for ``fit_tasks``. Nothing is committed if there are no files.
    """
    file_metadata = files_df.select(
        "file_path", "file_size_in_bytes", table.is_partitioned_as_now()
    ).toArrow()
    paths, sizes, has_current_partitioning = file_metadata.to_pydict().values()
    if not paths:
        return
    df = with_source_row_ids(load(table.spark, sorted(paths), table.schema))
    if add_columns:
        df = add_columns(df)
    reference_files_df = files_df if all(has_current_partitioning) else None
    staged_files_df = table.stage(
        df,
        layout,
        stored_bytes=sum(sizes),
        like=reference_files_df,
        fit_tasks=fit_tasks,
    )
    table.replace_files(files_df, staged_files_df, batch_id)


def overwrite_files(
    table: Table,
    files_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    batch_id: str | None = None,
) -> None:
    """Apply ``transform`` to the rows of the listed files and replace them in a single commit."""
    table.replace_files(
        files_df, table.stage(transform(table.read(files_df))), batch_id, "overwrite"
    )


def upsert(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    batch_id: str | None = None,
    find_files: Callable[[Table, DataFrame], DataFrame] = Table.files_near,
) -> None:
    """Upsert ``df`` into the table on ``key_columns``, which must determine the partition.

    Concurrent jobs must not insert the same keys into the same table.
    """

    def merge_rows(existing_df: DataFrame) -> DataFrame:
        return lookup_join(
            existing_df, df.select(*key_columns), key_columns, "left_anti"
        ).unionByName(df)

    if not table.has_receipt(batch_id):
        overwrite_files(table, find_files(table, df), merge_rows, batch_id)


def insert_if_absent(
    table: Table, df: DataFrame, key_columns: Sequence[str], batch_id: str | None = None
) -> None:
    """Append one row per key not yet in the table. ``key_columns`` must determine the partition.

    Concurrent jobs must not insert the same keys into the same table.
    """
    if table.has_receipt(batch_id):
        return
    with cached(df.dropDuplicates(list(key_columns))) as new_df:
        if not table.is_new:
            existing_keys_df = table.read(table.files_near(new_df)).select(*key_columns)
            # Semi-join first to avoid shuffling the existing keys when there are few new keys.
            matched_keys_df = lookup_join(
                existing_keys_df, new_df.select(*key_columns), key_columns, "left_semi"
            )
            new_df = lookup_join(
                new_df,
                materialize_lookup_table(matched_keys_df),
                key_columns,
                "left_anti",
            )
        table.append(new_df, batch_id)
