"""Helpers for checking query results against DuckDB reference SQL on the same tables."""

import inspect
import math
import os
import random
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tarnworks.sources.inputs import INPUT_SCHEMAS, get_input_path

# Nullable columns of each input table.
NULLABLE_COLUMNS = {
    "table_a": [
        "sort_a",
        "sort_b",
        "sort_c",
        "id_1",
        "val_1",
        "cnt_1",
        "val_arr_3",
        "yn_arr",
    ],
    "landing_rows": ["ts", "par_a", "par_b", "sort_a", "id_1", "cnt_1"],
    "legacy_lines": ["sort_b"],
    "job_history": ["table_name", "param", "status", "stat_desc", "updated_at"],
    "status_updates": [],
    "table_snapshots": ["summary"],
    "data_files": [
        "sort_a_lower",
        "sort_a_upper",
        "sort_c_upper",
        "removed_snapshot_id",
    ],
    "storage_listing": [],
    "query_log": INPUT_SCHEMAS["query_log"].names[3:],
    "run_metrics": INPUT_SCHEMAS["run_metrics"].names[4:],
    "task_metrics": [],
    "lake_tables": [],
}
# Tables that may contain duplicate rows.
TABLES_ALLOWING_DUPLICATES = (
    "table_a",
    "landing_rows",
    "legacy_lines",
    "status_updates",
    "storage_listing",
    "task_metrics",
)


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def copy_with_nulls_and_duplicates(source: str, target: Path) -> str:
    """Copy the input tables, injecting random nulls and, where allowed, duplicate rows."""
    rng = random.Random(7)
    for name, nullable_columns in NULLABLE_COLUMNS.items():
        table = pq.read_table(get_input_path(source, name))
        for column in nullable_columns:
            indices = [None if rng.random() < 0.05 else i for i in range(len(table))]
            field_index = table.schema.get_field_index(column)
            table = table.set_column(
                field_index, column, table[column].take(pa.array(indices, pa.int64()))
            )
        if name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.take([len(table) // 2] * (len(table) // 2))]
            )
        pq.write_table(table, get_input_path(str(target), name))
    return str(target)


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


@contextmanager
def results_of(
    spark: SparkSession, queries: Mapping[str, Callable], folder: str
) -> Iterator[dict[str, Future]]:
    """Run the queries in a thread pool and yield their futures by name.

    Concurrency helps because each query mostly waits on its own small Spark jobs.
    """
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda query=query: query(spark, folder).toArrow())
            for name, query in queries.items()
        }
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(get_input_path(folder, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or _close(got, wanted), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, getattr(f.type, "value_type", None) or f.type) for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows with float columns last, so rounding errors don't affect the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: repr(row).replace("-0.0", "0.0"))


def _close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
