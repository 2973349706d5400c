"""Read Parquet footer metadata on the executors without scanning row data."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.schemas import LONG, STRING, build_schema
from tarnworks.sources.storage import open_file
from tarnworks.tables.statistics import build_statistics_schema


def with_statistics(files_df: DataFrame, columns: StructType) -> DataFrame:
    """Add each file's ``record_count``, plus null counts and exact bounds of scalar ``columns``."""
    metadata_schema = build_schema(
        build_schema(record_count=LONG), build_statistics_schema(columns)
    )
    return _with_footer_metadata(
        files_df, metadata_schema, partial(_read_statistics, names=columns.names)
    )


def with_codec(files_df: DataFrame) -> DataFrame:
    """Add each file's compression ``codec``."""
    return _with_footer_metadata(files_df, build_schema(codec=STRING), _read_codec)


def with_column_bytes(files_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``column_bytes``: the bytes read to scan the named columns, including the footer."""
    return _with_footer_metadata(
        files_df,
        build_schema(column_bytes=LONG),
        partial(_read_column_bytes, names=set(names)),
    )


def _with_footer_metadata(
    files_df: DataFrame,
    metadata_schema: StructType,
    read_metadata: Callable[[pq.ParquetFile], Sequence],
) -> DataFrame:
    def read_footers(batches: Batches) -> Iterator[list]:
        for batch in batches:
            rows = []
            for path in batch["file_path"].to_pylist():
                with open_file(path) as file:
                    rows.append(read_metadata(pq.ParquetFile(file)))
            yield [*batch.columns, *map(list, zip(*rows))]

    return map_batches(
        files_df, read_footers, build_schema(files_df.schema, metadata_schema)
    )


def _chunks(file: pq.ParquetFile) -> Iterator[pq.ColumnChunkMetaData]:
    for row_group in map(file.metadata.row_group, range(file.num_row_groups)):
        yield from map(row_group.column, range(row_group.num_columns))


def _read_codec(file: pq.ParquetFile) -> list:
    return [next(_chunks(file)).compression.lower()]


def _read_column_bytes(file: pq.ParquetFile, names: set[str]) -> list:
    selected_chunks = [
        chunk for chunk in _chunks(file) if chunk.path_in_schema.split(".")[0] in names
    ]
    return [
        file.metadata.serialized_size
        + sum(chunk.total_compressed_size for chunk in selected_chunks)
    ]


def _read_statistics(file: pq.ParquetFile, names: Sequence[str]) -> list:
    stats_by_column = {name: [] for name in names}
    for chunk in _chunks(file):
        if chunk.path_in_schema in stats_by_column:
            stats_by_column[chunk.path_in_schema].append(chunk.statistics)
    summaries = [
        _read_null_count_and_bounds(file, name, row_group_stats)
        for name, row_group_stats in stats_by_column.items()
    ]
    return [
        file.metadata.num_rows,
        *[value for summary in summaries for value in summary],
    ]


def _read_null_count_and_bounds(
    file: pq.ParquetFile, name: str, row_group_stats: list[pq.Statistics | None]
) -> tuple:
    """Return a column's null count, lower bound and upper bound.

    Scans the column only if footer statistics are missing, as happens for very long strings.
    """
    if all(
        stats and stats.has_null_count and (stats.has_min_max or not stats.num_values)
        for stats in row_group_stats
    ):
        null_count = sum(stats.null_count for stats in row_group_stats)
        bounds = [
            bound
            for stats in row_group_stats
            if stats.has_min_max
            for bound in _get_row_group_bounds(stats)
        ]
    else:
        values = file.read([name])[name]
        if pa.types.is_floating(values.type):
            return values.null_count, None, None
        null_count, bounds = values.null_count, list(
            pc.min_max(values).as_py().values()
        )
    has_valid_bounds = bounds and all(
        bound is not None and bound == bound for bound in bounds
    )
    return (
        (null_count, min(bounds), max(bounds))
        if has_valid_bounds
        else (null_count, None, None)
    )


def _get_row_group_bounds(stats: pq.Statistics) -> tuple:
    """Return min and max. Dates and timestamps stay raw, as they may exceed Python's year range."""
    is_temporal = stats.logical_type.type in ("TIMESTAMP", "DATE")
    return (stats.min_raw, stats.max_raw) if is_temporal else (stats.min, stats.max)
