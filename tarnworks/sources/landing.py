"""Read and validate the landing zone files listed in a load's manifest."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tarnworks.functions.numbers import MIB
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.schemas import BOOLEAN, RECORD_SCHEMA, STRING, build_schema
from tarnworks.session import materialize_with_metrics
from tarnworks.sources.inputs import create_literal_df
from tarnworks.sources.paths import decode_path, qualify_path, read_files
from tarnworks.sources.storage import open_file
from tarnworks.tables.distribution import with_source_row_ids

MISSING, CORRUPT = "missing_file", "corrupt_file"
FILE_ERROR_SCHEMA = build_schema(_path=STRING, reason=STRING, error=STRING)
# Signature expected at the start of a file, by format.
MAGIC_BYTES = {"parquet": b"PAR1", "orc": b"ORC", "avro": b"Obj\x01"}
# Spark skips files with matching paths, or reports their rows under a different path.
INVALID_PATH_PATTERN = re.compile(r"^(?!\w+:/)|/\.\./|/[._][^/]*\Z|\._COPYING_\Z")
READ_FAILURE_PATTERN = re.compile(r"\[FAILED_READ_FILE.*? reading file (\S+)\. .*")

# Up to this size, setting up Spark's reader for a file takes longer than reading it.
SMALL_FILE_BYTES, SMALL_FILE_ROWS = MIB // 4, 1000
# A task flushes its small-file records once it has buffered this many files or bytes.
BLOCK_FILES, BLOCK_BYTES = 256, 8 * MIB
ARROW_RECORD_SCHEMA = to_arrow_schema(RECORD_SCHEMA)


class LandingZone(Protocol):
    """A source of records keyed by ``file_path``."""

    def read(self, manifest: DataFrame) -> DataFrame:
        """Join each ``manifest`` row to the records in its file."""

    def faults(
        self, manifest: DataFrame, read_error: Exception | None = None
    ) -> DataFrame | None:
        """Return the ``manifest`` rows whose files are unreadable, with ``reason`` and ``error``.

        These are the files that fail validation or, if ``read_error`` is given, that could have
        caused it. Return None if file errors can be ruled out.
        """


@dataclass(frozen=True)
class LandingTable:
    """A landing zone backed by a single table with a ``file_path`` column."""

    records: DataFrame

    def read(self, manifest: DataFrame) -> DataFrame:
        """Inner join ``manifest`` to the landing records on ``file_path``."""
        records = with_source_row_ids(
            self.records.select("file_path", *RECORD_SCHEMA.names)
        )
        return lookup_join(
            records, materialize_lookup_table(manifest), ["file_path"], "inner"
        )

    def faults(self, manifest: DataFrame, read_error: Exception | None = None) -> None:
        """Return None, since a table-backed landing zone has no files to validate."""


@dataclass(frozen=True)
class LandingFiles:
    """A landing zone backed by files in any format that Spark reads, such as Avro or Parquet.

    ``locate`` maps a manifest path to its actual location if the zone was moved or remounted.
    """

    file_format: str
    locate: Callable[[Column], Column] | None = None

    def read(self, manifest: DataFrame) -> DataFrame:
        """Join each ``manifest`` row to the records in its file.

        A Spark file scan passes every path through the driver. To limit that cost, tasks directly
        read small Parquet files that exactly match the record schema. Only the rest are scanned.
        """
        resolved_files = self._located(manifest)
        if self.file_format != "parquet":
            return self._scanned(resolved_files)
        output_schema = build_schema(
            resolved_files.schema, RECORD_SCHEMA, _is_read=BOOLEAN
        )
        read_results, (unread_count,) = materialize_with_metrics(
            map_batches(
                _repartition_files(resolved_files), _read_small_files, output_schema
            ),
            F.expr("count_if(NOT _is_read)"),
        )
        records = (
            with_source_row_ids(read_results)
            .where("_is_read")
            .drop("_path", "_is_read")
        )
        unread_files = read_results.where("NOT _is_read").select(resolved_files.columns)
        return (
            records.unionByName(self._scanned(unread_files))
            if unread_count
            else records
        )

    def faults(
        self, manifest: DataFrame, read_error: Exception | None = None
    ) -> DataFrame | None:
        """Validate every file on the executors, scanning full contents only after a failed read."""
        error_match = READ_FAILURE_PATTERN.search(str(read_error))
        if read_error and not error_match:
            return None
        spark = manifest.sparkSession
        resolved_files = self._located(manifest)
        paths = _repartition_files(resolved_files.select("_path"))
        validate = partial(
            _validate_files, file_format=self.file_format, deeply=bool(error_match)
        )
        file_errors = map_batches(paths.distinct(), validate, FILE_ERROR_SCHEMA)
        if error_match:
            failed_file = create_literal_df(
                spark,
                [(unquote(error_match[1]), CORRUPT, error_match[0])],
                FILE_ERROR_SCHEMA,
            )
            failed_file = failed_file.withColumn(
                "_path", qualify_path(spark, F.col("_path"))
            )
            file_errors = file_errors.union(failed_file).dropDuplicates(["_path"])
        return resolved_files.join(file_errors, "_path").drop("_path")

    def _located(self, manifest: DataFrame) -> DataFrame:
        path = self.locate(F.col("file_path")) if self.locate else F.col("file_path")
        return manifest.withColumn("_path", qualify_path(manifest.sparkSession, path))

    def _scanned(self, resolved_files: DataFrame) -> DataFrame:
        resolved_files = materialize_lookup_table(resolved_files)
        records = read_files(
            resolved_files.selectExpr("_path AS file_path"),
            RECORD_SCHEMA,
            self.file_format,
        )
        records_with_path = with_source_row_ids(records).withColumn(
            "_path", decode_path()
        )
        unmatched_error = F.raise_error(
            F.concat(F.lit("no job lists a file as "), "_path")
        )
        joined = lookup_join(records_with_path, resolved_files, ["_path"])
        return joined.withColumn(
            "file_path", F.coalesce("file_path", unmatched_error)
        ).drop("_path")


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by path. The rows are small, so Spark would otherwise use only a few tasks."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "_path"
    )


def _read_small_files(batches: Batches) -> Iterator[list]:
    """Pair each row with every record in its file, or one null record if the file wasn't read."""
    null_record = pa.Table.from_pylist([{}], ARROW_RECORD_SCHEMA)
    for batch in batches:
        tables, row_indices, is_read, buffered_bytes = [], [], [], 0
        for row_index, path in enumerate(batch["_path"].to_pylist()):
            records = _try_read_small_file(path)
            tables.append(table := null_record if records is None else records)
            row_indices += [row_index] * len(table)
            is_read += [records is not None] * len(table)
            buffered_bytes += table.get_total_buffer_size()
            if (
                len(tables) == BLOCK_FILES
                or buffered_bytes >= BLOCK_BYTES
                or row_index + 1 == len(batch)
            ):
                manifest_rows = batch.take(pa.array(row_indices, pa.int64()))
                record_columns = [
                    column.combine_chunks()
                    for column in pa.concat_tables(tables).columns
                ]
                yield [*manifest_rows.columns, *record_columns, is_read]
                tables, row_indices, is_read, buffered_bytes = [], [], [], 0


def _try_read_small_file(path: str) -> pa.Table | None:
    """Read a small Parquet file with PyArrow.

    Return None if the file is too large, has a different schema or is unreadable, so that the
    caller falls back to Spark's reader.
    """
    try:
        with open_file(path) as file:
            if file.size() > SMALL_FILE_BYTES:
                return None
            content = pa.BufferReader(file.read())
        parquet_file = pq.ParquetFile(content, page_checksum_verification=True)
        if parquet_file.metadata.num_rows > SMALL_FILE_ROWS:
            return None
        records = parquet_file.read(use_threads=False)
    except (OSError, pa.ArrowException):
        return None
    is_complete = len(records) == parquet_file.metadata.num_rows
    return records if is_complete and records.schema == ARROW_RECORD_SCHEMA else None


def _validate_files(
    batches: Batches, file_format: str, deeply: bool
) -> Iterator[Iterator]:
    for batch in batches:
        results = [
            (path, _detect_file_error(path, file_format, deeply))
            for path in batch["_path"].to_pylist()
        ]
        if errors := [(path, *error) for path, error in results if error]:
            yield map(list, zip(*errors))


def _detect_file_error(
    path: str, file_format: str, deeply: bool
) -> tuple[str, str] | None:
    if INVALID_PATH_PATTERN.search(path):
        return (
            MISSING,
            "the path is relative, contains .., or names a file that Spark ignores",
        )
    try:
        file = open_file(path)
    except (OSError, pa.ArrowException) as error:
        return MISSING, str(error)
    with file:
        signature = MAGIC_BYTES.get(file_format, b"")
        if file.read(len(signature)) != signature:
            return CORRUPT, f"the file doesn't begin like {file_format}"
        try:
            if file_format == "parquet":
                parquet_file = pq.ParquetFile(file)
                if deeply:
                    parquet_file.scan_contents()
        except (OSError, pa.ArrowException) as error:
            return CORRUPT, str(error)
    return None
