"""Shuffle rows so that each partition is written as ceil(bytes / target) files.

``repartitionByRange`` would split small partitions, send all rows of a hot key to one task and
balance by row count instead of size. Here, a partition that fits in one file goes to a shared task,
while a larger one gets one task per file, with range boundaries that divide its bytes evenly.
Tasks sort uncompressed rows, so uncompressed size determines how many partitions can share a task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    NumericType,
    ShortType,
    StringType,
    StructType,
)

from tarnworks.functions.numbers import MIB, total
from tarnworks.operators.cells import break_codegen_stage, with_range_bucket
from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.operators.quantiles import compute_quantile_bounds
from tarnworks.operators.running import WindowAggregate, with_running_aggregates
from tarnworks.session import materialize_with_metrics

# Keys sampled to choose range boundaries. At this sample size, file sizes vary by about 4%.
SAMPLED_KEYS_PER_FILE = 600
# Small partitions are hashed to tasks, so target well under one file's worth of data per task.
SHARED_TASKS_PER_FILE = 4
# Target uncompressed bytes for one task to sort, regardless of the target file size.
TASK_BYTES = 128 * MIB
# Skip measuring already stored rows if they would fit in one task even at this compression ratio.
HIGH_COMPRESSION_RATIO = 32

# A uniformly distributed ID that distinguishes even identical rows, so hot keys can be split. It
# must be deterministic across task retries, or losing an executor could write a row to two files.
ROW_ID = "_row_id"


@dataclass(frozen=True)
class FilePlan:
    """Task plan for a write. ``large`` lists partitions with one task per file and their bounds."""

    shared_tasks: int
    large: DataFrame | None = None
    large_files: int = 0
    most_files: int = 0


@dataclass(frozen=True)
class FilePlanner:
    """Plans how to split ``rows`` into files of about ``file_bytes`` per partition ``key``.

    ``columns`` is the stored schema. Large partitions are split into consecutive ranges of
    ``range_by``, or arbitrarily if it is empty. One task sorts a whole file, so ``fit_tasks`` also
    caps each file at about `TASK_BYTES` of uncompressed data.
    """

    rows: DataFrame
    columns: StructType
    key: Sequence[str]
    range_by: Sequence[str]
    file_bytes: int
    fit_tasks: bool = False

    def plan(
        self, stored_bytes: int | None = None, sizes_df: DataFrame | None = None
    ) -> FilePlan:
        """Build a file plan from the uncompressed size of each partition.

        For rows that are already stored, their total ``stored_bytes`` gives the compression ratio.
        ``sizes_df`` can also provide each partition's ``_rows`` and stored ``_bytes``.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        total_bytes = self._census[1] if stored_bytes is None else stored_bytes
        expansion_factor = 1 if stored_bytes is None else HIGH_COMPRESSION_RATIO
        if (
            total_bytes <= self.file_bytes
            and total_bytes * expansion_factor <= TASK_BYTES
        ):
            return FilePlan(parallelism)
        file_count_sql = f"ceil(_bytes / {self.file_bytes})"
        if self.fit_tasks:
            file_count_sql = f"greatest({file_count_sql}, ceil(_plain / {TASK_BYTES}))"
        # Plan shared tasks at half capacity to leave headroom for hash skew.
        task_load = F.greatest(
            F.col("_bytes") * SHARED_TASKS_PER_FILE / self.file_bytes,
            F.col("_plain") * 2 / TASK_BYTES,
        )
        partitions_df, (
            large_file_count,
            max_files,
            small_partition_count,
            shared_load,
        ) = materialize_with_metrics(
            self._with_plain_bytes(sizes_df, total_bytes)
            .selectExpr("*", f"int(least({file_count_sql}, _rows)) AS _files")
            .selectExpr("*", f"_files > 1 OR _plain * 2 > {TASK_BYTES} AS _is_large"),
            total(F.expr("if(_is_large, _files, 0)")),
            F.max("_files"),
            F.expr("count_if(NOT _is_large)"),
            F.sum(F.when(~F.col("_is_large"), task_load)),
        )
        target_task_count = max(parallelism, math.ceil(shared_load or 0))
        large_partitions_df = (
            self._with_tasks(partitions_df.filter("_is_large"), max_files)
            if large_file_count
            else None
        )
        return FilePlan(
            max(min(small_partition_count, target_task_count), 1),
            large_partitions_df,
            large_file_count,
            max_files,
        )

    def _with_plain_bytes(
        self, sizes_df: DataFrame | None, total_bytes: int
    ) -> DataFrame:
        """Return ``_rows``, stored ``_bytes`` and uncompressed ``_plain`` bytes per partition."""
        stats_df, uncompressed_bytes = self._census
        uncompressed_sizes_df = stats_df.groupBy(*self.key).agg(
            F.sum("_rows").alias("_rows"), F.sum("_bytes").alias("_plain")
        )
        if sizes_df is None:
            return uncompressed_sizes_df.withColumn(
                "_bytes", F.col("_plain") * (total_bytes / max(uncompressed_bytes, 1))
            )
        return lookup_join(
            sizes_df, uncompressed_sizes_df.drop("_rows"), self.key
        ).fillna(0, ["_plain"])

    @cached_property
    def _census(self) -> tuple[DataFrame, int]:
        """Compute partition sizes and sample range keys, weighted by row size, in a single pass."""
        file_bytes = (
            min(self.file_bytes, TASK_BYTES) if self.fit_tasks else self.file_bytes
        )
        bytes_per_sample = math.ceil(file_bytes / SAMPLED_KEYS_PER_FILE)
        row_id = (
            ROW_ID
            if ROW_ID in self.rows.columns
            else F.xxhash64(F.rand(2)).alias(ROW_ID)
        )
        is_sampled = F.expr(
            f"rand(1) * {bytes_per_sample} < _width" if self.range_by else "false"
        )
        row_size_sql = " + ".join(
            _plain_encoded_size_sql(f"`{field.name}`", field.dataType)
            for field in self.columns
        )
        stats_df, (uncompressed_bytes,) = materialize_with_metrics(
            self.rows.selectExpr("*", f"0L + {row_size_sql} AS _width")
            .withColumn("_place", F.when(is_sampled, F.struct(*self.range_by, row_id)))
            .groupBy(*self.key, "_place")
            .agg(F.count("*").alias("_rows"), F.sum("_width").alias("_bytes"))
            .withColumn(
                "_weight", F.expr(f"greatest(_bytes, _rows * {bytes_per_sample})")
            ),
            total("_bytes"),
        )
        return stats_df, uncompressed_bytes

    def _with_tasks(self, large_partitions_df: DataFrame, max_files: int) -> DataFrame:
        """Add each large partition's ``_first_task`` and the range ``bounds`` between its files."""
        tasks_df = with_running_aggregates(
            large_partitions_df,
            [],
            self.key,
            _first_task=WindowAggregate("before", "sum", "_files"),
        )
        tasks_df = tasks_df.selectExpr(
            *self.key, "_files", "int(_first_task) AS _first_task"
        )
        if self.range_by and max_files > 1:
            stats_df, _ = self._census
            samples_df = stats_df.filter("_place IS NOT NULL").select(
                *self.key, "_place", "_weight"
            )
            max_share_df = samples_df.groupBy(*self.key).agg(
                F.expr("max(_weight) / sum(_weight) AS _share")
            )
            range_keys_df = lookup_join(
                lookup_join(samples_df, large_partitions_df, self.key, "inner"),
                max_share_df,
                self.key,
            )
            # Use equal weights if one key outweighs a whole file, which would leave another empty.
            weight_sql = "if(_share * _files < 1, _weight, 1)"
            bounds_df = compute_quantile_bounds(
                range_keys_df, [*self.key, "_files"], "_place", "_files", weight_sql
            )
            tasks_df = lookup_join(tasks_df, bounds_df, [*self.key, "_files"])
        return materialize_lookup_table(tasks_df)


def with_source_row_ids(df: DataFrame) -> DataFrame:
    """Add row IDs hashed from file path and row index, if ``df`` is read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            ROW_ID, F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        return df


def distribute(
    df: DataFrame,
    partition_columns: Sequence[str],
    plan: FilePlan,
    range_by: Sequence[str],
) -> DataFrame:
    """Shuffle ``df`` so that each task's rows for a given partition form one output file."""
    if plan.large is None:
        return df.repartition(plan.shared_tasks, *partition_columns)

    shared_task_id = (
        F.pmod(F.xxhash64(*partition_columns), F.lit(plan.shared_tasks))
        + plan.large_files
    )
    routing_columns = {
        "_shared_task": shared_task_id.cast("int"),
        "_place": F.struct(*range_by, ROW_ID),
    }
    planned_df = lookup_join(
        break_codegen_stage(_with_row_ids(df).withColumns(routing_columns)),
        plan.large,
        partition_columns,
    )
    if range_by:
        planned_df = with_range_bucket(
            planned_df, "_file", "_place", "bounds", plan.most_files
        )
    else:
        planned_df = planned_df.withColumn(
            "_file", F.pmod(ROW_ID, "_files").cast("int")
        )
    task_id = F.coalesce(F.col("_first_task") + F.col("_file"), "_shared_task")
    routed_df = planned_df.select(*df.drop(ROW_ID).columns, task_id.alias("_task"))
    return routed_df.repartitionById(
        plan.large_files + plan.shared_tasks, "_task"
    ).drop("_task")


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add row IDs if missing. Shuffle order is nondeterministic, so the fallback sorts by hash."""
    if ROW_ID in df.columns or ROW_ID in (df := with_source_row_ids(df)).columns:
        return df
    sorted_df = df.withColumn(ROW_ID, F.xxhash64(*df.columns)).sortWithinPartitions(
        ROW_ID
    )
    return sorted_df.withColumn(ROW_ID, F.xxhash64(F.monotonically_increasing_id()))


def _plain_encoded_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL for a value's byte size in Parquet without dictionary encoding or compression."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"4 + octet_length({value_sql})"
        case AtomicType():
            size_sql = f"nvl2({value_sql}, {_get_numeric_byte_width(data_type)}, 0)"
        case ArrayType(elementType=StringType()):
            size_sql = f"4 * array_size({value_sql}) + octet_length(concat_ws('', {value_sql}))"
        case ArrayType(elementType=NumericType()):
            size_sql = f"{_get_numeric_byte_width(data_type.elementType)} * array_size({value_sql})"
        case _:
            size_sql = f"octet_length(to_json({value_sql}))"
    return f"coalesce({size_sql}, 0)"


def _get_numeric_byte_width(data_type: DataType) -> int:
    is_32_bit = isinstance(
        data_type, IntegerType | ShortType | ByteType | FloatType | DateType
    )
    return 4 if is_32_bit else 8
