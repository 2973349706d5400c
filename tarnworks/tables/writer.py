"""Write data files according to a table layout and collect their metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.functions.text import NULL_LABEL, encode_folder_name
from tarnworks.plans.key_hashes import with_key_hashes
from tarnworks.plans.layout import Layout
from tarnworks.schemas import STRING
from tarnworks.session import NO_CHECKSUM_SETTINGS, scratch_scope
from tarnworks.sources.paths import list_files
from tarnworks.tables import footers
from tarnworks.tables.distribution import ROW_ID, FilePlanner, distribute
from tarnworks.tables.statistics import build_statistics_sql, get_metrics_modes

# Use one folder per partition (e.g. part=485688@NORD). Nesting would only add listing calls.
PARTITION_DIR_COLUMN = "part"


def write_files(
    df: DataFrame,
    schema: StructType,
    layout: Layout,
    folder: str,
    split_by: Sequence[str] = (),
    stored_bytes: int | None = None,
    like: DataFrame | None = None,
    fit_tasks: bool = False,
) -> DataFrame:
    """Write ``df`` to a new ``folder`` and return one metadata row per file.

    Every file contains all columns of ``schema``; partition folders are only labels. Extra columns
    of ``df`` can be used in the layout's sort order or in ``split_by``, which lists string columns
    whose distinct values are written to separate files.

    For a rewrite, pass the size of the old files as ``stored_bytes`` and, if the partitioning is
    unchanged, their metadata as ``like``. Their actual sizes then determine the output file count.
    ``fit_tasks`` increases that count until a task can sort each file in memory.
    """
    extra_cols = {*split_by, *layout.sort_by, ROW_ID} - set(schema.names)
    helper_cols = [name for name in df.columns if name in extra_cols]
    df = with_key_hashes(df, schema)
    label = _build_partition_label(
        schema, layout, [field.of(schema) for field in layout.partition_by]
    )
    df = df.selectExpr(*_conform_to_schema(df, schema, layout), *helper_cols).select(
        "*", label
    )
    keys = [*split_by, PARTITION_DIR_COLUMN]

    with scratch_scope(df.sparkSession):
        if layout.distribution != "none":
            range_by = layout.sort_by if layout.distribution == "range" else ()
            file_bytes = layout.file_bytes(is_load=stored_bytes is None)
            sizes = (
                None if like is None else _compute_partition_sizes(like, schema, layout)
            )
            planner = FilePlanner(df, schema, keys, range_by, file_bytes, fit_tasks)
            plan = planner.plan(stored_bytes, sizes)
            df = distribute(df, keys, plan, range_by).sortWithinPartitions(
                *keys, *layout.sort_by
            )
        writer = df.drop(*set(helper_cols) - set(keys)).write.partitionBy(*keys)
        writer.options(**layout.parquet_options(), **NO_CHECKSUM_SETTINGS).parquet(
            folder
        )
    return _read_file_metadata(df.sparkSession, folder, schema, layout, split_by)


def _conform_to_schema(df: DataFrame, schema: StructType, layout: Layout) -> list[str]:
    """Validate ``df`` against ``schema`` and return SQL expressions for the table's columns.

    Missing or mistyped columns fail immediately; nulls in required columns fail at write time.
    """
    actual_types = dict(df.dtypes)
    invalid_cols = [
        f.name for f in schema if actual_types.get(f.name) != f.dataType.simpleString()
    ]
    if invalid_cols:
        raise TypeError(
            f"columns missing or not of the table's type: {', '.join(invalid_cols)}"
        )
    return [
        (
            f"coalesce(`{name}`, raise_error('{name} must not be null')) AS `{name}`"
            if name in layout.required
            else f"`{name}`"
        )
        for name in schema.names
    ]


def _build_partition_label(
    schema: StructType, layout: Layout, values: Sequence[Column]
) -> Column:
    """Encode partition values as a folder name that is unique to the partition."""
    parts = [
        (
            encode_folder_name(value)
            if field.value_type(schema) == STRING
            else F.coalesce(value.cast("string"), F.lit(NULL_LABEL))
        )
        for field, value in zip(layout.partition_by, values)
    ]
    return (F.concat_ws("@", *parts) if parts else F.lit("all")).alias(
        PARTITION_DIR_COLUMN
    )


def _compute_partition_sizes(
    files: DataFrame, schema: StructType, layout: Layout
) -> DataFrame:
    values = [F.col(f"partition.{field.name}") for field in layout.partition_by]
    return files.groupBy(_build_partition_label(schema, layout, values)).agg(
        F.sum("record_count").alias("_rows"),
        F.sum("file_size_in_bytes").alias("_bytes"),
    )


def _read_file_metadata(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    layout: Layout,
    split_by: Sequence[str],
) -> DataFrame:
    """List the files in ``folder`` with Spark and read statistics from their Parquet footers."""
    split_sql = "url_decode(replace(regexp_extract(path, '.*/{0}=([^/]*)/', 1), '+', '%2B')) AS {0}"
    files = list_files(spark, [folder]).selectExpr(
        "path AS file_path",
        "length AS file_size_in_bytes",
        *map(split_sql.format, split_by),
    )
    modes = get_metrics_modes(schema, layout)
    sources = {field.source for field in layout.partition_by}
    stats_schema = StructType(
        [schema[n] for n, mode in modes.items() if mode != "none" or n in sources]
    )
    # All rows in a file share a partition, so any source value determines the partition value.
    partition_cols = [
        field.apply(
            F.col(f"{field.source}_lower"), schema[field.source].dataType
        ).alias(field.name)
        for field in layout.partition_by
    ]
    stats = footers.with_statistics(
        files.coalesce(spark.sparkContext.defaultParallelism), stats_schema
    )
    metadata = stats.withColumns(
        {"partition": F.struct(*partition_cols)} if partition_cols else {}
    )
    return metadata.selectExpr(
        *files.columns,
        "record_count",
        *build_statistics_sql(schema, modes),
        *(["partition"] if partition_cols else []),
    )
