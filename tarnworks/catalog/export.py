"""Export a lake's catalog metadata in the format used by reports and maintenance plans."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.clock import to_local_time
from tarnworks.functions.records import control_totals
from tarnworks.operators.joins import union_all
from tarnworks.plans.layout import TIME_TRANSFORMS, PartitionField
from tarnworks.schemas import (
    DATA_FILE_SCHEMA,
    INT,
    RECORD_SCHEMA,
    STORAGE_OBJECT_SCHEMA,
    STRING,
    build_schema,
)
from tarnworks.session import materialize
from tarnworks.sources.folders import Folder
from tarnworks.sources.inputs import get_input_path, create_literal_df
from tarnworks.sources.paths import decode_path, list_files, read_files
from tarnworks.steps import run_in_parallel
from tarnworks.tables.footers import with_codec
from tarnworks.tables.lake import Lake
from tarnworks.tables.table import Table

UNKNOWN_TABLE = "unknown"
PLACED_FILE = build_schema(
    file_path=STRING, table_name=STRING, ts_hour=INT, par_a=STRING, sub_partition=STRING
)


def data_files(lake: Lake, table_names: Sequence[str] | None = None) -> DataFrame:
    """List the live and removed data files of the given tables (default: all stored tables)."""
    tables = (
        lake.stored_tables()
        if table_names is None
        else {name: lake.table(name) for name in table_names}
    )
    file_dfs = [
        table.known_files()
        .withColumns(
            {"table_name": F.lit(name), "ts_hour": partition_start_hour(table)}
        )
        .withColumn(
            "par_a", _partition_value(table, lambda field: field.name == "par_a")
        )
        .select(*DATA_FILE_SCHEMA.names)
        for name, table in tables.items()
    ]
    return union_all([create_literal_df(lake.spark, [], DATA_FILE_SCHEMA), *file_dfs])


def describe_stored_partitions(lake: Lake) -> DataFrame:
    """Read each partition's codecs, control totals and last row's sort keys from its data files.

    ``sub_partition`` is the value of the first partition field that is neither time-based nor par_a.
    """

    def is_sub_partition(field: PartitionField) -> bool:
        return field.name != "par_a" and field.transform not in TIME_TRANSFORMS

    file_dfs = [
        table.files().select(
            "file_path",
            F.lit(name).alias("table_name"),
            partition_start_hour(table).alias("ts_hour"),
            _partition_value(table, lambda field: field.name == "par_a").alias("par_a"),
            _partition_value(table, is_sub_partition).alias("sub_partition"),
        )
        for name, table in lake.stored_tables().items()
    ]
    files = union_all([create_literal_df(lake.spark, [], PLACED_FILE), *file_dfs])
    files = materialize(
        with_codec(files.coalesce(lake.spark.sparkContext.defaultParallelism))
    )
    last_row = F.expr("max(struct(_metadata.row_index, sort_a, sort_c)) AS last")
    rows_by_file = read_files(files, RECORD_SCHEMA).groupBy(
        decode_path().alias("file_path")
    )
    # Within a single write, a partition's file names follow row order, so the file with the
    # greatest path contains the last row.
    return (
        rows_by_file.agg(*control_totals(), last_row)
        .join(files, "file_path")
        .groupBy(PLACED_FILE.names[1:])
        .agg(
            F.expr("concat_ws(',', sort_array(collect_set(codec))) AS codec"),
            *[F.sum(name).alias(name) for name in ("row_count", "cnt_1_sum")],
            F.max_by("last", "file_path").alias("last"),
        )
        .selectExpr(
            "* EXCEPT (last)",
            "last.sort_a AS last_sort_a",
            "last.sort_c AS last_sort_c",
        )
    )


def storage_listing(lake: Lake) -> DataFrame:
    """List all data files in the lake's storage, including those not referenced by any commit."""
    folders = [table.path for table in lake.stored_tables().values()] + [
        lake.shared_loads
    ]
    catalog_files = data_files(lake).select("file_path", "table_name")
    listing = (
        list_storage_files(lake.spark, folders)
        .drop("table_name")
        .join(catalog_files, "file_path", "left")
    )
    return listing.fillna(UNKNOWN_TABLE, ["table_name"]).select(
        *STORAGE_OBJECT_SCHEMA.names
    )


def list_storage_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the files in the ``data`` subfolders of ``folders`` without reading their contents."""
    paths = [
        f"{folder}/data" for folder in folders if Folder(spark, folder).has("data")
    ]
    return list_files(spark, paths).select(
        F.col("path").alias("file_path"),
        F.lit(UNKNOWN_TABLE).alias("table_name"),
        F.col("length").alias("size_bytes"),
        to_local_time("modificationTime").alias("modified_at"),
    )


def export_catalog(
    lake: Lake, registry: DataFrame, jobs: DataFrame, data_dir: str
) -> None:
    """Write the lake's catalog, table registry and job history to a new data directory."""
    tables = {
        "lake_tables": registry,
        "job_history": jobs,
        "table_snapshots": lake.snapshots(),
        "data_files": data_files(lake),
        "storage_listing": storage_listing(lake),
    }
    run_in_parallel(
        lake.spark,
        [
            partial(df.write.parquet, get_input_path(data_dir, name))
            for name, df in tables.items()
        ],
    )


def partition_start_hour(table: Table) -> Column:
    """Return the epoch hour at which a file's partition starts, using that file's partition spec."""
    time_fields = [
        field for field in table.partition_fields if field.transform in TIME_TRANSFORMS
    ]
    hour_exprs = [
        (
            f"partition.{f.name}"
            if f.transform == "hour"
            else f"unix_date(partition.{f.name}) * 24"
        )
        for f in time_fields
    ]
    return F.expr(f"coalesce({', '.join([*hour_exprs, 'int(NULL)'])})")


def _partition_value(
    table: Table, predicate: Callable[[PartitionField], bool]
) -> Column:
    """Return the first non-null partition field matching ``predicate`` as a string, or null."""
    value_exprs = [
        f"string(partition.{f.name})" for f in table.partition_fields if predicate(f)
    ]
    return F.expr(f"coalesce({', '.join([*value_exprs, 'string(NULL)'])})")
