"""Read input tables from a data directory using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks import schemas

INPUT_SCHEMAS = {
    "table_a": schemas.RECORD_SCHEMA,
    "landing_rows": schemas.LANDING_ROW_SCHEMA,
    "legacy_lines": schemas.LEGACY_LINE_SCHEMA,
    "job_history": schemas.JOB_SCHEMA,
    "status_updates": schemas.STATUS_UPDATE_SCHEMA,
    "lake_tables": schemas.REGISTRY_SCHEMA,
    "table_snapshots": schemas.SNAPSHOT_SCHEMA,
    "data_files": schemas.DATA_FILE_SCHEMA,
    "storage_listing": schemas.STORAGE_OBJECT_SCHEMA,
    "query_log": schemas.QUERY_LOG_SCHEMA,
    "run_metrics": schemas.RUN_SCHEMA,
    "task_metrics": schemas.TASK_SCHEMA,
}


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given by ``names``."""
    return [read_input(spark, data_dir, name) for name in names]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, such as settings.

    Using Arrow produces a local relation of known size that needs no Python workers.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
