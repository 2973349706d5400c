"""Run this library's functions on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks.session import make_scratch_folder
from tarnworks.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]
_distribution_lock = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `DataFrame.mapInArrow` with a ``func`` that yields columns in ``schema`` order."""
    distribute_library(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to executors via shared storage, so they don't need it installed."""
    with _distribution_lock:
        _distribute_once(spark.sparkContext.applicationId)


@cache
def _distribute_once(application: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that --py-files has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    folder = Folder(spark, make_scratch_folder(spark, "code"))
    archive_name = f"{package_dir.name}-{application}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.full_path()}/{archive_name}")
