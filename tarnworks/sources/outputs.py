"""Idempotent writes that let a restarted job reuse its committed outputs.

Each attempt writes to its own subfolder, and a success marker then records the committed attempt.
Nothing is overwritten, and partial output is never read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnworks.session import make_unique_name
from tarnworks.sources.folders import Folder

SUCCESS_MARKER = "finished.json"


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a success marker."""
    return Folder(spark, folder).has(SUCCESS_MARKER)


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None], **metadata
) -> str:
    """Call ``write_fn`` with a new path unless already committed; return the committed path."""
    output = Folder(spark, folder)
    attempt = f"attempt-{make_unique_name()}"
    if not output.has(SUCCESS_MARKER):
        write_fn(f"{folder}/{attempt}")
    return f"{folder}/{output.settle(SUCCESS_MARKER, {'attempt': attempt, **metadata})['attempt']}"


def save_once(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet unless already committed; return the committed rows."""
    spark = rows.sparkSession
    path = write_once(spark, folder, rows.write.parquet, schema=rows.schema.jsonValue())
    return spark.read.schema(rows.schema).parquet(path)


def read_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows that `save_once` wrote to ``folder``."""
    marker = Folder(spark, folder).read(SUCCESS_MARKER)
    schema = StructType.fromJson(marker["schema"])
    return spark.read.schema(schema).parquet(f"{folder}/{marker['attempt']}")
