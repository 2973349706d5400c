"""Read files by explicit path, and read and write file manifests."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.schemas import STRING, build_schema
from tarnworks.sources.outputs import write_once

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def load(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Scan files or folders, treating ``paths`` as literals rather than glob patterns.

    By default, Spark uses one listing task per file or subfolder, up to 10,000. Unless already
    configured, the session's listing parallelism is set to a few tasks per core.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_PARALLELISM_KEY, LISTING_TASKS_PER_CORE * cores)
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    reader = spark.read.format(file_format).schema(schema)
    reader = reader.options(
        ignoreMissingFiles="false", ignoreCorruptFiles="false", **options
    )
    return reader.load(escaped_paths)


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list each file's path, modificationTime and length without reading it."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return load(spark, folders, schema, "binaryFile", recursiveFileLookup="true").drop(
        "content"
    )


def collect_file_paths(files: DataFrame) -> list[str]:
    """Collect distinct ``file_path`` values to the driver, which needs them to plan a scan."""
    return sorted(set(files.select("file_path").toArrow()["file_path"].to_pylist()))


def read_files(
    files: DataFrame, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read each distinct file in ``files.file_path``, failing if any is missing."""
    return load(files.sparkSession, collect_file_paths(files), schema, file_format)


def decode_path(uri: str = "_metadata.file_path") -> Column:
    """Decode the URL-encoded path that Spark reports for a scanned file."""
    return _normalize_file_uri(F.expr(f"url_decode(replace({uri}, '+', '%2B'))"))


def qualify_path(spark: SparkSession, path: Column) -> Column:
    """Fully qualify an absolute path and collapse // and /./ to match `decode_path` output."""
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/")
    no_host_pattern = f"^({default_fs.partition(':')[0]}:(//)?)?/(?!/)"
    qualified = _normalize_file_uri(
        F.regexp_replace(path, no_host_pattern, f"{default_fs}/")
    )
    return F.regexp_replace(qualified, r"(?<![:/])/(\.?/)+", "/")


def write_manifests(
    files: DataFrame,
    folder: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> str:
    """Write one text manifest of ``file_path`` values per partition and return the output path.

    A manifest may span several files; reading them in name order preserves ``order_by``. Paths
    that can't be written as a plain line are encoded as single-element JSON arrays.
    """
    needs_escaping = F.col("file_path").rlike(r'^$|^\["|[\r\n]')
    line = F.when(needs_escaping, F.to_json(F.array("file_path"))).otherwise(
        F.col("file_path")
    )
    lines = (
        files.filter("file_path IS NOT NULL")
        .orderBy(*partition_by, *order_by)
        .select(*partition_by, line)
    )
    return write_once(
        files.sparkSession, folder, lines.write.partitionBy(*partition_by).text
    )


def read_manifests(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the non-empty manifest lines at ``path`` as ``file_path``, with partition columns."""
    schema = build_schema(file_path=STRING, **dict.fromkeys(partition_by, STRING))
    lines = load(spark, [path], schema, "text").filter("file_path != ''")
    unescaped_path = F.when(
        F.col("file_path").startswith('["'), F.get_json_object("file_path", "$[0]")
    )
    return lines.withColumn("file_path", F.coalesce(unescaped_path, "file_path"))


def read_from_manifest(
    spark: SparkSession, manifest_path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the files listed in a manifest, adding each row's source ``file_path``."""
    rows = read_files(read_manifests(spark, manifest_path), schema, file_format)
    return rows.withColumn("file_path", decode_path())


def _normalize_file_uri(path: Column) -> Column:
    return F.replace(path, F.lit("file:///"), F.lit("file:/"))
