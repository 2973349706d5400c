"""Spark session setup and checkpoint storage for data that must survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# In local mode, runtime is dominated by planning, codegen and plan descriptions for short queries.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet pages have their own checksums, so local and mounted folders need no .crc sidecar files.
NO_CHECKSUM_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_scope: ContextVar[list[str] | None] = ContextVar("scope", default=None)


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and experiments."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tarnworks")
    return builder.config(map=LOCAL_SETTINGS | dict(settings or {})).getOrCreate()


def get_job_session() -> SparkSession:
    """Return the active or spark-submit session, falling back to a local one."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return get_local_session()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tarnworks-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_name() -> str:
    """Generate a random file or folder name to avoid collisions between attempts."""
    return uuid.uuid4().hex[:16]


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tarnworks/{prefix}-{make_unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the folders that `materialize` creates within the block and delete them on exit."""
    scratch_folders: list[str] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet and read them back to truncate lineage.

    Spark then knows the table's size when planning a join, so it can broadcast a small table
    without shuffling the other side first.
    """
    folder = make_scratch_folder(rows.sparkSession, "rows")
    if (scratch_folders := _scope.get()) is not None:
        scratch_folders.append(folder)
    rows.write.options(**NO_CHECKSUM_SETTINGS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and return them with the aggregate metrics observed during the write."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in named_metrics.items()]
        )
    )
    values = observation.get
    return materialized, [values[name] for name in named_metrics]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block, preserving lineage so lost partitions can be recomputed.

    The cache is populated eagerly so Spark plans queries in the block using the actual data size.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
