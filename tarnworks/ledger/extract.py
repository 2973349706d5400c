"""Combine the ledgers of several databases into one table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.functions.clock import parse_stamp
from tarnworks.ledger.store import Ledger
from tarnworks.schemas import JOB_KEY
from tarnworks.sources.ledgers import combine_sources
from tarnworks.sources.outputs import save_once

# stat_desc may contain a long error message; a batch ID never exceeds this many characters.
MAX_BATCH_ID_LENGTH = 4000


def extract_ledgers(
    spark: SparkSession, sources: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write the jobs from all ``sources`` to a ledger in ``folder`` and return a summary per job.

    Jobs with invalid timestamps are kept and also written to ``folder/invalid_stamps``.
    ``shared_key`` flags jobs whose key also occurs in another database.
    """
    ledger = Ledger.of(combine_sources(spark, sources), f"{folder}/ledger")
    jobs = ledger.jobs().withColumn("job_time", parse_stamp(F.col("ts")))
    save_once(
        jobs.filter("job_time IS NULL").drop("job_time"), f"{folder}/invalid_stamps"
    )
    # Keys are unique within a database, so each window partition has at most one row per source.
    key_window = Window.partitionBy("k_1", "k_2", "k_3", "ts")
    return jobs.select(
        *JOB_KEY,
        "table_name",
        "status",
        "job_time",
        F.expr(f"nullif(left(stat_desc, {MAX_BATCH_ID_LENGTH}), '') AS receipt"),
        (F.count("*").over(key_window) > 1).alias("shared_key"),
    )
