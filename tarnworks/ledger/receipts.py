"""Match jobs to commits using the batch ID that a load records in both.

Job status alone doesn't show whether data was committed, because a load can fail between the
commit and the status update. A matching batch ID in a snapshot confirms the commit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.operators.joins import lookup_join

BATCH_KEY = ("table_name", "batch_id")


def snapshot_batch_id() -> Column:
    """Return the batch ID from a snapshot summary, or null if it is missing or empty."""
    return F.expr("nullif(try_element_at(summary, 'batch_id'), '')")


def committed_batches(snapshots: DataFrame) -> DataFrame:
    """Return the commit count, first commit and latest commit time per table and batch ID."""
    return (
        snapshots.withColumn("batch_id", snapshot_batch_id())
        .filter("batch_id IS NOT NULL")
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("commits"),
            F.min(F.struct("committed_at", "snapshot_id")).alias("first"),
            F.max("committed_at").alias("last_committed_at"),
        )
        .select(
            *BATCH_KEY,
            "commits",
            "first.snapshot_id",
            "first.committed_at",
            "last_committed_at"
        )
    )


def join_committed_batches(
    jobs: DataFrame, snapshots: DataFrame, how: str = "left"
) -> DataFrame:
    """Join jobs to `committed_batches` on the table name and the batch ID in ``stat_desc``."""
    batches = committed_batches(snapshots).withColumnRenamed("batch_id", "stat_desc")
    return lookup_join(jobs, batches, ["table_name", "stat_desc"], how)
