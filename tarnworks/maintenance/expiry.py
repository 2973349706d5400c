"""Snapshot expiry. Lists the files that no retained snapshot references, without deleting them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import timestamp_literal
from tarnworks.ledger.receipts import BATCH_KEY, snapshot_batch_id
from tarnworks.operators.joins import lookup_join
from tarnworks.plans.bounds import SNAPSHOT_RETENTION, validate_retention
from tarnworks.session import materialize
from tarnworks.sources.outputs import save_once
from tarnworks.steps import run_in_parallel


def with_expiry_flags(
    snapshots: DataFrame, run_at: datetime, retention: timedelta = SNAPSHOT_RETENTION
) -> DataFrame:
    """Flag whether each snapshot ``expires`` and whether it ``frees`` the files it removed.

    A table's latest snapshot never expires. A removed file is only referenced by snapshots before
    the one that removed it, so files removed by the oldest retained snapshot can be deleted too.
    """
    validate_retention(retention)
    commit_order = F.struct("committed_at", "snapshot_id")
    within_retention = F.col("committed_at") >= timestamp_literal(run_at - retention)
    oldest_retained = snapshots.groupBy("table_name").agg(
        F.coalesce(
            F.min(F.when(within_retention, commit_order)), F.max(commit_order)
        ).alias("first_kept")
    )
    return (
        lookup_join(snapshots, oldest_retained, ["table_name"])
        .withColumn("expires", commit_order < F.col("first_kept"))
        .withColumn("frees", commit_order <= F.col("first_kept"))
        .drop("first_kept")
    )


def expire_snapshots(
    snapshots: DataFrame,
    files: DataFrame,
    run_at: datetime,
    folder: str,
    retention: timedelta = SNAPSHOT_RETENTION,
) -> DataFrame:
    """List retained snapshots and unreferenced files in ``folder``; return a per-table summary."""
    flagged = materialize(with_expiry_flags(snapshots, run_at, retention))
    removal_keys = flagged.filter("frees").selectExpr(
        "table_name", "snapshot_id AS removed_snapshot_id"
    )
    unreferenced_files = lookup_join(
        files.filter("removed_snapshot_id IS NOT NULL"),
        removal_keys,
        removal_keys.columns,
        "left_semi",
    )
    retained_snapshots = flagged.filter("NOT expires").select(*snapshots.columns)
    freed_files, _ = run_in_parallel(
        snapshots.sparkSession,
        [
            lambda: save_once(unreferenced_files, f"{folder}/freed_files"),
            lambda: save_once(retained_snapshots, f"{folder}/kept_snapshots"),
        ],
    )
    freed_totals = freed_files.groupBy("table_name").agg(
        F.count("*").alias("freed_files"),
        F.sum("file_size_in_bytes").alias("freed_bytes"),
    )
    return (
        flagged.withColumn("batch_id", snapshot_batch_id())
        .groupBy(*BATCH_KEY)
        .agg(
            F.expr("count_if(expires) AS expired"),
            F.expr("count_if(NOT expires) AS kept"),
            F.expr("min(committed_at) FILTER (WHERE NOT expires) AS kept_since"),
        )
        .groupBy("table_name")
        .agg(
            F.sum("expired").alias("expired_snapshots"),
            F.sum("kept").alias("kept_snapshots"),
            F.min("kept_since").alias("oldest_kept_at"),
            F.expr("count_if(batch_id IS NOT NULL AND kept = 0) AS receipts_lost"),
        )
        .join(freed_totals, "table_name", "left")
        .fillna(0, ["freed_files", "freed_bytes"])
    )
