"""Streaming jobs for status updates, which may be duplicated or arrive out of order.

Each stream stores deduplicated updates partitioned by job day, and recomputes the jobs affected by
a micro-batch from their full history. Late updates are therefore applied in the correct order, and
replays are idempotent.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnworks.functions.clock import EPOCH, timestamp_literal, seconds_between
from tarnworks.ledger.alerts import STUCK_JOB_TIMEOUT
from tarnworks.ledger.store import LEDGER_LAYOUT, files_of_jobs, get_latest_state
from tarnworks.operators.joins import lookup_join
from tarnworks.schemas import (
    JOB_KEY,
    JOB_KEY_SCHEMA,
    LONG,
    STATUS_UPDATE_SCHEMA,
    STRING,
    TIME,
    build_schema,
)
from tarnworks.session import materialize
from tarnworks.streaming.runner import FileStream
from tarnworks.tables.changes import overwrite_files, upsert
from tarnworks.tables.table import Table

JOB_STATE = build_schema(
    JOB_KEY_SCHEMA, status=STRING, updated_at=TIME, receipt=STRING, attempts=LONG
)
CLAIM = build_schema(
    build_schema(update_id=LONG),
    JOB_KEY_SCHEMA,
    batch_id=STRING,
    claimed_at=TIME,
    released_at=TIME,
)


class UpdateHistory:
    """Deduplicated history of the status updates received from a stream."""

    def __init__(self, spark: SparkSession, path: str):
        layout = replace(LEDGER_LAYOUT, metrics={"ts": "full", "issued_at": "full"})
        self._table = Table(spark, path, STATUS_UPDATE_SCHEMA, layout)

    def follow(
        self, stream: FileStream, write_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a status update stream. ``write_batch`` must add each batch to this history."""
        return stream.start(
            stream.read(STATUS_UPDATE_SCHEMA), write_batch, compacting=[self._table]
        )

    def add(self, batch_df: DataFrame, run_id: str) -> DataFrame:
        """Append a micro-batch's new updates and return the full history of the affected jobs."""
        candidates_df = self._table.refresh().read(files_of_jobs(self._table, batch_df))
        existing_df = lookup_join(
            candidates_df, batch_df.select(*JOB_KEY).distinct(), JOB_KEY, "left_semi"
        )
        updates_df = materialize(
            existing_df.withColumn("is_new", F.lit(False))
            .unionByName(batch_df.withColumn("is_new", F.lit(True)))
            .groupBy(*STATUS_UPDATE_SCHEMA.names)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        self._table.append(updates_df.filter("is_new"), run_id)
        return updates_df.drop("is_new")

    def event_time(self) -> datetime:
        """Return the latest ``issued_at`` received, or the epoch if the history is empty."""
        return (
            self._table.refresh().files().agg(F.max("issued_at_upper")).first()[0]
            or EPOCH
        )


class LedgerState:
    """Each job's current status, batch ID and attempt count, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._history = UpdateHistory(spark, f"{folder}/updates")
        self._jobs = Table(spark, f"{folder}/jobs", JOB_STATE, LEDGER_LAYOUT)

    def follow(self, stream: FileStream) -> StreamingQuery:
        """Start a query that maintains job state from a stream of status updates."""
        return self._history.follow(stream, self.take_in)

    def take_in(self, batch_df: DataFrame, run_id: str) -> None:
        """Upsert the latest state of each job in a micro-batch."""
        state_df = get_latest_state(self._history.add(batch_df, run_id)).selectExpr(
            *JOB_KEY,
            "status",
            "issued_at AS updated_at",
            "batch_id AS receipt",
            "attempts",
        )
        upsert(self._jobs, materialize(state_df), JOB_KEY, run_id, files_of_jobs)

    def jobs(self) -> DataFrame:
        """Return the current state of all jobs."""
        return self._jobs.refresh().read()


class StuckJobMonitor:
    """Alerts on job claims that stay IN_PROGRESS past a timeout, with state under ``folder``.

    Only open or late-released claims are stored, and a micro-batch rewrites only the files that may
    contain its jobs. Alerts are computed at read time and need no write: one fires once event time
    passes a claim's deadline, and clears if a late update shows the claim was released on time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = STUCK_JOB_TIMEOUT
    ):
        self._history = UpdateHistory(spark, f"{folder}/updates")
        self._claims = Table(spark, f"{folder}/claims", CLAIM, LEDGER_LAYOUT)
        self._stuck_after = timeout

    def follow(self, stream: FileStream) -> StreamingQuery:
        """Start a query that maintains alert state from a stream of status updates."""
        return self._history.follow(stream, self.take_in)

    def take_in(self, batch_df: DataFrame, run_id: str) -> None:
        """Recompute the stored claims for the jobs in a micro-batch."""
        updates_df = self._history.add(batch_df, run_id)

        def recompute_claims(claims_df: DataFrame) -> DataFrame:
            unaffected_df = lookup_join(
                claims_df, updates_df.select(*JOB_KEY).distinct(), JOB_KEY, "left_anti"
            )
            return unaffected_df.unionByName(self._suspect_claims(updates_df))

        if not self._claims.has_receipt(run_id):
            overwrite_files(
                self._claims,
                files_of_jobs(self._claims, updates_df),
                recompute_claims,
                run_id,
            )

    def alerts(self, now: datetime | None = None) -> DataFrame:
        """Return active alerts as of the stream's event time. Pass ``now`` for an idle stream."""
        ended_at = F.coalesce(
            "released_at", timestamp_literal(now or self._history.event_time())
        )
        deadline = F.col("claimed_at") + F.lit(self._stuck_after)
        return self._claims.refresh().read().filter(ended_at > deadline)

    def _suspect_claims(self, updates_df: DataFrame) -> DataFrame:
        """Return the claims with no subsequent update within the timeout.

        Updates are grouped into time buckets as long as the timeout. Only a bucket's last update
        can qualify, so each job is reduced to a few rows per day before the window function runs.
        """
        epoch_seconds = seconds_between(timestamp_literal(EPOCH), F.col("issued_at"))
        bucket = F.floor(epoch_seconds / int(self._stuck_after.total_seconds())).alias(
            "slot"
        )
        buckets_df = updates_df.groupBy(*JOB_KEY, bucket).agg(
            F.min("issued_at").alias("first_at"),
            F.expr("max(struct(issued_at, update_id, status, batch_id)) AS last"),
        )
        released_at = F.lead("first_at").over(
            Window.partitionBy(*JOB_KEY).orderBy("slot")
        )
        claims_df = buckets_df.select(
            *JOB_KEY, "last.*", released_at.alias("released_at")
        )
        is_released_on_time = F.col("released_at") <= F.col("issued_at") + F.lit(
            self._stuck_after
        )
        return (
            claims_df.filter(
                (F.col("status") == "IN_PROGRESS")
                & ~is_released_on_time.eqNullSafe(True)
            )
            .withColumnRenamed("issued_at", "claimed_at")
            .select(*CLAIM.names)
        )
