"""The ledger table, partitioned by database and job date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.clock import timestamp_literal
from tarnworks.functions.numbers import MIB
from tarnworks.operators.joins import lookup_join
from tarnworks.plans.filters import in_range
from tarnworks.plans.layout import Layout, identity, truncate
from tarnworks.schemas import JOB_SCHEMA, JOB_KEY
from tarnworks.session import materialize
from tarnworks.sources.outputs import save_once
from tarnworks.tables.changes import insert_if_absent, rewrite_files
from tarnworks.tables.table import Table

# The job date is the first eight characters of ts. Status updates are copy-on-write, so files
# are kept small and each covers a separate time range within the day.
LEDGER_LAYOUT = Layout(
    (identity("conn_id"), truncate("ts", 8)),
    sort_by=("ts", "k_1", "k_2", "k_3"),
    required=JOB_KEY,
    target_file_bytes=16 * MIB,
    default_metrics="none",
    metrics={"ts": "full"},
)


def files_of_jobs(table: Table, keys: DataFrame) -> DataFrame:
    """Return the files of a `LEDGER_LAYOUT` table that may contain ``keys``, pruned by minute."""
    return table.files_near(keys, ts=F.expr("left(ts, 12)"))


class Ledger:
    """Table of load jobs from all databases. Each update rewrites files in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, JOB_SCHEMA, LEDGER_LAYOUT)

    @classmethod
    def of(cls, jobs: DataFrame, path: str) -> "Ledger":
        """Open the ledger at ``path``, initializing it with ``jobs`` if it is new."""
        ledger = cls(jobs.sparkSession, path)
        if ledger.table.is_new:
            ledger.table.append(jobs, "initial_jobs")
        return ledger

    def add(self, jobs: DataFrame) -> None:
        """Insert jobs with new keys. Existing jobs keep their status and batch ID."""
        insert_if_absent(self.table, jobs, JOB_KEY)

    def jobs(self, ts_from: str = "", ts_to: str | None = None) -> DataFrame:
        """Read the current jobs in a timestamp range, scanning only the matching date partitions."""
        return self.table.refresh().scan(in_range("ts", ts_from, ts_to))

    def jobs_near(self, keys: DataFrame) -> DataFrame:
        """Read the current jobs from only the files that may contain the job ``keys``."""
        return self.table.refresh().read(files_of_jobs(self.table, keys))

    def set_status(self, changes: DataFrame, step: str | None = None) -> None:
        """Apply at most one change per job via `apply_changes`. Idempotent if ``step`` is given."""
        if not self.table.has_receipt(step):
            files = files_of_jobs(self.table, changes)
            rewrite_files(
                self.table, files, None, step, lambda jobs: apply_changes(jobs, changes)
            )

    def release(self, stuck_jobs: DataFrame, issued_at: datetime) -> None:
        """Set ``stuck_jobs`` to their ``suggested_status``, unless they changed since the alert."""
        changes = stuck_jobs.selectExpr(
            *JOB_KEY,
            "suggested_status AS status",
            "string(NULL) AS batch_id",
            "named_struct('status', 'IN_PROGRESS', 'updated_at', updated_at) AS expected",
        )
        self.set_status(changes.withColumn("issued_at", timestamp_literal(issued_at)))

    def merge_updates(self, updates: DataFrame, report_folder: str) -> DataFrame:
        """Merge updates newer than each job's ``updated_at`` and return the net changes.

        Updates for unknown jobs are saved to ``report_folder``. The merge is idempotent.
        """
        updates = updates.distinct()
        jobs = self.jobs_near(updates)
        save_once(
            lookup_join(updates, jobs.select(*JOB_KEY), JOB_KEY, "left_anti"),
            report_folder,
        )
        changes = materialize(get_unapplied_changes(jobs, updates))
        if not changes.isEmpty():
            self.set_status(changes)
        return changes


def get_latest_state(updates: DataFrame) -> DataFrame:
    """Return each job's latest status and latest non-null batch ID from deduplicated ``updates``."""
    return (
        updates.groupBy(*JOB_KEY)
        .agg(
            F.expr("max(struct(issued_at, update_id, status)) AS last"),
            F.expr(
                "max(struct(issued_at, update_id, batch_id)) FILTER (WHERE batch_id IS NOT NULL)"
            ).alias("last_receipt"),
            F.count("*").alias("updates"),
            F.expr("count_if(status = 'IN_PROGRESS') AS attempts"),
        )
        .select(
            *JOB_KEY,
            "last.status",
            "last_receipt.batch_id",
            "last.issued_at",
            "updates",
            "attempts",
        )
    )


def get_unapplied_changes(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `get_latest_state` for the deduplicated ``updates`` not yet applied to ``jobs``."""
    matched_updates = lookup_join(
        updates, jobs.select(*JOB_KEY, "updated_at"), JOB_KEY, "inner"
    )
    return get_latest_state(
        matched_updates.filter("updated_at IS NULL OR issued_at > updated_at")
    )


def apply_changes(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``jobs`` updated with the ``status``, ``batch_id`` and ``issued_at`` in ``changes``.

    A null ``batch_id`` preserves the job's existing batch ID. If ``restored_receipt`` is supplied
    instead, it overwrites the batch ID even when null. An optional ``expected`` struct makes each
    change a compare-and-set: it applies only if its fields match the job's columns of the same name.
    """
    change = F.struct(*[name for name in changes.columns if name not in JOB_KEY]).alias(
        "change"
    )
    joined = jobs.join(changes.select(*JOB_KEY, change), list(JOB_KEY), "left")
    if "expected" in changes.columns:
        current_values = F.struct(*changes.schema["expected"].dataType.names)
        matches_expected = F.col("change.expected").eqNullSafe(current_values)
        joined = joined.withColumn("change", F.when(matches_expected, F.col("change")))
    if "restored_receipt" in changes.columns:
        batch_id = F.nvl2("change", "change.restored_receipt", "stat_desc")
    else:
        batch_id = F.coalesce("change.batch_id", "stat_desc")
    updated_jobs = joined.withColumns(
        {
            "status": F.coalesce("change.status", "status"),
            "stat_desc": batch_id,
            "updated_at": F.coalesce("change.issued_at", "updated_at"),
        }
    )
    return updated_jobs.select(*jobs.columns)
