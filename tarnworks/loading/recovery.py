"""Reload failed and stale jobs, skipping those whose commit receipt shows they are already loaded.

``snapshots`` holds commits from an external catalog. They are treated as commit receipts in
addition to the lake's own snapshots.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import format_stamp
from tarnworks.loading.loader import Loader
from tarnworks.loading.selection import (
    RECOVERY_LIMIT,
    select_oldest_jobs,
    get_recovery_backlog,
    with_action,
)
from tarnworks.maintenance.requests import (
    CompactionRequestQueue,
    build_compaction_requests,
)
from tarnworks.operators.joins import union_all
from tarnworks.plans.bounds import (
    RECOVERY_HOUR,
    SNAPSHOT_RETENTION,
    RecoveryBounds,
    make_override_suffix,
)
from tarnworks.sources.folders import Folder
from tarnworks.sources.outputs import is_finished, read_saved, save_once

log = logging.getLogger(__name__)

MAX_ITERATIONS = 10


@dataclass(frozen=True)
class Recovery:
    """A recovery run. Retries reuse the time bounds and tables persisted by the first attempt."""

    loader: Loader
    snapshots: DataFrame | None
    name: str
    run_at: datetime
    bounds: RecoveryBounds
    tables: Sequence[str]

    @classmethod
    def prepare(
        cls,
        loader: Loader,
        run_date: date,
        run_hour: int = RECOVERY_HOUR,
        tables: Sequence[str] | None = None,
        start: str | None = None,
        end: str | None = None,
        snapshots: DataFrame | None = None,
    ) -> "Recovery":
        """Prepare the daily recovery, or a manual one if ISO ``start`` and ``end`` times are given."""
        run_at = datetime.combine(run_date, time(run_hour))
        if start is None and end is None:
            bounds = RecoveryBounds.scheduled(run_at)
        else:
            bounds = RecoveryBounds.manual(run_at, start, end)
        name = f"{run_date:%Y%m%d}{make_override_suffix(tables, start, end)}"
        plan = Folder(loader.spark, loader.run_folder(f"recovery_{name}")).settle(
            "plan.json",
            {"bounds": asdict(bounds), "tables": loader.lake.chosen(tables)},
        )
        saved_bounds = RecoveryBounds(**plan["bounds"])
        return cls(loader, snapshots, name, run_at, saved_bounds, plan["tables"])

    def backlog(self) -> DataFrame:
        """Return the jobs that still need recovery."""
        jobs = self.loader.ledger.jobs(self.bounds.ts_from, self.bounds.ts_to)
        return get_recovery_backlog(
            jobs, self.loader.lake.registry(self.tables), self.bounds
        )

    def run(self, jobs_per_batch: int | None = None) -> DataFrame:
        """Process the entire backlog, request compaction and return each job's outcome.

        ``unverified`` flags reloaded jobs whose previous receipt may have expired before this run.
        """
        outcomes = self._load(self.backlog(), f"recovery_{self.name}", jobs_per_batch)
        self._request_compaction(outcomes)
        is_past_retention = F.col("ts") < format_stamp(self.run_at - SNAPSHOT_RETENTION)
        is_reloaded = F.expr(
            "action = 'loaded' AND coalesce(earlier_receipt, '') != ''"
        )
        return outcomes.withColumn("unverified", is_reloaded & is_past_retention)

    def run_in_loops(
        self, limit: int = RECOVERY_LIMIT, last_loop: int = MAX_ITERATIONS
    ) -> DataFrame:
        """Process the backlog in iterations of up to ``limit`` jobs per table and database.

        Continue while any table both reaches its limit and loads at least one job. Write an alert
        if more iterations are needed after ``last_loop``. Return a summary per iteration and table.
        """
        spark = self.loader.spark
        summaries = []
        outcomes = []
        for iteration in range(last_loop + 1):
            run_id = f"recovery_{self.name}_loop{iteration}"
            folder = self.loader.run_folder(run_id)
            if not is_finished(spark, f"{folder}/summary"):
                job_outcomes = self._load(
                    select_oldest_jobs(self.backlog(), limit), run_id
                )
                save_once(
                    _summarise_iteration(
                        job_outcomes, self.backlog(), iteration, limit
                    ),
                    f"{folder}/summary",
                )
            summaries.append(read_saved(spark, f"{folder}/summary"))
            outcomes.append(read_saved(spark, f"{folder}/outcomes"))
            if summaries[-1].filter("has_more AND loaded > 0").isEmpty():
                break
        else:
            save_once(
                summaries[-1].filter("has_more OR remaining > 0"),
                f"{folder}/backlog_alert",
            )
            log.error(
                "recovery %s needs more than loop %d; see %s",
                self.name,
                last_loop,
                folder,
            )
        self._request_compaction(union_all(outcomes))
        return union_all(summaries)

    def _load(
        self, jobs: DataFrame, run_id: str, jobs_per_batch: int | None = None
    ) -> DataFrame:
        commits = self.loader.lake.snapshots()
        if self.snapshots is not None:
            commits = commits.unionByName(self.snapshots)
        return self.loader.load(
            with_action(jobs, commits), run_id, self.run_at, jobs_per_batch
        )

    def _request_compaction(self, outcomes: DataFrame) -> None:
        loaded_jobs = outcomes.filter("action = 'loaded'")
        registry = self.loader.lake.registry()
        requests = build_compaction_requests(
            loaded_jobs, registry, f"reprocess_{self.name}"
        )
        CompactionRequestQueue(self.loader.spark, self.loader.folder).submit(requests)


def _summarise_iteration(
    outcomes: DataFrame, backlog: DataFrame, iteration: int, limit: int
) -> DataFrame:
    actions = ("corrected", "failed", "loaded")
    database_counts = outcomes.groupBy("table_name", "conn_id").agg(
        F.count("*").alias("taken"),
        *[F.count_if(F.col("action") == action).alias(action) for action in actions],
    )
    table_counts = database_counts.groupBy("table_name").agg(
        *[F.sum(action).alias(action) for action in actions],
        (F.max("taken") >= limit).alias("has_more"),
    )
    backlog_counts = backlog.groupBy("table_name").agg(F.count("*").alias("remaining"))
    summary = table_counts.join(backlog_counts, "table_name", "left").fillna(
        0, ["remaining"]
    )
    return summary.select(F.lit(iteration).alias("loop_no"), "*")
