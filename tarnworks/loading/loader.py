"""Load steps shared by append and recovery: claim jobs, load their files and record the outcomes.

Every step persists its progress, so an interrupted run can resume. Ledger updates use optimistic
concurrency: a job is updated only if it is still in the expected state, so if two runs select the
same job, only one loads it. A missing or corrupt file fails only the jobs that reference it.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.functions.clock import timestamp_literal
from tarnworks.functions.records import has_required_values, rejection_reason
from tarnworks.ledger.store import Ledger
from tarnworks.loading.quarantine import append_or_quarantine
from tarnworks.loading.selection import with_batch_id
from tarnworks.operators.joins import lookup_join
from tarnworks.schemas import JOB_KEY, LONG, OLDEST_JOB_FIRST, STRING, build_schema
from tarnworks.session import (
    cached,
    materialize_with_metrics,
    scratch_scope,
    make_unique_name,
)
from tarnworks.sources.folders import Folder
from tarnworks.sources.landing import LandingZone
from tarnworks.sources.outputs import is_finished, read_saved, save_once
from tarnworks.sources.paths import load, read_manifests, write_manifests
from tarnworks.steps import run_in_parallel, run_with_bisection
from tarnworks.tables.lake import Lake

log = logging.getLogger(__name__)

BATCH = ("table_name", "batch_id")
BATCH_FILE = ["batch_id", "file_path"]
COUNT_COLUMNS = ("rows_loaded", "rows_rejected")
FILE_COUNTS_SCHEMA = build_schema(
    batch_id=STRING, file_path=STRING, rows_loaded=LONG, rows_rejected=LONG
)
FILE_ERROR_SCHEMA = build_schema(
    batch_id=STRING, file_path=STRING, reason=STRING, error=STRING
)


@dataclass(frozen=True)
class Loader:
    """Loads the ``ledger``'s jobs from the ``landing`` zone into the ``lake``.

    ``folder`` stores the state of each run and the compaction requests submitted by recovery.
    """

    ledger: Ledger
    lake: Lake
    landing: LandingZone
    folder: str

    @property
    def spark(self) -> SparkSession:
        """The Spark session used for loading."""
        return self.lake.spark

    def run_folder(self, run_id: str) -> str:
        """Return the folder for a run's claims, manifests, outcomes and ``failures`` report."""
        return f"{self.folder}/runs/{run_id}"

    def load(
        self,
        jobs: DataFrame,
        run_id: str,
        run_at: datetime,
        jobs_per_batch: int | None = None,
    ) -> DataFrame:
        """Execute each job's action and return one outcome row per job.

        Failed jobs include ``bad_files`` and a ``reason``: bad_param, missing_file, corrupt_file
        or batch_failed. Rerunning a ``run_id`` processes the jobs claimed by its first attempt.
        """
        folder = self.run_folder(run_id)
        selected_jobs = jobs.select(
            *JOB_KEY, "table_name", "status", "stat_desc", "action", "files"
        )
        with scratch_scope(self.spark):
            # Persist the claims before updating the ledger so that a restart picks up the same jobs.
            claims = save_once(
                with_batch_id(selected_jobs, run_id, jobs_per_batch), f"{folder}/claims"
            )
            return _LoadRun(self, run_id, run_at, folder, claims).finish()


@dataclass(frozen=True)
class _LoadRun:
    """A load run whose ``claims`` have been persisted."""

    loader: Loader
    run_id: str
    run_at: datetime
    folder: str
    claims: DataFrame

    def finish(self) -> DataFrame:
        spark = self.loader.spark
        outcomes_path = f"{self.folder}/outcomes"
        if not is_finished(spark, outcomes_path):
            save_once(self._outcomes(self._load_claims()), outcomes_path)
        outcomes = read_saved(spark, outcomes_path)
        status_updates = outcomes.selectExpr(
            *JOB_KEY,
            "status",
            "string(NULL) AS batch_id",
            "struct(stat_desc) AS expected",
        )
        failed_jobs = outcomes.filter("status = 'FAILURE'").select(
            *JOB_KEY, "table_name", "reason"
        )
        errors = self._faults_by_job().select(*JOB_KEY, "file_path", "error")
        run_in_parallel(
            spark,
            [
                lambda: self._set_status(status_updates, f"{self.run_id}:finished"),
                lambda: save_once(
                    lookup_join(failed_jobs, errors, JOB_KEY), f"{self.folder}/failures"
                ),
            ],
        )
        return outcomes

    @cached_property
    def _path_lists(self) -> str:
        return write_manifests(
            _explode_job_paths(self.claims),
            f"{self.folder}/paths",
            OLDEST_JOB_FIRST,
            BATCH,
        )

    def _load_claims(self) -> list[str]:
        """Mark the claimed jobs, load batches with no commit receipt and return committed batch IDs.

        Each table's oldest batch loads first, so no table is blocked by another's backlog. The
        remaining batches share one read and one write, then are committed sequentially. Loading
        them separately would rescan the manifests, the ledger and any landing table for each batch.
        """
        batches, _ = run_in_parallel(
            self.loader.spark, [self._mark, lambda: self._path_lists]
        )
        table_names = {batch.batch_id: batch.table_name for batch in batches}
        tables = self.loader.lake.targets(table_names)
        queues = defaultdict(list)

        def is_committed(batch_id: str) -> bool:
            return tables[batch_id].has_receipt(batch_id)

        def load_pending_batches(batch_ids: Sequence[str]) -> None:
            if pending := {
                batch_id: table_names[batch_id]
                for batch_id in batch_ids
                if not is_committed(batch_id)
            }:
                self._load_sound_jobs(pending)

        for table_name, batch_id, owns_all_jobs in sorted(batches):
            if owns_all_jobs:
                queues[table_name].append(batch_id)
            elif not is_committed(batch_id):
                log.error(
                    "%s fails, since some of its jobs were taken from it", batch_id
                )
        run_with_bisection(
            [queue[0] for queue in queues.values()], load_pending_batches
        )
        run_with_bisection(
            [batch_id for queue in queues.values() for batch_id in queue[1:]],
            load_pending_batches,
        )
        return [batch_id for batch_id in tables if is_committed(batch_id)]

    def _mark(self) -> list[Row]:
        """Mark claimed jobs in the ledger and return each batch with whether it ``owns`` all its jobs.

        Corrected jobs are set to SUCCESS before loading starts and keep their existing batch ID.
        """
        status_updates = self.claims.filter("action != 'failed'").selectExpr(
            *JOB_KEY,
            "struct(status, stat_desc) AS expected",
            "if(action = 'corrected', 'SUCCESS', 'IN_PROGRESS') AS status",
            "batch_id",
        )
        self._set_status(status_updates, f"{self.run_id}:claimed")
        jobs_to_load = self.claims.filter("action = 'loaded'").select(
            *JOB_KEY, "batch_id"
        )
        valid_jobs = jobs_to_load.join(
            self._faults_by_job(), list(JOB_KEY), "left_anti"
        )
        owns_all_jobs = F.expr(
            "bool_and(status <=> 'IN_PROGRESS' AND stat_desc <=> batch_id) AS owns"
        )
        job_states = valid_jobs.join(
            self.loader.ledger.jobs_near(jobs_to_load), list(JOB_KEY)
        )
        return job_states.groupBy(*BATCH).agg(owns_all_jobs).collect()

    def _load_sound_jobs(self, batches: Mapping[str, str]) -> None:
        """Load the batches, excluding jobs with unreadable files and retrying as more are found."""
        self._note_faults(self.loader.landing.faults(self._listed(batches)))
        while True:
            self._withdraw_faulty_jobs()
            manifest_files = self._listed(batches)
            try:
                return self._append(manifest_files, batches)
            except Exception as exc:
                if not self._note_faults(
                    self.loader.landing.faults(manifest_files, exc)
                ):
                    raise

    def _listed(self, batches: Mapping[str, str]) -> DataFrame:
        """Return the files in the batch manifests, with the number of valid jobs referencing each."""
        manifest_entries = read_manifests(self.loader.spark, self._path_lists, BATCH)
        excluded_entries = _explode_job_paths(self._faulty_jobs()).selectExpr(
            *manifest_entries.columns, "-1 AS jobs"
        )
        return (
            manifest_entries.selectExpr("*", "1 AS jobs")
            .union(excluded_entries)
            .filter(F.col("batch_id").isin(list(batches)))
            .groupBy(*BATCH, "file_path")
            .agg(F.sum("jobs").alias("listing_jobs"))
            .filter("listing_jobs > 0")
        )

    def _append(self, manifest_files: DataFrame, batches: Mapping[str, str]) -> None:
        """Append the records, saving row counts first so a restart need not reread committed batches."""
        observation = Observation()
        rejected_ids_expr = "collect_set(if(rows_rejected > 0, batch_id, NULL)) AS ids"
        with cached(self.loader.landing.read(manifest_files)) as records:
            counts = records.groupBy(BATCH_FILE).agg(
                F.count_if(has_required_values()).alias("rows_loaded"),
                F.count_if(~has_required_values()).alias("rows_rejected"),
            )
            self._note(
                "file_counts", counts.observe(observation, F.expr(rejected_ids_expr))
            )
            # A file referenced by several jobs is loaded once per job.
            job_records = records.withColumn(
                "job_no", F.expr("explode(sequence(1, listing_jobs))")
            )
            flagged_records = job_records.withColumn("reason", rejection_reason())
            append_or_quarantine(
                self.loader.lake, flagged_records, batches, observation.get["ids"]
            )

    def _note_faults(self, file_errors: DataFrame | None) -> bool:
        """Persist file read errors and return whether there were any."""
        if file_errors is None:
            return False
        errors, (error_count,) = materialize_with_metrics(
            file_errors.select(FILE_ERROR_SCHEMA.names), F.count("*")
        )
        if error_count:
            self._note("faults", errors)
            log.error(
                "%d listed files can't be read; see %s/failures",
                error_count,
                self.folder,
            )
        return error_count > 0

    def _withdraw_faulty_jobs(self) -> None:
        """Fail jobs with unreadable files and restore their previous receipts.

        This must run before the batch commits, or its receipt would make them appear loaded.
        """
        if Folder(self.loader.spark, self.folder).has("faults"):
            self._set_status(
                self._faulty_jobs().selectExpr(
                    *JOB_KEY,
                    "struct(batch_id AS stat_desc) AS expected",
                    "'FAILURE' AS status",
                    "stat_desc AS restored_receipt",
                )
            )

    def _faults_by_job(self) -> DataFrame:
        return lookup_join(
            _explode_job_paths(self.claims),
            self._notes("faults", FILE_ERROR_SCHEMA),
            BATCH_FILE,
            "inner",
        )

    def _faulty_jobs(self) -> DataFrame:
        return self.claims.join(self._faults_by_job(), list(JOB_KEY), "left_semi")

    def _outcomes(self, committed_batch_ids: Sequence[str]) -> DataFrame:
        file_counts = self._notes("file_counts", FILE_COUNTS_SCHEMA)
        job_counts = (
            lookup_join(
                _explode_job_paths(self.claims), file_counts, BATCH_FILE, "inner"
            )
            .groupBy(*JOB_KEY)
            .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
        )
        # missing_file takes precedence over corrupt_file and sorts after it, so max() selects it.
        job_errors = (
            self._faults_by_job()
            .groupBy(*JOB_KEY)
            .agg(
                F.max("reason").alias("fault"),
                F.collect_set("file_path").alias("bad_files"),
            )
        )
        is_uncommitted = F.expr("action = 'loaded'") & ~F.col("batch_id").isin(
            committed_batch_ids
        )
        job_failure_reason = F.expr("if(action = 'failed', 'bad_param', fault)")
        reason = F.coalesce(job_failure_reason, F.when(is_uncommitted, "batch_failed"))
        return (
            self.claims.join(job_counts, list(JOB_KEY), "left")
            .join(job_errors, list(JOB_KEY), "left")
            .withColumn("reason", reason)
            .selectExpr(
                *JOB_KEY,
                "table_name",
                "nvl2(reason, 'failed', action) AS action",
                "nvl2(reason, 'FAILURE', 'SUCCESS') AS status",
                "reason",
                "sort_array(coalesce(bad_files, array())) AS bad_files",
                *[
                    f"nvl2(reason, 0, coalesce({name}, 0)) AS {name}"
                    for name in COUNT_COLUMNS
                ],
                "stat_desc AS earlier_receipt",
                "nvl2(fault, stat_desc, coalesce(batch_id, stat_desc)) AS stat_desc",
            )
        )

    def _set_status(self, updates: DataFrame, step: str | None = None) -> None:
        self.loader.ledger.set_status(
            updates.withColumn("issued_at", timestamp_literal(self.run_at)), step
        )

    def _note(self, kind: str, file_metadata: DataFrame) -> None:
        file_metadata.write.parquet(f"{self.folder}/{kind}/{make_unique_name()}")

    def _notes(self, kind: str, schema: StructType) -> DataFrame:
        """Read the file metadata saved by all attempts, deduplicated by batch and file path."""
        metadata_folder = Folder(self.loader.spark, f"{self.folder}/{kind}")
        paths = [f"{metadata_folder.path}/{name}" for name in metadata_folder.names()]
        # When there is no metadata, the constant false filter lets Spark optimize away joins with it.
        file_metadata = load(self.loader.spark, paths, schema).filter(
            F.lit(bool(paths))
        )
        return file_metadata.dropDuplicates(BATCH_FILE)


def _explode_job_paths(claims: DataFrame) -> DataFrame:
    """Return one row per distinct file path for each job to load."""
    return claims.filter("action = 'loaded'").selectExpr(
        *JOB_KEY, *BATCH, "explode(array_distinct(files.file_path)) AS file_path"
    )
