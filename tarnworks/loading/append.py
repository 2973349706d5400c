"""Incremental loading of newly arrived data."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tarnworks.functions.clock import format_stamp
from tarnworks.loading.loader import Loader
from tarnworks.loading.selection import (
    get_append_backlog,
    make_append_run_id,
    select_oldest_jobs,
    with_action,
)
from tarnworks.plans.bounds import APPEND_LOOKBACK
from tarnworks.sources.folders import Folder
from tarnworks.tables.lake import Lake

JOBS_PER_BATCH = 2000


def append_pending_jobs(
    loader: Loader,
    run_at: datetime,
    tables: Sequence[str] | None = None,
    jobs_per_batch: int = JOBS_PER_BATCH,
    limit: int | None = None,
) -> DataFrame:
    """Load pending jobs that are up to a day old, and return each job's outcome.

    With a ``limit``, only the oldest ``limit`` jobs per table and database are loaded, and the rest
    are deferred to the next run. Calling it again with the same ``run_at`` resumes the same run.
    """
    jobs = loader.ledger.jobs(format_stamp(run_at - APPEND_LOOKBACK))
    pending_jobs = get_append_backlog(jobs, loader.lake.registry(tables), run_at)
    selected_jobs = (
        pending_jobs if limit is None else select_oldest_jobs(pending_jobs, limit)
    )
    run_id = make_append_run_id(run_at, tables)
    return loader.load(with_action(selected_jobs), run_id, run_at, jobs_per_batch)


def append_untracked_batches(
    lake: Lake, df: DataFrame, batch_tables: Mapping[str, str], folder: str
) -> None:
    """Append batches that the ledger doesn't track, then write success markers to ``folder``.

    ``batch_tables`` maps each ``batch_id`` in ``df`` to its table. A restart skips batches based on
    the table's commit receipt, not the marker, as only the receipt is atomic with the data.
    """
    lake.append(df, batch_tables)
    marker_folder = Folder(lake.spark, folder)
    for batch_id, table_name in batch_tables.items():
        marker_folder.settle(
            f"{batch_id}.json", {"table_name": table_name, "status": "SUCCESS"}
        )
