"""Nightly maintenance: daily compaction, snapshot expiry, recovery and orphan file detection.

The steps run sequentially. Expiry follows compaction, which makes the most files obsolete. Orphan
detection runs last, once all of the run's writes have finished.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.catalog.export import list_storage_files
from tarnworks.catalog.partitions import filter_live_files
from tarnworks.functions.clock import (
    DAY,
    HOUR,
    hour_number,
    start_of_day,
    timestamp_literal,
)
from tarnworks.loading.loader import Loader
from tarnworks.loading.quarantine import get_quarantine_table
from tarnworks.loading.recovery import Recovery
from tarnworks.maintenance.compaction import binpack, compact_day, compact_range
from tarnworks.maintenance.expiry import with_expiry_flags
from tarnworks.maintenance.orphans import find_orphan_files, write_orphan_deletion_list
from tarnworks.maintenance.requests import CompactionRequestQueue
from tarnworks.operators.joins import union_all
from tarnworks.plans.bounds import (
    RECOVERY_HOUR,
    SNAPSHOT_RETENTION,
    RecoveryBounds,
    make_override_suffix,
)
from tarnworks.sources.folders import Folder
from tarnworks.sources.outputs import save_once
from tarnworks.tables.table import Table

EXPIRY_HOUR, ORPHAN_SWEEP_HOUR = 3, 5


def plan_nightly_maintenance(
    registry: DataFrame,
    files: DataFrame,
    snapshots: DataFrame,
    jobs: DataFrame,
    listing: DataFrame,
    run_date: date,
    folder: str,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Write the compaction, expiry, recovery and orphan file plans; return item counts per table.

    The steps run sequentially in that order. A restart reuses the plans already written and
    resumes from the first missing one.
    """
    if tables is not None:
        registry = registry.filter(F.col("table_name").isin(list(tables)))
    midnight = start_of_day(run_date)
    is_previous_day = F.col("ts_hour").between(
        hour_number(midnight - DAY), hour_number(midnight) - 1
    )
    daily_tables = registry.filter("table_group = 'daily'")
    flagged_snapshots = with_expiry_flags(snapshots, midnight + EXPIRY_HOUR * HOUR)
    steps = {
        "compaction_files": filter_live_files(files)
        .filter(is_previous_day)
        .join(daily_tables, "table_name", "semi"),
        "expired_snapshots": flagged_snapshots.filter("expires").select(
            *snapshots.columns
        ),
        "recovery_jobs": jobs.filter(
            RecoveryBounds.scheduled(midnight + RECOVERY_HOUR * HOUR).takes()
        ),
        "orphan_files": find_orphan_files(
            listing, files, midnight + ORPHAN_SWEEP_HOUR * HOUR
        ),
    }

    run_folder = f"{folder}/{run_date}{make_override_suffix(tables)}"
    entries = [registry.select("table_name")]
    for step, plan in steps.items():
        saved_plan = save_once(
            plan.join(registry, "table_name", "semi"), f"{run_folder}/{step}"
        )
        entries.append(saved_plan.select("table_name", F.lit(step).alias("step")))
    counts = [F.count_if(F.col("step") == step).alias(step) for step in steps]
    return union_all(entries).groupBy("table_name").agg(*counts)


def run_nightly_maintenance(loader: Loader, run_date: date) -> DataFrame:
    """Run nightly maintenance on the stored tables and return the files that are safe to delete.

    Files removed by a commit are retained until that commit expires. A restart resumes from the
    first incomplete step. No files are deleted.
    """
    spark = loader.spark
    lake = loader.lake
    midnight = start_of_day(run_date)

    steps = {
        "compaction": lambda: compact_day(lake, None, (run_date - DAY).isoformat()),
        "recovery": lambda: Recovery.prepare(loader, run_date).run_in_loops(),
        "compaction_of_recovered": lambda: CompactionRequestQueue(
            spark, loader.folder
        ).work_off(lake),
        "ledger": lambda: compact_range(
            loader.ledger.table, None, None, rewrite_all=False
        ),
        "quarantine": lambda: binpack(get_quarantine_table(lake)),
    }
    checkpoints = Folder(spark, f"{loader.folder}/nights/{run_date}")
    for name, step in steps.items():
        if not checkpoints.has(f"{name}.json"):
            step()
            checkpoints.settle(f"{name}.json", {})

    tables = _list_all_tables(loader)
    listing = list_storage_files(
        spark, [lake.shared_loads, *[table.path for table in tables]]
    )
    is_retained = F.col("committed_at") >= timestamp_literal(
        midnight + EXPIRY_HOUR * HOUR - SNAPSHOT_RETENTION
    )
    referenced_files = union_all(
        [table.known_files(is_retained).select("file_path") for table in tables]
    )
    return write_orphan_deletion_list(
        listing, referenced_files, midnight + ORPHAN_SWEEP_HOUR * HOUR, checkpoints.path
    )


def _list_all_tables(loader: Loader) -> list[Table]:
    lake = loader.lake
    return [
        *lake.stored_tables().values(),
        get_quarantine_table(lake),
        loader.ledger.table.refresh(),
    ]
