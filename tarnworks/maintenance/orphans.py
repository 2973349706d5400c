"""Reconciliation of storage against the catalog. This module never deletes files."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import timestamp_literal, seconds_between
from tarnworks.sources.outputs import save_once

# Unreferenced files newer than this may belong to a write that has not committed yet.
MIN_ORPHAN_AGE = timedelta(days=3)


def find_orphan_files(
    listing: DataFrame,
    files: DataFrame,
    run_at: datetime,
    min_age: timedelta = MIN_ORPHAN_AGE,
) -> DataFrame:
    """Return stored files older than ``min_age`` that have no catalog entry, live or removed."""
    if min_age < MIN_ORPHAN_AGE:
        raise ValueError(
            f"objects younger than {MIN_ORPHAN_AGE} may be writes under way"
        )
    age_hours = F.floor(
        seconds_between(F.col("modified_at"), timestamp_literal(run_at)) / 3600
    )
    return (
        listing.filter(F.col("modified_at") < timestamp_literal(run_at - min_age))
        .distinct()
        .join(files.select("file_path"), "file_path", "left_anti")
        .withColumn("age_hours", age_hours.cast("long"))
    )


def write_orphan_deletion_list(
    listing: DataFrame,
    files: DataFrame,
    run_at: datetime,
    folder: str,
    min_age: timedelta = MIN_ORPHAN_AGE,
) -> DataFrame:
    """Write the result of `find_orphan_files` to ``folder`` as the deletion list, and return it."""
    return save_once(
        find_orphan_files(listing, files, run_at, min_age), f"{folder}/deletion_list"
    )


def find_damaged_files(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Return live files that are missing or the wrong size in storage, so reads would fail."""
    stored_sizes = listing.selectExpr(
        "file_path", "size_bytes AS stored_bytes"
    ).distinct()
    problem_sql = """
        CASE WHEN stored_bytes IS NULL THEN 'missing'
             WHEN stored_bytes = 0 THEN 'empty'
             ELSE 'other_size' END
    """
    return (
        files.filter("removed_snapshot_id IS NULL")
        .join(stored_sizes, "file_path", "left")
        .filter("stored_bytes IS DISTINCT FROM file_size_in_bytes")
        .selectExpr(
            "file_path",
            "table_name",
            "ts_hour",
            "par_a",
            "record_count",
            "file_size_in_bytes",
            "stored_bytes",
            f"{problem_sql} AS problem",
        )
    )
