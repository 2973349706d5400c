"""Source-to-target reconciliation checks for missing and duplicate loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import floor_to_hour, timestamp_literal, format_stamp
from tarnworks.functions.hashing import row_fingerprint
from tarnworks.functions.job_files import parse_job_files
from tarnworks.functions.numbers import total
from tarnworks.functions.records import has_required_values
from tarnworks.ledger.alerts import BACKLOG_PREDICATE
from tarnworks.operators.joins import lookup_join
from tarnworks.plans.bounds import SNAPSHOT_RETENTION
from tarnworks.schemas import IDENTITY_COLUMNS, JOB_KEY, RECORD_SCHEMA
from tarnworks.session import materialize


def reconcile_counts(
    landing: DataFrame, target: DataFrame, table_name: str, since: datetime
) -> DataFrame:
    """Compare counts of valid landing rows and target rows per hour and par_a."""
    source = landing.filter((F.col("table_name") == table_name) & has_required_values())
    combined = source.selectExpr("ts", "par_a", "true AS is_source").unionByName(
        target.selectExpr("ts", "par_a", "false AS is_source")
    )
    status_expr = "CASE sign(difference) WHEN -1 THEN 'missing' WHEN 1 THEN 'surplus' ELSE 'equal' END"
    return (
        combined.filter(F.col("ts") >= timestamp_literal(since))
        .groupBy(floor_to_hour("ts").alias("hour_start"), "par_a")
        .agg(
            F.expr("count_if(is_source) AS source_rows"),
            F.expr("count_if(NOT is_source) AS target_rows"),
        )
        .withColumn("difference", F.expr("target_rows - source_rows"))
        .withColumn("verdict", F.expr(status_expr))
    )


def find_duplicate_records(
    landing: DataFrame, target: DataFrame, table_name: str
) -> DataFrame:
    """Count duplicate records in the target per hour and par_a, broken down by cause.

    Duplicates match on all columns. Of the ``extra_rows``, ``resent_rows`` were duplicated at the
    source, while ``doubled_rows`` exceed the source count and indicate a double load. Both cover
    only records still in the landing zone, and are null if none of the group's duplicates are.
    """
    source = landing.filter((F.col("table_name") == table_name) & has_required_values())
    key_columns = [
        floor_to_hour("ts").alias("hour_start"),
        "par_a",
        row_fingerprint(RECORD_SCHEMA).alias("record"),
    ]
    combined = source.select(*key_columns, F.lit(True).alias("is_source")).unionByName(
        target.select(*key_columns, F.lit(False).alias("is_source"))
    )
    return (
        combined.groupBy("hour_start", "par_a", "record")
        .agg(
            F.expr("count_if(is_source) AS sent"),
            F.expr("count_if(NOT is_source) AS stored"),
        )
        .filter("stored > 1")
        .groupBy("hour_start", "par_a")
        .agg(
            F.count("*").alias("repeated_records"),
            F.expr("sum(stored - 1) AS extra_rows"),
            F.expr(
                "sum(least(stored, sent) - 1) FILTER (WHERE sent > 0) AS resent_rows"
            ),
            F.expr(
                "sum(greatest(stored - sent, 0)) FILTER (WHERE sent > 0) AS doubled_rows"
            ),
        )
    )


def find_unlisted_files(landing: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return landing files that no parseable job references. Append and recovery never load them."""
    referenced_files = jobs.select(
        F.explode(parse_job_files()["file_path"]).alias("file_path")
    ).distinct()
    landing_files = landing.groupBy("file_path", "table_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(has_required_values()).alias("loadable_rows"),
        F.min("landed_at").alias("landed_at"),
    )
    return landing_files.join(referenced_files, "file_path", "left_anti")


def check_jobs_past_retention(
    jobs: DataFrame,
    landing: DataFrame,
    target: DataFrame,
    table_name: str,
    checked_at: datetime,
) -> DataFrame:
    """Check whether the target contains the records of unfinished jobs past snapshot retention."""
    is_past_retention = F.col("ts") < format_stamp(checked_at - SNAPSHOT_RETENTION)
    stale_jobs = jobs.filter(BACKLOG_PREDICATE).filter(
        (F.col("table_name") == table_name) & is_past_retention
    )
    paths = F.explode_outer(F.array_distinct(parse_job_files()["file_path"]))
    job_paths = materialize(stale_jobs.select(*JOB_KEY, paths.alias("file_path")))
    source_counts = materialize(
        lookup_join(
            landing,
            job_paths.select("file_path").distinct(),
            ["file_path"],
            "left_semi",
        )
        .filter(has_required_values())
        .groupBy("file_path", *IDENTITY_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )

    # The target is much larger than the set of source records, so scan only their time range.
    min_ts, max_ts = source_counts.agg(F.min("ts"), F.max("ts")).first()
    time_filter = (
        F.col("ts").between(timestamp_literal(min_ts), timestamp_literal(max_ts))
        if min_ts
        else F.lit(False)
    )
    target_keys = target.filter(time_filter).select(*IDENTITY_COLUMNS)
    source_keys = source_counts.select(*IDENTITY_COLUMNS).distinct()
    matched_keys = lookup_join(
        target_keys, source_keys, IDENTITY_COLUMNS, "left_semi"
    ).distinct()

    file_counts = (
        lookup_join(
            source_counts,
            matched_keys.withColumn("found", F.lit(True)),
            IDENTITY_COLUMNS,
        )
        .groupBy("file_path")
        .agg(
            F.expr("sum(copies) AS source_rows"),
            F.expr("sum(copies) FILTER (WHERE found) AS found_rows"),
        )
    )
    status_expr = """
        CASE WHEN source_rows = 0 THEN 'NO_SOURCE'
             WHEN found_rows = source_rows THEN 'LOADED'
             WHEN found_rows = 0 THEN 'NOT_LOADED'
             ELSE 'PARTIAL' END
    """
    return (
        lookup_join(job_paths, file_counts, ["file_path"])
        .groupBy(*JOB_KEY)
        .agg(
            total("source_rows").alias("source_rows"),
            total("found_rows").alias("found_rows"),
        )
        .withColumn("verdict", F.expr(status_expr))
    )
