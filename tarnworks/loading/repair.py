"""Repair duplicate or missing loads by reconciling a table with the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.hashing import row_fingerprint
from tarnworks.functions.job_files import parse_job_files
from tarnworks.functions.records import has_required_values
from tarnworks.operators.joins import lookup_join, materialize_lookup_table, union_all
from tarnworks.plans.filters import in_range
from tarnworks.schemas import RECORD_SCHEMA
from tarnworks.tables.changes import overwrite_files
from tarnworks.tables.table import Table


def repair_table(
    table: Table,
    table_name: str,
    landing: DataFrame,
    jobs: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Repair a time range in one commit and return removed and restored row counts per partition.

    Rows that match on all columns are copies of one record. The table must hold no more copies than
    the source delivered, and no fewer than successful ``jobs`` should have loaded. Records no longer
    in the landing zone are left unchanged, so no record is lost. The repair is idempotent.
    """
    time_filters = [in_range("ts", start or datetime.min, end)] if start or end else []
    matches_table = F.col("table_name") == table_name
    fingerprint = row_fingerprint(RECORD_SCHEMA).alias("record")
    successful_jobs = jobs.filter(matches_table).filter("status = 'SUCCESS'")
    loaded_files = successful_jobs.select(
        F.explode(parse_job_files()["file_path"]).alias("file_path")
    )
    expected_files = materialize_lookup_table(
        loaded_files.distinct().selectExpr("*", "true AS is_due")
    )
    source = lookup_join(
        landing.filter(matches_table & has_required_values()),
        expected_files,
        ["file_path"],
    ).select("*", fingerprint)
    for time_filter in time_filters:
        source = source.filter(time_filter.on_rows())

    # Shuffle only the fingerprints and partition source columns.
    partition_columns = table.refresh().partition_columns
    fingerprint_dfs = [
        table.scan(*time_filters).select(
            fingerprint, *partition_columns, F.lit(True).alias("is_stored")
        ),
        table.completed(source).select("record", *partition_columns, "is_due"),
    ]
    mismatches = materialize_lookup_table(
        union_all(fingerprint_dfs)
        .groupBy("record", *partition_columns)
        .agg(
            F.expr("count(is_stored) - count_if(is_stored IS NULL) AS surplus"),
            F.expr("count(is_due) - count(is_stored) AS lacking"),
            F.expr("bool_or(is_stored IS NULL) AS was_sent"),
        )
        .filter("was_sent AND (surplus > 0 OR lacking > 0)")
    )

    def replace_mismatched_rows(target: DataFrame) -> DataFrame:
        """Replace mismatched records with their source copies.

        Use all source copies for a surplus, and only those from successful jobs for a shortfall.
        """
        count_diffs = mismatches.select("record", "surplus")
        unchanged_rows = lookup_join(
            target.select("*", fingerprint), count_diffs, ["record"], "left_anti"
        )
        replacement_rows = lookup_join(source, count_diffs, ["record"], "inner").filter(
            "surplus > 0 OR is_due"
        )
        return unchanged_rows.select(RECORD_SCHEMA.names).union(
            replacement_rows.select(RECORD_SCHEMA.names)
        )

    if not mismatches.isEmpty():
        overwrite_files(table, table.files_near(mismatches), replace_mismatched_rows)
    return mismatches.groupBy(table.partition_of_rows().alias("partition")).agg(
        F.expr("sum(greatest(surplus, 0)) AS rows_removed"),
        F.expr("sum(greatest(lacking, 0)) AS rows_restored"),
    )
