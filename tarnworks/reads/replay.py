"""Replay a batch of logged lookups against the fact table in one job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.hashing import key_hash
from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.operators.ranges import aggregate_over_ranges
from tarnworks.schemas import LOOKUP_COLUMNS
from tarnworks.session import materialize
from tarnworks.sources.paths import decode_path
from tarnworks.tables.table import Table


def select_logged_lookups(
    query_log: DataFrame, table_name: str, *keys: str
) -> DataFrame:
    """Select a table's queries that filter directly on a bounded time range, par_a and ``keys``."""
    candidate_queries = query_log.filter(F.col("table_name") == table_name).filter(
        "par_a_func IS NULL"
    )
    return candidate_queries.dropna(subset=["ts_from", "ts_until", "par_a_in", *keys])


def explode_par_a(lookups: DataFrame) -> DataFrame:
    """Explode each lookup into one row per distinct ``par_a`` value in its filter."""
    return lookups.selectExpr(
        "*", "explode(array_distinct(array_compact(par_a_in))) AS par_a"
    )


def replay_lookups(
    query_log: DataFrame, records: DataFrame, table_name: str
) -> DataFrame:
    """Aggregate the matches for each lookup by sort_a and sort_c; par_b and sort_b are optional."""
    lookups = select_logged_lookups(query_log, table_name, "sort_a", "sort_c")
    join_keys = ["par_a", "sort_a", "sort_c"]
    optional_keys = ["par_b", "sort_b"]
    ranges = explode_par_a(lookups).select(
        "query_id", "ts_from", "ts_until", *join_keys, *optional_keys
    )
    facts = records.selectExpr(*join_keys, *optional_keys, "ts", "cnt_1 AS amount")
    totals = aggregate_over_ranges(
        ranges, facts, join_keys, ["query_id"], optional_keys
    )
    return lookups.join(totals, "query_id", "left").selectExpr(
        "query_id",
        "coalesce(matches, 0) AS matched_rows",
        "coalesce(amount, 0) AS cnt_1_sum",
        "first_ts",
        "last_ts",
    )


def replay_by_hash(
    query_log: DataFrame, records: DataFrame, table_name: str
) -> DataFrame:
    """Count the hash matches and exact key matches for each lookup on all four keys."""
    lookups = select_logged_lookups(query_log, table_name, *LOOKUP_COLUMNS).withColumn(
        "hash_val", key_hash()
    )
    keys_expr = f"struct({', '.join(LOOKUP_COLUMNS)})"
    match_modes_expr = f"stack(2, false, NULL, true, {keys_expr}) AS (exact, keys)"
    join_keys = ["par_a", "hash_val"]
    ranges = explode_par_a(lookups).selectExpr(
        "query_id", "ts_from", "ts_until", *join_keys, match_modes_expr
    )
    hashed_records = records.withColumn("hash_val", key_hash())
    facts = hashed_records.selectExpr(
        "ts", "0 AS amount", *join_keys, f"{keys_expr} AS keys"
    )
    totals = (
        aggregate_over_ranges(ranges, facts, join_keys, ["query_id", "exact"], ["keys"])
        .groupBy("query_id")
        .agg(
            F.expr("sum(matches) FILTER (WHERE NOT exact) AS hash_rows"),
            F.expr("sum(matches) FILTER (WHERE exact) AS exact_rows"),
        )
    )
    return (
        lookups.select("query_id", "hash_val")
        .join(totals, "query_id", "left")
        .fillna(0)
    )


def replay_on_buckets(query_log: DataFrame, table: Table, table_name: str) -> DataFrame:
    """Replay lookups on all four keys against a table partitioned by day, par_a and hash_val bucket.

    Partitions that no lookup can match are pruned. ``appended_rows`` counts the matches in files
    that were written by a load and haven't been rewritten since.
    """
    day_field, _, bucket_field = table.refresh().layout.partition_by
    lookups = select_logged_lookups(query_log, table_name, *LOOKUP_COLUMNS).withColumn(
        "hash_val", key_hash()
    )
    lookups = materialize(lookups.withColumn("bucket", bucket_field.of(table.schema)))
    append_flags = table.history().selectExpr(
        "snapshot_id AS added_snapshot_id", "int(operation = 'append') AS amount"
    )
    files = lookup_join(table.files(), append_flags, ["added_snapshot_id"]).selectExpr(
        "file_path",
        "amount",
        "partition.par_a",
        f"partition.{bucket_field.name} AS bucket",
        f"cast(partition.{day_field.name} AS timestamp_ntz) AS day",
    )

    # A lookup matches at most one partition per calendar day and par_a value in its filters.
    partition_columns = ["par_a", "bucket", "day"]
    ranges = explode_par_a(lookups).filter("ts_from < ts_until")
    matched_partitions = materialize(
        lookup_join(
            ranges,
            files.select(partition_columns).distinct(),
            ["par_a", "bucket"],
            "inner",
        )
        .filter("day < ts_until AND ts_from < day + INTERVAL 1 DAY")
        .select("query_id", *partition_columns)
    )
    files_to_scan = materialize_lookup_table(
        files.join(
            matched_partitions.select(partition_columns).distinct(), partition_columns
        )
    )
    join_keys = ["par_a", "hash_val"]
    records = table.read(files_to_scan).select(
        "ts", *join_keys, decode_path().alias("file_path")
    )
    facts = lookup_join(
        records, files_to_scan.select("file_path", "amount"), ["file_path"]
    ).drop("file_path")
    query_ranges = ranges.select("query_id", "ts_from", "ts_until", *join_keys)
    return (
        lookups.join(matched_partitions.groupBy("query_id").count(), "query_id", "left")
        .join(
            aggregate_over_ranges(query_ranges, facts, join_keys, ["query_id"]),
            "query_id",
            "left",
        )
        .selectExpr(
            "query_id",
            "hash_val",
            "bucket",
            "coalesce(count, 0) AS partitions_allowed",
            "coalesce(matches, 0) AS matched_rows",
            "coalesce(amount, 0) AS appended_rows",
        )
    )
