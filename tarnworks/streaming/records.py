"""Streaming jobs for incoming records. None uses a watermark, so late data is never dropped."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from tarnworks.functions.clock import floor_to_hour
from tarnworks.functions.hashing import row_fingerprint
from tarnworks.functions.records import control_totals, has_required_values
from tarnworks.loading.quarantine import append_arrivals
from tarnworks.operators.joins import union_all
from tarnworks.plans.bounds import APPEND_LOOKBACK
from tarnworks.plans.layout import TWO_SORT_KEYS, Layout, period
from tarnworks.schemas import (
    LANDING_ROW_SCHEMA,
    LONG,
    RECORD_SCHEMA,
    REQUIRED_COLUMNS,
    STRING,
    TIME,
    build_schema,
)
from tarnworks.session import cached
from tarnworks.streaming.runner import FileStream
from tarnworks.tables.changes import insert_if_absent, upsert
from tarnworks.tables.lake import Lake, append_batches
from tarnworks.tables.table import Table

VOLUME_KEY = build_schema(table_name=STRING, window_start=TIME, par_a=STRING)
ROUTES = ("main", "recovery", "rejected")
RECORD_WITH_TABLE_NAME = build_schema(build_schema(table_name=STRING), RECORD_SCHEMA)


def append_records(stream: FileStream, lake: Lake) -> StreamingQuery:
    """Append each micro-batch to its target tables and quarantine records that can't be loaded."""
    return stream.start(stream.read(LANDING_ROW_SCHEMA), partial(append_arrivals, lake))


def get_volume_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `count_hourly_volume`."""
    schema = build_schema(
        VOLUME_KEY, row_count=LONG, cnt_1_sum=LONG, last_landed_at=TIME
    )
    layout = Layout(
        (period("day", "window_start"),), distribution="hash", default_metrics="none"
    )
    return Table(spark, path, schema, layout)


def count_hourly_volume(stream: FileStream, volume_table: Table) -> StreamingQuery:
    """Maintain running totals per table, event hour and par_a, with one state row per group."""
    totals_df = (
        stream.read(LANDING_ROW_SCHEMA)
        .filter("ts IS NOT NULL")
        .groupBy("table_name", floor_to_hour("ts").alias("window_start"), "par_a")
        .agg(*control_totals(), F.max("landed_at").alias("last_landed_at"))
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        # Caching evaluates the batch, which the state store needs even if a replay skips the write.
        with cached(batch_df) as updated_df:
            upsert(volume_table, updated_df, VOLUME_KEY.names, run_id)

    return stream.start(totals_df, write_batch, "update")


def get_route_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    """Return the output tables of `route_by_lateness`, keyed by route."""
    layout = Layout((period("day", "landed_at"),), ("table_name", "ts"))
    return {
        route: Table(spark, f"{folder}/{route}", LANDING_ROW_SCHEMA, layout)
        for route in ROUTES
    }


def route_by_lateness(
    stream: FileStream, folder: str, lookback: timedelta = APPEND_LOOKBACK
) -> StreamingQuery:
    """Route each record to the main, recovery or rejected table under ``folder``.

    Lateness is measured against the record's ``landed_at``, so routing is deterministic on replay.
    """
    tables = get_route_tables(stream.spark, folder)
    route = (
        F.when(~has_required_values(), "rejected")
        .when(F.col("ts") < F.col("landed_at") - F.lit(lookback), "recovery")
        .otherwise("main")
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        routed_df = batch_df.withColumn(
            "batch_id", F.concat(F.lit(f"{run_id}_"), route)
        )
        targets = {f"{run_id}_{name}": table for name, table in tables.items()}
        append_batches(routed_df, targets, f"{folder}/loads")

    return stream.start(
        stream.read(LANDING_ROW_SCHEMA), write_batch, compacting=list(tables.values())
    )


def summarize_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and event time range per route, table and landing day."""
    tables = get_route_tables(spark, folder).items()
    routed_df = union_all(
        [table.read().withColumn("route", F.lit(route)) for route, table in tables]
    )
    return routed_df.groupBy(
        "route", "table_name", F.to_date("landed_at").alias("landed_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def get_distinct_records_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `deduplicate_records`."""
    layout = Layout(
        (period("hour"),),
        ("table_name", *TWO_SORT_KEYS),
        required=REQUIRED_COLUMNS,
        metrics={"fingerprint": "none"},
    )
    return Table(
        spark,
        path,
        build_schema(RECORD_WITH_TABLE_NAME, fingerprint=BinaryType()),
        layout,
    )


def deduplicate_records(stream: FileStream, target_table: Table) -> StreamingQuery:
    """Write each record with all required values once, no matter how late its duplicates arrive.

    Deduplicating against the target table avoids unbounded streaming state. Duplicates have the
    same ``ts``, so a micro-batch only reads fingerprints from the hourly partitions it touches.
    """
    valid_df = stream.read(LANDING_ROW_SCHEMA).filter(has_required_values())
    fingerprinted_df = valid_df.select(
        *RECORD_WITH_TABLE_NAME.names,
        row_fingerprint(RECORD_WITH_TABLE_NAME).alias("fingerprint"),
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        insert_if_absent(target_table, batch_df, ["fingerprint"], run_id)

    return stream.start(fingerprinted_df, write_batch, compacting=[target_table])
