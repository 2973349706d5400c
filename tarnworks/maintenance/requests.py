"""Compaction requests for time ranges that recovery backfilled after their scheduled compaction."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tarnworks.functions.clock import (
    DAY,
    HOUR,
    LOCAL_OFFSET,
    local_time,
    start_of_day,
    parse_stamp_hour,
)
from tarnworks.maintenance.compaction import compact_tables
from tarnworks.operators.joins import union_all
from tarnworks.schemas import DATE, STRING, build_schema
from tarnworks.sources.folders import Folder
from tarnworks.sources.paths import load
from tarnworks.tables.lake import Lake

REQUEST_SCHEMA = build_schema(
    run_name=STRING,
    target_dt=DATE,
    start_time=STRING,
    end_time=STRING,
    table_names=ArrayType(STRING),
)


def build_compaction_requests(
    loaded_jobs: DataFrame, registry: DataFrame, run_name: str
) -> DataFrame:
    """Build one request per date spanned by a daily table's jobs, and one for all hourly tables."""
    time_ranges = (
        loaded_jobs.withColumn("hour", parse_stamp_hour(F.col("ts")))
        .groupBy("table_name")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .filter("first IS NOT NULL")
        .join(registry.select("table_name", "table_group"), "table_name")
    )
    # The collected sets are bounded by the number of registered tables.
    table_names = F.sort_array(F.collect_set("table_name")).alias("table_names")
    daily_requests = (
        time_ranges.filter("table_group = 'daily'")
        .selectExpr(
            "table_name", "explode(sequence(date(first), date(last))) AS target_dt"
        )
        .groupBy("target_dt")
        .agg(table_names)
        .withColumn(
            "run_name",
            F.concat(F.lit(f"{run_name}_d"), F.col("target_dt").cast("string")),
        )
    )
    hourly_request = (
        time_ranges.filter("table_group = 'hourly'")
        .groupBy(F.lit(f"{run_name}_h").alias("run_name"))
        .agg(
            _format_iso_timestamp(F.min("first")).alias("start_time"),
            _format_iso_timestamp(F.max("last") + F.lit(HOUR)).alias("end_time"),
            table_names,
        )
    )
    return union_all([daily_requests, hourly_request]).select(*REQUEST_SCHEMA.names)


class CompactionRequestQueue:
    """File-backed request queue under ``folder``.

    Requests are keyed by run name, which makes submission and execution idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._submitted = Folder(spark, f"{folder}/compaction_requests/submitted")
        self._done = Folder(spark, f"{folder}/compaction_requests/done")

    def submit(self, requests: DataFrame) -> None:
        """Enqueue requests with a new run_name. A run has only one per date plus one hourly."""
        for run_name, payload in requests.selectExpr(
            "run_name", "to_json(struct(*))"
        ).collect():
            self._submitted.settle(f"{run_name}.json", json.loads(payload))

    def requests(self) -> DataFrame:
        """Return all submitted requests, including completed ones."""
        return self._read(self._submitted)

    def work_off(self, lake: Lake) -> None:
        """Run pending requests sequentially, regardless of their tables' current partitioning."""
        pending = self.requests().join(self._read(self._done), "run_name", "left_anti")
        for run_name, day, start, end, tables in pending.orderBy("run_name").collect():
            time_range = (
                (start_of_day(day), start_of_day(day) + DAY)
                if day
                else map(local_time, (start, end))
            )
            registered_tables = [table for table in tables if table in lake.layouts]
            compact_tables(lake, registered_tables, *time_range, run_name=run_name)
            self._done.settle(f"{run_name}.json", {"run_name": run_name})

    def _read(self, folder: Folder) -> DataFrame:
        return load(
            self._spark,
            [folder.path] if folder.exists() else [],
            REQUEST_SCHEMA,
            "json",
        )


def _format_iso_timestamp(hour: Column) -> Column:
    return F.concat(F.translate(hour.cast("string"), " ", "T"), F.lit(LOCAL_OFFSET))
