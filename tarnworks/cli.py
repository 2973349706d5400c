"""Load, compact, query and audit large time-partitioned tables.

HOME is the root directory of an installation. It contains the table registry (tables.csv), the
lake, the job ledger and the run history. Timestamps use ISO format and default to the local time
zone if they have no offset. To resume an interrupted job, run the same command again.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tarnworks.catalog.export import data_files, export_catalog
from tarnworks.catalog.partitions import hourly_bytes
from tarnworks.catalog.skipping import explain_scan
from tarnworks.functions.clock import (
    hour_number,
    local_now,
    local_time,
    start_of_day,
    format_stamp,
    strict_date,
)
from tarnworks.functions.numbers import MIB
from tarnworks.ledger.alerts import (
    RESIDUE_MAX_AGE,
    alert_on_stale_backlog,
    alert_on_zombie_jobs,
)
from tarnworks.ledger.store import Ledger
from tarnworks.loading.append import JOBS_PER_BATCH, append_pending_jobs
from tarnworks.loading.loader import Loader
from tarnworks.loading.recovery import Recovery
from tarnworks.loading.repair import repair_table
from tarnworks.maintenance import compaction, nightly
from tarnworks.maintenance.planning import estimate_compaction_executors
from tarnworks.maintenance.requests import CompactionRequestQueue
from tarnworks.maintenance.zorder import compact_in_z_order
from tarnworks.migration import evolution
from tarnworks.plans import filters
from tarnworks.plans.bounds import RECOVERY_HOUR
from tarnworks.plans.file_sizes import MIN_INPUT_FILES
from tarnworks.plans.layout import TWO_SORT_KEYS
from tarnworks.plans.registry import LAYOUT_SETTINGS, with_settings
from tarnworks.reports import discover_queries
from tarnworks.schemas import (
    JOB_SCHEMA,
    LANDING_ROW_SCHEMA,
    LOOKUP_COLUMNS,
    REGISTRY_SCHEMA,
    STATUS_UPDATE_SCHEMA,
)
from tarnworks.session import get_job_session, scratch_scope
from tarnworks.sources.landing import LandingFiles
from tarnworks.streaming.records import append_records
from tarnworks.streaming.runner import FileStream
from tarnworks.tables.lake import Lake
from tarnworks.tables.table import Table

MAX_DISPLAY_ROWS = 50

# argparse options for each command parameter.
ARGUMENTS = {
    "home": {"help": "the installation's folder"},
    "source": {"help": "Parquet files with the rows to take in"},
    "inbox": {"help": "the folder in which files of records arrive"},
    "table": {"help": "the table's name"},
    "statement": {"help": "Spark SQL, in which each table goes by its name"},
    "data_dir": {"help": "a folder with one <table>.parquet for each input table"},
    "name": {"help": "one of the names that 'list' shows"},
    "output": {
        "help": "a new folder for the result as Parquet (default: show its first rows)"
    },
    "at": {"type": local_time, "help": "the time of the run"},
    "day": {"type": strict_date, "help": "yyyy-MM-dd"},
    "hour": {"type": int, "help": "the hour of the day for which the run is scheduled"},
    "start": {"help": "the first instant of the range"},
    "end": {"help": "the first instant after the range"},
    "days": {
        "nargs": "+",
        "type": strict_date,
        "help": "whole days to read, besides any range",
    },
    "keys": {"nargs": "+", "help": "filters such as par_a=NORD,OST"},
    "interval": {
        "help": "keep running, with a batch every '5 minutes', say (default: catch up)"
    },
    "tables": {"nargs": "+", "help": "default: all tables that the job applies to"},
    "columns": {"nargs": "+", "help": "the columns to interleave or to hash"},
    "last_day": {"type": strict_date, "help": "go on through this day"},
    "by_size": {"action": "store_true", "help": "leave well-sized files alone"},
    "min_files": {
        "type": int,
        "help": "the fewest badly sized files that are worth a rewrite",
    },
    "settings": {
        "nargs": "+",
        "help": "as in tables.csv, such as 'partition_by=hour(ts) par_a'",
    },
    "file_format": {"help": "the format of the landing files, such as avro or parquet"},
    "jobs_per_batch": {"type": int, "help": "jobs that share one commit"},
    "limit": {
        "type": int,
        "help": "take only the oldest jobs of each table and database",
    },
    "target_mib": {
        "type": int,
        "help": "the size of the new files (default: the table's own)",
    },
    "loops": {
        "action": "store_true",
        "help": "work in limited loops that follow each other",
    },
}


def enter_jobs(spark: SparkSession, home: str, source: str) -> None:
    """Add new jobs to the ledger, leaving existing jobs unchanged."""
    _build_loader(spark, home).ledger.add(spark.read.schema(JOB_SCHEMA).parquet(source))


def merge_statuses(spark: SparkSession, home: str, source: str) -> DataFrame:
    """Merge status updates into the ledger. Write unmatched updates to HOME/unknown_jobs."""
    updates = spark.read.schema(STATUS_UPDATE_SCHEMA).parquet(source)
    report_path = f"{home}/unknown_jobs/{format_stamp(local_now())}"
    return (
        _build_loader(spark, home)
        .ledger.merge_updates(updates, report_path)
        .groupBy("status")
        .count()
    )


def append(
    spark: SparkSession,
    home: str,
    *,
    at: datetime | None = None,
    tables: Sequence[str] | None = None,
    jobs_per_batch: int = JOBS_PER_BATCH,
    limit: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the files of pending jobs that are up to a day old."""
    loader = _build_loader(spark, home, file_format)
    return _summarize_outcomes(
        append_pending_jobs(loader, at or local_now(), tables, jobs_per_batch, limit)
    )


def stream(
    spark: SparkSession,
    home: str,
    inbox: str,
    *,
    interval: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Stream records from a directory into the lake, bypassing the ledger."""
    file_stream = FileStream(
        spark, inbox, f"{home}/stream", file_format, interval=interval
    )
    append_records(file_stream, _build_loader(spark, home).lake).awaitTermination()


def recover(
    spark: SparkSession,
    home: str,
    *,
    day: date | None = None,
    hour: int = RECOVERY_HOUR,
    tables: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    loops: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Reload failed and backlogged jobs from the previous two days, or from --start to --end."""
    loader = _build_loader(spark, home, file_format)
    recovery = Recovery.prepare(
        loader, day or local_now().date(), hour, tables, start, end
    )
    return recovery.run_in_loops() if loops else _summarize_outcomes(recovery.run())


def compact_hours(
    spark: SparkSession,
    home: str,
    *,
    tables: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    target_mib: int | None = None,
    by_size: bool = False,
    min_files: int = MIN_INPUT_FILES,
) -> DataFrame | None:
    """Compact whole hours of the hourly tables into sorted files (default: the last hour)."""
    lake = _build_loader(spark, home).lake
    options = _build_compaction_options(target_mib, by_size, min_files)
    return compaction.compact_hours(
        lake, tables, _parse_time(start), _parse_time(end), **options
    )


def size_compaction(
    spark: SparkSession, home: str, *, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Show the executors with which to submit 'compact-hours' for each table over a range."""
    lake = _build_loader(spark, home).lake
    start_hour, end_hour = map(
        hour_number, compaction.resolve_hour_range(_parse_time(start), _parse_time(end))
    )
    return estimate_compaction_executors(
        _read_registry(spark, home),
        [(start_hour, end_hour)],
        lambda names: hourly_bytes(data_files(lake, names)),
    )


def compact_day(
    spark: SparkSession,
    home: str,
    *,
    tables: Sequence[str] | None = None,
    day: date | None = None,
    last_day: date | None = None,
    target_mib: int | None = None,
    by_size: bool = False,
    min_files: int = MIN_INPUT_FILES,
) -> DataFrame | None:
    """Compact whole days of the daily tables into sorted files (default: yesterday)."""
    lake = _build_loader(spark, home).lake
    options = _build_compaction_options(target_mib, by_size, min_files)
    first_date, last_date = [value and value.isoformat() for value in (day, last_day)]
    return compaction.compact_day(
        lake, tables, first_date, last_date=last_date, **options
    )


def compact_recovered(spark: SparkSession, home: str) -> None:
    """Compact the periods that recovery runs have written to."""
    CompactionRequestQueue(spark, home).work_off(_build_loader(spark, home).lake)


def binpack(
    spark: SparkSession,
    home: str,
    *,
    tables: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    target_mib: int | None = None,
    min_files: int = MIN_INPUT_FILES,
) -> None:
    """Merge small files without sorting, wherever a partition has enough of them."""
    lake = _build_loader(spark, home).lake
    for name in lake.chosen(tables):
        compaction.binpack(
            lake.table(name),
            _bytes(target_mib),
            min_files,
            _parse_time(start),
            _parse_time(end),
        )


def zorder(
    spark: SparkSession,
    home: str,
    *,
    tables: Sequence[str] | None = None,
    columns: Sequence[str] = TWO_SORT_KEYS,
    start: str | None = None,
    end: str | None = None,
    target_mib: int | None = None,
) -> None:
    """Rewrite a time range in Z-order, so that a filter on any Z-order column can skip files."""
    lake = _build_loader(spark, home).lake
    for name in lake.chosen(tables):
        compact_in_z_order(
            lake.table(name),
            columns,
            _parse_time(start),
            _parse_time(end),
            _bytes(target_mib),
        )


def alter(spark: SparkSession, home: str, table: str, settings: Sequence[str]) -> None:
    """Change a table's layout for new files. Existing files are migrated during compaction."""
    target_table = _table(spark, home, table)
    evolution.change_layout(
        target_table, with_settings(target_table.layout, _parse_settings(settings))
    )


def rewrite_old(spark: SparkSession, home: str, table: str) -> None:
    """Immediately rewrite all of a table's files that use a previous layout."""
    evolution.rewrite_old_layout_files(_table(spark, home, table))


def add_key_hash(
    spark: SparkSession,
    home: str,
    table: str,
    *,
    columns: Sequence[str] = LOOKUP_COLUMNS,
    settings: Sequence[str] = (
        "partition_by=day(ts) par_a bucket(hash_val:64)",
        "sort_by=hash_val",
    ),
) -> None:
    """Add hash_val, a hash of the lookup keys, and rewrite the table bucketed by that column."""
    target_table = _table(spark, home, table)
    layout = with_settings(target_table.layout, _parse_settings(settings))
    evolution.add_key_hash(target_table, keys=columns, layout=layout)


def repair(
    spark: SparkSession,
    home: str,
    table: str,
    source: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Remove duplicate loads and restore missing ones, using the landing rows in SOURCE."""
    landing_df = spark.read.schema(LANDING_ROW_SCHEMA).parquet(source)
    jobs = _build_loader(spark, home).ledger.jobs()
    return repair_table(
        _table(spark, home, table),
        table,
        landing_df,
        jobs,
        _parse_time(start),
        _parse_time(end),
    )


def night(
    spark: SparkSession,
    home: str,
    *,
    day: date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run daily compaction and recovery, then list the files that may be deleted."""
    return nightly.run_nightly_maintenance(
        _build_loader(spark, home, file_format), day or local_now().date()
    )


def alerts(spark: SparkSession, home: str, *, at: datetime | None = None) -> DataFrame:
    """Write alerts for stale backlog and stuck jobs to HOME/alerts, and show the stuck jobs."""
    loader = _build_loader(spark, home)
    at = at or local_now()
    alerts_dir = f"{home}/alerts"
    jobs = loader.ledger.jobs(format_stamp(start_of_day(at) - RESIDUE_MAX_AGE))
    alert_on_stale_backlog(jobs, at.date(), alerts_dir)
    return alert_on_zombie_jobs(jobs, loader.lake.snapshots(), at, alerts_dir)


def release_stuck(
    spark: SparkSession, home: str, *, at: datetime | None = None
) -> DataFrame:
    """Set the status of stuck jobs from their commit records. Their loads must have ended."""
    at = at or local_now()
    stuck_jobs = alerts(spark, home, at=at)
    _build_loader(spark, home).ledger.release(stuck_jobs, at)
    return stuck_jobs


def sql(
    spark: SparkSession,
    home: str,
    statement: str,
    *,
    tables: Sequence[str] | None = None,
    days: Sequence[date] = (),
    start: str | None = None,
    end: str | None = None,
    keys: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame | None:
    """Run SQL on the rows that match the given filters, skipping files that cannot match."""
    _build_loader(spark, home).lake.create_views(
        tables, *_build_filters(days, start, end, keys)
    )
    result = spark.sql(statement)
    return result.write.parquet(output) if output else result


def explain(
    spark: SparkSession,
    home: str,
    table: str,
    *,
    days: Sequence[date] = (),
    start: str | None = None,
    end: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Show how many of a table's files a read with the given filters would scan."""
    return explain_scan(
        _table(spark, home, table), *_build_filters(days, start, end, keys)
    )


def export(spark: SparkSession, home: str, data_dir: str) -> None:
    """Write the installation's catalog and ledger as input tables for 'query'."""
    loader = _build_loader(spark, home)
    registry = _read_registry(spark, home).select(REGISTRY_SCHEMA.names)
    export_catalog(loader.lake, registry, loader.ledger.jobs(), data_dir)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    at: datetime | None = None,
    output: str | None = None,
) -> DataFrame | None:
    """Run one of the packaged reports or trial runs on a directory of input tables."""
    query_fn = discover_queries().get(name)
    if query_fn is None:
        raise ValueError(f"there is no query named {name}")
    if at and "run_at" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{name} doesn't depend on the time of the run")
    result = query_fn(spark, data_dir, at) if at else query_fn(spark, data_dir)
    return result.write.parquet(output) if output else result


COMMANDS = (
    enter_jobs,
    merge_statuses,
    append,
    stream,
    recover,
    compact_hours,
    size_compaction,
    compact_day,
    compact_recovered,
    binpack,
    zorder,
    alter,
    rewrite_old,
    add_key_hash,
    repair,
    night,
    alerts,
    release_stuck,
    sql,
    explain,
    export,
    query,
)


class _ErrorCounter(logging.Handler):
    """Logging handler that counts a job's non-fatal errors."""

    count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` and show its result, if any.

    A job that continues after a table fails still exits with a non-zero status.
    """
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    error_counter = _ErrorCounter(logging.ERROR)
    logger = logging.getLogger("tarnworks")
    logger.addHandler(error_counter)
    try:
        with scratch_scope(spark := get_job_session()):
            if (result := command(spark, **options)) is not None:
                result.show(MAX_DISPLAY_ROWS, truncate=False)
    finally:
        logger.removeHandler(error_counter)
    if error_counter.count:
        raise SystemExit(f"finished with {error_counter.count} logged error(s)")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tarnworks",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    subparsers.add_parser("list", help="Show the packaged queries.").set_defaults(
        command=None
    )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add keyword-only parameters as options and the rest, except the session, as positionals."""
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            option = "--" + name.replace("_", "-")
            parser.add_argument(option, default=parameter.default, **ARGUMENTS[name])
        else:
            parser.add_argument(name, metavar=name.upper(), **ARGUMENTS[name])


def _read_registry(spark: SparkSession, home: str) -> DataFrame:
    registry = spark.read.csv(f"{home}/tables.csv", header=True, mode="FAILFAST")
    if unknown_columns := set(registry.columns) - {
        *REGISTRY_SCHEMA.names,
        *LAYOUT_SETTINGS,
    }:
        raise ValueError(
            f"tables.csv has unknown settings: {', '.join(sorted(unknown_columns))}"
        )
    return registry.withColumns(
        {f.name: registry[f.name].cast(f.dataType) for f in REGISTRY_SCHEMA}
    )


def _table(spark: SparkSession, home: str, name: str) -> Table:
    lake = _build_loader(spark, home).lake
    return lake.table(*lake.chosen([name]))


def _parse_settings(raw_settings: Sequence[str]) -> dict[str, str]:
    parts = [setting.partition("=") for setting in raw_settings]
    if not all(separator and name in LAYOUT_SETTINGS for name, separator, _ in parts):
        raise ValueError(
            f"settings have the form name=value, with names from {', '.join(LAYOUT_SETTINGS)}"
        )
    return {name: value for name, _, value in parts}


def _build_compaction_options(
    target_mib: int | None, by_size: bool, min_files: int
) -> dict:
    return dict(
        target_bytes=_bytes(target_mib),
        rewrite_all=not by_size,
        min_input_files=min_files,
    )


def _build_loader(
    spark: SparkSession, home: str, file_format: str = "parquet"
) -> Loader:
    lake = Lake.of(_read_registry(spark, home), f"{home}/lake")
    return Loader(
        Ledger(spark, f"{home}/ledger"), lake, LandingFiles(file_format), home
    )


def _build_filters(
    days: Sequence[date], start: str | None, end: str | None, keys: Sequence[str]
) -> list[filters.Filter]:
    time_filter = filters.on_days(*days)
    if start or end:
        time_filter |= filters.in_range(
            "ts", _parse_time(start) or datetime.min, _parse_time(end)
        )
    predicates = [time_filter] if time_filter.ranges else []
    for key in keys:
        column, separator, values = key.partition("=")
        if not separator:
            raise ValueError(f"{key!r} is not of the form column=value")
        predicates.append(filters.one_of(column, *values.split(",")))
    return predicates


def _summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    aggregations = {"*": "count", "rows_loaded": "sum", "rows_rejected": "sum"}
    return (
        outcomes.groupBy("table_name", "action")
        .agg(aggregations)
        .orderBy("table_name", "action")
    )


def _parse_time(text: str | None) -> datetime | None:
    return None if text is None else local_time(text)


def _bytes(mib: int | None) -> int | None:
    return None if mib is None else mib * MIB
