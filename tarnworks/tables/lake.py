"""A set of record tables under one root path, loaded together and committed individually."""

import json
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.clock import epoch_hour, floor_to_day
from tarnworks.functions.records import control_totals
from tarnworks.operators.joins import lookup_join, materialize_lookup_table, union_all
from tarnworks.plans.filters import Filter
from tarnworks.plans.layout import DAILY, Layout
from tarnworks.plans.registry import get_registered_layout
from tarnworks.schemas import RECORD_SCHEMA, SNAPSHOT_SCHEMA, STRING, build_schema
from tarnworks.session import materialize, make_unique_name
from tarnworks.sources.folders import Folder
from tarnworks.sources.inputs import create_literal_df
from tarnworks.sources.paths import decode_path, read_files
from tarnworks.steps import run_in_parallel
from tarnworks.tables.commits import new_snapshot_id
from tarnworks.tables.table import Table

FILE_TABLE_MAPPING = build_schema(file_path=STRING, table_name=STRING)


class Lake:
    """The collection of tables defined in ``layouts``. Each is created on its first commit."""

    def __init__(self, spark: SparkSession, path: str, layouts: Mapping[str, Layout]):
        self.spark = spark
        self.path = path
        self.layouts = dict(layouts)
        self.shared_loads = f"{path}/loads"

    @classmethod
    def of(cls, registry_df: DataFrame, path: str) -> "Lake":
        """Create a lake from a registry whose rows define the layouts (see `plans.registry`)."""
        entries = sorted(registry_df.collect(), key=lambda entry: entry.table_name)
        layouts = {
            entry.table_name: get_registered_layout(entry.asDict()) for entry in entries
        }
        return cls(registry_df.sparkSession, path, layouts)

    def table(self, name: str) -> Table:
        """Return the latest version of the named table."""
        return self._open(name, self.layouts[name])

    def stored_tables(self) -> dict[str, Table]:
        """Return every table with a folder in the lake, even if it is no longer in ``layouts``."""
        names = map(unquote, Folder(self.spark, f"{self.path}/tables").names())
        return {name: self._open(name, self.layouts.get(name, DAILY)) for name in names}

    def group(self, name: str) -> str:
        """Return the compaction group, 'hourly' or 'daily', from the current partitioning."""
        transforms = [field.transform for field in self.table(name).layout.partition_by]
        return "hourly" if "hour" in transforms else "daily"

    def chosen(
        self, table_names: Sequence[str] | None, group: str | None = None
    ) -> list[str]:
        """Return the given table names (all if None). Each must be registered and in ``group``."""
        valid_names = [
            name for name in self.layouts if group is None or group == self.group(name)
        ]
        unknown_names = sorted(set(table_names or []) - set(valid_names))
        if unknown_names:
            raise ValueError(
                f"not among the {group or 'registered'} tables: {', '.join(unknown_names)}"
            )
        return valid_names if table_names is None else list(dict.fromkeys(table_names))

    def registry(self, table_names: Sequence[str] | None = None) -> DataFrame:
        """Return the ``table_name`` and ``table_group`` of the tables selected by `chosen`."""
        groups = [(name, self.group(name)) for name in self.chosen(table_names)]
        return create_literal_df(
            self.spark, groups, build_schema(table_name=STRING, table_group=STRING)
        )

    def snapshots(self) -> DataFrame:
        """Return the commit history of all tables in the catalog's snapshot schema."""
        summary = F.expr("if(batch_id IS NULL, map(), map('batch_id', batch_id))")
        history_dfs = [
            table.history().withColumns({"table_name": F.lit(name), "summary": summary})
            for name, table in self.stored_tables().items()
        ]
        return union_all(
            [create_literal_df(self.spark, [], SNAPSHOT_SCHEMA), *history_dfs]
        ).select(SNAPSHOT_SCHEMA.names)

    def read(self) -> DataFrame:
        """Read all tables in a single scan, adding a ``table_name`` column."""
        file_dfs = [
            table.files().select("file_path", F.lit(name).alias("table_name"))
            for name, table in self.stored_tables().items()
        ]
        file_to_table_df = materialize(
            union_all(
                [create_literal_df(self.spark, [], FILE_TABLE_MAPPING), *file_dfs]
            )
        )
        records_df = read_files(file_to_table_df, RECORD_SCHEMA).withColumn(
            "file_path", decode_path()
        )
        return lookup_join(
            records_df,
            materialize_lookup_table(file_to_table_df),
            ["file_path"],
            "inner",
        ).drop("file_path")

    def create_views(
        self, table_names: Sequence[str] | None = None, *filters: Filter
    ) -> None:
        """Create a temp view for each table selected by `chosen`, with all ``filters`` applied."""
        for name in self.chosen(table_names):
            self.table(name).scan(*filters).createOrReplaceTempView(f"`{name}`")

    def partition_totals(self) -> DataFrame:
        """Compute control totals for each table partition by scanning its records."""
        is_hourly = F.col("table_name").isin(self.chosen(None, "hourly"))
        ts_hour = epoch_hour(
            F.when(is_hourly, F.col("ts")).otherwise(floor_to_day("ts"))
        )
        partitions = self.read().groupBy(
            "table_name", ts_hour.alias("ts_hour"), "par_a"
        )
        return partitions.agg(*control_totals())

    def targets(self, batch_to_table: Mapping[str, str]) -> dict[str, Table]:
        """Resolve each batch's table name to a `Table`, ordered by batch ID."""
        tables = {name: self.table(name) for name in set(batch_to_table.values())}
        return {
            batch_id: tables[name] for batch_id, name in sorted(batch_to_table.items())
        }

    def append(self, rows: DataFrame, batch_to_table: Mapping[str, str]) -> None:
        """Append each batch in ``rows`` to the table that its ``batch_id`` maps to."""
        append_batches(rows, self.targets(batch_to_table), self.shared_loads)

    def _open(self, name: str, layout: Layout) -> Table:
        return Table(
            self.spark,
            f"{self.path}/tables/{quote(name, safe='')}",
            RECORD_SCHEMA,
            layout,
        )


def append_batches(rows: DataFrame, targets: Mapping[str, Table], folder: str) -> None:
    """Commit each batch in ``rows`` to its target table in order, skipping those already committed.

    Tables with the same layout share a single write under ``folder``, so the number of Spark jobs
    doesn't grow with the number of tables or batches.
    """
    targets_by_layout = defaultdict(dict)
    for batch_id, table in targets.items():
        if not table.has_receipt(batch_id):
            targets_by_layout[repr((table.schema, table.layout_no, table.layout))][
                batch_id
            ] = table
    snapshot_ids = {batch_id: new_snapshot_id() for batch_id in targets}
    write_steps = [
        partial(_stage_batches, rows, pending, snapshot_ids, folder)
        for pending in targets_by_layout.values()
    ]
    staged_file_lists = ChainMap(*run_in_parallel(rows.sparkSession, write_steps))
    for batch_id, table in targets.items():
        if batch_id in staged_file_lists:
            table.commit_append(
                staged_file_lists[batch_id], batch_id, snapshot_ids[batch_id]
            )


def _stage_batches(
    rows: DataFrame,
    targets: Mapping[str, Table],
    snapshot_ids: Mapping[str, int],
    folder: str,
) -> dict[str, list[str]]:
    """Stage same-layout batches in one write and return each batch's file list paths, if any."""
    first_table = next(iter(targets.values()))
    load_id = make_unique_name()
    if all(table.path == first_table.path for table in targets.values()):
        folder = first_table.path
    pending_df = rows.filter(F.col("batch_id").isin(list(targets)))
    files_df = first_table.stage(
        pending_df, folder=f"{folder}/data/{load_id}", split_by=["batch_id"]
    )

    pending_snapshot_ids = {batch_id: snapshot_ids[batch_id] for batch_id in targets}
    snapshot_id_col = F.from_json(
        F.lit(json.dumps(pending_snapshot_ids)), "map<string,bigint>"
    )[F.col("batch_id")]
    file_list_folder = Folder(rows.sparkSession, f"{folder}/file_lists/{load_id}")
    file_list_df = files_df.withColumns(
        {"added_snapshot_id": snapshot_id_col, "commit": snapshot_id_col}
    ).drop("batch_id")
    file_list_df.write.partitionBy("commit").parquet(file_list_folder.path)
    paths_by_partition = {
        name: [f"{file_list_folder.path}/{name}"] for name in file_list_folder.names()
    }
    return {
        batch_id: paths_by_partition.get(f"commit={pending_snapshot_ids[batch_id]}", [])
        for batch_id in targets
    }
