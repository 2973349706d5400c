"""A partitioned Parquet table with file pruning and atomic writes."""

from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import replace
from itertools import count, product

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.functions.numbers import total
from tarnworks.operators.joins import union_all
from tarnworks.plans.filters import Filter
from tarnworks.plans.key_hashes import derive_hash_filters, with_key_hashes
from tarnworks.plans.layout import Layout, PartitionField
from tarnworks.schemas import INT, LONG, STRING, build_schema
from tarnworks.session import make_unique_name
from tarnworks.sources.paths import collect_file_paths, load, read_files
from tarnworks.tables.commits import (
    Commit,
    CommitConflict,
    CommitLog,
    Version,
    new_snapshot_id,
)
from tarnworks.tables.statistics import build_statistics_schema
from tarnworks.tables.writer import write_files

FILE_METADATA = build_schema(
    file_path=STRING,
    layout_no=INT,
    record_count=LONG,
    file_size_in_bytes=LONG,
    added_snapshot_id=LONG,
    removed_snapshot_id=LONG,
)
# Merge file lists once this many share a merge level, so a read only has to open a few.
LISTS_PER_MERGE = 30


class Table:
    """A handle to the table at ``path``. Reads use the most recently loaded version.

    ``schema`` and ``layout`` define a new table and are persisted by its first commit. They are
    ignored for an existing table. Data files are never modified or deleted, so a DataFrame
    from `read` stays valid after later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        layout: Layout | None = None,
    ):
        self.spark, self.path = spark, path
        self._log = CommitLog(spark, path)
        self.version = self._log.newest(
            Version(schema, (layout or Layout(),)) if schema else None
        )
        if self.version is None:
            raise FileNotFoundError(f"there is no table at {path}")

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return self.version.schema

    @property
    def layout(self) -> Layout:
        """The layout used to write new files."""
        return self.version.layouts[-1]

    @property
    def layout_no(self) -> int:
        """The index of the current layout, as recorded in `files`."""
        return len(self.version.layouts) - 1

    @property
    def partition_fields(self) -> list[PartitionField]:
        """The partition fields of all layouts. Fields missing from a file's layout are null."""
        return list(
            dict.fromkeys(
                f for layout in self.version.layouts for f in layout.partition_by
            )
        )

    @property
    def partition_columns(self) -> list[str]:
        """The source columns of the current partition fields."""
        return list(dict.fromkeys(field.source for field in self.layout.partition_by))

    @property
    def is_new(self) -> bool:
        """Whether no file has been committed yet."""
        return not self.version.file_lists

    def refresh(self) -> "Table":
        """Load the latest table version."""
        self.version = self._log.newest(self.version)
        return self

    def has_receipt(self, batch_id: str | None) -> bool:
        """Refresh the table and return whether ``batch_id`` has been committed."""
        return self._log.has_receipt(self.refresh().version, batch_id)

    def history(self) -> DataFrame:
        """Return one row per commit: number, operation, batch_id, snapshot_id and committed_at."""
        return self._log.history(self.version).drop("removed_files")

    def files(self, *filters: Filter) -> DataFrame:
        """Return the live files whose partition values and column bounds may match ``filters``."""
        live_files = self._read_lists(self.version.file_lists)
        return live_files.filter(self.may_hold(*filters)) if filters else live_files

    def known_files(self, commit_filter: Column | None = None) -> DataFrame:
        """Return live and removed files, optionally limiting removals by ``commit_filter``."""
        removals = self._log.history(self.version).filter("removed_files IS NOT NULL")
        selected = removals if commit_filter is None else removals.filter(commit_filter)
        removed_lists = collect_file_paths(
            selected.selectExpr("removed_files AS file_path")
        )
        return self._read_lists([*self.version.file_lists, *removed_lists])

    def may_hold(self, *filters: Filter) -> Column:
        """Build a predicate selecting the `files` that may have rows matching all ``filters``."""
        predicate = self.partition_may_hold(*filters)
        for f in self._with_implied(filters):
            predicate &= f.on_bounds(
                F.col(f"{f.column}_lower"), F.col(f"{f.column}_upper")
            )
            predicate &= F.expr(f"`{f.column}_nulls` IS DISTINCT FROM record_count")
        return predicate

    def partition_may_hold(self, *filters: Filter) -> Column:
        """Build a pruning predicate like `may_hold`, using only partition values."""
        predicate = F.lit(True)
        for f, field in product(self._with_implied(filters), self.partition_fields):
            if field.source == f.column:
                data_type = self.schema[f.column].dataType
                predicate &= f.on_partition(
                    field, F.col(f"partition.{field.name}"), data_type
                )
        return predicate

    def is_partitioned_as_now(self) -> Column:
        """Build a predicate selecting `files` with the current partitioning, in any sort order."""
        layouts = enumerate(self.version.layouts)
        matching = [
            i
            for i, layout in layouts
            if layout.partition_by == self.layout.partition_by
        ]
        return F.col("layout_no").isin(matching)

    def completed(self, df: DataFrame) -> DataFrame:
        """Add the table's generated hash columns to ``df``."""
        return with_key_hashes(df, self.schema)

    def partition_of_rows(self) -> Column:
        """Return a struct of each row's partition values under the current layout."""
        return F.struct(
            *[f.of(self.schema).alias(f.name) for f in self.layout.partition_by]
        )

    def partition_of_files(self) -> Column:
        """Return a struct of partition values for `files` that use the current partitioning."""
        return F.struct(
            [f"partition.{f.name}" for f in self.layout.partition_by] or F.lit("all")
        )

    def files_near(self, df: DataFrame, **range_buckets: Column) -> DataFrame:
        """Return the live files that may contain rows in the same partitions as ``df``.

        ``range_buckets`` maps a column name to an expression that groups its values into a few
        ranges per partition. A file's bounds on that column must then overlap the min/max range
        of at least one bucket in ``df``.
        """
        fields = self.layout.partition_by
        if not fields or self.is_new:
            return self.files()
        conditions = [f"partition.{field.name} <=> _{field.name}" for field in fields]
        aggs = [F.count("*")]
        for name in range_buckets:
            conditions.append(
                f"({name}_lower <= _{name}_max AND {name}_upper >= _{name}_min) IS NOT FALSE"
            )
            aggs += [
                F.min(name).alias(f"_{name}_min"),
                F.max(name).alias(f"_{name}_max"),
            ]
        partition_values = [
            field.of(self.schema).alias(f"_{field.name}") for field in fields
        ]
        bounds = df.groupBy(*partition_values, *range_buckets.values()).agg(*aggs)
        files = self.files()
        is_current = self.is_partitioned_as_now()
        matched = files.filter(is_current).join(
            bounds, F.expr(" AND ".join(conditions)), "left_semi"
        )
        return matched.union(files.filter(~is_current)) if self.layout_no else matched

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read the given subset of `files`, or the whole table by default."""
        if self.is_new:
            return load(self.spark, [], self.schema)
        return read_files(self.files() if files is None else files, self.schema)

    def scan(self, *filters: Filter) -> DataFrame:
        """Return the rows matching all ``filters``, skipping files that cannot match."""
        df = self.read(self.files(*filters))
        for f in self._with_implied(filters):
            df = df.filter(f.on_rows())
        return df

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append ``df`` in a single commit, unless ``batch_id`` is already committed."""
        if not self.has_receipt(batch_id):
            snapshot_id = new_snapshot_id()
            list_path = self._save_list(
                _with_added_snapshot_id(self.stage(df), snapshot_id)
            )
            self.commit_append([list_path], batch_id, snapshot_id)

    def stage(
        self, df: DataFrame, layout: Layout | None = None, **options
    ) -> DataFrame:
        """Write uncommitted data files and return their metadata in the format of `files`.

        ``layout`` can override the sort order and file size. ``options`` go to `write_files`.
        """
        options.setdefault("folder", f"{self.path}/data/{make_unique_name()}")
        staged_files = write_files(df, self.schema, layout or self.layout, **options)
        return staged_files.selectExpr("*", f"{self.layout_no} AS layout_no")

    def commit_append(
        self, file_lists: Sequence[str], batch_id: str | None, snapshot_id: int
    ) -> None:
        """Atomically publish the listed files and record ``batch_id`` as committed."""
        self._commit(
            Commit("append", batch_id, snapshot_id), dict.fromkeys(file_lists, 0)
        )

    def replace_files(
        self,
        old_files: DataFrame,
        new_files: DataFrame,
        batch_id: str | None = None,
        operation: str = "replace",
    ) -> None:
        """Atomically replace live ``old_files`` with staged ``new_files``.

        Only the affected file lists are rewritten. The commit conflicts with a concurrent job
        that removed any of the same files. A 'replace' operation fails if the row count changes.
        """
        levels = self._newest_alike().file_lists
        snapshot_id = new_snapshot_id()
        removals = old_files.selectExpr(
            "file_path", f"{snapshot_id}L AS removed_snapshot_id"
        )
        affected_lists = self._lists_holding(removals, levels)
        existing_files = self._read_lists(affected_lists).drop("removed_snapshot_id")
        marked_files = existing_files.join(removals, "file_path", "left")
        entries = union_all(
            [
                _with_added_snapshot_id(new_files, snapshot_id).selectExpr(
                    "*", "'added' AS fate"
                ),
                marked_files.selectExpr(
                    "*", "nvl2(removed_snapshot_id, 'removed', 'kept') AS fate"
                ),
            ]
        )
        metrics = Observation()
        statuses = ("added", "kept", "removed")
        aggs = [
            total(F.expr(f"if(fate = '{s}', record_count, 0)")).alias(s)
            for s in statuses
        ]
        folder = self._save_list(entries.observe(metrics, *aggs), "fate")
        row_counts = metrics.get
        if operation == "replace" and row_counts["added"] != row_counts["removed"]:
            raise RuntimeError(
                f"rewriting {row_counts['removed']} rows of {self.path} gave {row_counts['added']}"
            )

        added, kept, removed = [
            f"{folder}/fate={s}" if row_counts[s] else None for s in statuses
        ]
        new_lists = {
            added: 0,
            kept: max((levels[path] for path in affected_lists), default=0),
        }
        new_lists.pop(None, None)
        self._commit(
            Commit(operation, batch_id, snapshot_id, removed), new_lists, affected_lists
        )

    def redefined(
        self, schema: StructType | None = None, layout: Layout | None = None
    ) -> "Table":
        """Return a handle with added columns or a new layout, published by its first commit.

        That commit conflicts with any other commit made since this handle's version.
        """
        evolved = copy(self)
        schema = schema or self.schema
        layout = layout or self.layout
        layout.check(schema)
        layouts = self.version.layouts + ((layout,) if layout != self.layout else ())
        evolved.version = replace(self.version, schema=schema, layouts=layouts)
        return evolved

    def commit_definition(self) -> None:
        """Publish the schema and layout in a metadata-only commit."""
        self._commit(Commit("alter"), {})

    def _commit(
        self, commit: Commit, added: Mapping[str, int], dropped: Sequence[str] = ()
    ) -> None:
        """Commit file list changes on the latest version, unless the batch is already committed."""
        latest = self._newest_alike()
        if not self._log.has_receipt(latest, commit.batch_id):
            if not latest.file_lists.keys() >= set(dropped):
                raise CommitConflict(
                    f"another job has rewritten the file lists of {self.path}"
                )
            kept = {
                path: level
                for path, level in latest.file_lists.items()
                if path not in dropped
            }
            lists = self._merged(kept | added)
            new_version = replace(
                latest, file_lists=lists, number=latest.number + 1, commit=commit
            )
            self._log.publish(latest, new_version)
            latest = new_version
        self.version = latest

    def _newest_alike(self) -> Version:
        """Return the latest version, raising if its schema or layouts are incompatible."""
        base = self.version
        latest = self._log.newest(self.version)
        if (latest.schema, latest.layouts[: len(base.layouts)]) != (
            base.schema,
            base.layouts,
        ):
            raise CommitConflict(
                f"{self.path} was redefined while another job wrote to it"
            )
        return latest

    def _lists_holding(
        self, files: DataFrame, file_lists: Collection[str]
    ) -> list[str]:
        """Return the file lists that reference any of ``files``, raising if a file is unlisted."""
        if self.is_new:
            return []
        paths_by_name = {"/".join(path.split("/")[-2:]): path for path in file_lists}
        name_expr = (
            "regexp_extract(_metadata.file_path, '([^/]+/[^/]+)/[^/]+$') AS name"
        )
        entries = self._read_lists(file_lists).selectExpr("file_path", name_expr)
        list_names = (
            files.join(entries, "file_path", "left").select("name").distinct().collect()
        )
        if (None,) in list_names:
            raise CommitConflict(
                f"another job has rewritten the same files of {self.path}"
            )
        return [paths_by_name[name] for (name,) in list_names]

    def _merged(self, lists: dict[str, int]) -> dict[str, int]:
        for level in count():
            to_merge = [
                path for path, list_level in lists.items() if list_level == level
            ]
            if len(to_merge) < LISTS_PER_MERGE:
                return lists
            merged = self._save_list(self._read_lists(to_merge).hint("rebalance"))
            lists = {path: lists[path] for path in lists if path not in to_merge} | {
                merged: level + 1
            }

    def _with_implied(self, filters: Sequence[Filter]) -> list[Filter]:
        return [*filters, *derive_hash_filters(self.schema, filters)]

    def _read_lists(self, file_lists: Collection[str]) -> DataFrame:
        metadata_schema = build_schema(
            FILE_METADATA, build_statistics_schema(self.schema)
        )
        if self.partition_fields:
            types = {
                field.name: field.value_type(self.schema)
                for field in self.partition_fields
            }
            metadata_schema = build_schema(
                metadata_schema, partition=build_schema(**types)
            )
        return load(self.spark, list(file_lists), metadata_schema)

    def _save_list(self, files: DataFrame, *partition_cols: str) -> str:
        path = f"{self.path}/file_lists/{make_unique_name()}"
        files.write.partitionBy(*partition_cols).parquet(path)
        return path


def _with_added_snapshot_id(files: DataFrame, snapshot_id: int) -> DataFrame:
    return files.selectExpr("*", f"{snapshot_id}L AS added_snapshot_id")
