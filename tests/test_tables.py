import random
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarnworks.migration.create import store_records
from tarnworks.plans import filters
from tarnworks.plans.layout import DAILY, HOURLY, Layout, identity
from tarnworks.schemas import LONG, RECORD_SCHEMA, STRING, build_schema
from tarnworks.session import materialize, scratch_scope, get_checkpoint_dir
from tarnworks.sources.folders import Folder
from tarnworks.sources.paths import LISTING_PARALLELISM_KEY, list_files
from tarnworks.steps import run_in_parallel
from tarnworks.tables import changes
from tarnworks.tables import table as table_module
from tarnworks.tables.distribution import FilePlanner, distribute
from tarnworks.tables.table import Table
from tests import plain
from tests.rows import (
    NOON,
    to_multiset,
    index_by_key,
    collect_dicts,
    make_df,
    make_edge_case_records,
    make_record,
)

RECORDS = make_edge_case_records()
KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Table:
    table_dir = tmp_path_factory.mktemp("stored") / "odd name+[1]%20"
    return store_records(make_df(spark, RECORDS), str(table_dir))


@pytest.fixture
def pairs(spark, tmp_path):
    """Return factories for a key-value table partitioned by key and for matching DataFrames."""

    def make_kv_df(**values):
        return make_df(
            spark,
            [{"key": key, "value": value} for key, value in values.items()],
            KEY_VALUE_SCHEMA,
        )

    return (
        partial(
            Table, spark, str(tmp_path), KEY_VALUE_SCHEMA, Layout((identity("key"),))
        ),
        make_kv_df,
    )


def test_write_read_round_trip_preserves_values(stored):
    assert to_multiset(stored.read()) == to_multiset(RECORDS)


def test_writes_one_sorted_file_per_partition(stored):
    files_by_partition = plain.read_live_files(stored)
    expected = plain.group_by(
        RECORDS, lambda row: (plain.hours_since_epoch(row["ts"]), row["par_a"])
    )
    assert {
        key: [to_multiset(file) for file in files]
        for key, files in files_by_partition.items()
    } == {key: [to_multiset(rows)] for key, rows in expected.items()}
    plain.assert_sorted_across_files(stored, "sort_a", "sort_c")


def test_schema_and_layout_are_stored_with_the_table(spark, stored, tmp_path):
    reopened = Table(spark, stored.path, KEY_VALUE_SCHEMA, DAILY)
    assert (reopened.schema, reopened.layout) == (RECORD_SCHEMA, HOURLY)
    assert not [name for name in reopened.files().columns if "arr" in name]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path))


SCAN_CASES = {
    "one day and partition": (
        [filters.on_days(date(2025, 5, 31)), filters.one_of("par_a", "NORD")],
        lambda row: row["ts"].date() == date(2025, 5, 31) and row["par_a"] == "NORD",
    ),
    "an hour with its last second": (
        [filters.in_hours(datetime(2025, 5, 31, 23))],
        lambda row: plain.hour_of(row["ts"]) == datetime(2025, 5, 31, 23),
    ),
    "days up to a midnight": (
        [
            filters.through_days(date(2025, 6, 1), date(2025, 6, 8))
            | filters.in_hours(NOON)
        ],
        lambda row: row["ts"] >= NOON,
    ),
    "beyond all bounds": (filters.keys(cnt_1=-4), lambda row: False),
}


@pytest.mark.parametrize("name", SCAN_CASES)
def test_scan_prunes_files_without_matches(stored, name):
    scan_filters, predicate = SCAN_CASES[name]
    result_df = stored.scan(*scan_filters)
    expected = [row for row in RECORDS if predicate(row)]
    assert to_multiset(result_df) == to_multiset(expected)
    assert len(result_df.inputFiles()) == len(
        {(plain.hour_of(r["ts"]), r["par_a"]) for r in expected}
    )


@pytest.mark.parametrize("key", ["Z" * 40, "😀", ""])
def test_truncated_bounds_do_not_prune_matching_files(stored, key):
    expected = [row for row in RECORDS if row["sort_a"] == key]
    assert expected and to_multiset(
        stored.scan(filters.one_of("sort_a", key))
    ) == to_multiset(expected)


def test_scan_pushes_down_filters_and_prunes_columns(stored, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    stored.scan(filters.in_hours(NOON), *filters.keys(sort_a="A01")).select(
        "val_1"
    ).explain()
    pushed_filters, read_schema = (
        capsys.readouterr().out.split("PushedFilters:")[1].split("ReadSchema:")
    )
    assert all(
        f in pushed_filters
        for f in ("GreaterThanOrEqual(ts", "LessThan(ts", "EqualTo(sort_a")
    )
    assert read_schema.strip() == "struct<ts:timestamp_ntz,sort_a:string,val_1:double>"


def test_append_rejects_null_required_values_and_wrong_types(spark, tmp_path):
    table = Table(spark, str(tmp_path), RECORD_SCHEMA, HOURLY)
    with pytest.raises(PySparkException, match="par_b must not be null"):
        table.append(make_df(spark, [make_record(), make_record(par_b=None)]))
    with pytest.raises(TypeError, match="cnt_1"):
        table.append(make_df(spark, [make_record()]).withColumn("cnt_1", F.lit("1")))
    assert table.refresh().is_new


def test_write_applies_parquet_and_metrics_settings(spark, tmp_path):
    df = make_df(spark, [make_record(sort_c=f"c{i:06d}") for i in range(3000)])
    layout = replace(
        DAILY, dictionary_bytes=64, metrics={"sort_b": "counts", "id_1": "none"}
    )
    sizes = []
    for bloom_columns in ((), ("sort_c",)):
        table_dir = str(tmp_path / str(len(bloom_columns)))
        (file,) = collect_dicts(
            store_records(
                df, table_dir, replace(layout, bloom_filters=bloom_columns)
            ).files()
        )
        path = Path(file["file_path"].removeprefix("file:"))
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
        assert (file["sort_b_nulls"], file["id_1_nulls"]) == (3000, None)
        assert file["file_size_in_bytes"] == path.stat().st_size
        sizes.append(file["file_size_in_bytes"])
    assert sizes[0] + 2000 < sizes[1]


@pytest.mark.usefixtures("many_tasks")
def test_large_partition_splits_evenly_despite_duplicate_rows(spark, tmp_path):
    distinct_rows = [
        make_record(sort_a=f"{hash((n, 1)):x}", sort_c=f"{hash((n, 2)):x}")
        for n in range(4000)
    ]
    rows = (
        distinct_rows
        + [make_record(sort_a="8")] * 3000
        + [make_record()] * 1000
        + [make_record(par_a="OST")]
    )
    layout = replace(DAILY, target_file_bytes=15_000)
    table = store_records(make_df(spark, rows).repartition(3), str(tmp_path), layout)

    files_by_partition = plain.read_live_files(table)
    sizes = [
        plain.plain_bytes(file) for file in files_by_partition[NOON.date(), "NORD"]
    ]
    assert len(files_by_partition[NOON.date(), "OST"]) == 1
    assert len(sizes) >= 4 and max(sizes) < 1.3 * sum(sizes) / len(sizes)
    assert to_multiset(
        row for files in files_by_partition.values() for file in files for row in file
    ) == to_multiset(rows)
    plain.assert_sorted_across_files(table, "sort_a", "sort_c")


def test_load_writes_small_files_and_rewrite_compacts_them(spark, tmp_path):
    # Each row takes 8 + 8 + 9 + 20 bytes before compression.
    rows = [
        make_record(sort_a=random.Random(n).randbytes(8).hex()) for n in range(2000)
    ]
    table = store_records(
        make_df(spark, rows), str(tmp_path), replace(DAILY, load_file_bytes=25_000)
    )
    assert table.files().count() == 4
    plain.assert_sorted_across_files(table, "sort_a", "sort_c")

    changes.rewrite_files(table, table.files())
    assert table.files().count() == 1
    assert to_multiset(table.read()) == to_multiset(rows)


@pytest.mark.parametrize("distribution", ["range", "hash"])
def test_files_stay_near_target_size_when_narrow_rows_come_first(
    spark, tmp_path, distribution
):
    rng, target_bytes = random.Random(1), 400_000
    rows = [make_record(sort_a=f"a{n:05d}") for n in range(3000)]
    rows += [
        make_record(sort_a=f"z{n}", tval_1=[rng.random() for _ in range(150)])
        for n in range(2000)
    ]
    layout = replace(DAILY, distribution=distribution, target_file_bytes=target_bytes)
    table = store_records(make_df(spark, rows).coalesce(1), str(tmp_path), layout)
    for _ in ("after the load", "after a rewrite"):
        sizes = [file["file_size_in_bytes"] for file in collect_dicts(table.files())]
        assert 0.5 * target_bytes < min(sizes) and max(sizes) < 1.2 * target_bytes
        changes.rewrite_files(table, table.files())


def test_distribute_does_not_sort_file_backed_input(spark, stored, capsys):
    df = stored.read()
    plan = FilePlanner(df, RECORD_SCHEMA, ["par_a"], ["sort_a"], file_bytes=5000).plan()
    distribute(df, ["par_a"], plan, ["sort_a"]).explain()
    assert plan.large_files > 1 and "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize("stored_bytes", [None, 5000])
def test_task_size_is_bounded_regardless_of_target_file_size(
    spark, monkeypatch, stored_bytes
):
    # Each row takes 16 bytes before compression, so 500 rows reach the task size limit.
    monkeypatch.setattr("tarnworks.tables.distribution.TASK_BYTES", 8000)
    keys = [f"{n % 200:04d}" for n in range(4000)] + ["many"] * 600
    df = make_df(
        spark,
        [{"key": key, "value": n} for n, key in enumerate(keys)],
        KEY_VALUE_SCHEMA,
    )
    plan = FilePlanner(
        df, KEY_VALUE_SCHEMA, ["key"], ["value"], file_bytes=1 << 50
    ).plan(stored_bytes)
    distributed_df = distribute(df, ["key"], plan, ["value"]).withColumn(
        "task", F.spark_partition_id()
    )
    keys_per_task = [
        task_keys
        for _, task_keys in distributed_df.groupBy("task")
        .agg(F.collect_list("key"))
        .collect()
    ]

    *shared_tasks, largest_task = sorted(keys_per_task, key=len)
    assert largest_task == ["many"] * 600 and len(shared_tasks[-1]) <= 500
    assert sorted(key for task_keys in keys_per_task for key in task_keys) == sorted(
        keys
    )
    assert sum(len(set(task_keys)) for task_keys in keys_per_task) == len(set(keys))


def test_footer_statistics_match_row_values(spark, tmp_path):
    rows = RECORDS + [
        make_record(par_a="x" * 5000, sort_a="y" * 5000),
        make_record(ts=datetime.max),
    ]
    layout = replace(DAILY, default_metrics="full", row_group_bytes=1, page_bytes=64)
    table = store_records(make_df(spark, rows), str(tmp_path), layout)
    for file in collect_dicts(table.files()):
        partition_rows = [
            r
            for r in rows
            if (r["ts"].date(), r["par_a"]) == tuple(file["partition"].values())
        ]
        assert file["record_count"] == len(partition_rows)
        for column in ("ts", "sort_a", "sort_c", "cnt_2", "val_2"):
            values = [row[column] for row in partition_rows if row[column] is not None]
            expected = (
                len(partition_rows) - len(values),
                min(values, default=None),
                max(values, default=None),
            )
            assert (
                tuple(file[f"{column}_{stat}"] for stat in ("nulls", "lower", "upper"))
                == expected
            )
    nan_rows = [row for row in rows if row["val_1"] != row["val_1"]]
    assert to_multiset(
        table.scan(filters.one_of("val_1", float("nan")))
    ) == to_multiset(nan_rows)


@pytest.mark.usefixtures("many_tasks")
def test_task_retry_assigns_rows_to_same_files_regardless_of_input_order(spark):
    rows = [{"key": "hot", "value": i % 50} for i in range(600)]
    plan = FilePlanner(
        make_df(spark, rows, KEY_VALUE_SCHEMA),
        KEY_VALUE_SCHEMA,
        ["key"],
        ["key"],
        file_bytes=100,
    ).plan(400)

    def get_file_assignments(input_rows: list[dict]):
        distributed_df = distribute(
            make_df(spark, input_rows, KEY_VALUE_SCHEMA).coalesce(1),
            ["key"],
            plan,
            ["key"],
        )
        return to_multiset(distributed_df.withColumn("file", F.spark_partition_id()))

    expected = get_file_assignments(rows)
    assert len(expected) > 50
    assert get_file_assignments(rows[::-1]) == expected


@pytest.mark.parametrize(("chosen", "tasks"), [(None, 16), ("7", 7)])
def test_list_files_limits_listing_parallelism(
    spark, configure, tmp_path, chosen, tasks
):
    for i in range(100):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "file").write_text("x")
    configure({LISTING_PARALLELISM_KEY: chosen or "1"})
    if chosen is None:
        spark.conf.unset(LISTING_PARALLELISM_KEY)

    def run_listing_job():
        spark.sparkContext.setJobGroup(str(tmp_path), "listing")
        return list_files(spark, [str(tmp_path)])

    (files_df,), tracker = (
        run_in_parallel(spark, [run_listing_job]),
        spark.sparkContext.statusTracker(),
    )
    assert files_df.count() == 100
    (job_id,) = tracker.getJobIdsForGroup(str(tmp_path))
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == tasks


def test_batch_append_is_idempotent_and_staged_files_are_not_visible(pairs):
    open_table, make_kv_df = pairs
    open_table().stage(make_kv_df(lost=0))
    for _ in range(2):
        open_table().append(make_kv_df(a=1), "batch")
    assert index_by_key(open_table().read(), "key") == {"a": (1,)}
    assert [commit.batch_id for commit in plain.get_commits(open_table())] == ["batch"]


def test_commit_record_size_does_not_grow_with_history(pairs, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "LISTS_PER_MERGE", 3)
    open_table, make_kv_df = pairs
    table = open_table()
    for i in range(10):
        table.append(make_kv_df(a=i), f"rows{i}")
    for i in range(100):
        table.commit_append([], f"empty{i}", 1)

    sizes = [path.stat().st_size for path in sorted(tmp_path.glob("commits/*.json"))]
    assert len(sizes) == 110 and max(sizes) < 2 * sizes[0]
    assert sorted(table.version.file_lists.values()) == [0, 2]
    assert sorted(row.value for row in table.read().collect()) == list(range(10))
    assert table.has_receipt("rows0") and table.has_receipt("empty99")
    assert not table.has_receipt("never")


def test_rewrite_preserves_unaffected_file_lists(pairs):
    open_table, make_kv_df = pairs
    table = open_table()
    table.append(make_kv_df(a=1))
    unaffected_file_lists = set(table.version.file_lists)
    table.append(make_kv_df(b=2, c=3))
    changes.rewrite_files(table, table.files(*filters.keys(key="b")))
    assert unaffected_file_lists < set(table.version.file_lists)
    assert index_by_key(table.read(), "key") == {"a": (1,), "b": (2,), "c": (3,)}
    assert table.known_files().filter("removed_snapshot_id IS NOT NULL").count() == 1


def test_concurrent_rewrites_of_disjoint_files_both_commit(pairs):
    open_table, make_kv_df = pairs
    open_table().append(make_kv_df(a=1, b=2, c=3))
    first_writer = open_table()
    second_writer = open_table()
    paths_before = plain.get_live_paths(first_writer)
    changes.rewrite_files(first_writer, first_writer.files(*filters.keys(key="a")))
    changes.rewrite_files(second_writer, second_writer.files(*filters.keys(key="b")))
    assert index_by_key(open_table().read(), "key") == {"a": (1,), "b": (2,), "c": (3,)}
    assert len(paths_before & plain.get_live_paths(open_table())) == 1


def test_rewrite_rejects_row_count_mismatch(pairs):
    open_table, make_kv_df = pairs
    table = open_table()
    table.append(make_kv_df(a=1, b=2))
    with pytest.raises(RuntimeError, match="2 rows .* gave 1"):
        changes.rewrite_files(
            table, table.files(), add_columns=lambda df: df.filter("value = 1")
        )
    assert table.refresh().version.number == 1


def test_overwrite_preserves_concurrently_appended_rows(pairs):
    open_table, make_kv_df = pairs
    table = open_table()
    table.append(make_kv_df(a=1, b=2))

    def double_with_concurrent_append(existing_df):
        open_table().append(make_kv_df(a=10))
        return existing_df.withColumn("value", F.col("value") * 2)

    changes.overwrite_files(
        table, table.files_near(make_kv_df(a=0)), double_with_concurrent_append
    )
    assert sorted(map(tuple, open_table().read().collect())) == [
        ("a", 2),
        ("a", 10),
        ("b", 2),
    ]


def test_upsert_and_insert_if_absent_modify_only_affected_partitions(pairs):
    open_table, make_kv_df = pairs
    table = open_table()
    changes.insert_if_absent(
        table, make_kv_df(a=1, b=2).union(make_kv_df(a=1)), ["key"]
    )
    paths_before = plain.get_live_paths(table)
    changes.upsert(table, make_kv_df(a=5), ["key"])
    changes.insert_if_absent(table, make_kv_df(b=9, c=3), ["key"])
    assert index_by_key(table.read(), "key") == {"a": (5,), "b": (2,), "c": (3,)}
    assert len(paths_before & plain.get_live_paths(table)) == 1


def test_publish_does_not_overwrite_existing_record(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    assert folder.publish("plan.json", {"attempt": 1})
    assert not folder.publish("plan.json", {"attempt": 2})
    assert folder.settle("plan.json", {"attempt": 3}) == {"attempt": 1}
    assert folder.names() == ["plan.json"]


def test_checkpoint_dir_matches_session_config(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def input_file_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_in_parallel(spark, [lambda: materialize(spark.range(3))] * 2)
        assert all(map(input_file_exists, scoped_dfs))
    assert input_file_exists(outer_df) and not any(map(input_file_exists, scoped_dfs))
