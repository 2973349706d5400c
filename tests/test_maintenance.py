import math
import random
import re
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tarnworks.functions.numbers import GIB
from tarnworks.maintenance import compaction, expiry, nightly, orphans, planning
from tarnworks.maintenance.requests import REQUEST_SCHEMA, CompactionRequestQueue
from tarnworks.maintenance.zorder import compact_in_z_order
from tarnworks.migration.create import store_records
from tarnworks.migration.evolution import change_layout
from tarnworks.plans import filters
from tarnworks.plans.layout import DAILY, HOURLY
from tarnworks.schemas import (
    DATA_FILE_SCHEMA,
    INT,
    JOB_SCHEMA,
    LONG,
    RECORD_SCHEMA,
    REGISTRY_SCHEMA,
    SNAPSHOT_SCHEMA,
    STORAGE_OBJECT_SCHEMA,
    STRING,
    build_schema,
)
from tarnworks.sources.outputs import read_saved
from tarnworks.tables import writer
from tarnworks.tables.distribution import distribute
from tarnworks.tables.lake import Lake
from tarnworks.tables.table import Table
from tests import plain
from tests.rows import (
    NOON,
    SimulatedCrash,
    to_multiset,
    index_by_key,
    collect_dicts,
    make_df,
    make_job,
    make_record,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path), {"hours": HOURLY, "days": DAILY})


def append_in_parts(
    lake: Lake, table_name: str, rows: list[dict], num_batches: int
) -> Table:
    batched_rows = [
        row | {"batch_id": f"part{i % num_batches}"} for i, row in enumerate(rows)
    ]
    input_df = make_df(
        lake.spark, batched_rows, build_schema(RECORD_SCHEMA, batch_id=STRING)
    )
    lake.append(input_df, {f"part{i}": table_name for i in range(num_batches)})
    return lake.table(table_name)


def make_random_key_records(count: int) -> list[dict]:
    rng = random.Random(4)
    keys = [rng.randbytes(12).hex() for _ in range(count)]
    return [make_record(sort_a=key[:12], sort_c=key[12:]) for key in keys]


@pytest.mark.usefixtures("many_tasks")
def test_large_daily_partition_compacts_to_sorted_files_of_target_size(lake):
    rows = make_random_key_records(3000) + [make_record(sort_a="8")] * 1500
    table = append_in_parts(lake, "days", rows, 3)
    stored_bytes = sum(
        file["file_size_in_bytes"] for file in collect_dicts(table.files())
    )
    compaction.compact_day(lake, ["days"], "2025-06-09", target_bytes=12_000)

    (files,) = plain.read_live_files(table).values()
    assert len(files) == math.ceil(stored_bytes / 12_000) > 3
    assert max(map(plain.plain_bytes, files)) < 1.3 * plain.plain_bytes(rows) / len(
        files
    )
    assert to_multiset(row for file in files for row in file) == to_multiset(rows)
    plain.assert_sorted_across_files(table, "sort_a", "sort_c")


@pytest.mark.parametrize(
    "arguments",
    [
        {"start": NOON},
        {"start": NOON, "end": NOON},
        {"start": NOON.replace(minute=1), "end": NOON + HOUR},
        {"tables": ["days"]},
        {"tables": ["unknown"]},
    ],
)
def test_hourly_compaction_rejects_invalid_arguments(lake, arguments):
    with pytest.raises(ValueError):
        compaction.compact_hours(lake, **arguments)


def test_compaction_defaults_to_last_complete_period(lake, monkeypatch):
    compacted_ranges = []
    monkeypatch.setattr(compaction, "local_now", lambda: NOON.replace(minute=45))
    monkeypatch.setattr(
        compaction, "compact_range", lambda _, *args: compacted_ranges.append(args[:2])
    )
    compaction.compact_hours(lake)
    compaction.compact_day(lake)
    assert compacted_ranges == [
        (NOON - HOUR, NOON),
        (datetime(2025, 6, 8), datetime(2025, 6, 9)),
    ]
    with pytest.raises(ValueError):
        compaction.compact_day(lake, target_date="20250609")


@pytest.mark.parametrize(
    "compact",
    [
        compaction.binpack,
        lambda table: compaction.compact_range(
            table, NOON, NOON + HOUR, rewrite_all=False
        ),
    ],
    ids=["binpack", "sorting"],
)
def test_compaction_skips_partitions_below_min_input_files(lake, compact):
    rows = [make_record(cnt_1=n) for n in range(5)] + [
        make_record(par_a="OST", cnt_1=n) for n in range(4)
    ]
    table = append_in_parts(lake, "days", rows, 5)
    paths_before = plain.get_live_paths(table)
    compact(table)
    assert {
        key[1]: len(files) for key, files in plain.read_live_files(table).items()
    } == {
        "NORD": 1,
        "OST": 4,
    }
    assert len(paths_before & plain.get_live_paths(table)) == 4
    assert to_multiset(table.read()) == to_multiset(rows)


def test_size_based_compaction_keeps_well_sized_files_and_reports_skipped_partitions(
    lake,
):
    records = make_random_key_records(9000)
    batches = [
        records[:2000],
        records[2000:],
        [make_record()],
        [make_record(), make_record(par_a="OST")],
    ]
    rows = [
        row | {"batch_id": str(n)} for n, batch in enumerate(batches) for row in batch
    ]
    lake.append(
        make_df(lake.spark, rows, build_schema(RECORD_SCHEMA, batch_id=STRING)),
        dict.fromkeys("0123", "days"),
    )
    table = lake.table("days")
    files_before_df = table.files()
    target_bytes = (
        files_before_df.filter("record_count = 2000").first().file_size_in_bytes
    )

    options = {"target_bytes": target_bytes, "rewrite_all": False, "min_input_files": 3}
    skipped_df = compaction.compact_day(
        lake, None, "2025-06-01", last_date="2025-06-09", **options
    )
    assert skipped_df.collect() == [
        ("days", '{"ts_day":"2025-06-09","par_a":"OST"}', 1)
    ]
    report_df = compaction.build_file_rewrite_report(
        table, files_before_df, target_bytes
    )
    assert sorted(report_df.select("reason", "rewritten", "rows_after").collect()) == [
        ("good", False, 9002),
        ("small", False, 1),
        *[("small", True, 9002)] * 2,
        ("too_large", True, 9002),
    ]


@pytest.mark.parametrize(
    "compact",
    [
        compaction.compact_range,
        lambda *args: compaction.compact_range(*args, rewrite_all=False),
        lambda table, start, end: compaction.binpack(table, start=start, end=end),
    ],
    ids=["everything", "by size", "binpack"],
)
def test_compaction_repartitions_old_layout_files_in_range(lake, compact):
    rows = [
        make_record(),
        make_record(),
        make_record(ts=NOON + HOUR),
        make_record(ts=NOON - 24 * HOUR),
    ]
    table = append_in_parts(lake, "days", rows, 3)
    change_layout(table, HOURLY)
    compact(table, NOON, NOON + HOUR)
    files_df = table.files().select("layout_no", "record_count")
    assert sorted(files_df.collect()) == [(0, 1), (1, 1), (1, 2)]
    assert to_multiset(table.read()) == to_multiset(rows)


def test_compaction_request_tolerates_missing_table_and_layout_change(
    spark, lake, tmp_path
):
    table = append_in_parts(lake, "days", [make_record()] * 3, 3)
    queue = CompactionRequestQueue(spark, str(tmp_path))
    request = {
        "run_name": "old",
        "target_dt": NOON.date(),
        "table_names": ["gone", "days"],
    }
    queue.submit(make_df(spark, [request], REQUEST_SCHEMA))
    change_layout(table, HOURLY)
    queue.work_off(lake)
    assert table.refresh().files().select("layout_no", "record_count").collect() == [
        (1, 3)
    ]


def test_binpack_distributes_rows_evenly_across_files(lake):
    rows = make_random_key_records(1000) + [make_record()] * 500
    table = append_in_parts(lake, "days", rows, 6)
    stored_bytes = sum(
        file["file_size_in_bytes"] for file in collect_dicts(table.files())
    )
    compaction.binpack(table, target_bytes=stored_bytes // 2 + 1)

    ((first_file_rows, second_file_rows),) = plain.read_live_files(table).values()
    assert abs(len(first_file_rows) - len(second_file_rows)) < 200
    assert to_multiset(first_file_rows + second_file_rows) == to_multiset(rows)


def test_z_order_enables_file_skipping_on_both_columns(spark, tmp_path):
    rows = make_random_key_records(4000) + [
        make_record(),
        make_record(ts=NOON - 24 * HOUR),
    ]
    table = store_records(make_df(spark, rows), str(tmp_path), DAILY)
    paths_before = plain.get_live_paths(table)
    compact_in_z_order(
        table, ["sort_a", "sort_c"], NOON, NOON + HOUR, target_bytes=4000
    )

    assert len(paths_before & plain.get_live_paths(table)) == 1
    files_by_partition = plain.read_live_files(table)
    assert to_multiset(
        row for files in files_by_partition.values() for file in files for row in file
    ) == to_multiset(rows)
    for column in ("sort_a", "sort_c"):
        matched_file_count = table.files(filters.one_of(column, "2abc")).count()
        assert (
            0 < matched_file_count <= 0.6 * len(files_by_partition[NOON.date(), "NORD"])
        )


def test_z_order_splits_partition_too_large_for_one_task(spark, tmp_path, monkeypatch):
    # Each row is 8 + 8 + 9 + 8 + 8 bytes uncompressed, so 1,000 rows fill one task.
    rows = [
        make_record(sort_a=f"{n % 61:04d}", sort_c=f"{n % 67:04d}") for n in range(4000)
    ]
    table = store_records(make_df(spark, rows), str(tmp_path), DAILY)
    monkeypatch.setattr("tarnworks.tables.distribution.TASK_BYTES", 41_000)
    grid = compact_in_z_order(table, ["sort_a", "sort_c"])

    z_values_df = grid.locate(table.read().select("*", "_metadata.file_path"))
    files = plain.group_by(
        collect_dicts(z_values_df), lambda row: row["file_path"]
    ).values()
    z_values_per_file = sorted([row["z_value"] for row in file] for file in files)
    z_values = [value for file_values in z_values_per_file for value in file_values]
    assert (
        len(z_values_per_file) == 4
        and max(map(len, z_values_per_file)) < 1200
        and z_values == sorted(z_values)
    )
    assert to_multiset(table.read()) == to_multiset(rows)

    compact_in_z_order(table, ["sort_a", "sort_c"], target_bytes=GIB)
    assert table.files().count() == 1


def test_rewrite_codegen_stays_within_jit_method_size_limit(
    lake, configure, monkeypatch, capsys
):
    def distribute_and_explain(df, key, plan, range_by):
        """Print the generated code for a 60,000-file partition, the worst case for assigning rows to files."""
        distributed_df = distribute(df, key, replace(plan, most_files=60_000), range_by)
        distributed_df.explain("codegen")
        return distributed_df

    table = append_in_parts(lake, "hours", make_random_key_records(500), 1)
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(writer, "distribute", distribute_and_explain)
    compaction.compact_range(table, NOON, NOON + HOUR, target_bytes=5000)
    compact_in_z_order(table, ["sort_a", "sort_c"], target_bytes=5000)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 4000 < max(map(int, method_sizes)) <= 8000


def test_failed_size_lookup_falls_back_only_for_affected_table(spark, caplog):
    sizes_gib = {"sized": 37.5, "small": 0.125, "capped": 101, "implausible": 501}
    tables = [*sizes_gib, "broken"]
    registry_rows = [
        {"table_name": t, "table_group": "hourly", "com_num_executor": 7}
        for t in tables
    ]

    def get_sizes(table_names):
        if "broken" in table_names:
            raise OSError("the catalog is down")
        rows = [
            {"table_name": n, "ts_hour": 5, "total_bytes": int(sizes_gib[n] * GIB)}
            for n in table_names
        ]
        return make_df(
            spark, rows, build_schema(table_name=STRING, ts_hour=INT, total_bytes=LONG)
        )

    estimates_df = planning.estimate_compaction_executors(
        make_df(spark, registry_rows, REGISTRY_SCHEMA), [(5, 6)], get_sizes
    )
    assert index_by_key(
        estimates_df.select("table_name", "executors", "basis"), "table_name"
    ) == {
        "sized": (12, "sized"),
        "small": (4, "sized"),
        "capped": (32, "capped"),
        "implausible": (7, "fallback"),
        "broken": (7, "fallback"),
    }
    assert "broken: executors are fallback" in caplog.text
    assert "capped: executors are capped" in caplog.text


def test_expiry_retains_latest_snapshot_and_lists_unreferenced_files(spark, tmp_path):
    def make_snapshot(snapshot_id, table_name, age_days):
        committed_at = NOON - timedelta(days=age_days)
        return {
            "snapshot_id": snapshot_id,
            "table_name": table_name,
            "committed_at": committed_at,
        }

    snapshots = [
        make_snapshot(1, "a", 5),
        make_snapshot(2, "a", 3),
        make_snapshot(3, "a", 1),
        make_snapshot(4, "b", 9),
    ]
    files = [
        {"file_path": f"removed by {n}", "table_name": "a", "removed_snapshot_id": n}
        for n in (None, 1, 2, 3, 4, 99)
    ]
    input_dfs = make_df(spark, snapshots, SNAPSHOT_SCHEMA), make_df(
        spark, files, DATA_FILE_SCHEMA
    )
    expiry.expire_snapshots(*input_dfs, NOON, str(tmp_path))
    retained_df, unreferenced_df = (
        read_saved(spark, f"{tmp_path}/{n}") for n in ("kept_snapshots", "freed_files")
    )
    assert set(index_by_key(retained_df, "snapshot_id")) == {2, 3, 4}
    assert set(index_by_key(unreferenced_df, "file_path")) == {
        "removed by 1",
        "removed by 2",
    }


def test_rejects_unsafe_retention_periods(spark, tmp_path):
    listing_df = make_df(spark, [], STORAGE_OBJECT_SCHEMA)
    files_df = make_df(spark, [], DATA_FILE_SCHEMA)
    with pytest.raises(ValueError, match="writes under way"):
        orphans.write_orphan_deletion_list(
            listing_df, files_df, NOON, str(tmp_path), timedelta(hours=71)
        )
    with pytest.raises(ValueError, match="longer than the recovery range"):
        expiry.with_expiry_flags(
            make_df(spark, [], SNAPSHOT_SCHEMA), NOON, timedelta(days=2)
        )


def test_nightly_maintenance_restart_reuses_completed_outputs(
    spark, tmp_path, monkeypatch
):
    registry_df = make_df(
        spark, [{"table_name": "table_a", "table_group": "daily"}], REGISTRY_SCHEMA
    )
    data_file = {
        "file_path": "f",
        "table_name": "table_a",
        "ts_hour": plain.hours_since_epoch(NOON),
    }

    def plan_maintenance(num_rows: int):
        files_df = make_df(spark, [data_file] * num_rows, DATA_FILE_SCHEMA)
        jobs_df = make_df(
            spark,
            [make_job(n, "20250608120000000") for n in range(num_rows)],
            JOB_SCHEMA,
        )
        snapshots_df = make_df(spark, [], SNAPSHOT_SCHEMA)
        listing_df = make_df(spark, [], STORAGE_OBJECT_SCHEMA)
        input_dfs = registry_df, files_df, snapshots_df, jobs_df, listing_df
        return nightly.plan_nightly_maintenance(
            *input_dfs, date(2025, 6, 10), str(tmp_path)
        )

    def crash_on_recovery_save(df, output_dir, original_save=nightly.save_once):
        if output_dir.endswith("recovery_jobs"):
            raise SimulatedCrash
        return original_save(df, output_dir)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(nightly, "save_once", crash_on_recovery_save)
        plan_maintenance(1)
    assert plan_maintenance(2).collect() == [("table_a", 1, 0, 2, 0)]
